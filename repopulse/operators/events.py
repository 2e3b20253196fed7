"""Selecting, routing, flattening and de-duplicating events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import time as T

CREATE_EVENT = "CreateEvent"
# Types the loaders keep unless told otherwise.
DEFAULT_LOAD_TYPES = ["CreateEvent"]
# Types the per-type splitters and filters keep unless told otherwise.
DEFAULT_SPLIT_TYPES = ["CreateEvent", "PushEvent"]
# Ways route_by_type can hand back its datasets.
ROUTE_OUTPUTS = ("return",)


def unique_types(types: Iterable[str]) -> list[str]:
    """Requested type names in order, each once."""
    return list(dict.fromkeys(types))


def filter_event_types(events: DataFrame, types: Iterable[str] = DEFAULT_SPLIT_TYPES) -> DataFrame:
    """Rows whose type is exactly one of ``types`` (case and spaces matter).

    A NULL type never matches.  The predicate is pushed into the Parquet scan.
    """
    return events.where(F.col("type").isin(unique_types(types)))


def create_events(events: DataFrame) -> DataFrame:
    """Only ``CreateEvent`` rows, the input of the warehouse models."""
    return events.where(F.col("type") == CREATE_EVENT)


def route_by_type(
    events: DataFrame, types: Iterable[str] = DEFAULT_SPLIT_TYPES, output: str = "return"
) -> dict[str, DataFrame]:
    """One lazily filtered dataset per requested type, full schema each.

    A type without matches still gets its (empty) dataset.  Nothing is
    collected: each dataset is a plan over ``events``.
    """
    if output not in ROUTE_OUTPUTS:
        raise ValueError(f"Output not supported: {output}")
    return {t: events.where(F.col("type") == t) for t in unique_types(types)}


def routing_summary(events: DataFrame, types: Iterable[str] = DEFAULT_SPLIT_TYPES) -> DataFrame:
    """Row count of each requested type's dataset, 0 for types without rows.

    One grouped pass over ``events`` instead of one count per dataset.
    """
    requested = unique_types(types)
    spark = events.sparkSession
    wanted = spark.createDataFrame([(t,) for t in requested], "type string")
    counts = filter_event_types(events, requested).groupBy("type").agg(F.count(F.lit(1)).alias("events"))
    return wanted.join(counts, "type", "left").select(
        "type", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Nine flat columns: the event and its repository, organisation and actor.

    A NULL record yields NULL fields.  Nothing is trimmed or de-duplicated.
    """
    return events.select(
        "id",
        "created_at",
        "type",
        F.col("repo.name").alias("repo_name"),
        F.col("repo.id").alias("repo_id"),
        F.col("org.login").alias("org_login"),
        F.col("org.id").alias("org_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("actor.id").alias("actor_id"),
    )


def with_repo_id(events: DataFrame) -> DataFrame:
    """Add ``repo_id`` to nested events; flat events already carry it."""
    if "repo_id" in events.columns:
        return events
    return events.withColumn("repo_id", F.col("repo.id"))


def on_or_after(events: DataFrame, mark: str | dt.date, ts: str = "created_at") -> DataFrame:
    """Rows whose UTC day is on or after ``mark``; NULL times never qualify.

    On the raw table, whose ``event_date`` partition column is that day,
    the same condition on ``event_date`` lets Spark skip older partitions.
    """
    mark = F.lit(T.as_date(mark))
    condition = T.day(ts) >= mark
    if "event_date" in events.columns:
        condition = (F.col("event_date") >= mark) & condition
    return events.where(condition)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event id, taken from its earliest archive file.

    Files are ordered by their date and then their hour as a number.  The
    choice is an aggregate (``min_by``) rather than a window, so a heavily
    repeated id is reduced map-side before the shuffle.
    """
    order = F.struct(T.source_date("source_file").alias("d"), T.source_hour("source_file").alias("h"))
    columns = events.columns
    picked = events.groupBy("id").agg(F.min_by(F.struct(*columns), order).alias("row"))
    return picked.select([F.col(f"row.{c}").alias(c) for c in columns])


def source_day_before(events: DataFrame, cut: str | dt.date) -> DataFrame:
    """Rows loaded from archive files dated before ``cut``."""
    return events.where(T.source_date("source_file") < F.lit(T.as_date(cut)))
