"""Loading typed events into the raw table.

The raw table is partitioned by ``event_date`` (UTC day of ``created_at``)
and then ``source_date`` (day of the archive file).  With the second level,
reloading a source day replaces exactly that day's rows: stragglers that a
later day's archive delivered for an earlier event day live in their own
(event_date, source_date) partitions and survive.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from repopulse import schemas
from repopulse.functions import time as T
from repopulse.sinks import fs
from repopulse.sinks import tables as store

APPEND = "append"
OVERWRITE = "overwrite"
REPLACE_SOURCE_DAY = "replace_source_day"
LOAD_MODES = (APPEND, OVERWRITE, REPLACE_SOURCE_DAY)
PARTITIONS = ["event_date", "source_date"]


def raw_schema(schema: StructType = schemas.EVENT) -> StructType:
    """The raw table's columns for records of ``schema``."""
    return StructType(schema.fields + [StructField(name, DateType()) for name in PARTITIONS])


def with_partitions(
    events: DataFrame,
    source_date: F.Column | dt.date | str | None = None,
    schema: StructType = schemas.EVENT,
    partition_field: str = "created_at",
) -> DataFrame:
    """The columns of ``schema`` plus ``event_date`` and ``source_date``.

    ``event_date`` is the UTC day of the timestamp ``partition_field``.

    ``source_date`` defaults to the date in ``source_file``; a date (or ISO
    text) sets it for the whole batch.
    """
    if source_date is None:
        src = T.source_date("source_file")
    elif isinstance(source_date, F.Column):
        src = source_date
    else:
        src = F.lit(T.as_date(source_date))
    return events.select(
        *schema.fieldNames(),
        T.day(partition_field).alias("event_date"),
        src.cast("date").alias("source_date"),
    )


def read_raw(spark: SparkSession, path: str, schema: StructType = schemas.EVENT) -> DataFrame:
    """The raw table with its explicit record schema (empty when absent)."""
    full = raw_schema(schema)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).select(*full.fieldNames())


def _partition_counts(
    spark: SparkSession, path: str, days: set[dt.date] | None = None
) -> dict[tuple[dt.date | None, dt.date], int]:
    """Stored rows per (event_date, source_date), of the source days ``days``
    only when given; answered from Parquet footers."""
    if not fs.exists(spark, path) or days == set():
        return {}
    stored = read_raw(spark, path)
    if days is not None:
        stored = stored.where(F.col("source_date").isin(sorted(days)))
    return {(r["event_date"], r["source_date"]): r["count"] for r in stored.groupBy(*PARTITIONS).count().collect()}


def _per_source_day(counts: dict[tuple[dt.date | None, dt.date], int]) -> Counter:
    total = Counter()
    for (_, source), rows in counts.items():
        total[source] += rows
    return total


def load(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    mode: str = REPLACE_SOURCE_DAY,
    source_days: Iterable[dt.date | str] | None = None,
    schema: StructType = schemas.EVENT,
) -> DataFrame:
    """Load a batch of typed events (with ``event_date`` and ``source_date``).

    Modes:

    * ``replace_source_day`` (default): the batch's source days are replaced,
      partitions those days no longer fill are emptied; reloading is a no-op.
    * ``append``: rows are added; loading a day twice stores it twice.
    * ``overwrite``: the table becomes exactly the batch.

    A missing table is created by the first load; an existing one is never
    emptied implicitly.  ``source_days`` names the days the batch stands for,
    so a day whose new batch is empty is cleared too.

    Returns one audit row per source day in date order: the day's batch rows
    and the table's total rows after it, as if the days were loaded one
    after another in date order.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"Unknown load mode: {mode}")
    store.finish_replacements(spark, path)
    declared = {T.as_date(d) for d in source_days} if source_days is not None else set()
    rows_before = read_raw(spark, path).count()
    # Without declared days the batch's days are unknown until written, so
    # every stored day is counted once beforehand.
    stored = _partition_counts(spark, path, declared if source_days is not None else None)
    before = _per_source_day(stored)
    obs = Observation()
    observed = store.balanced(batch.select(*raw_schema(schema).fieldNames()), PARTITIONS).observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(
            F.struct(F.col("event_date").cast("string"), F.col("source_date").cast("string"))
        ).alias("parts"),
    )
    writer = observed.write.partitionBy(*PARTITIONS)
    if mode == APPEND:
        writer.mode("append").parquet(path)
    elif mode == OVERWRITE:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    written = {(p[0], p[1]) for p in (store.observed_metrics(obs, batch).get("parts") or [])}
    days = sorted(declared | {T.as_date(s) for _, s in written if s is not None})
    if mode == REPLACE_SOURCE_DAY:
        for event, source in stored:
            if source in days and (event and event.isoformat(), source.isoformat()) not in written:
                store.empty_partition(spark, _folder(path, event, source), schema)
    after = _per_source_day(_partition_counts(spark, path, set(days)))
    audit = []
    total = 0 if mode == OVERWRITE else rows_before
    for d in days:
        if mode == APPEND:
            batch_rows = after.get(d, 0) - before.get(d, 0)
            total += batch_rows
        elif mode == OVERWRITE:
            batch_rows = after.get(d, 0)
            total += batch_rows
        else:
            batch_rows = after.get(d, 0)
            total += batch_rows - before.get(d, 0)
        audit.append((d, batch_rows, total))
    return spark.createDataFrame(audit, "source_date date, batch_rows bigint, total_rows bigint")


def _folder(path: str, event_day: dt.date | None, source_day: dt.date | None) -> str:
    names = [fs.NULL_PARTITION if d is None else d.isoformat() for d in (event_day, source_day)]
    return f"{path}/event_date={names[0]}/source_date={names[1]}"


def erase_rows(spark: SparkSession, path: str, erased: Column, schema: StructType = schemas.EVENT) -> int:
    """Remove the rows for which ``erased`` holds; returns the partitions rewritten.

    Partitions without such a row are neither read whole nor written.  A
    removal that was cut off loses no other row: the next write to the table,
    or the same call again, completes it.
    """
    store.finish_replacements(spark, path)
    table = read_raw(spark, path, schema)
    folder = store.partition_folder(PARTITIONS)
    touched = {r.folder for r in table.where(erased).select(folder.alias("folder")).distinct().collect()}
    if touched:
        kept = table.where(folder.isin(sorted(touched)) & ~F.coalesce(erased, F.lit(False)))
        store.replace_from_itself(spark, kept, path, PARTITIONS, touched)
    return len(touched)
