"""Loading only the archives that landed or changed since the last run.

The folder of a run holds ``events`` (partitioned by the UTC day of the
event), ``daily_activity`` and ``file_versions``: which version of each
archive is loaded, and the days its events fall on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from repopulse import schemas
from repopulse.functions import time as T
from repopulse.operators.activity import daily_activity
from repopulse.session import scratch_dir
from repopulse.sinks import fs
from repopulse.sinks import tables as store

VERSIONS_SCHEMA = (
    "file_name string, modified_at timestamp, days array<string>, loaded boolean, recorded_at timestamp"
)
EVENTS_SCHEMA = StructType(schemas.ARCHIVE_EVENTS.fields + [StructField("event_date", DateType())])


def _versions(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/file_versions"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(path)


def _changed_files(listing: DataFrame, versions: DataFrame) -> DataFrame:
    """Archives whose loaded version is not the listed one, with the days that
    their stored rows may fall on."""
    known = versions.groupBy("file_name").agg(
        F.max_by("modified_at", F.when(F.col("loaded"), F.col("recorded_at"))).alias("loaded_version"),
        F.max_by("days", "recorded_at").alias("stored_days"),
    )
    return listing.join(known, "file_name", "left").where(
        ~F.col("modified_at").eqNullSafe(F.col("loaded_version"))
    ).select("file_name", "modified_at", "size_bytes", "stored_days")


def _rows_of(events: DataFrame, files: DataFrame) -> DataFrame:
    """Events of the archives in ``files`` that are not empty."""
    names = files.where("size_bytes > 0").select(F.col("file_name").alias("source_file"))
    return events.select(*schemas.ARCHIVE_EVENTS.fieldNames(), T.day("created_at").alias("event_date")).join(
        names, "source_file", "left_semi"
    )


def _record(files: DataFrame, days: Column, root: str, loaded: bool) -> None:
    files.select(
        "file_name", "modified_at", days.alias("days"),
        F.lit(loaded).alias("loaded"), F.current_timestamp().alias("recorded_at"),
    ).write.mode("append").parquet(f"{root}/file_versions")


def sync_changed_archives(spark: SparkSession, events: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Bring the events and the daily fact in ``root`` up to date with ``listing``.

    ``events`` holds the archives' rows with their ``source_file``; of these,
    only rows of new or changed archives are loaded, in place of the rows of
    their earlier version.  The days that either version has events on are
    recomputed, however old; no other day is written.  An archive that is
    now empty loses its rows; one that is no longer listed keeps them.
    Returns the daily fact; ``recomputed`` marks the rewritten days.
    """
    events_path, fact_path = f"{root}/events", f"{root}/daily_activity"
    store.finish_replacements(spark, events_path)
    changed = _changed_files(listing, _versions(spark, root))
    day_name = F.coalesce(F.col("event_date").cast("string"), F.lit(fs.NULL_PARTITION))
    new_days = _rows_of(events, changed).groupBy(F.col("source_file").alias("file_name")).agg(
        F.collect_set(day_name).alias("new_days")
    )
    none = F.array().cast("array<string>")
    plan_path = scratch_dir(spark, "changed-archives")
    changed.join(new_days, "file_name", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("stored_days", "new_days")}
    ).write.parquet(plan_path)
    files = spark.read.parquet(plan_path)
    all_days = F.array_union("stored_days", "new_days")
    days = {
        None if r.day == fs.NULL_PARTITION else dt.date.fromisoformat(r.day)
        for r in files.select(F.explode(all_days).alias("day")).distinct().collect()
    }

    # The days are noted before anything is written: when a run is cut off,
    # the next one recomputes them even if the archive has changed again.
    _record(files, all_days, root, loaded=False)
    if days:
        stored = store.read_stored(spark, events_path, EVENTS_SCHEMA, "event_date").where(
            store.in_days("event_date", days)
        )
        replaced = files.select(F.col("file_name").alias("source_file"))
        current = stored.join(replaced, "source_file", "left_anti").unionByName(_rows_of(events, files))
        store.replace_from_itself(spark, current, events_path, ["event_date"], store.day_folders("event_date", days))
        current = store.read_stored(spark, events_path, EVENTS_SCHEMA, "event_date").where(
            store.in_days("event_date", days)
        )
        store.replace_days(spark, daily_activity(current), fact_path, "report_date", days, small=True)
    _record(files, F.col("new_days"), root, loaded=True)
    return store.read_stored(spark, fact_path, schemas.DAILY_ACTIVITY, "report_date").withColumn(
        "recomputed", store.in_days("report_date", days)
    )
