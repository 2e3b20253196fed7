"""From the place where hourly archives are published to the daily facts, as one job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse import schemas
from repopulse.operators import activity, checks
from repopulse.operators.languages import repo_languages
from repopulse.plans import ingest
from repopulse.session import scratch_dir
from repopulse.sinks import fs
from repopulse.sinks import raw as raw_sink
from repopulse.sinks import tables as store
from repopulse.sources import fetch

ACTIVITY, LANGUAGE = "activity", "language"


def source_to_facts(
    spark: SparkSession,
    source_base: str,
    warehouse_dir: str,
    langs: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    types: Iterable[str] | None = ("CreateEvent",),
    schema: StructType = schemas.EVENT,
    partition_field: str = "created_at",
) -> DataFrame:
    """Fetch, check and load the archives of ``[start, end]``, then rebuild both facts.

    ``warehouse_dir`` receives the lake files, the raw table, the run's state,
    ``repeated_ids`` (event ids loaded more than once) and the two facts.
    The landed copies are intermediate and removed at the end.  Days that
    are incomplete or hold unloadable lines load nothing; the returned report
    has one row per day with the reason.  A second run skips loaded days.
    """
    landing = scratch_dir(spark, "landing")
    raw_path = f"{warehouse_dir}/raw_events"
    try:
        fetch.fetch_archives(spark, start, end, source_base, landing).write.mode("overwrite").parquet(
            f"{warehouse_dir}/fetched_files"
        )
        report = ingest.ingest_days(
            spark, landing, f"{warehouse_dir}/lake", raw_path, f"{warehouse_dir}/state", start, end, types,
            schema=schema, partition_field=partition_field,
        )
    finally:
        fs.delete(spark, landing)
    loaded = raw_sink.read_raw(spark, raw_path, schema)
    store.write_whole(checks.unique_violations(loaded), f"{warehouse_dir}/repeated_ids")
    store.write_partitioned(
        activity.daily_activity(loaded), f"{warehouse_dir}/daily_activity", "report_date", small=True
    )
    store.write_partitioned(
        activity.daily_language_activity(loaded, repo_languages(langs)),
        f"{warehouse_dir}/daily_language_activity", "report_date", small=True,
    )
    return report


def read_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Both stored facts in one table; ``fact`` says which one a row is from."""
    daily = store.read_stored(spark, f"{warehouse_dir}/daily_activity", schemas.DAILY_ACTIVITY, "report_date")
    per_language = store.read_stored(
        spark, f"{warehouse_dir}/daily_language_activity", schemas.DAILY_LANGUAGE_ACTIVITY, "report_date"
    )
    return daily.select(
        F.lit(ACTIVITY).alias("fact"), "report_date", F.lit(None).cast("string").alias("language_name"),
        "active_repos_number", "create_events_number",
    ).unionByName(
        per_language.select(
            F.lit(LANGUAGE).alias("fact"), "report_date", "language_name", "active_repos_number",
            F.lit(None).cast("bigint").alias("create_events_number"),
        )
    )
