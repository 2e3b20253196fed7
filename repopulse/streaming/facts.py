"""Daily facts maintained from a stream of loaded events.

Exact distinct counts cannot be kept as streaming aggregation state, so
each micro-batch is reduced to (day, repository) pairs with row counts and
stored under its batch id; the days the batch touched are then recomputed
from the stored pairs and their fact partitions replaced.  A replayed
batch overwrites its own pairs, so a restart from the checkpoint never
counts a row twice, and a late row simply touches (and recomputes) its
own day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse import schemas
from repopulse.functions import time as T
from repopulse.operators import events, languages
from repopulse.sinks import tables as store

PAIR_SCHEMA = "repo_id bigint, repo_name string, n bigint, event_date date, batch_id bigint"


def event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Loaded events arriving as Parquet files in ``folder``, oldest first."""
    reader = spark.readStream.schema(schemas.ARCHIVE_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _store_pairs(batch: DataFrame, batch_id: int, state_path: str) -> tuple[set[str], bool]:
    """Store a batch's Create rows as (day, repo) pairs; return touched days."""
    pairs = (
        events.create_events(batch)
        .groupBy(
            T.day("created_at").alias("event_date"),
            F.col("repo.id").alias("repo_id"),
            F.col("repo.name").alias("repo_name"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )
    obs = Observation()
    observed = pairs.observe(
        obs,
        F.collect_set(F.col("event_date").cast("string")).alias("days"),
        F.max(F.col("event_date").isNull().cast("int")).alias("null_day"),
    )
    (
        store.balanced(observed, ["event_date"], small=True)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id").parquet(state_path)
    )
    got = store.observed_metrics(obs, pairs)
    return set(got.get("days") or []), bool(got.get("null_day"))


def _touched_pairs(spark: SparkSession, state_path: str, days: set[str], null_day: bool) -> DataFrame:
    state = spark.read.schema(PAIR_SCHEMA).parquet(state_path)
    wanted = F.col("event_date").isin([T.as_date(d) for d in days])
    if null_day:
        wanted = wanted | F.col("event_date").isNull()
    return state.where(wanted)


def _apply_daily(state_path: str, fact_path: str) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days, null_day = _store_pairs(batch, batch_id, state_path)
        if not days and not null_day:
            return
        fact = _touched_pairs(spark, state_path, days, null_day).groupBy(
            F.col("event_date").alias("report_date")
        ).agg(
            F.count_distinct("repo_id").alias("active_repos_number"),
            F.sum("n").cast("bigint").alias("create_events_number"),
        )
        store.replace_partitions(spark, fact, fact_path, "report_date", small=True)

    return apply


def _apply_language(state_path: str, fact_path: str, repo_languages: DataFrame) -> Callable[[DataFrame, int], None]:
    named = languages.named_languages(repo_languages)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days, null_day = _store_pairs(batch, batch_id, state_path)
        if not days and not null_day:
            return
        pairs = _touched_pairs(spark, state_path, days, null_day)
        fact = pairs.join(named, "repo_name").groupBy(
            F.col("event_date").alias("report_date"), "language_name"
        ).agg(F.count_distinct("repo_id").alias("active_repos_number"))
        # Stored pairs only grow, so a touched day never loses a language row.
        store.replace_partitions(spark, fact, fact_path, "report_date", small=True)

    return apply


def start_daily_activity(
    stream: DataFrame, state_path: str, fact_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the daily activity fact at ``fact_path`` up to date with ``stream``."""
    return (
        stream.writeStream.foreachBatch(_apply_daily(state_path, fact_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_language_activity(
    stream: DataFrame,
    repo_languages: DataFrame,
    state_path: str,
    fact_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the daily language fact up to date with ``stream`` against a
    static language table."""
    return (
        stream.writeStream.foreachBatch(_apply_language(state_path, fact_path, repo_languages))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_hourly_type_counts(
    stream: DataFrame, out_path: str, checkpoint: str, watermark: str = "3 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly event counts per type with an event-time watermark.

    Each batch stores the current count of the hours it changed, so the newest
    hours are there before the watermark closes them; read the result with
    :func:`read_hourly_type_counts`.  A replayed batch overwrites its own
    counts.  Rows older than the watermark when they arrive are dropped.
    """
    counts = (
        stream.where(F.col("created_at").isNotNull())
        .withWatermark("created_at", watermark)
        .groupBy(F.window("created_at", "1 hour").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("hour_start"), "type", "events")
    )

    def store_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return (
        counts.writeStream.foreachBatch(store_counts).outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_hourly_type_counts(spark: SparkSession, path: str) -> DataFrame:
    """hour_start, type, events: the latest stored count of every hour and type."""
    stored = spark.read.schema("hour_start timestamp, type string, events bigint, batch_id bigint").parquet(path)
    return stored.groupBy("hour_start", "type").agg(F.max_by("events", "batch_id").alias("events"))


def read_fact(spark: SparkSession, fact_path: str, schema) -> DataFrame:
    return store.read_stored(spark, fact_path, schema, "report_date")


DAILY_ACTIVITY_SCHEMA = schemas.DAILY_ACTIVITY
DAILY_LANGUAGE_ACTIVITY_SCHEMA = schemas.DAILY_LANGUAGE_ACTIVITY
