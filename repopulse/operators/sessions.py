"""Sessions of an account's activity, split at gaps of inactivity.

A window over all of one account's events would put a very active account
(a bot can hold a large share of all rows) into a single task.  Instead
events are bucketed by (account, hour): gaps are found inside each bucket,
and a small per-bucket summary (first time, last time, latest session
start) carries sessions across bucket borders.  The only per-account window
runs over bucket summaries, at most one row per hour of data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "hour"


def actor_sessions(loaded: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per session: actor_id, session_start, session_end, events, repos.

    Exact repeated rows count once.  A new session starts when more than
    ``gap`` has passed since the account's previous event.
    """
    gap_seconds = int(gap.total_seconds())
    rows = (
        loaded.where(F.col("actor.id").isNotNull() & F.col("created_at").isNotNull())
        .dropDuplicates()
        .select(
            F.col("actor.id").alias("actor_id"),
            "created_at",
            F.col("repo.id").alias("repo_id"),
            F.date_trunc(BUCKET, "created_at").alias("bucket"),
        )
    )
    secs = F.unix_micros("created_at")
    in_bucket = Window.partitionBy("actor_id", "bucket").orderBy("created_at")
    prev = F.lag(secs).over(in_bucket)
    marked = rows.withColumn(
        "starts", F.when(prev.isNotNull() & (secs - prev > gap_seconds * 1_000_000), F.col("created_at"))
    ).withColumn("first_in_bucket", prev.isNull())

    summary = marked.groupBy("actor_id", "bucket").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.max("starts").alias("last_inner_start"),
    )
    by_bucket = Window.partitionBy("actor_id").orderBy("bucket")
    prev_last = F.lag("last_at").over(by_bucket)
    summary = summary.withColumn(
        "opens_session",
        prev_last.isNull() | (F.unix_micros("first_at") - F.unix_micros(prev_last) > gap_seconds * 1_000_000),
    ).withColumn(
        # Latest session start at or before the end of this bucket.
        "bucket_last_start",
        F.coalesce("last_inner_start", F.when(F.col("opens_session"), F.col("first_at"))),
    ).withColumn(
        "carried_start",
        F.last("bucket_last_start", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn(
        "bucket_start",
        F.when(F.col("opens_session"), F.col("first_at")).otherwise(F.col("carried_start")),
    )

    # A range takes in all events of the same time, whatever order they come in.
    running = Window.partitionBy("actor_id", "bucket").orderBy("created_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    assigned = marked.join(summary.select("actor_id", "bucket", "bucket_start"), ["actor_id", "bucket"]).withColumn(
        "session_start", F.coalesce(F.max("starts").over(running), F.col("bucket_start"))
    )
    return assigned.groupBy("actor_id", "session_start").agg(
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_id").alias("repos"),
    ).select("actor_id", "session_start", "session_end", "events", "repos")
