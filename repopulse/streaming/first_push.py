"""How long new repositories take to receive their first push, kept up to date from a stream.

A late event may move a repository's creation or first push back in time, so
each micro-batch stores the distinct moments it brings under its batch id
and the answer is taken from all stored moments.  A replayed batch overwrites
its own moments, so stopping and restarting changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions import json as J
from repopulse.operators.events import CREATE_EVENT
from repopulse.operators.hot_keys import join_values
from repopulse.sinks import fs

PUSH_EVENT = "PushEvent"
MOMENTS_SCHEMA = "repo_id bigint, moment timestamp, is_push boolean, batch_id bigint"


def _moments(events: DataFrame) -> DataFrame:
    """Distinct creations and pushes of repositories."""
    is_push = F.col("type") == PUSH_EVENT
    creates = (F.col("type") == CREATE_EVENT) & (J.json_field("payload", "ref_type", "STRING") == "repository")
    return events.where(F.col("repo.id").isNotNull() & F.col("created_at").isNotNull() & (is_push | creates)).select(
        F.col("repo.id").alias("repo_id"), F.col("created_at").alias("moment"), is_push.alias("is_push")
    ).distinct()


def start_first_pushes(
    stream: DataFrame, moments_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store the creations and pushes of ``stream``; read the result with :func:`read_first_pushes`."""

    def store_moments(batch: DataFrame, batch_id: int) -> None:
        _moments(batch).write.mode("overwrite").parquet(f"{moments_path}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(store_moments)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_first_pushes(
    spark: SparkSession, moments_path: str, limit: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """repo_id, creation_time, first_push, seconds_to_push: one row per created repository.

    The first push is looked for from the earliest creation until ``limit``
    after it, both included; without one the last two columns are null.
    """
    if not fs.exists(spark, moments_path):
        moments = spark.createDataFrame([], MOMENTS_SCHEMA)
    else:
        moments = spark.read.schema(MOMENTS_SCHEMA).parquet(moments_path)
    created = moments.where("NOT is_push").groupBy("repo_id").agg(F.min("moment").alias("creation_time"))
    pushes = join_values(moments.where("is_push").select("repo_id", "moment"), created, "repo_id")
    waited = F.unix_micros("moment") - F.unix_micros("creation_time")
    first = pushes.where(waited.between(0, limit // dt.timedelta(microseconds=1))).groupBy("repo_id").agg(
        F.min("moment").alias("first_push")
    )
    return created.join(first, "repo_id", "left").select(
        "repo_id", "creation_time", "first_push",
        F.floor((F.unix_micros("first_push") - F.unix_micros("creation_time")) / 1_000_000).alias("seconds_to_push"),
    )


FIRST_PUSHES_SQL = """
WITH c AS (SELECT repo.id AS repo_id, min(created_at) AS creation_time FROM archive_events
           WHERE type = 'CreateEvent' AND repo.id IS NOT NULL AND created_at IS NOT NULL
             AND CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_type(payload, '$.ref_type') = 'VARCHAR'
                      THEN json_extract_string(payload, '$.ref_type') END = 'repository' GROUP BY 1),
p AS (SELECT c.repo_id, min(created_at) AS first_push FROM c JOIN archive_events e ON e.repo.id = c.repo_id
      WHERE type = 'PushEvent' AND created_at BETWEEN creation_time AND creation_time + INTERVAL 720 HOUR GROUP BY 1)
SELECT repo_id, timezone('UTC', creation_time) AS creation_time, timezone('UTC', first_push) AS first_push,
       (epoch_us(first_push) - epoch_us(creation_time)) // 1000000 AS seconds_to_push
FROM c LEFT JOIN p USING (repo_id)
"""
