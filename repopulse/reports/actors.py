"""Account-level reports: most active accounts, newcomers and sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions import time as T
from repopulse.operators import sessions
from repopulse.reports.activity import is_bot
from repopulse.sources import tables


def top_actors_by_events(loaded: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` accounts with most events, the repositories they touched,
    their latest login and whether it is a bot's.

    The global top-k is Spark's take-ordered (a per-partition top-k merged
    once), so no full sort of all accounts happens.
    """
    # Counting each login and repository first leaves few rows for the sort
    # that max_by needs.
    per_repo = loaded.where(F.col("actor.id").isNotNull()).groupBy(
        F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
    ).agg(F.count(F.lit(1)).alias("events"), F.max("created_at").alias("last_seen"))
    latest = F.struct(F.col("last_seen").isNotNull(), F.col("last_seen"), F.col("actor_login"))
    per_actor = per_repo.groupBy("actor_id").agg(
        F.sum("events").alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.max_by("actor_login", latest).alias("actor_login"),
    )
    top = per_actor.orderBy(F.col("events").desc(), F.col("actor_id").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("actor_id"))))
    return ranked.select(
        "rank", "actor_id", "actor_login", "events", "repos", is_bot(F.col("actor_login")).alias("is_bot")
    )


def new_actors_daily(loaded: DataFrame) -> DataFrame:
    """Per day: distinct active accounts and accounts seen for the first time."""
    rows = loaded.where(F.col("actor.id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("actor.id").alias("actor_id"), T.day("created_at").alias("report_date")
    )
    active = rows.groupBy("report_date").agg(F.count_distinct("actor_id").alias("active_actors"))
    first = rows.groupBy("actor_id").agg(F.min("report_date").alias("report_date")).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("new_actors")
    )
    return active.join(first, "report_date", "left").select(
        "report_date", "active_actors", F.coalesce("new_actors", F.lit(0)).cast("bigint").alias("new_actors")
    )


def top_actors_by_events_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return top_actors_by_events(tables.archive_events(spark, tables_dir), k)


def new_actors_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_actors_daily(tables.archive_events(spark, tables_dir))


def actor_sessions_job(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessions.actor_sessions(tables.archive_events(spark, tables_dir), dt.timedelta(minutes=gap_minutes))


TOP_ACTORS_BY_EVENTS_SQL = """
WITH a AS (SELECT actor.id AS actor_id, count(*) AS events, count(DISTINCT repo.id) AS repos,
                  arg_max(actor.login, (created_at IS NOT NULL, created_at, actor.login)) AS actor_login
           FROM archive_events WHERE actor.id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, actor_id) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, actor_id, actor_login, CAST(events AS BIGINT) AS events,
       CAST(repos AS BIGINT) AS repos, coalesce(suffix(actor_login, '[bot]'), false) AS is_bot
FROM r WHERE rank <= 50
"""

NEW_ACTORS_DAILY_SQL = """
WITH r AS (SELECT actor.id AS aid, CAST(timezone('UTC', created_at) AS DATE) AS d
           FROM archive_events WHERE actor.id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT aid, min(d) AS d FROM r GROUP BY 1)
SELECT d AS report_date, CAST(count(DISTINCT aid) AS BIGINT) AS active_actors,
       CAST((SELECT count(*) FROM f WHERE f.d = r.d) AS BIGINT) AS new_actors
FROM r GROUP BY d
"""

ACTOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM archive_events WHERE actor.id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT actor.id AS actor_id, created_at, repo.id AS rid,
             CASE WHEN lag(created_at) OVER (PARTITION BY actor.id ORDER BY created_at) IS NULL
                    OR created_at - lag(created_at) OVER (PARTITION BY actor.id ORDER BY created_at) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM e),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY actor_id ORDER BY created_at
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT actor_id, timezone('UTC', min(created_at)) AS session_start, timezone('UTC', max(created_at)) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT rid) AS BIGINT) AS repos
FROM s GROUP BY actor_id, sid
"""
