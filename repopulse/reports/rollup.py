"""Activity with every subtotal, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import time as T
from repopulse.sources import tables


def activity_rollup(loaded: DataFrame) -> DataFrame:
    """Events, repositories and accounts by month, organisation and type, with all subtotals.

    Distinct counts do not add up, so every subtotal is counted on its own.
    A dimension that a subtotal sums over is NULL with its ``all_`` flag set;
    a NULL without the flag stands for events that have no such value.
    Events are first reduced to one row per combination of values, so the
    copies made for the eight kinds of totals are of these rows only.
    """
    distinct = loaded.where(F.col("created_at").isNotNull()).groupBy(
        T.month_start().alias("month"), F.col("org.id").alias("org_id"), "type",
        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"),
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = distinct.cube("month", "org_id", "type").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in (("month", "all_months"), ("org_id", "all_orgs"), ("type", "all_types"))],
        F.sum("n").alias("events"),
        F.count_distinct("repo_id").alias("active_repos"),
        F.count_distinct("actor_id").alias("active_accounts"),
    ).where("events > 0")
    return totals.select(
        "all_months", "all_orgs", "all_types", "month", "org_id", "type", "events", "active_repos", "active_accounts"
    )


def activity_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of all loaded events with every subtotal."""
    return activity_rollup(tables.archive_events(spark, tables_dir))


ACTIVITY_ROLLUP_SQL = """
WITH e AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, org.id AS org_id, type, repo.id AS rid, actor.id AS aid
           FROM archive_events WHERE created_at IS NOT NULL)
SELECT grouping(month) = 1 AS all_months, grouping(org_id) = 1 AS all_orgs, grouping(type) = 1 AS all_types,
       month, org_id, type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT rid) AS BIGINT) AS active_repos, CAST(count(DISTINCT aid) AS BIGINT) AS active_accounts
FROM e GROUP BY CUBE (month, org_id, type) HAVING count(*) > 0
"""
