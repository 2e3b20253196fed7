"""Repositories gained, kept and lost between any two periods.

Each UTC day is reduced once to a theta sketch of its active repositories.
Sketches can be united, intersected and subtracted, so any later question
about periods reads the stored days only, never the events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import time as T
from repopulse.session import scratch_dir
from repopulse.sinks import tables as store
from repopulse.sources import tables

# Up to 2^16 hashes a sketch: exact below that many repositories, above it a
# standard error of 0.4% of the repositories of both periods.
LG_ENTRIES = 16
SUMMARY_SCHEMA = "report_date date, repositories binary"

Period = tuple[dt.date, dt.date]


def daily_summaries(loaded: DataFrame) -> DataFrame:
    """report_date and a sketch of the repositories active that day."""
    active = loaded.where(F.col("repo.id").isNotNull() & F.col("created_at").isNotNull())
    return active.groupBy(T.day("created_at").alias("report_date")).agg(
        F.theta_sketch_agg("repo.id", LG_ENTRIES).alias("repositories")
    )


def store_summaries(spark: SparkSession, loaded: DataFrame, path: str) -> None:
    """Store the days of ``loaded`` at ``path``, in place of earlier summaries of these days."""
    store.replace_partitions(spark, daily_summaries(loaded), path, "report_date", small=True)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select("report_date", "repositories")


def month_pairs(summaries: DataFrame) -> list[tuple[Period, Period]]:
    """Every two calendar months with a stored day, the earlier one first."""
    starts = summaries.select(F.trunc("report_date", "month").alias("a")).distinct()
    months = sorted(tuple(r) for r in starts.select("a", F.last_day("a")).collect())
    return list(combinations(months, 2))


def turnover(summaries: DataFrame, pairs: Iterable[tuple[Period, Period]]) -> DataFrame:
    """first_a, first_b (the periods' first days), kept, gained, lost.

    ``pairs`` holds pairs of periods, each with its first and last day.
    Periods may overlap; one without a stored day counts as empty.
    """
    spark = summaries.sparkSession
    pairs = sorted(set(pairs))
    if not pairs:
        return spark.createDataFrame([], "first_a date, first_b date, kept double, gained double, lost double")
    periods = spark.createDataFrame(sorted({p for pair in pairs for p in pair}), "first date, last date")
    days = periods.select("first", "last", F.explode(F.sequence("first", "last")).alias("report_date"))
    united = days.join(summaries, "report_date", "left").groupBy("first", "last").agg(
        F.theta_union_agg("repositories", LG_ENTRIES).alias("repositories")
    )
    sides = spark.createDataFrame([(*a, *b) for a, b in pairs], "first_a date, last_a date, first_b date, last_b date")
    for side in "ab":
        sides = sides.join(united.toDF(f"first_{side}", f"last_{side}", side), [f"first_{side}", f"last_{side}"])
    parts = {
        "kept": F.theta_intersection("a", "b"),
        "gained": F.theta_difference("b", "a"),
        "lost": F.theta_difference("a", "b"),
    }
    return sides.select(
        "first_a", "first_b", *[F.theta_sketch_estimate(s).cast("double").alias(name) for name, s in parts.items()]
    )


def repo_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries and compare every two months by them."""
    path = scratch_dir(spark, "daily_repositories")
    store_summaries(spark, tables.archive_events(spark, tables_dir), path)
    summaries = read_summaries(spark, path)
    return turnover(summaries, month_pairs(summaries)).withColumnsRenamed({"first_a": "month_a", "first_b": "month_b"})


EXACT_REPO_TURNOVER_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS m, repo.id AS r
           FROM archive_events WHERE repo.id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT m, count(*) AS n FROM m GROUP BY 1),
k AS (SELECT a.m AS a, b.m AS b, count(*) AS kept FROM m a JOIN m b ON a.r = b.r AND a.m < b.m GROUP BY 1, 2)
SELECT x.m AS month_a, y.m AS month_b, coalesce(kept, 0) AS kept, y.n - coalesce(kept, 0) AS gained,
       x.n - coalesce(kept, 0) AS lost
FROM n x JOIN n y ON x.m < y.m LEFT JOIN k ON k.a = x.m AND k.b = y.m
"""
