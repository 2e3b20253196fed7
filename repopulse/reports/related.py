"""Repositories that belong together by the accounts active in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.similar_sets import BUSY, most_similar
from repopulse.session import checkpoint_root
from repopulse.sources import tables


def related_repositories(loaded: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For each repository, the ``k`` others that share most of their accounts.

    Similarity is the number of accounts active in both, divided by those
    active in either.  Events without a repository or account id are ignored.
    """
    active = loaded.select(F.col("repo.id").alias("item"), F.col("actor.id").alias("element"))
    return most_similar(active, k, busy).select(
        F.col("item").alias("repo_id"), "rank", F.col("other").alias("related_repo_id"),
        F.col("shared").alias("shared_accounts"), "similarity",
    )


def related_repositories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten repositories most related to each one."""
    checkpoint_root(spark)
    return related_repositories(tables.archive_events(spark, tables_dir))


RELATED_REPOSITORIES_SQL = """
WITH active AS (SELECT DISTINCT repo.id AS r, actor.id AS a FROM archive_events WHERE repo.id IS NOT NULL AND actor.id IS NOT NULL),
sizes AS (SELECT r, count(*) AS n FROM active GROUP BY r),
pairs AS (SELECT x.r, y.r AS o, count(*) AS shared FROM active x JOIN active y ON x.a = y.a AND x.r <> y.r GROUP BY 1, 2),
judged AS (SELECT p.*, shared / (s.n + t.n - shared) AS similarity FROM pairs p JOIN sizes s ON s.r = p.r JOIN sizes t ON t.r = p.o)
SELECT r AS repo_id, CAST(row_number() OVER (PARTITION BY r ORDER BY similarity DESC, o) AS INTEGER) AS rank,
       o AS related_repo_id, shared AS shared_accounts, similarity
FROM judged QUALIFY rank <= 10
"""
