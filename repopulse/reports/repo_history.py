"""Repositories with their successive names, so that older events keep their
languages after a rename."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators import languages
from repopulse.sources import tables


def _name_changes(named: DataFrame, *keys: str) -> DataFrame:
    """Rows whose name differs from the one before within ``keys``, and each first row."""
    before = F.lag("repo_name").over(Window.partitionBy(*keys).orderBy("moment"))
    return named.withColumn("before", before).where(~F.col("repo_name").eqNullSafe(F.col("before"))).drop("before")


def name_versions(loaded: DataFrame) -> DataFrame:
    """repo_id, version, repo_name, valid_from, valid_to.

    Of several names at one moment the greatest in binary order counts.  Each
    day is reduced to its name changes first, so a repository with a large
    share of all events is spread over its days.
    """
    moments = loaded.where(
        F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull() & F.col("created_at").isNotNull()
    ).groupBy(F.col("repo.id").alias("repo_id"), F.col("created_at").alias("moment")).agg(
        F.max("repo.name").alias("repo_name")
    )
    within_days = _name_changes(moments.withColumn("day", F.to_date("moment")), "repo_id", "day")
    versions = _name_changes(within_days, "repo_id")
    in_order = Window.partitionBy("repo_id").orderBy("moment")
    return versions.select(
        "repo_id",
        F.row_number().over(in_order).alias("version"),
        "repo_name",
        F.col("moment").alias("valid_from"),
        F.lead("moment").over(in_order).alias("valid_to"),
    )


def repository_history(loaded: DataFrame, langs: DataFrame) -> DataFrame:
    """Each version with the languages of the repository's last name, sorted;
    an empty list where the snapshot has none."""
    known = languages.named_languages(languages.repo_languages(langs)).groupBy("repo_name").agg(
        F.array_sort(F.collect_list("language_name")).alias("languages")
    ).withColumnRenamed("repo_name", "last_name")
    whole = Window.partitionBy("repo_id")
    versions = name_versions(loaded).withColumn("last_name", F.max_by("repo_name", "version").over(whole))
    return versions.join(known, "last_name", "left").select(
        "repo_id", "version", "repo_name", "valid_from", "valid_to",
        F.coalesce("languages", F.array().cast("array<string>")).alias("languages"),
    )


def repository_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and languages of every repository with dated, named events."""
    return repository_history(tables.archive_events(spark, tables_dir), tables.repo_langs(spark, tables_dir))


REPOSITORY_HISTORY_SQL = """
WITH m AS (SELECT repo.id AS repo_id, timezone('UTC', created_at) AS t, max(repo.name) AS repo_name
           FROM archive_events
           WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
v AS (SELECT * FROM m
      QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY t)),
n AS (SELECT repo_id, CAST(row_number() OVER w AS INTEGER) AS version, repo_name, t AS valid_from,
             lead(t) OVER w AS valid_to, last_value(repo_name) OVER (PARTITION BY repo_id ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_name
      FROM v WINDOW w AS (PARTITION BY repo_id ORDER BY t)),
l AS (SELECT repo_name, list_sort(list(DISTINCT x.name)) AS languages
      FROM (SELECT repo_name, unnest(language) AS x FROM repo_langs) WHERE x.name IS NOT NULL GROUP BY 1)
SELECT repo_id, version, n.repo_name, valid_from, valid_to, coalesce(languages, []) AS languages
FROM n LEFT JOIN l ON n.last_name = l.repo_name
"""
