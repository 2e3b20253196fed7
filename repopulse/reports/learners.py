"""Accounts that take up a new language, by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import time as T
from repopulse.operators import languages
from repopulse.operators.hot_keys import join_values
from repopulse.sources import tables

WORK = ("CreateEvent", "PushEvent")


def new_language_learners(loaded: DataFrame, named: DataFrame) -> DataFrame:
    """Per month and language: accounts using it, and those that took it up.

    An account uses the languages of the repositories that it creates or
    pushes to.  It takes a language up in the first month in which it uses
    it, unless that is the first month of any work, as its past is unknown.
    ``named`` has distinct pairs ``(repo_name, language_name)``.
    """
    work = loaded.where(
        F.col("type").isin(*WORK) & F.col("actor.id").isNotNull() & F.col("created_at").isNotNull()
    ).select(F.col("actor.id").alias("actor_id"), T.month_start().alias("month"), F.col("repo.name").alias("repo_name")).distinct()
    used = work.join(named, "repo_name").select("actor_id", "month", "language_name").distinct()
    joined = work.groupBy("actor_id").agg(F.min("month").alias("joined"))
    taken_up = used.groupBy("actor_id", "language_name").agg(F.min("month").alias("month"))
    learners = (
        join_values(taken_up, joined, "actor_id").where(F.col("month") > F.col("joined"))
        .groupBy("month", "language_name").agg(F.count(F.lit(1)).alias("learners"))
    )
    active = used.groupBy("month", "language_name").agg(F.count(F.lit(1)).alias("active_accounts"))
    count = F.coalesce("learners", F.lit(0))
    return active.join(learners, ["month", "language_name"], "left").select(
        "month", "language_name", "active_accounts", count.alias("learners"), (count / F.col("active_accounts")).alias("learner_share")
    )


def new_language_learners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts using and learning each language, by month."""
    named = languages.named_languages(languages.repo_languages(tables.repo_langs(spark, tables_dir)))
    return new_language_learners(tables.archive_events(spark, tables_dir), named)


NEW_LANGUAGE_LEARNERS_SQL = """
WITH work AS (
  SELECT DISTINCT actor.id AS aid, CAST(date_trunc('month', created_at) AS DATE) AS month, repo.name AS repo_name
  FROM archive_events WHERE type IN ('CreateEvent', 'PushEvent') AND actor.id IS NOT NULL AND created_at IS NOT NULL),
named AS (SELECT DISTINCT repo_name, l.name AS language_name
          FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs) WHERE l.name IS NOT NULL),
used AS (SELECT DISTINCT aid, month, language_name FROM work JOIN named USING (repo_name)),
judged AS (
  SELECT *, NOT EXISTS (FROM used e WHERE e.aid = u.aid AND e.language_name = u.language_name AND e.month < u.month)
        AND EXISTS (FROM work w WHERE w.aid = u.aid AND w.month < u.month) AS learnt
  FROM used u)
SELECT month, language_name, CAST(count(*) AS BIGINT) AS active_accounts, CAST(count(*) FILTER (learnt) AS BIGINT) AS learners,
       count(*) FILTER (learnt) / count(*) AS learner_share
FROM judged GROUP BY 1, 2
"""
