"""Daily activity facts: active repositories per day, overall and per language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import time as T
from repopulse.operators.events import CREATE_EVENT, with_repo_id
from repopulse.operators.languages import named_languages


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct non-NULL repository ids and ``CreateEvent`` rows.

    NULL ``created_at`` forms a NULL ``report_date`` row.  Counts are exact:
    Spark plans the distinct count as a two-level hash aggregate keyed by
    (day, repo_id) and then day, so a hot repository collapses map-side.
    """
    events = with_repo_id(events)
    return (
        events.groupBy(T.day("created_at").alias("report_date"))
        .agg(
            F.count_distinct("repo_id").alias("active_repos_number"),
            F.count_if(F.col("type") == CREATE_EVENT).cast("bigint").alias("create_events_number"),
        )
    )


def active_repo_days(events: DataFrame) -> DataFrame:
    """Distinct (report_date, repo_id, repo_name) of the events.

    This is what any distinct-repository count needs; reducing to it before
    joining removes the skew of a repository with a large share of rows.
    """
    events = with_repo_id(events)
    name = F.col("repo_name") if "repo_name" in events.columns else F.col("repo.name")
    return events.select(
        T.day("created_at").alias("report_date"), "repo_id", name.alias("repo_name")
    ).distinct()


def language_pairs(events: DataFrame, languages: DataFrame) -> DataFrame:
    """(report_date, repo_id, language_name) for events whose repository name
    has a non-NULL language in the snapshot; exact, case-sensitive names."""
    return active_repo_days(events).join(named_languages(languages), "repo_name").select(
        "report_date", "repo_id", "language_name"
    )


def daily_language_activity(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Per UTC day and language: distinct non-NULL repository ids.

    A repository counts once in each of its languages; a group whose ids
    are all NULL stays with a count of 0.
    """
    return language_pairs(events, languages).groupBy("report_date", "language_name").agg(
        F.count_distinct("repo_id").alias("active_repos_number")
    )
