"""The warehouse models run straight over the loaded tables.

Each ``*_job(spark, tables_dir)`` reads the Parquet tables in ``tables_dir``
and returns the model as a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over views named after the tables; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from repopulse import schemas
from repopulse.operators import activity, checks, events, languages
from repopulse.session import scratch_dir
from repopulse.sinks import tables as table_sink
from repopulse.sources import tables


def flat_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the Create events and store them partitioned by UTC day.

    Returns the stored table read back, without its partition column.
    """
    raw = events.create_events(tables.archive_events(spark, tables_dir))
    path = scratch_dir(spark, "flat_events")
    table_sink.write_partitioned(events.flatten_events(raw), path, "event_date", "created_at")
    return table_sink.read_stored(spark, path, schemas.FLAT_EVENTS, "event_date")


FLAT_EVENTS_SQL = """
SELECT id, timezone('UTC', created_at) AS created_at, type, repo.name AS repo_name, repo.id AS repo_id,
       org.login AS org_login, org.id AS org_id, actor.login AS actor_login, actor.id AS actor_id
FROM archive_events WHERE type = 'CreateEvent'
"""


def repo_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repository and language element of the snapshot."""
    return languages.repo_languages(tables.repo_langs(spark, tables_dir))


REPO_LANGUAGES_SQL = """
SELECT repo_name, l.name AS language_name
FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs)
"""


def events_with_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create events with their repository's languages, one row per language."""
    flat = events.flatten_events(events.create_events(tables.archive_events(spark, tables_dir)))
    langs = languages.repo_languages(tables.repo_langs(spark, tables_dir))
    return languages.events_with_languages(flat, langs)


EVENTS_WITH_LANGUAGES_SQL = """
WITH langs AS (
  SELECT repo_name, l.name AS language_name
  FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs)
)
SELECT e.id, timezone('UTC', e.created_at) AS created_at, e.repo.name AS repo_name, e.repo.id AS repo_id, l.language_name
FROM archive_events e LEFT JOIN langs l ON e.repo.name = l.repo_name
WHERE e.type = 'CreateEvent'
"""


def daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, distinct active repositories and Create events."""
    return activity.daily_activity(events.create_events(tables.archive_events(spark, tables_dir)))


DAILY_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date,
       CAST(count(DISTINCT repo.id) AS BIGINT) AS active_repos_number,
       CAST(count(*) AS BIGINT) AS create_events_number
FROM archive_events WHERE type = 'CreateEvent'
GROUP BY 1
"""


def daily_activity_all_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity over every event type; Create events counted among them."""
    return activity.daily_activity(tables.archive_events(spark, tables_dir))


DAILY_ACTIVITY_ALL_TYPES_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date,
       CAST(count(DISTINCT repo.id) AS BIGINT) AS active_repos_number,
       CAST(count(*) FILTER (WHERE type = 'CreateEvent') AS BIGINT) AS create_events_number
FROM archive_events
GROUP BY 1
"""


def daily_language_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and language, distinct active repositories (name join)."""
    create = events.create_events(tables.archive_events(spark, tables_dir))
    langs = languages.repo_languages(tables.repo_langs(spark, tables_dir))
    return activity.daily_language_activity(create, langs)


DAILY_LANGUAGE_ACTIVITY_SQL = """
WITH langs AS (
  SELECT repo_name, l.name AS language_name
  FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs)
)
SELECT CAST(timezone('UTC', e.created_at) AS DATE) AS report_date, l.language_name,
       CAST(count(DISTINCT e.repo.id) AS BIGINT) AS active_repos_number
FROM archive_events e JOIN langs l ON e.repo.name = l.repo_name
WHERE e.type = 'CreateEvent' AND l.language_name IS NOT NULL
GROUP BY 1, 2
"""


def filter_event_types_job(
    spark: SparkSession, tables_dir: str, types: Iterable[str] = events.DEFAULT_SPLIT_TYPES
) -> DataFrame:
    """Events whose type is exactly one of ``types``, all columns unchanged."""
    return events.filter_event_types(tables.archive_events(spark, tables_dir), types)


FILTER_EVENT_TYPES_SQL = """
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM archive_events WHERE type IN ('CreateEvent', 'PushEvent')
"""


def route_by_type_job(
    spark: SparkSession, tables_dir: str, types: Iterable[str] = events.DEFAULT_SPLIT_TYPES
) -> DataFrame:
    """Route events into one dataset per type and report each dataset's rows."""
    loaded = tables.archive_events(spark, tables_dir)
    events.route_by_type(loaded, types)
    return events.routing_summary(loaded, types)


ROUTE_BY_TYPE_SQL = """
SELECT t.type, CAST(count(e.type) AS BIGINT) AS events
FROM (VALUES ('CreateEvent'), ('PushEvent')) t(type)
LEFT JOIN archive_events e ON e.type = t.type
GROUP BY t.type
"""


def unique_violations_job(
    spark: SparkSession, tables_dir: str, types: Iterable[str] = events.DEFAULT_LOAD_TYPES
) -> DataFrame:
    """Create-event ids that occur in more than one row."""
    loaded = events.filter_event_types(tables.archive_events(spark, tables_dir), types)
    return checks.unique_violations(loaded)


UNIQUE_VIOLATIONS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS occurrences
FROM archive_events WHERE type = 'CreateEvent' AND id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""


def dedup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, from the earliest archive file it arrived in."""
    return events.dedup_events(tables.archive_events(spark, tables_dir))




# Rows of each id from its earliest archive file: the rows dedup_events may keep.
DEDUP_CANDIDATES_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (
    PARTITION BY id
    ORDER BY CAST(regexp_extract(source_file, '^(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE),
             CAST(regexp_extract(source_file, '-(\\d+)\\.json\\.gz$', 1) AS INTEGER)) AS rk
  FROM archive_events)
WHERE rk = 1
"""
