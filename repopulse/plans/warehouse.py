"""Building and refreshing the warehouse tables.

The warehouse under ``root`` holds four tables:

* ``flat_events``: Create events flattened, partitioned by ``event_date``;
* ``repo_languages``: one row per repository and language, rebuilt whole;
* ``daily_activity``: active repositories and Create events per day;
* ``daily_language_activity``: active repositories per day and language.

Both facts are partitioned by ``report_date``.  A refresh reads each
table's high-water day, recomputes every day on or after it, replaces those
day partitions and deletes recomputed days that lost all their rows, so a
rerun never duplicates anything.  Rows older than the mark are not picked up
(late rows); ``since`` or a full build repairs history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions import time as T
from repopulse.operators import activity, checks, events, languages
from repopulse.sinks import tables as store

FLAT_EVENTS = "flat_events"
REPO_LANGUAGES = "repo_languages"
DAILY_ACTIVITY = "daily_activity"
DAILY_LANGUAGE_ACTIVITY = "daily_language_activity"
TABLES = [FLAT_EVENTS, REPO_LANGUAGES, DAILY_ACTIVITY, DAILY_LANGUAGE_ACTIVITY]

PARTITION_OF = {
    FLAT_EVENTS: "event_date",
    DAILY_ACTIVITY: "report_date",
    DAILY_LANGUAGE_ACTIVITY: "report_date",
}
SCHEMA_OF = {
    FLAT_EVENTS: schemas.FLAT_EVENTS,
    REPO_LANGUAGES: schemas.REPO_LANGUAGES,
    DAILY_ACTIVITY: schemas.DAILY_ACTIVITY,
    DAILY_LANGUAGE_ACTIVITY: schemas.DAILY_LANGUAGE_ACTIVITY,
}

TABLE_DESCRIPTIONS = {
    FLAT_EVENTS: "Create events with their repository, organisation and actor fields unpacked.",
    REPO_LANGUAGES: "Languages used in each repository, one row per repository and language.",
    DAILY_ACTIVITY: "Per UTC day: repositories with activity and Create events.",
    DAILY_LANGUAGE_ACTIVITY: "Per UTC day and language: repositories with activity.",
}
COLUMN_DESCRIPTIONS = {
    FLAT_EVENTS: {
        "id": "Event id from the archive.",
        "created_at": "When the event happened (UTC).",
        "type": "Event type.",
        "repo_name": "Repository owner/name at the time of the event.",
        "repo_id": "Repository id; stable across renames.",
        "org_login": "Owning organisation login; NULL for user-owned repositories.",
        "org_id": "Owning organisation id.",
        "actor_login": "Login of the account that acted.",
        "actor_id": "Id of the account that acted.",
    },
    REPO_LANGUAGES: {
        "repo_name": "Repository owner/name as in the language snapshot.",
        "language_name": "A language used in the repository.",
    },
    DAILY_ACTIVITY: {
        "report_date": "UTC calendar day.",
        "active_repos_number": "Distinct repositories with an event that day.",
        "create_events_number": "Create events that day.",
    },
    DAILY_LANGUAGE_ACTIVITY: {
        "report_date": "UTC calendar day.",
        "language_name": "Repository language, compared exactly.",
        "active_repos_number": "Distinct repositories of that language with an event that day.",
    },
}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table as stored, without its partition column."""
    return store.read_stored(spark, table_path(root, table), SCHEMA_OF[table], PARTITION_OF.get(table))


def register(spark: SparkSession, root: str, table: str, catalog_name: str) -> None:
    """Register a stored table in the session catalog with its description.

    Column descriptions are also kept in the Parquet schema, so they travel
    with the files even without a catalog.
    """
    spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")
    spark.catalog.createTable(
        catalog_name, path=table_path(root, table), source="parquet",
        description=TABLE_DESCRIPTIONS[table],
    )
    if table in PARTITION_OF:
        spark.catalog.recoverPartitions(catalog_name)


def _write_full(spark: SparkSession, df: DataFrame, root: str, table: str) -> int:
    path = table_path(root, table)
    comments = COLUMN_DESCRIPTIONS[table]
    if table == FLAT_EVENTS:
        return store.write_partitioned(df, path, "event_date", "created_at", comments).rows
    if table in PARTITION_OF:
        return store.write_partitioned(df, path, PARTITION_OF[table], comments=comments, small=True).rows
    return store.write_whole(df, path, comments).rows


def _mark(spark: SparkSession, root: str, table: str, since: dt.date | str | None) -> dt.date | None:
    if since is not None:
        return T.as_date(since)
    return store.latest_day(spark, table_path(root, table), PARTITION_OF[table])


def refresh_events(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    since: dt.date | str | None = None,
    check: bool = False,
) -> int:
    """Refresh ``flat_events`` from its high-water day (or ``since``) on.

    A missing table is built in full.  With ``check``, id uniqueness of the
    stored table is checked afterwards and kept with the warehouse's
    quality checks.  Returns the rows written.
    """
    mark = _mark(spark, root, FLAT_EVENTS, since)
    flat = events.flatten_events(raw)
    if mark is None:
        rows = _write_full(spark, flat, root, FLAT_EVENTS)
    else:
        fresh = events.on_or_after(flat, mark)
        rows = store.replace_partitions(
            spark, fresh, table_path(root, FLAT_EVENTS), "event_date", since=mark,
            day_of="created_at", comments=COLUMN_DESCRIPTIONS[FLAT_EVENTS],
        ).rows
    if check:
        duplicates = checks.duplicate_id_count(read(spark, root, FLAT_EVENTS))
        _quality(spark, root, [(FLAT_EVENTS, "unique_id", duplicates)])
    return rows


def _fact_source(spark: SparkSession, root: str, mark: dt.date | None) -> DataFrame:
    """Stored flat events from ``mark`` on, pruned by partition."""
    path = table_path(root, FLAT_EVENTS)
    flat = store.read_stored(spark, path, schemas.FLAT_EVENTS, "event_date", keep_partition=True)
    if mark is not None:
        flat = flat.where(F.col("event_date") >= F.lit(mark))
    return flat.drop("event_date")


def refresh_daily_activity(
    spark: SparkSession, source: DataFrame, path: str, since: dt.date | str | None = None
) -> int:
    """Refresh a stored daily activity fact from its latest day (or ``since``).

    Whole days are recomputed from ``source`` and replace their partitions;
    counts are never added to stored ones, since distinct counts do not add.
    A missing table is built in full.  Returns the rows written.
    """
    mark = T.as_date(since) if since is not None else store.latest_day(spark, path, "report_date")
    if mark is None:
        return store.write_partitioned(
            activity.daily_activity(source), path, "report_date",
            comments=COLUMN_DESCRIPTIONS[DAILY_ACTIVITY], small=True,
        ).rows
    fresh = activity.daily_activity(events.on_or_after(source, mark))
    return store.replace_partitions(
        spark, fresh, path, "report_date", since=mark, comments=COLUMN_DESCRIPTIONS[DAILY_ACTIVITY],
        small=True,
    ).rows


def refresh_language_activity(
    spark: SparkSession,
    source: DataFrame,
    repo_langs: DataFrame,
    path: str,
    since: dt.date | str | None = None,
) -> int:
    """Refresh a stored daily language fact from its latest day (or ``since``)."""
    mark = T.as_date(since) if since is not None else store.latest_day(spark, path, "report_date")
    comments = COLUMN_DESCRIPTIONS[DAILY_LANGUAGE_ACTIVITY]
    if mark is None:
        fact = activity.daily_language_activity(source, repo_langs)
        return store.write_partitioned(fact, path, "report_date", comments=comments, small=True).rows
    fact = activity.daily_language_activity(events.on_or_after(source, mark), repo_langs)
    return store.replace_partitions(
        spark, fact, path, "report_date", since=mark, comments=comments, small=True
    ).rows


def full_refresh_daily_activity(
    spark: SparkSession, source: DataFrame, path: str, catalog_name: str | None = None
) -> int:
    """Rebuild the daily activity table completely, whatever it held.

    Column descriptions are stored in the files; with ``catalog_name`` the
    table is also registered with its table description.
    """
    rows = store.write_partitioned(
        activity.daily_activity(source), path, "report_date",
        comments=COLUMN_DESCRIPTIONS[DAILY_ACTIVITY], small=True,
    ).rows
    if catalog_name:
        spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")
        spark.catalog.createTable(
            catalog_name, path=path, source="parquet", description=TABLE_DESCRIPTIONS[DAILY_ACTIVITY]
        )
        spark.catalog.recoverPartitions(catalog_name)
    return rows


def high_water_filter(
    spark: SparkSession, source: DataFrame, target_path: str, partition_col: str = "report_date"
) -> DataFrame:
    """Rows of ``source`` an incremental run of the target would recompute:
    those whose UTC day is on or after the target's latest stored day
    (1900-01-01 when the target is empty or absent)."""
    mark = store.latest_day(spark, target_path, partition_col) or T.EMPTY_MARK
    return events.on_or_after(source, mark)


def _summary(spark: SparkSession, rows: dict[str, int], duplicates: int) -> DataFrame:
    data = [(t, rows[t], duplicates if t == FLAT_EVENTS else None) for t in TABLES]
    return spark.createDataFrame(data, "table_name string, rows bigint, duplicate_ids bigint")


def _quality(spark: SparkSession, root: str, results: list[tuple[str, str, int]]) -> None:
    """Keep the run's check results next to the tables they describe."""
    df = spark.createDataFrame(results, "table_name string, check_name string, violations bigint")
    df.withColumn("checked_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(
        table_path(root, "quality_checks")
    )


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    langs: DataFrame,
    root: str,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Full build of the four tables from raw Create events and the snapshot.

    Checks raw id uniqueness before building and flat id uniqueness after;
    failures are reported, never removed.  Returns one row per table with
    the rows written and, for ``flat_events``, the number of duplicate ids.
    """
    raw_duplicates = checks.duplicate_id_count(raw)
    rows = {
        FLAT_EVENTS: _write_full(spark, events.flatten_events(raw), root, FLAT_EVENTS),
        REPO_LANGUAGES: _write_full(spark, languages.repo_languages(langs), root, REPO_LANGUAGES),
    }
    flat = read(spark, root, FLAT_EVENTS)
    repo_langs = read(spark, root, REPO_LANGUAGES)
    rows[DAILY_ACTIVITY] = _write_full(spark, activity.daily_activity(flat), root, DAILY_ACTIVITY)
    rows[DAILY_LANGUAGE_ACTIVITY] = _write_full(
        spark, activity.daily_language_activity(flat, repo_langs), root, DAILY_LANGUAGE_ACTIVITY
    )
    flat_duplicates = checks.duplicate_id_count(flat)
    _quality(spark, root, [("raw", "unique_id", raw_duplicates), (FLAT_EVENTS, "unique_id", flat_duplicates)])
    if catalog_prefix:
        for table in TABLES:
            register(spark, root, table, f"{catalog_prefix}{table}")
    return _summary(spark, rows, flat_duplicates)


def refresh_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    langs: DataFrame,
    root: str,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Incremental run: rebuild languages, refresh events and both facts.

    Each of ``flat_events`` and the two facts is refreshed from its own
    high-water day.  The facts read the stored flat events of those days
    only (partition pruning).  Returns each table's rows after the run.
    """
    raw_duplicates = checks.duplicate_id_count(raw)
    _write_full(spark, languages.repo_languages(langs), root, REPO_LANGUAGES)
    refresh_events(spark, raw, root)
    repo_langs = read(spark, root, REPO_LANGUAGES)
    fact_mark = store.latest_day(spark, table_path(root, DAILY_ACTIVITY), "report_date")
    refresh_daily_activity(
        spark, _fact_source(spark, root, fact_mark), table_path(root, DAILY_ACTIVITY), fact_mark
    )
    language_mark = store.latest_day(spark, table_path(root, DAILY_LANGUAGE_ACTIVITY), "report_date")
    refresh_language_activity(
        spark, _fact_source(spark, root, language_mark), repo_langs,
        table_path(root, DAILY_LANGUAGE_ACTIVITY), language_mark,
    )
    flat = read(spark, root, FLAT_EVENTS)
    flat_duplicates = checks.duplicate_id_count(flat)
    _quality(spark, root, [("raw", "unique_id", raw_duplicates), (FLAT_EVENTS, "unique_id", flat_duplicates)])
    if catalog_prefix:
        for table in TABLES:
            register(spark, root, table, f"{catalog_prefix}{table}")
    rows = {t: read(spark, root, t).count() for t in TABLES}
    return _summary(spark, rows, flat_duplicates)


def build_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full warehouse build from the loaded Create events and the snapshot,
    into a fresh folder under the checkpoint root."""
    from repopulse.session import scratch_dir
    from repopulse.sources import tables

    raw = events.create_events(tables.archive_events(spark, tables_dir))
    root = scratch_dir(spark, "warehouse")
    return build_warehouse(spark, raw, tables.repo_langs(spark, tables_dir), root, _catalog_prefix(root))


BUILD_WAREHOUSE_SQL = """
WITH c AS (SELECT * FROM archive_events WHERE type = 'CreateEvent'),
langs AS (SELECT repo_name, l.name AS language_name
          FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs))
SELECT 'flat_events' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_ids
FROM c
UNION ALL SELECT 'repo_languages', CAST(count(*) AS BIGINT), NULL FROM langs
UNION ALL SELECT 'daily_activity', CAST(count(DISTINCT CAST(timezone('UTC', created_at) AS DATE))
                 + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) AS BIGINT), NULL FROM c
UNION ALL SELECT 'daily_language_activity', CAST(count(*) AS BIGINT), NULL FROM (
  SELECT DISTINCT CAST(timezone('UTC', c.created_at) AS DATE), l.language_name
  FROM c JOIN langs l ON c.repo.name = l.repo_name WHERE l.language_name IS NOT NULL)
"""


def full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily activity table completely and return it as stored."""
    from repopulse.session import scratch_dir
    from repopulse.sources import tables

    raw = events.create_events(tables.archive_events(spark, tables_dir))
    path = scratch_dir(spark, DAILY_ACTIVITY)
    full_refresh_daily_activity(spark, raw, path, _catalog_prefix(path) + DAILY_ACTIVITY)
    # A second run must leave the same table.
    full_refresh_daily_activity(spark, raw, path)
    return store.read_stored(spark, path, schemas.DAILY_ACTIVITY, "report_date")


def _catalog_prefix(path: str) -> str:
    """A catalog-safe table-name prefix unique to a warehouse folder."""
    return "wh_" + "".join(ch if ch.isalnum() else "_" for ch in path.rsplit("/", 1)[-1]) + "_"
