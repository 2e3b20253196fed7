"""Schemas of the raw, flat and fact tables.

Every read passes an explicit schema: an absent partition then reads as an
empty table with the full shape instead of failing schema inference.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REPO = StructType([StructField("id", LongType()), StructField("name", StringType())])
ACCOUNT = StructType([StructField("id", LongType()), StructField("login", StringType())])

# An event record as the archives carry it, reduced to the fields the
# warehouse reads.  ``payload`` keeps the type-specific object as JSON text.
EVENT_FIELDS = [
    StructField("id", StringType()),
    StructField("type", StringType()),
    StructField("created_at", TimestampType()),
    StructField("repo", REPO),
    StructField("org", ACCOUNT),
    StructField("actor", ACCOUNT),
    StructField("payload", StringType()),
]
EVENT = StructType(EVENT_FIELDS)

# The loaded-events table as delivered by the archive loader: the event plus
# the archive flag and the hourly file it came from.
ARCHIVE_EVENTS = StructType(
    EVENT_FIELDS
    + [StructField("public", BooleanType()), StructField("source_file", StringType())]
)

# The raw table written by ingestion: partitioned by the UTC day of
# ``created_at`` and by the day of the archive file it came from.
RAW_EVENTS = StructType(
    EVENT_FIELDS
    + [StructField("event_date", DateType()), StructField("source_date", DateType())]
)

ARCHIVE_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LANGUAGE = StructType([StructField("name", StringType()), StructField("bytes", LongType())])
REPO_LANGS = StructType(
    [StructField("repo_name", StringType()), StructField("language", ArrayType(LANGUAGE))]
)

ARCHIVE_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

FLAT_EVENTS = StructType(
    [
        StructField("id", StringType()),
        StructField("created_at", TimestampType()),
        StructField("type", StringType()),
        StructField("repo_name", StringType()),
        StructField("repo_id", LongType()),
        StructField("org_login", StringType()),
        StructField("org_id", LongType()),
        StructField("actor_login", StringType()),
        StructField("actor_id", LongType()),
    ]
)

REPO_LANGUAGES = StructType(
    [StructField("repo_name", StringType()), StructField("language_name", StringType())]
)

DAILY_ACTIVITY = StructType(
    [
        StructField("report_date", DateType()),
        StructField("active_repos_number", LongType()),
        StructField("create_events_number", LongType()),
    ]
)

DAILY_LANGUAGE_ACTIVITY = StructType(
    [
        StructField("report_date", DateType()),
        StructField("language_name", StringType()),
        StructField("active_repos_number", LongType()),
    ]
)

SCANNED_LINE = StructType(
    [
        StructField("source_date", DateType()),
        StructField("source_hour", IntegerType()),
        StructField("type", StringType()),
        StructField("line", StringType()),
    ]
)
