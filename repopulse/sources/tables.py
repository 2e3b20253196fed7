"""Read the project's Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse import schemas
from repopulse.session import configure

TABLE_SCHEMAS = {
    "archive_events": schemas.ARCHIVE_EVENTS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "repo_langs": schemas.REPO_LANGS,
    "archive_files": schemas.ARCHIVE_FILES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` against its declared schema."""
    configure(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded events of every type, nested records, with their source file."""
    return read_table(spark, tables_dir, "archive_events")


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of hourly archive files, one row per line."""
    return read_table(spark, tables_dir, "archive_lines")


def repo_langs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of repositories and their languages."""
    return read_table(spark, tables_dir, "repo_langs")


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the hourly archive files that landed in storage."""
    return read_table(spark, tables_dir, "archive_files")
