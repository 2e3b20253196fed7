"""Hourly archives: the expected file manifest, what landed, and reading
archive lines.

Archives are named ``YYYY-MM-DD-H.json.gz`` with an unpadded hour; each is
gzip-compressed newline-delimited JSON with one event record per line.
Gzip files cannot be split, so a read runs one task per file; everything
after the read is ordinary partitioned DataFrame work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse import schemas
from repopulse.functions import json as J
from repopulse.functions import time as T
from repopulse.session import configure
from repopulse.sinks import fs

ABSENT = "absent"
EMPTY = "empty"


def manifest(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every expected hourly archive of the inclusive date range:
    file_name, source_date, source_hour (24 per day)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(T.as_date(start)), F.lit(T.as_date(end)))).alias("source_date")
    )
    hours = days.select("source_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("source_hour"))
    return hours.select(T.archive_name("source_date", "source_hour").alias("file_name"), "source_date", "source_hour")


def manifest_for_listing(listing: DataFrame) -> DataFrame:
    """The manifest over the span of days that a listing's hourly names cover.

    The span is one aggregate row; the expansion into days and hours stays
    in Spark.
    """
    hourly = listing.where(F.col("file_name").rlike(T.ARCHIVE_NAME_PATTERN))
    span = hourly.agg(
        F.min(T.source_date("file_name", strict=True)).alias("lo"),
        F.max(T.source_date("file_name", strict=True)).alias("hi"),
    )
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("source_date"))
    hours = days.select("source_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("source_hour"))
    return hours.select(T.archive_name("source_date", "source_hour").alias("file_name"), "source_date", "source_hour")


def landing_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files present in a landing folder: file_name, size_bytes, modified_at.

    Listed through the storage's file-system API; zero-byte files are kept
    so they can be reported as empty.
    """
    rows = [
        (e.name, e.size) for e in fs.list_dir(spark, landing_dir)
        if not e.is_dir and not e.name.startswith((".", "_"))
    ]
    return spark.createDataFrame(rows, "file_name string, size_bytes bigint")


def missing_archives(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Expected archives that are absent or landed empty, with the reason.

    Names compare exactly; listed names outside the manifest are ignored.
    """
    landed = listing.select("file_name", "size_bytes")
    return expected.join(landed, "file_name", "left").where(
        F.col("size_bytes").isNull() | (F.col("size_bytes") == 0)
    ).select(
        "file_name", "source_date", "source_hour",
        F.when(F.col("size_bytes").isNull(), F.lit(ABSENT)).otherwise(F.lit(EMPTY)).alias("reason"),
    )


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """One row per line of the given (gzip) files: file_name, line.

    Multi-member gzip files yield the lines of every member.
    """
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], "file_name string, line string")
    return configure(spark).read.option("lineSep", "\n").text(paths).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def classify(lines: DataFrame, schema: StructType = schemas.EVENT) -> DataFrame:
    """Add the parsed record, its reason code (NULL when clean) and its type."""
    parsed = lines.withColumn("_v", _once(J.parsed("line")))
    judged = parsed.withColumn("reason", _once(J.reason("line", "_v", schema)))
    return judged.withColumn("type", J.event_type("line", "_v"))


def _once(value: Column) -> Column:
    """``value`` as a column that later filters read instead of computing it anew.

    Spark moves a filter below the columns it uses by repeating their
    expressions in it, but never below an explode.
    """
    return F.explode(F.array(value))


def fail_on(df: DataFrame, reasons: list[str], what: str = "malformed record") -> DataFrame:
    """Make the job fail, naming the file, at the first line with one of
    ``reasons``.  The check sits in a filter, so it runs however the result
    is consumed."""
    guard = F.when(
        F.col("reason").isin(reasons),
        F.raise_error(F.concat(F.lit(f"{what} in "), F.col("file_name"), F.lit(": "), F.col("reason"))),
    ).otherwise(F.lit(True))
    return df.where(guard.cast("boolean"))


def ndjson_scan(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their source date, hour and event type.

    A line that is not one complete JSON object, or has no ``type`` key,
    fails the scan naming its file.  ``type`` is NULL for ``"type": null``.
    """
    checked = fail_on(classify(lines), [J.MALFORMED, J.NO_TYPE])
    return checked.where(F.col("reason").isNull() | (F.col("reason") != J.BLANK)).select(
        T.source_date("file_name").alias("source_date"),
        T.source_hour("file_name").alias("source_hour"),
        "type",
        "line",
    )


def typed_load(lines: DataFrame, schema: StructType = schemas.EVENT) -> DataFrame:
    """Typed event records of non-blank lines, against the explicit schema.

    Fields outside the schema are ignored; missing fields and JSON null are
    NULL.  A line that is not valid JSON, or whose values cannot take the
    schema's types (a quoted repository id, say), fails the load naming
    its file, whether or not the record has a type.
    """
    judged = classify(lines, schema)
    untyped = F.col("reason").isin(J.NO_TYPE, J.NULL_TYPE) & J.has_bad_field("_v", schema)
    judged = judged.withColumn("reason", F.when(untyped, F.lit(J.BAD_FIELD)).otherwise(F.col("reason")))
    checked = fail_on(judged, [J.MALFORMED, J.BAD_FIELD], "record that does not fit the event schema")
    return checked.where(F.col("reason").isNull() | (F.col("reason") != J.BLANK)).select(
        *J.typed_event("line", "_v", schema)
    )


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Every line with its reason (NULL when clean)."""
    return classify(lines).drop("_v")


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Paths outside the event schema, top level or one level inside repo,
    org and actor, with the number of lines carrying each."""
    parsed = lines.withColumn("_v", J.parsed("line")).withColumn("_reason", J.reason("line", "_v"))
    objects = parsed.where(F.col("_reason").isNull() | ~F.col("_reason").isin(J.BLANK, J.MALFORMED))
    def prefixed(record: str):
        return lambda key: F.concat(F.lit(f"{record}."), key)

    nested = [
        F.transform(
            F.coalesce(
                F.json_object_keys(F.to_json(F.try_variant_get("_v", f"$.{record}", "variant"))),
                F.array().cast("array<string>"),
            ),
            prefixed(record),
        )
        for record in J.NESTED_RECORDS
    ]
    paths = objects.select(
        F.explode(F.array_distinct(F.concat(F.json_object_keys("line"), *nested))).alias("path")
    )
    return paths.where(~F.col("path").isin(J.SCHEMA_PATHS + J.NESTED_RECORDS)).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines")
    )
