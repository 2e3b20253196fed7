"""Ingesting hourly archives into the raw table, one source day at a time
or a whole date range in one job.

For each source day the job checks that all 24 hourly archives landed and
are non-empty, validates every line, writes the kept lines to the lake as
one gzip file per type and day, loads them back against the explicit event
schema and replaces that source day in the raw table.  Days fail
independently: a day with a missing hour or a bad line loads nothing and
is reported.  Progress is recorded per completed day, so a restarted
backfill finishes only what is missing, and because loads replace source
days, redoing a day never doubles it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse import schemas
from repopulse.functions import json as J
from repopulse.functions import time as T
from repopulse.sinks import fs, lake
from repopulse.sinks import raw as raw_sink
from repopulse.sources import archive

LOADED, FAILED, SKIPPED = "loaded", "failed", "skipped"
REPORT_SCHEMA = "source_date date, status string, reason string, batch_rows bigint, total_rows bigint"
STAGED_SCHEMA = "file_name string, type string, reason string, line string, source_date date"


class IngestError(RuntimeError):
    """A requested source day could not be loaded."""


COMPLETED_SCHEMA = "source_date date, batch_rows bigint, raw_path string, load string"


def _load_name(types: list[str] | None, schema: StructType, partition_field: str) -> str:
    """What a load keeps, as text: two loads with the same name store the same rows."""
    kept = "all types" if types is None else ", ".join(sorted(types))
    return f"{kept}; {schema.simpleString()}; {partition_field}"


def _completed_days(spark: SparkSession, state_dir: str, raw_path: str, load: str) -> set[dt.date]:
    """Days whose latest load into ``raw_path`` was this same load.

    A load replaces the day, so an earlier one with other types no longer counts.
    """
    path = f"{state_dir}/completed"
    if not fs.exists(spark, path):
        return set()
    done = spark.read.schema(f"{COMPLETED_SCHEMA}, recorded_at timestamp").parquet(path)
    latest = done.where(F.col("raw_path") == raw_path).groupBy("source_date").agg(
        F.max_by("load", "recorded_at").alias("load")
    )
    return {r.source_date for r in latest.where(F.col("load") == load).collect()}


def _record(spark: SparkSession, state_dir: str, name: str, rows: list[tuple], schema: str) -> None:
    if rows:
        df = spark.createDataFrame(rows, schema).withColumn("recorded_at", F.current_timestamp())
        df.write.mode("append").parquet(f"{state_dir}/{name}")


def ingest_days(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    raw_path: str,
    state_dir: str,
    start: str | dt.date,
    end: str | dt.date,
    types: Iterable[str] | None = ("CreateEvent",),
    allow_missing: bool = False,
    resume: bool = True,
    schema: StructType = schemas.EVENT,
    partition_field: str = "created_at",
) -> DataFrame:
    """Load every source day of ``[start, end]`` from ``landing_dir``.

    ``types=None`` keeps every type and writes one lake file per day.
    ``schema`` names the record fields to load, and the raw table is
    partitioned by the UTC day of the timestamp ``partition_field``.
    Returns one report row per day: status ``loaded``, ``failed`` (with the
    reason) or ``skipped`` (completed by an earlier run when ``resume``).
    """
    start, end = T.as_date(start), T.as_date(end)
    types = None if types is None else list(dict.fromkeys(types))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    expected = archive.manifest(spark, start, end)
    listing = archive.landing_listing(spark, landing_dir)

    # 1. Completeness: every hour present and non-empty.
    missing: dict[dt.date, list[str]] = {}
    for r in archive.missing_archives(expected, listing).collect():
        missing.setdefault(r.source_date, []).append(f"{r.file_name} ({r.reason})")
    failed: dict[dt.date, str] = {}
    if not allow_missing:
        for d, names in missing.items():
            failed[d] = "missing hours: " + ", ".join(sorted(names))
    load = _load_name(types, schema, partition_field)
    done = _completed_days(spark, state_dir, raw_path, load) if resume else set()
    todo = [d for d in days if d not in failed and d not in done]

    present = {r.file_name for r in expected.join(listing.where("size_bytes > 0"), "file_name").select("file_name").collect()}
    paths = [f"{landing_dir.rstrip('/')}/{name}" for name in sorted(present)
             if T.as_date(name[:10]) in set(todo)]

    loaded: dict[dt.date, tuple[int, int]] = {}
    if todo:
        # 2. One pass over the archives; only kept and unloadable lines are stored.
        staging = f"{state_dir}/staging-{uuid.uuid4().hex[:12]}"
        unloadable = F.col("reason").isin(J.FATAL_REASONS)
        wanted = F.col("reason").isNull() & (F.lit(True) if types is None else F.col("type").isin(types))
        archive.classify(archive.read_lines(spark, paths), schema).where(unloadable | wanted).select(
            "file_name", T.source_date("file_name").alias("source_date"), "type", "reason",
            F.when(wanted, F.col("line")).alias("line"),
        ).write.partitionBy("source_date").parquet(staging)
        staged = spark.read.schema(STAGED_SCHEMA).parquet(staging)
        for r in (
            staged.where(F.col("reason").isNotNull())
            .groupBy("source_date", "file_name").agg(F.min("reason").alias("reason"))
            .collect()
        ):
            failed[r.source_date] = "; ".join(
                x for x in [failed.get(r.source_date), f"{r.reason} line in {r.file_name}"] if x
            )
        good = [d for d in todo if d not in failed]
        if good:
            # 3. Lake files of the kept lines, then the typed load from them.
            kept = staged.where(F.col("source_date").isin(good) & F.col("reason").isNull())
            written = lake.compact_daily(spark, kept, lake_dir, by_type=types is not None, days=good, types=types)
            # Read only what this run wrote, not the files of other types.
            daily = lake.read_daily(spark, lake_dir, by_type=types is not None, written=written)
            typed = daily.select(*J.typed_event("line", schema=schema), "source_date")
            batch = raw_sink.with_partitions(typed, F.col("source_date"), schema, partition_field)
            audit = raw_sink.load(spark, batch, raw_path, raw_sink.REPLACE_SOURCE_DAY, source_days=good, schema=schema)
            loaded = {r.source_date: (r.batch_rows, r.total_rows) for r in audit.collect()}
            _record(spark, state_dir, "completed", [(d, loaded.get(d, (0, 0))[0], raw_path, load) for d in good],
                    COMPLETED_SCHEMA)
        fs.delete(spark, staging)
    _record(spark, state_dir, "failures", [(d, failed[d]) for d in days if d in failed],
            "source_date date, reason string")

    report = []
    for d in days:
        if d in failed:
            report.append((d, FAILED, failed[d], None, None))
        elif d in loaded:
            report.append((d, LOADED, None, *loaded[d]))
        elif d in done:
            report.append((d, SKIPPED, "completed by an earlier run", None, None))
        else:
            report.append((d, LOADED, None, 0, None))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def ingest_day(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    raw_path: str,
    state_dir: str,
    day: str | dt.date,
    types: Iterable[str] | None = ("CreateEvent",),
    allow_missing: bool = False,
) -> DataFrame:
    """Load one source day, replacing its earlier rows; raise when it fails.

    Returns the day's report row (batch and total row counts).
    """
    report = ingest_days(spark, landing_dir, lake_dir, raw_path, state_dir, day, day, types, allow_missing,
                         resume=False)
    row = report.first()
    if row.status == FAILED:
        raise IngestError(f"{row.source_date}: {row.reason}")
    return report
