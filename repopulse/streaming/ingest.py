"""Continuous ingestion of archive lines into the typed raw table.

Two streaming queries read the same line stream: one writes clean lines as
typed events into the raw table (partitioned by event day and source day),
the other writes every unloadable line with its reason to a quarantine
table.  After a stop, a restart from the checkpoints neither loses nor repeats
a line.

The raw table is a plain partitioned table, so that other jobs can correct and
compact it.  A batch is first written beside the query's checkpoint, and marked
when complete; then its files are moved into the table one by one.  A batch
that is repeated after a stop moves only the files that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse import schemas
from repopulse.functions import json as J
from repopulse.functions import time as T
from repopulse.sinks import fs
from repopulse.sinks import raw as raw_sink
from repopulse.sinks import tables as store
from repopulse.sources import archive


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive lines (file_name, line_no, line) arriving as Parquet files."""
    reader = spark.readStream.schema(schemas.ARCHIVE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def add_batch(rows: DataFrame, batch: int, raw_path: str, batches: str) -> None:
    """Add a batch to the raw table; adding the same batch again changes nothing."""
    spark, staged = rows.sparkSession, f"{batches}/{batch}"
    store.finish_replacements(spark, raw_path)
    if not fs.exists(spark, f"{staged}/_complete"):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*raw_sink.PARTITIONS).parquet(staged)
        fs.mkdirs(spark, f"{staged}/_complete")
    fs.move_files(spark, staged, raw_path)


def start_ingest(
    lines: DataFrame, raw_path: str, quarantine_path: str, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the clean-row and quarantine queries; returns both."""
    trigger = trigger or {"availableNow": True}
    judged = archive.classify(lines)
    clean = judged.where(F.col("reason").isNull()).select(
        *J.typed_event("line", "_v"), T.source_date("file_name").alias("source_date")
    ).select(
        *[f.name for f in schemas.EVENT.fields],
        T.day("created_at").alias("event_date"),
        "source_date",
    )
    bad = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    loaded = (
        clean.writeStream.foreachBatch(lambda rows, batch: add_batch(rows, batch, raw_path, f"{checkpoint_root}/raw_batches"))
        .option("checkpointLocation", f"{checkpoint_root}/raw")
        .trigger(**trigger).start()
    )
    quarantined = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(**trigger).start(quarantine_path)
    )
    return [loaded, quarantined]
