"""Merging the small files that continuous loading leaves in the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse import schemas
from repopulse.sinks import raw as raw_sink
from repopulse.sinks import tables as store

TARGET_BYTES = 128 << 20


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes of each partition; only file footers are read."""
    stored = spark.read.schema(raw_sink.raw_schema()).parquet(path)
    per_file = stored.groupBy(*raw_sink.PARTITIONS, "_metadata.file_path", "_metadata.file_size").count()
    return per_file.groupBy(*raw_sink.PARTITIONS).agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_raw_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES, schema: StructType = schemas.EVENT
) -> DataFrame:
    """Merge the files of partitions that have more than their size needs.

    The others are left untouched, so a further run rewrites nothing.  Merged
    rows are stored beside the table before old files go; a run that was
    stopped is completed by the next one, or by the next load.  Nothing else
    may write to the table meanwhile: run it between two loads.

    Returns one row per partition: ``event_date, source_date, rows,
    files_before, files_after``.
    """
    store.finish_replacements(spark, path)
    before = partition_files(spark, path).checkpoint()
    state = before
    while True:
        needed = F.ceil(F.col("bytes") / target_bytes)
        crowded = state.where(F.col("files") > needed).select(
            store.partition_folder(raw_sink.PARTITIONS).alias("folder"), needed.alias("needed")
        )
        folders = [r.folder for r in crowded.collect()]
        if not folders:
            break
        folder = store.partition_folder(raw_sink.PARTITIONS)
        rows = raw_sink.read_raw(spark, path, schema).where(folder.isin(folders))
        rows = rows.withColumn("folder", folder).join(crowded, "folder")
        dealt = rows.withColumn(store.FILE, F.pmod(F.xxhash64("id", "payload"), "needed")).drop("folder", "needed")
        store.replace_from_itself(spark, dealt, path, raw_sink.PARTITIONS, folders)
        # Large files pack tighter than small ones, so a partition may now need fewer still.
        state = partition_files(spark, path).checkpoint()
    after = state.select(*[F.col(c).alias(f"_{c}") for c in raw_sink.PARTITIONS], "rows", F.col("files").alias("files_after"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in raw_sink.PARTITIONS]
    return before.drop("rows").join(after, same).select(
        *raw_sink.PARTITIONS, "rows", F.col("files").alias("files_before"), "files_after"
    )
