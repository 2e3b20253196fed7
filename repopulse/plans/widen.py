"""Adding record fields to the stored raw table from the lake's full records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse import schemas
from repopulse.functions import json as J
from repopulse.sinks import raw as raw_sink
from repopulse.sources import archive


def widen_raw_table(
    spark: SparkSession,
    records: DataFrame,
    raw_path: str,
    schema: StructType,
    earlier: StructType = schemas.EVENT,
) -> DataFrame:
    """Reload the source days of ``records`` with the fields of ``schema``.

    ``records`` are the lake's lines (``source_date``, ``line``).  Source days
    that the lake no longer holds keep their rows, with NULL in the fields
    that ``schema`` adds to ``earlier``.  A value that does not fit fails the
    job, naming the source day, before any partition is replaced.  Returns
    the raw table with the wider schema.
    """
    judged = archive.classify(records.withColumn("file_name", F.col("source_date").cast("string")), schema)
    misfit = F.col("reason").isNull() & J.added_field_misfits("_v", schema, earlier)
    judged = judged.withColumn("reason", F.when(misfit, F.lit(J.BAD_FIELD)).otherwise(F.col("reason")))
    checked = archive.fail_on(judged, J.FATAL_REASONS, "record that does not fit the wider schema").where(
        F.col("reason").isNull()
    )
    typed = checked.select(*J.typed_event("line", "_v", schema), "source_date")
    days = [r.source_date for r in records.select("source_date").distinct().collect()]
    if days:
        batch = raw_sink.with_partitions(typed, F.col("source_date"), schema)
        raw_sink.load(spark, batch, raw_path, source_days=days, schema=schema)
    return raw_sink.read_raw(spark, raw_path, schema)
