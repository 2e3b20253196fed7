"""Row numbers for tables whose own keys may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import scratch_dir


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(rows: DataFrame, name: str = "row") -> DataFrame:
    """``rows`` with a unique number each in the column ``name``.

    The result is stored, because numbers made anew by each reader could differ.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "numbered-rows")
    with_number = rows.withColumn(name, F.monotonically_increasing_id())
    with_number.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(with_number.schema).parquet(path)
