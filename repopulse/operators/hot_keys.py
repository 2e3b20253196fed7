"""Joins that stay even when one key holds a large part of the rows.

A key is hot when more than one row in a thousand carries it, so there can
never be a thousand hot keys, however large the table is.  The values of
these few keys are broadcast; every other key is joined through a shuffle in
which no key exceeds a thousandth of the rows.  No row is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ONE_IN = 1000
SPREAD = 1 << 16


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that more than one row in ``HOT_ONE_IN`` carries."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    return (
        counts.join(F.broadcast(total), F.col("_rows") * HOT_ONE_IN > F.col("_total"))
        .select(key)
    )


def join_values(rows: DataFrame, values: DataFrame, key: str, hot: DataFrame | None = None) -> DataFrame:
    """Left-join ``values`` (one row per key) to ``rows`` on ``key``.

    Rows without a match, and rows with a null key, keep null values.  Apart
    from the key the two inputs must not share column names.  A caller who
    has counted the rows per key may pass the ``hot`` keys: the key alone, at
    most ``HOT_ONE_IN`` of them.
    """
    names = [c for c in values.columns if c != key]
    packed = values.where(F.col(key).isNotNull()).select(key, F.struct(*names).alias("_value"))
    hot = (hot_keys(rows, key) if hot is None else hot).join(packed, key, "left").select(
        key, F.col("_value").alias("_hot_value"), F.lit(True).alias("_hot")
    )
    marked = rows.join(F.broadcast(hot), key, "left")
    # Rows already served, and null keys, are dealt out by their content.
    served = F.col("_hot").isNotNull() | F.col(key).isNull()
    marked = marked.withColumn(
        "_deal", F.when(served, 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
    )
    joined = marked.join(packed.withColumn("_deal", F.lit(0).cast("long")), [key, "_deal"], "left")
    value = F.coalesce("_hot_value", "_value")
    return joined.select(*rows.columns, *[value[c].alias(c) for c in names])
