"""Exact top-k per group without sorting a whole group in one task.

Rows are first ranked inside (group, salt) buckets, where the salt spreads
one group's rows over many tasks; only the ``k`` best of each bucket can be
among the group's ``k`` best, so the final ranking sorts at most
``salts * k`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salts: int = DEFAULT_SALTS,
    salt_of: Column | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by
    ``order`` itself for the result to be deterministic); adds ``rank``."""
    salt = salt_of if salt_of is not None else F.abs(F.xxhash64(*df.columns)) % salts
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    shortlist = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        shortlist.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .drop("_salt", "_local")
    )
