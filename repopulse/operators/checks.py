"""Data checks that report problems without removing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_violations(events: DataFrame, id_col: str = "id") -> DataFrame:
    """Non-NULL ids occurring in more than one row, with their row counts."""
    return (
        events.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_id_count(events: DataFrame, id_col: str = "id") -> int:
    """Number of distinct ids that violate uniqueness (0 means the check passes)."""
    return unique_violations(events, id_col).count()


def refresh_diff(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Days where an incrementally kept daily fact and a full rebuild differ.

    Days match NULL to NULL; a day on one side only shows NULLs for the
    other.  Late rows older than the incremental mark are the usual cause.
    """
    inc = incremental.select(
        F.col("report_date").alias("d_inc"),
        F.col("active_repos_number").alias("incremental_active"),
        F.col("create_events_number").alias("incremental_creates"),
    )
    ful = full.select(
        F.col("report_date").alias("d_full"),
        F.col("active_repos_number").alias("full_active"),
        F.col("create_events_number").alias("full_creates"),
    )
    joined = inc.join(ful, inc["d_inc"].eqNullSafe(ful["d_full"]), "full_outer")
    differs = ~(
        F.col("incremental_active").eqNullSafe(F.col("full_active"))
        & F.col("incremental_creates").eqNullSafe(F.col("full_creates"))
    )
    return joined.where(differs).select(
        F.coalesce("d_inc", "d_full").alias("report_date"),
        "incremental_active", "full_active", "incremental_creates", "full_creates",
    )


def multiset_diff(left: DataFrame, right: DataFrame, keys: list[str], value: str = "line") -> DataFrame:
    """Compare two collections of lines per key as multisets.

    Returns per key present on either side: left and right line counts
    (``hourly_lines``, ``compacted_lines``), ``missing`` (left copies
    absent on the right) and ``extra`` (the reverse).  Lines are counted
    per (key, line) first, so repeated lines cost one row each.
    """
    lc = left.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("l"))
    rc = right.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("r"))
    both = lc.join(rc, [*keys, value], "full_outer").fillna(0, ["l", "r"])
    return both.groupBy(*keys).agg(
        F.sum("l").cast("bigint").alias("hourly_lines"),
        F.sum("r").cast("bigint").alias("compacted_lines"),
        F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))).cast("bigint").alias("extra"),
    )
