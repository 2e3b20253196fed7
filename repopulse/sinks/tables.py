"""Partitioned Parquet tables: full writes, partition replacement and reads.

Parquet has no MERGE, so incremental refreshes replace whole partitions
with dynamic partition overwrite.  Dynamic overwrite leaves a partition
alone when the new data has no rows for it, so after each write the
stale partitions in the refreshed range are overwritten with no rows.

An overwrite removes a partition's old files before it moves the new ones in.
Where the new rows come from the table itself, they are therefore stored
beside the table first (see :func:`replace_from_itself`), and whichever write
to the table comes next finishes a replacement that was cut off.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from repopulse.functions import time as T
from repopulse.sinks import fs

# A column that deals the rows of a partition to its files; it is not stored.
FILE = "_file"
LEAST_TASK_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@dataclass
class WriteResult:
    """What one write stored: its rows and the partition values it touched."""

    rows: int
    partitions: set = field(default_factory=set)


def _observed(df: DataFrame, partition_col: str | None) -> tuple[DataFrame, Observation]:
    # Row count and touched partitions are gathered while writing, so the
    # data is read once.  The partition set is bounded by the number of
    # days, never by the number of rows.
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    if partition_col:
        value = F.coalesce(F.col(partition_col).cast("string"), F.lit(fs.NULL_PARTITION))
        metrics.append(F.collect_set(value).alias("parts"))
    return df.observe(obs, *metrics), obs


def observed_metrics(obs: Observation, df: DataFrame) -> dict:
    """Metrics of a finished action; empty when Spark pruned a provably empty
    plan, observation included, before running it."""
    try:
        return obs.get
    except Py4JJavaError:
        if df.isEmpty():
            return {}
        raise


def _result(obs: Observation, df: DataFrame) -> WriteResult:
    got = observed_metrics(obs, df)
    values = {None if v == fs.NULL_PARTITION else v for v in got.get("parts") or []}
    return WriteResult(int(got.get("rows", 0) or 0), values)


def with_comments(df: DataFrame, comments: dict[str, str] | None) -> DataFrame:
    """Attach column descriptions; Spark stores them in the Parquet schema."""
    for name, text in (comments or {}).items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def balanced(df: DataFrame, partition_cols: list[str], small: bool = False) -> DataFrame:
    """Arrange rows for a partitioned write.

    Large tables use a rebalance: rows of a partition go to few files, and
    adaptive execution splits a partition that is too large (a hot day)
    into several files of advisory size.  ``small`` tables (a few rows per
    partition, such as daily facts) are hash-spread over a fixed number of
    writers, one file per partition, without a single-task bottleneck.
    """
    if small:
        spark = df.sparkSession
        writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Rows grouped by day already would stay in the few tasks they are in
        # if they were dealt by the day itself.
        return df.repartition(writers, F.xxhash64(*partition_cols))
    return df.hint("rebalance", *partition_cols)


@contextmanager
def many_writers(spark: SparkSession) -> Iterator[None]:
    """Let all cores share a partitioned write.

    Its cost lies in the number of files, which adaptive execution does not
    see when it merges small tasks by size.
    """
    before = spark.conf.get(LEAST_TASK_SIZE)
    spark.conf.set(LEAST_TASK_SIZE, "1k")
    try:
        yield
    finally:
        spark.conf.set(LEAST_TASK_SIZE, before)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    day_of: str | None = None,
    comments: dict[str, str] | None = None,
    small: bool = False,
) -> WriteResult:
    """Replace the whole table at ``path``, partitioned by ``partition_col``.

    With ``day_of``, the partition column is derived as the UTC day of that
    timestamp column.  ``small`` marks tables with a few rows per partition.
    """
    finish_replacements(df.sparkSession, path)
    if day_of is not None:
        df = df.withColumn(partition_col, T.day(day_of))
    df, obs = _observed(balanced(with_comments(df, comments), [partition_col], small), partition_col)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col)
    with many_writers(df.sparkSession):
        writer.parquet(path)
    return _result(obs, df)


def write_whole(df: DataFrame, path: str, comments: dict[str, str] | None = None) -> WriteResult:
    """Replace an unpartitioned table."""
    df, obs = _observed(with_comments(df, comments), None)
    df.write.mode("overwrite").parquet(path)
    return _result(obs, df)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_col: str,
    since: dt.date | None = None,
    day_of: str | None = None,
    comments: dict[str, str] | None = None,
    small: bool = False,
) -> WriteResult:
    """Replace the partitions present in ``df``; empty stale ones from ``since`` on.

    Partitions of ``df`` are overwritten (dynamic overwrite).  Existing
    non-NULL partitions with a value on or after ``since`` that ``df`` did
    not write are emptied, so a recomputed day that lost all its rows does
    not linger.  Reruns with the same input leave the same table.
    """
    finish_replacements(spark, path)
    if day_of is not None:
        df = df.withColumn(partition_col, T.day(day_of))
    df, obs = _observed(balanced(with_comments(df, comments), [partition_col], small), partition_col)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    with many_writers(spark):
        writer.parquet(path)
    result = _result(obs, df)
    if since is not None:
        for value in fs.partition_values(spark, path, partition_col):
            if value is not None and value not in result.partitions and T.as_date(value) >= since:
                empty_partition(spark, f"{path}/{partition_col}={value}", df.drop(partition_col).schema)
    return result


def replace_days(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_col: str,
    days: Iterable[dt.date | None],
    comments: dict[str, str] | None = None,
    small: bool = False,
) -> WriteResult:
    """Replace exactly the partitions of ``days`` by the rows of ``df``.

    ``None`` stands for the NULL day.  Rows read from the same table belong
    in :func:`replace_from_itself`.
    """
    result = replace_partitions(spark, df, path, partition_col, comments=comments, small=small)
    stored = set(fs.partition_values(spark, path, partition_col))
    for value in {None if d is None else d.isoformat() for d in days} & stored - result.partitions:
        folder = f"{path}/{partition_col}={fs.NULL_PARTITION if value is None else value}"
        empty_partition(spark, folder, df.drop(partition_col).schema)
    return result


def partition_folder(partition_cols: list[str]) -> Column:
    """The folder of a row below its table, such as ``event_date=2020-03-01``."""
    return F.concat_ws("/", *[
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(fs.NULL_PARTITION))) for c in partition_cols
    ])


def day_folders(partition_col: str, days: Iterable[dt.date | None]) -> set[str]:
    """The partition folders of ``days``; ``None`` stands for the NULL day."""
    return {f"{partition_col}={fs.NULL_PARTITION if d is None else d.isoformat()}" for d in days}


def _replacements(path: str) -> str:
    return f"{path.rstrip('/')}_replacements"


def replace_from_itself(
    spark: SparkSession, rows: DataFrame, path: str, partition_cols: list[str], folders: Iterable[str]
) -> None:
    """Replace the partitions ``folders`` of a table by ``rows``, which were read from it.

    The rows are stored beside the table before it is touched.  When the job
    is stopped before that is complete, the table is as it was; when it is
    stopped later, :func:`finish_replacements` completes it.  Rows may carry
    the column ``FILE``: those of a partition with the same value share a file.
    """
    kept = f"{_replacements(path)}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{kept}/rows")
    spark.createDataFrame([(f,) for f in sorted(folders)], "folder string").write.parquet(f"{kept}/folders")
    fs.mkdirs(spark, f"{kept}/ready")
    _put_in_place(spark, kept, path, partition_cols)
    # Without the mark nobody takes up what is left while the rest is removed.
    fs.delete(spark, f"{kept}/ready")
    fs.delete(spark, kept)


def _put_in_place(spark: SparkSession, kept: str, path: str, partition_cols: list[str]) -> None:
    rows = spark.read.parquet(f"{kept}/rows")
    if FILE in rows.columns:
        rows = balanced(rows, [*partition_cols, FILE], small=True).drop(FILE)
    else:
        rows = balanced(rows, partition_cols)
    obs = Observation()
    observed = rows.observe(obs, F.collect_set(partition_folder(partition_cols)).alias("parts"))
    with many_writers(spark):
        observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
    folders = {r.folder for r in spark.read.parquet(f"{kept}/folders").collect()}
    for left_empty in folders - set(observed_metrics(obs, rows).get("parts") or []):
        empty_partition(spark, f"{path}/{left_empty}", rows.drop(*partition_cols).schema)
    fs.mkdirs(spark, f"{kept}/done")


def finish_replacements(spark: SparkSession, path: str) -> int:
    """Complete replacements of the table at ``path`` that were cut off; returns their number.

    Their stored rows stay beside the table, marked as done.
    """
    finished = 0
    for entry in fs.list_dir(spark, _replacements(path)):
        names = {e.name for e in fs.list_dir(spark, entry.path)}
        if "ready" in names and "done" not in names:
            first = spark.read.parquet(f"{entry.path}/folders").first()
            columns = [level.split("=")[0] for level in first.folder.split("/")]
            _put_in_place(spark, entry.path, path, columns)
            finished += 1
    return finished


def empty_partition(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Overwrite one partition folder with no rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def in_days(column: str, days: Iterable[dt.date | None]) -> Column:
    """Whether a date column holds one of ``days``; ``None`` matches NULL."""
    days = set(days)
    dated = F.coalesce(F.col(column).isin(sorted(d for d in days if d is not None)), F.lit(False))
    return dated | F.col(column).isNull() if None in days else dated


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str | None = None,
    keep_partition: bool = False,
) -> DataFrame:
    """Read a stored table with its explicit schema.

    A date partition column outside ``schema`` is dropped unless
    ``keep_partition`` is set (keep it to prune partitions with a filter).
    An absent table reads as empty with the full shape.
    """
    full = schema
    if partition_col and partition_col not in schema.fieldNames():
        full = StructType(schema.fields + [StructField(partition_col, DateType())])
    names = full.fieldNames() if keep_partition else schema.fieldNames()
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full).select(*names)
    return spark.read.schema(full).parquet(path).select(*names)


def latest_day(spark: SparkSession, path: str, partition_col: str) -> dt.date | None:
    """High-water mark of a day-partitioned table.

    ``None`` when the table does not exist (a first build); 1900-01-01 when
    it exists with no dated row.  Read from the partition folders; only the
    newest are opened, until one holds a row.
    """
    if not fs.exists(spark, path):
        return None
    days = [v for v in fs.partition_values(spark, path, partition_col) if v is not None]
    for value in sorted(days, reverse=True):
        if not spark.read.parquet(f"{path}/{partition_col}={value}").isEmpty():
            return T.as_date(value)
    return T.EMPTY_MARK
