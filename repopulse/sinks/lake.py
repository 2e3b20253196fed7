"""Writing archive lines to the lake.

Lines pass through unchanged (every field kept, including those the typed
schema ignores).  Hourly slices are partitioned by type, source day and
source hour; daily compaction leaves one gzip file per type and day under
a deterministic name.  A day written again holds exactly the new lines: its
files are replaced, and those of types without lines left are emptied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.functions import time as T
from repopulse.session import ship_package
from repopulse.sinks import fs
from repopulse.sinks import tables as store
from repopulse.sources import archive

GZIP_LEVEL = "FIVE"
# Hadoop's names for zlib compression levels 1..9.
ZLIB_LEVELS = {1: "BEST_SPEED", 2: "TWO", 3: "THREE", 4: "FOUR", 5: "FIVE", 6: "SIX", 7: "SEVEN", 8: "EIGHT", 9: "BEST_COMPRESSION"}
OUTPUTS = ("json", "gz")


def kept_lines(lines: DataFrame, types: Iterable[str] | None) -> DataFrame:
    """Lines of the requested types (all types when ``None``).

    Blank lines and ``"type": null`` records are skipped; a malformed line
    or a record without a type fails the job naming its file.
    """
    checked = archive.fail_on(archive.classify(lines), [J.MALFORMED, J.NO_TYPE])
    kept = checked.where(F.col("type").isNotNull())
    if types is not None:
        kept = kept.where(F.col("type").isin(list(dict.fromkeys(types))))
    return kept.select(
        "type",
        T.source_date("file_name").alias("source_date"),
        T.source_hour("file_name").alias("source_hour"),
        "line",
    )


def split_by_type(
    lines: DataFrame, out_dir: str, types: Iterable[str] | None, output: str = "json", level: int = 5
) -> None:
    """Write lines of the requested types as NDJSON per type, day and hour.

    ``output`` is ``json`` (plain text) or ``gz`` (gzip at ``level``).
    """
    if output not in OUTPUTS:
        raise ValueError(f"output must be one of {', '.join(OUTPUTS)}, not {output!r}")
    writer = kept_lines(lines, types).hint("rebalance", "type", "source_date", "source_hour").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("type", "source_date", "source_hour")
    if output == "gz":
        writer = writer.option("compression", "gzip").option("zlib.compress.level", ZLIB_LEVELS[level])
    writer.text(out_dir)


def _has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    return any(e.is_dir and e.name.startswith(f"{column}=") for e in fs.list_dir(spark, path))


def read_slices(spark: SparkSession, slices_dir: str) -> DataFrame:
    """Read hourly slices back: type, source_date, source_hour, line."""
    if not _has_partitions(spark, slices_dir, "type"):
        return spark.createDataFrame([], "type string, source_date date, source_hour int, line string")
    schema = "value string, type string, source_date date, source_hour int"
    return spark.read.schema(schema).option("lineSep", "\n").text(slices_dir).select(
        "type", "source_date", "source_hour", F.col("value").alias("line")
    )


def daily_object_name(type_name: str | None, day: dt.date) -> str:
    """Lake object of one day: ``{Type}_{YYYYMMDD}.json.gz`` for a type's
    file, ``{YYYY-MM-DD}.json.gz`` for a day of every type."""
    if type_name is None:
        return f"{day.isoformat()}.json.gz"
    return f"{type_name}_{day.strftime('%Y%m%d')}.json.gz"


def _name_day_files(spark: SparkSession, day_dirs: list[tuple[str | None, str]]) -> None:
    for type_name, path in day_dirs:
        day = T.as_date(path.rstrip("/").rsplit("source_date=", 1)[1])
        parts = [e for e in fs.data_files(spark, path) if e.name.startswith("part-")]
        if parts:
            fs.rename(spark, parts[0].path, f"{path}/{daily_object_name(type_name, day)}")


def compact_daily(
    spark: SparkSession,
    slices: DataFrame,
    lake_dir: str,
    level: int = 5,
    by_type: bool = True,
    days: Iterable[dt.date] | None = None,
    types: Iterable[str] | None = None,
) -> list[tuple[str | None, dt.date]]:
    """Merge hourly lines into one gzip file per type and day (per day with
    ``by_type=False``).

    Each day folder is replaced as a whole (dynamic partition overwrite) and
    its single file gets the day's object name, so rerunning a day replaces
    its file instead of adding one.

    The lines stand for ``days`` and ``types`` as a whole: what the lake holds
    of them and ``slices`` does not is emptied.  By default these are the days
    that occur in ``slices``, and all types; pass ``types`` when the lines are
    only those of some types.  Returns the (type, day) pairs written.
    """
    keys = ["type", "source_date"] if by_type else ["source_date"]
    obs = Observation()
    lines = slices.select(*keys, "line").observe(
        obs, F.collect_set(F.struct(*[F.col(k).cast("string") for k in keys])).alias("files")
    )
    (
        lines.repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("zlib.compress.level", ZLIB_LEVELS[level])
        .partitionBy(*keys)
        .text(lake_dir)
    )
    files = store.observed_metrics(obs, slices).get("files") or []
    written = [(f[0] if by_type else None, T.as_date(f[-1])) for f in files]
    folders = _day_folders(spark, lake_dir, written)
    _name_day_files(spark, [(t, path) for (t, _), path in zip(written, folders)])
    days = {day for _, day in written} if days is None else set(days)
    types = None if types is None else set(types)
    for (type_name, day), folder in _stored_files(spark, lake_dir, by_type).items():
        replaced = day in days and (not by_type or types is None or type_name in types)
        if replaced and (type_name, day) not in written:
            spark.createDataFrame([], "value string").write.mode("overwrite").option("compression", "gzip").text(folder)
    return written


def _stored_files(spark: SparkSession, lake_dir: str, by_type: bool) -> dict[tuple[str | None, dt.date], str]:
    """Folder of every (type, day) whose named file the lake holds."""
    parents = [(None, lake_dir)]
    if by_type:
        parents = [(t, f"{lake_dir}/type={t}") for t in fs.partition_values(spark, lake_dir, "type")]
    found = {}
    for type_name, parent in parents:
        for e in fs.list_dir(spark, parent):
            if e.is_dir and e.name.startswith("source_date="):
                day = T.as_date(e.name.split("=", 1)[1])
                if fs.exists(spark, f"{e.path}/{daily_object_name(type_name, day)}"):
                    found[type_name, day] = e.path
    return found


def _day_folders(spark: SparkSession, lake_dir: str, files: list[tuple[str | None, dt.date]]) -> list[str]:
    """Folder of each (type, day) file; days of every type lie directly in the lake."""
    parents: dict[str | None, str] = {None: lake_dir}
    if any(t is not None for t, _ in files):
        for e in fs.list_dir(spark, lake_dir):
            if e.is_dir and e.name.startswith("type="):
                parents[fs.unescape(e.name.split("=", 1)[1])] = e.path
    return [f"{parents[t]}/source_date={day.isoformat()}" for t, day in files]


def read_daily(
    spark: SparkSession,
    lake_dir: str,
    by_type: bool = True,
    written: list[tuple[str | None, dt.date]] | None = None,
) -> DataFrame:
    """Read compacted daily files: type (when split by type), source_date, line.

    ``written`` limits the read to the files that :func:`compact_daily` returned.
    """
    keys = ["type", "source_date"] if by_type else ["source_date"]
    schema = "value string, type string, source_date date" if by_type else "value string, source_date date"
    if written is None:
        folders = [lake_dir] if _has_partitions(spark, lake_dir, keys[0]) else []
    else:
        folders = _day_folders(spark, lake_dir, written)
    if not folders:
        return spark.createDataFrame([], schema).select(*keys, F.col("value").alias("line"))
    reader = spark.read.schema(schema).option("lineSep", "\n").option("basePath", lake_dir)
    return reader.text(folders).select(*keys, F.col("value").alias("line"))


def daily_file_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Lines and their UTF-8 bytes (newlines excluded) per type and day file."""
    return read_daily(spark, lake_dir).groupBy("type", "source_date").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.octet_length("line")).cast("bigint").alias("line_bytes")
    )


def union_days(lines: DataFrame, out_dir: str) -> None:
    """Concatenate each day's hourly archives into one gzip daily archive.

    Every line is kept, blank and repeated lines included; one task writes
    each day, and days are written in parallel.
    """
    (
        lines.select(T.source_date("file_name").alias("source_date"), "line")
        .repartition("source_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("source_date")
        .text(out_dir)
    )


def _group_file_writer(out_dir: str, name_col: str, order_col: str, line_col: str, compress: bool):
    def write(group):
        import gzip as gz
        import uuid as uid

        import pandas as pd

        group = group.sort_values(order_col, kind="stable")
        name = str(group[name_col].iloc[0])
        body = "".join(f"{line}\n" for line in group[line_col]).encode("utf-8")
        data = gz.compress(body, compresslevel=5) if compress else body
        filesystem, root = fs.arrow_filesystem(out_dir)
        tmp = f"{root}/.{name}.{uid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(tmp, compression=None) as out:
            out.write(data)
        filesystem.move(tmp, f"{root}/{name}")
        return pd.DataFrame({"file_name": [name], "bytes": [len(data)]})

    return write


def write_line_files(
    lines: DataFrame,
    out_dir: str,
    name_col: str = "file_name",
    order_col: str = "line_no",
    line_col: str = "line",
    compress: bool = True,
) -> DataFrame:
    """Write one file per ``name_col`` value, named by it, holding its lines in
    ``order_col`` order (gzip level 5 when ``compress``).

    Each file is written by one task under a temporary name and renamed, so
    files appear whole; files are written in parallel.  Returns
    (file_name, bytes) per file once evaluated.  A file's lines are held in
    one task, so this suits hourly archives, not unbounded groups.
    """
    spark = lines.sparkSession
    ship_package(spark)
    fs.mkdirs(spark, out_dir)
    return lines.select(name_col, order_col, line_col).groupBy(name_col).applyInPandas(
        _group_file_writer(out_dir, name_col, order_col, line_col, compress), "file_name string, bytes bigint"
    )
