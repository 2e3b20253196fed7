"""File-system operations on the storage Spark writes to.

They go through Hadoop's FileSystem API, so the same calls work on local
disk, HDFS and object stores, wherever the tables live.  Jobs only delete
paths they wrote themselves (stale partitions of a table they maintain).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    size: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a path and everything under it."""
    fs, jpath = _fs(spark, path)
    return bool(fs.delete(jpath, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    return bool(fs.rename(jsrc, jdst))


def mkdirs(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.mkdirs(jpath))


def _entries(statuses) -> list[Entry]:
    out = []
    for st in statuses or []:
        p = st.getPath()
        out.append(Entry(p.toString(), p.getName(), bool(st.isDirectory()), int(st.getLen())))
    return out


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Children of a folder; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return _entries(fs.listStatus(jpath))


def glob(spark: SparkSession, pattern: str) -> list[Entry]:
    fs, jpath = _fs(spark, pattern)
    return _entries(fs.globStatus(jpath))


def data_files(spark: SparkSession, path: str) -> list[Entry]:
    """Files of a folder that hold data (not _SUCCESS, .crc or hidden files)."""
    return [
        e for e in list_dir(spark, path)
        if not e.is_dir and not e.name.startswith(("_", ".")) and not e.name.endswith(".crc")
    ]


def partition_values(spark: SparkSession, table_path: str, column: str) -> list[str | None]:
    """Values of a table's first-level partition column, read from folder names.

    The NULL partition is returned as ``None``.
    """
    prefix = f"{column}="
    values: list[str | None] = []
    for e in list_dir(spark, table_path):
        if e.is_dir and e.name.startswith(prefix):
            raw = e.name[len(prefix):]
            values.append(None if raw == NULL_PARTITION else unescape(raw))
    return values


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of a partitioned table into the same partitions of another.

    Each file moves at once.  When the move is cut off, calling it again moves the rest.
    """
    for folder in list_dir(spark, source):
        if folder.is_dir and "=" in folder.name:
            move_files(spark, folder.path, f"{target}/{folder.name}")
    files = data_files(spark, source)
    if files:
        mkdirs(spark, target)
    for file in files:
        if not rename(spark, file.path, f"{target}/{file.name}"):
            raise OSError(f"Could not move {file.path} to {target}")


def unescape(value: str) -> str:
    """Undo the %XX escaping Spark applies to partition folder names."""
    from urllib.parse import unquote

    return unquote(value)


def arrow_filesystem(uri: str):
    """A pyarrow file system and path for a storage URI or local path.

    Used inside tasks, where Spark's JVM file system is not reachable.
    """
    from pyarrow import fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri.rstrip("/"))
