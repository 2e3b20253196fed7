"""Copying hourly archives from their source to shared landing storage.

Each task copies the files of its share of the manifest: bytes stream
from the source to a temporary name next to the target and are then
renamed to the final name, so a retried task or a repeated run replaces a
file whole and never leaves a partial file under the final name.  Sources
may be http(s) URLs or any file system pyarrow can open (local, HDFS, S3,
GCS); the landing folder must be reachable from every executor.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from repopulse.functions.time import as_date
from repopulse.session import ship_package
from repopulse.sinks import fs
from repopulse.sources import archive

STATUS_SCHEMA = "file_name string, landed boolean, bytes bigint"
CHUNK = 8 * 1024 * 1024


def _filesystem(uri: str):
    return fs.arrow_filesystem(uri)


def _open_source(base: str, name: str):
    url = f"{base.rstrip('/')}/{name}"
    if url.startswith(("http://", "https://")):
        try:
            return urllib.request.urlopen(url, timeout=120)
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None
            raise
    filesystem, path = _filesystem(url)
    from pyarrow import fs as pafs

    if filesystem.get_file_info(path).type != pafs.FileType.File:
        return None
    return filesystem.open_input_stream(path, compression=None)


def _copy_one(source_base: str, landing_dir: str, name: str) -> tuple[bool, int | None]:
    src = _open_source(source_base, name)
    if src is None:
        return False, None
    target_fs, target_dir = _filesystem(landing_dir.rstrip("/"))
    target_fs.create_dir(target_dir, recursive=True)
    tmp = f"{target_dir}/.{name}.{uuid.uuid4().hex}.tmp"
    size = 0
    with src, target_fs.open_output_stream(tmp, compression=None) as out:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                break
            out.write(chunk)
            size += len(chunk)
    # A connection that ends early looks like the end of the file.
    announced = getattr(src, "headers", {}).get("Content-Length")
    if announced is not None and int(announced) != size:
        target_fs.delete_file(tmp)
        return False, None
    target_fs.move(tmp, f"{target_dir}/{name}")
    return True, size


def _copy_batches(source_base: str, landing_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, *_copy_one(source_base, landing_dir, name)) for name in batch["file_name"]]
            yield pd.DataFrame(rows, columns=["file_name", "landed", "bytes"]).astype({"bytes": "Int64"})

    return run


def fetch_archives(
    spark: SparkSession,
    start: str | dt.date,
    end: str | dt.date,
    source_base: str,
    landing_dir: str,
    tasks: int | None = None,
) -> DataFrame:
    """Copy every manifest archive of ``[start, end]``; one status row per file.

    ``landed`` is false (and ``bytes`` NULL) when the source has no file.
    The copy runs when the returned DataFrame is evaluated, spread over
    ``tasks`` tasks (default: one per 24 files).
    """
    ship_package(spark)
    names = archive.manifest(spark, start, end).select("file_name")
    days = (as_date(end) - as_date(start)).days + 1
    return names.repartition(tasks or max(1, days)).mapInPandas(
        _copy_batches(source_base, landing_dir), STATUS_SCHEMA
    )
