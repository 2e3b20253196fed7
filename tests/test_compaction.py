"""Merging small files of the raw table, and loading it batch by batch."""

import pytest

from repopulse.plans import compaction
from repopulse.sinks import fs
from repopulse.sinks import raw as raw_sink
from repopulse.sinks import tables as store
from repopulse.streaming import ingest
from tests import fixtures
from tests.helpers import rows_of_spark


def _small_files(spark, path, batches=3):
    rows = raw_sink.with_partitions(fixtures.archive_events(spark))
    for _ in range(batches):
        rows.coalesce(1).write.mode("append").partitionBy(*raw_sink.PARTITIONS).parquet(path)
    return rows_of_spark(raw_sink.read_raw(spark, path))


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def test_every_partition_gets_one_file_and_keeps_its_rows(spark, workdir):
    path = f"{workdir}/raw"
    rows = _small_files(spark, path)
    report = compaction.compact_raw_table(spark, path).collect()
    assert {(r.files_before, r.files_after) for r in report} == {(3, 1)}
    assert sum(r.rows for r in report) == len(rows)
    assert rows_of_spark(raw_sink.read_raw(spark, path)) == rows
    files = _files(spark, path)
    again = compaction.compact_raw_table(spark, path).collect()
    assert {(r.files_before, r.files_after) for r in again} == {(1, 1)}
    assert _files(spark, path) == files


def test_large_partitions_keep_several_files(spark, workdir):
    path = f"{workdir}/raw"
    rows = _small_files(spark, path, batches=6)
    size = max(r.bytes for r in compaction.partition_files(spark, path).collect())
    compaction.compact_raw_table(spark, path, target_bytes=size // 4)
    assert rows_of_spark(raw_sink.read_raw(spark, path)) == rows
    files = _files(spark, path)
    compaction.compact_raw_table(spark, path, target_bytes=size // 4)
    assert _files(spark, path) == files


@pytest.mark.parametrize("step", ["mkdirs", "_put_in_place"])
def test_a_stopped_run_is_completed(spark, workdir, monkeypatch, step):
    path = f"{workdir}/raw"
    rows = _small_files(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr(fs if step == "mkdirs" else store, step, lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_raw_table(spark, path)
    assert rows_of_spark(raw_sink.read_raw(spark, path)) == rows
    report = compaction.compact_raw_table(spark, path).collect()
    assert {r.files_after for r in report} == {1}
    assert rows_of_spark(raw_sink.read_raw(spark, path)) == rows


def test_a_batch_stopped_while_its_files_move_is_added_once(spark, workdir, monkeypatch):
    path, batches = f"{workdir}/raw", f"{workdir}/batches"
    rows = raw_sink.with_partitions(fixtures.archive_events(spark))
    rename, moved = fs.rename, []

    def stop_after_two(*args):
        if len(moved) == 2:
            raise InterruptedError
        moved.append(args)
        return rename(*args)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "rename", stop_after_two)
        with pytest.raises(InterruptedError):
            ingest.add_batch(rows, 0, path, batches)
    for _ in range(2):
        ingest.add_batch(rows, 0, path, batches)
        assert rows_of_spark(raw_sink.read_raw(spark, path)) == rows_of_spark(rows)
    ingest.add_batch(rows, 1, path, batches)
    assert raw_sink.read_raw(spark, path).count() == 2 * rows.count()
