"""Replacing partitions by rows of the same table, when the job is stopped at any step."""

import pytest
from pyspark.sql import functions as F

from repopulse.sinks import raw as raw_sink
from repopulse.sinks import tables as store
from tests import fixtures

STEPS = {
    "rows are stored": (store.fs, "mkdirs"),
    "old files go": (store, "_put_in_place"),
    "a day is emptied": (store, "empty_partition"),
}


def _erase(spark, path):
    return raw_sink.erase_rows(spark, path, F.col("actor.id").isin(2, 3, 11))


def _ids(spark, path):
    return sorted(int(r.id) for r in raw_sink.read_raw(spark, path).collect())


@pytest.mark.parametrize("step", STEPS)
def test_stopped_removal_is_completed(spark, workdir, monkeypatch, step):
    path = f"{workdir}/raw"
    rows = raw_sink.with_partitions(fixtures.archive_events(spark))
    raw_sink.load(spark, rows, path)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(*STEPS[step], stop)
        with pytest.raises(InterruptedError):
            _erase(spark, path)
    if step == "old files go":
        # The worst moment: a partition's old files are gone, the new ones not there yet.
        folder = spark.read.parquet(path).where("id = '1'").select(store.partition_folder(raw_sink.PARTITIONS)).first()
        store.fs.delete(spark, f"{path}/{folder[0]}")
        assert store.finish_replacements(spark, path) == 1
    _erase(spark, path)
    assert _ids(spark, path) == [1, 4, 5, 6, 7, 8, 9, 10, 12]
    assert store.finish_replacements(spark, path) == 0


def test_later_load_comes_after_the_stopped_replacement(spark, workdir, monkeypatch):
    path = f"{workdir}/raw"
    rows = raw_sink.with_partitions(fixtures.archive_events(spark, batches=(1,)))
    raw_sink.load(spark, rows, path)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_put_in_place", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _erase(spark, path)
    raw_sink.load(spark, rows, path)
    assert _ids(spark, path) == list(range(1, 10))
    assert store.finish_replacements(spark, path) == 0
