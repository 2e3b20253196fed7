"""Raw-table loads: replace, append and overwrite, with their audits."""

from pyspark.sql import functions as F

from repopulse.sinks import raw
from tests import fixtures
from tests.fixtures import day


def _batch(spark, batches=(1, 2)):
    return raw.with_partitions(fixtures.archive_events(spark, batches))


def _by_source_day(spark, path):
    return {r.source_date: r["count"] for r in raw.read_raw(spark, path).groupBy("source_date").count().collect()}


def test_replace_is_idempotent_and_keeps_other_days(spark, workdir):
    batch = _batch(spark)
    first = raw.load(spark, batch, workdir).collect()
    assert [r.total_rows for r in first][-1] == 12
    again = raw.load(spark, batch, workdir).collect()
    assert [r.total_rows for r in again][-1] == 12
    assert raw.read_raw(spark, workdir).count() == 12


def test_append_doubles_and_overwrite_keeps_last_batch(spark, workdir):
    day10 = _batch(spark).where(F.col("source_date") == F.lit(day("2020-03-10")))
    raw.load(spark, _batch(spark), workdir, raw.APPEND)
    audit = raw.load(spark, day10, workdir, raw.APPEND, source_days=["2020-03-10"]).collect()
    assert audit[0].batch_rows == 4 and audit[0].total_rows == 16
    assert _by_source_day(spark, workdir)[day("2020-03-10")] == 8
    raw.load(spark, day10, workdir, raw.OVERWRITE)
    assert _by_source_day(spark, workdir) == {day("2020-03-10"): 4}


def test_reload_moves_rows_between_event_days_and_empty_reload_clears(spark, workdir):
    raw.load(spark, _batch(spark), workdir)
    # The source day 2020-03-12 delivered a late row for the 10th; reloading
    # it without that row must remove the (10th, 12th) partition only.
    day12 = _batch(spark).where(
        (F.col("source_date") == F.lit(day("2020-03-12"))) & (F.col("id") != "12")
    )
    raw.load(spark, day12, workdir, source_days=["2020-03-12"])
    stored = raw.read_raw(spark, workdir)
    assert stored.where(F.col("id") == "12").count() == 0
    assert stored.where(F.col("event_date") == F.lit(day("2020-03-10"))).count() == 4
    raw.load(spark, day12.limit(0), workdir, source_days=["2020-03-12"])
    assert day("2020-03-12") not in _by_source_day(spark, workdir)
    assert raw.read_raw(spark, workdir).count() == 9
