"""Repositories gained, kept and lost, answered from stored daily sketches."""

import datetime as dt

from pyspark.sql import functions as F

from repopulse.reports import turnover as U
from tests import fixtures
from tests.fixtures import day
from tests.helpers import duck, rows_of_spark, rows_of_sql


def test_months_match_exact_counts(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    got = rows_of_spark(U.repo_turnover_job(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), U.EXACT_REPO_TURNOVER_SQL)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for found, exact in zip(got, want):
        assert all(abs(a - b) <= 0.02 * sum(exact[2:]) for a, b in zip(found[2:], exact[2:]))


def test_any_periods_after_a_day_is_stored_again(spark, workdir):
    U.store_summaries(spark, fixtures.archive_events(spark, batches=(1,)), workdir)
    late = fixtures.archive_events(spark).where("created_at >= '2020-03-11'")
    U.store_summaries(spark, late, workdir)
    first, second, empty = (day("2020-03-10"),) * 2, (day("2020-03-11"), day("2020-03-12")), (day("2020-05-01"),) * 2
    got = {tuple(r) for r in U.turnover(U.read_summaries(spark, workdir), [(first, second), (first, empty)]).collect()}
    # 10, 20 and 30 on the first day; 40 joins them on the next two.
    assert got == {(first[0], second[0], 3.0, 1.0, 0.0), (first[0], empty[0], 0.0, 0.0, 3.0)}


def test_estimates_stay_close_beyond_the_sketch_size(spark):
    def active(start, end, date):
        return spark.range(start, end).select(
            F.struct("id").alias("repo"), F.lit(dt.datetime.fromisoformat(date)).alias("created_at")
        )

    sketches = U.daily_summaries(active(0, 400_000, "2020-01-05").union(active(300_000, 600_000, "2020-02-05")))
    (row,) = U.turnover(sketches, U.month_pairs(sketches)).collect()
    assert all(abs(a - b) <= 12_000 for a, b in zip(row[2:], (100_000, 200_000, 300_000)))


def test_no_events_give_no_pairs(spark, workdir):
    U.store_summaries(spark, fixtures.archive_events(spark).limit(0), workdir)
    summaries = U.read_summaries(spark, workdir)
    assert U.turnover(summaries, U.month_pairs(summaries)).collect() == []
