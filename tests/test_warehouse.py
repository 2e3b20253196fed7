"""Full builds, incremental refreshes and repairs on the hand-worked fixture."""

from pyspark.sql import functions as F

from repopulse.operators import events
from repopulse.plans import warehouse as wh
from tests import fixtures
from tests.fixtures import day


def _facts(spark, root):
    daily = {
        r.report_date: (r.active_repos_number, r.create_events_number)
        for r in wh.read(spark, root, wh.DAILY_ACTIVITY).collect()
    }
    lang = {
        (r.report_date, r.language_name): r.active_repos_number
        for r in wh.read(spark, root, wh.DAILY_LANGUAGE_ACTIVITY).collect()
    }
    return daily, lang


BATCH1_DAILY = {day("2020-03-10"): (2, 3), day("2020-03-11"): (3, 4)}
BATCH1_LANG = {
    (day("2020-03-10"), "C"): 1, (day("2020-03-10"), "Python"): 1,
    (day("2020-03-11"), "Python"): 1, (day("2020-03-11"), "Rust"): 0,
}
INCREMENTAL_DAILY = {day("2020-03-10"): (2, 3), day("2020-03-11"): (4, 5), day("2020-03-12"): (1, 1)}
INCREMENTAL_LANG = {
    **BATCH1_LANG, (day("2020-03-12"), "C"): 1, (day("2020-03-12"), "Python"): 1,
}
FULL_DAILY = {day("2020-03-10"): (3, 4), day("2020-03-11"): (4, 5), day("2020-03-12"): (1, 1)}
FULL_LANG = {
    (day("2020-03-10"), "C"): 1, (day("2020-03-10"), "Python"): 2,
    (day("2020-03-11"), "Python"): 1, (day("2020-03-11"), "Rust"): 0,
    (day("2020-03-12"), "C"): 1, (day("2020-03-12"), "Python"): 1,
}


def test_build_batch1(spark, workdir):
    raw = events.create_events(fixtures.archive_events(spark, batches=(1,)))
    summary = {r.table_name: r for r in wh.build_warehouse(spark, raw, fixtures.repo_langs(spark), workdir).collect()}
    assert summary["flat_events"].rows == 7
    assert summary["flat_events"].duplicate_ids == 0
    assert summary["repo_languages"].rows == 5
    assert summary["repo_languages"].duplicate_ids is None
    assert _facts(spark, workdir) == (BATCH1_DAILY, BATCH1_LANG)


def test_incremental_then_rerun_then_repair(spark, workdir):
    langs = fixtures.repo_langs(spark)
    wh.build_warehouse(spark, events.create_events(fixtures.archive_events(spark, (1,))), langs, workdir)
    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    first = {r.table_name: r.rows for r in wh.refresh_warehouse(spark, both, langs, workdir).collect()}
    assert first["flat_events"] == 9
    assert _facts(spark, workdir) == (INCREMENTAL_DAILY, INCREMENTAL_LANG)
    again = {r.table_name: r.rows for r in wh.refresh_warehouse(spark, both, langs, workdir).collect()}
    assert again == first
    assert _facts(spark, workdir) == (INCREMENTAL_DAILY, INCREMENTAL_LANG)
    # Repairing from the first day picks up the late row.
    wh.refresh_daily_activity(spark, both, wh.table_path(workdir, wh.DAILY_ACTIVITY), since="2020-03-10")
    assert _facts(spark, workdir)[0] == FULL_DAILY


def test_full_build_both_batches(spark, workdir):
    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    wh.build_warehouse(spark, both, fixtures.repo_langs(spark), workdir)
    assert wh.read(spark, workdir, wh.FLAT_EVENTS).count() == 10
    assert _facts(spark, workdir) == (FULL_DAILY, FULL_LANG)


def test_all_types_counts_creates_among_events(spark, workdir):
    from repopulse.operators.activity import daily_activity

    rows = {r.report_date: (r.active_repos_number, r.create_events_number)
            for r in daily_activity(fixtures.archive_events(spark, (1,))).collect()}
    assert rows == {day("2020-03-10"): (3, 3), day("2020-03-11"): (3, 4)}


def test_recomputed_day_without_rows_is_removed(spark, workdir):
    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    path = wh.table_path(workdir, wh.DAILY_ACTIVITY)
    wh.full_refresh_daily_activity(spark, both, path)
    reduced = both.where(F.to_date("created_at") != F.lit(day("2020-03-11")))
    wh.refresh_daily_activity(spark, reduced, path, since="2020-03-11")
    stored = {r.report_date for r in wh.read(spark, workdir, wh.DAILY_ACTIVITY).collect()}
    assert stored == {day("2020-03-10"), day("2020-03-12")}


def test_descriptions_are_stored(spark, workdir):
    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    path = wh.table_path(workdir, wh.DAILY_ACTIVITY)
    wh.full_refresh_daily_activity(spark, both, path, catalog_name="described_daily_activity")
    schema = spark.read.parquet(path).schema
    assert "comment" in schema["active_repos_number"].metadata
    table = spark.catalog.getTable("described_daily_activity")
    assert table.description == wh.TABLE_DESCRIPTIONS[wh.DAILY_ACTIVITY]


def test_shift_analyses_on_the_full_build(spark, workdir):
    from repopulse.reports.activity import activity_shift
    from repopulse.reports.languages import language_shift

    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    wh.build_warehouse(spark, both, fixtures.repo_langs(spark), workdir)
    daily = wh.read(spark, workdir, wh.DAILY_ACTIVITY)
    shift = {r.period: (r.days, r.mean_active_repos, r.mean_create_events)
             for r in activity_shift(daily, "2020-03-11").collect()}
    assert shift == {"before": (1, 3.0, 4.0), "after": (2, 2.5, 3.0)}
    rows = language_shift(wh.read(spark, workdir, wh.DAILY_LANGUAGE_ACTIVITY), daily, "2020-03-11").collect()
    assert [(r.language_name, r.before, r.after, r.growth) for r in rows] == [
        ("C", 1.0, 0.5, -0.5), ("Python", 2.0, 1.0, -0.5), ("Rust", 0.0, 0.0, None),
    ]


def test_flat_refresh_records_uniqueness(spark, workdir):
    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    wh.refresh_events(spark, both, workdir, check=True)
    wh.refresh_events(spark, both, workdir, check=True)
    checked = spark.read.parquet(wh.table_path(workdir, "quality_checks")).collect()
    assert [(r.table_name, r.violations) for r in checked] == [("flat_events", 0)]
    assert wh.read(spark, workdir, wh.FLAT_EVENTS).count() == 10
