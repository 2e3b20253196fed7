"""Plan shape and properties that must hold whatever the data."""

import pytest
from pyspark.sql import functions as F

from repopulse.operators import activity, events, languages
from repopulse.plans import models
from repopulse.plans import warehouse as wh
from repopulse.sources import tables
from tests import fixtures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_refresh_reads_only_partitions_from_the_mark(spark, workdir):
    raw = events.create_events(fixtures.archive_events(spark, (1, 2)))
    wh.refresh_events(spark, raw, workdir)
    source = wh._fact_source(spark, workdir, fixtures.day("2020-03-11"))
    plan = _plan(source)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2020-03-11" in plan


def test_scan_pushes_type_filter_and_prunes_columns(spark, data_dir):
    df = models.daily_activity_job(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert "EqualTo(type,CreateEvent)" in plan
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [models.daily_activity_job, models.daily_language_activity_job, models.events_with_languages_job],
)
def test_no_python_in_fact_plans(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_language_counts_never_exceed_day_total(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    create = events.create_events(tables.archive_events(spark, folder))
    daily = activity.daily_activity(create).select("report_date", F.col("active_repos_number").alias("total"))
    lang = activity.daily_language_activity(create, languages.repo_languages(tables.repo_langs(spark, folder)))
    joined = lang.join(daily, lang["report_date"].eqNullSafe(daily["report_date"]))
    assert joined.where(F.col("active_repos_number") > F.col("total")).count() == 0


def test_route_by_type_keeps_empty_datasets_and_rejects_unknown_modes(spark):
    loaded = fixtures.archive_events(spark, (1,))
    routed = events.route_by_type(loaded, ["CreateEvent", "createevent", "CreateEvent"])
    assert list(routed) == ["CreateEvent", "createevent"]
    assert routed["createevent"].count() == 0
    assert routed["createevent"].schema == loaded.schema
    summary = {r.type: r.events for r in events.routing_summary(loaded, ["CreateEvent", "createevent"]).collect()}
    assert summary == {"CreateEvent": 7, "createevent": 0}
    with pytest.raises(ValueError):
        events.route_by_type(loaded, ["CreateEvent"], output="gz")


def test_batches_in_order_then_repair_equal_full_build(spark, workdir):
    first = events.create_events(fixtures.archive_events(spark, (1,)))
    both = events.create_events(fixtures.archive_events(spark, (1, 2)))
    path = wh.table_path(workdir, wh.DAILY_ACTIVITY)
    wh.refresh_daily_activity(spark, first, path)
    wh.refresh_daily_activity(spark, both, path, since="2020-03-10")
    got = {tuple(r) for r in wh.read(spark, workdir, wh.DAILY_ACTIVITY).collect()}
    want = {tuple(r) for r in activity.daily_activity(both).collect()}
    assert got == want


def test_dedup_keeps_earliest_delivery(spark):
    from repopulse import schemas

    # Made-up deliveries of one event: hour 10 and hour 2 of the same day.
    rows = [
        ("7", "PushEvent", None, (1, "a/b"), None, (1, "u"), None, True, "2020-03-01-10.json.gz"),
        ("7", "PushEvent", None, (1, "a/b"), None, (1, "u"), None, True, "2020-03-01-2.json.gz"),
        ("8", "PushEvent", None, (1, "a/b"), None, (1, "u"), None, True, "2020-03-02-0.json.gz"),
    ]
    df = spark.createDataFrame(rows, schemas.ARCHIVE_EVENTS)
    kept = {r.id: r.source_file for r in events.dedup_events(df).collect()}
    assert kept == {"7": "2020-03-01-2.json.gz", "8": "2020-03-02-0.json.gz"}


def test_refresh_from_raw_table_prunes_old_event_days(spark, workdir):
    from repopulse.sinks import raw

    raw.load(spark, raw.with_partitions(fixtures.archive_events(spark, (1, 2))), workdir)
    stored = raw.read_raw(spark, workdir)
    recent = events.on_or_after(events.create_events(stored), "2020-03-11")
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert {r.id for r in recent.collect()} == {"5", "7", "8", "9", "10", "11"}
