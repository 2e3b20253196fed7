"""Erasing accounts, loading changed archives and widening the raw table, on small made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repopulse import schemas
from repopulse.operators import events
from repopulse.plans import warehouse as wh
from repopulse.plans.changed_archives import sync_changed_archives
from repopulse.plans.erasure import erase_accounts
from repopulse.plans.language_snapshot import apply_language_snapshot
from repopulse.plans.widen import widen_raw_table
from repopulse.sinks import raw as raw_sink
from tests import fixtures
from tests.fixtures import day


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_erased_accounts_leave_every_table(spark, workdir):
    rows, langs = fixtures.archive_events(spark), fixtures.repo_langs(spark)
    raw_path, root, other = f"{workdir}/raw", f"{workdir}/warehouse", f"{workdir}/other"
    raw_sink.load(spark, raw_sink.with_partitions(rows), raw_path)
    wh.build_warehouse(spark, events.create_events(rows), langs, root)
    # Account 11 has the only event of 12 March, account 3 only a push.
    got = _rows(erase_accounts(spark, raw_path, root, [2, 3, 11]))
    assert got == {(day("2020-03-10"), 3, 3, True), (day("2020-03-11"), 4, 5, False)}
    assert raw_sink.read_raw(spark, raw_path).count() == 9
    wh.build_warehouse(spark, events.create_events(rows.where("actor.id NOT IN (2, 3, 11)")), langs, other)
    for table in wh.TABLES:
        assert _rows(wh.read(spark, root, table)) == _rows(wh.read(spark, other, table))
    assert {r.recomputed for r in erase_accounts(spark, raw_path, root, [2, 999]).collect()} == {False}


def _archive(spark, **files):
    """Made-up Create events: file name -> days of March (None: no time)."""
    rows = [
        (f"{name}{i}", "CreateEvent", d and dt.datetime(2020, 3, d), (i, "a/x"), None, None, None, True, name)
        for name, days in files.items() for i, d in enumerate(days)
    ]
    return spark.createDataFrame(rows, schemas.ARCHIVE_EVENTS)


def _listing(spark, **versions):
    rows = [(name, size, dt.datetime(2020, 4, v)) for name, (size, v) in versions.items()]
    return spark.createDataFrame(rows, schemas.ARCHIVE_FILES)


def test_only_changed_archives_are_loaded(spark, workdir):
    first = _archive(spark, a=[1, 2], b=[2, None], c=[5])
    listed = _listing(spark, a=(9, 1), b=(9, 1), c=(9, 1))
    sync_changed_archives(spark, first, listed, workdir)
    # b moves its rows from 2 March and no day to 3 March; c is empty now.
    second = _archive(spark, a=[1, 2], b=[3, 3], c=[5])
    listed = _listing(spark, a=(9, 1), b=(9, 2), c=(0, 2))
    want = {(day("2020-03-01"), 1, 1), (day("2020-03-02"), 1, 1), (day("2020-03-03"), 2, 2)}
    got = _rows(sync_changed_archives(spark, second, listed, workdir))
    assert got == {(*r, r[0] != day("2020-03-01")) for r in want}
    assert _rows(sync_changed_archives(spark, second, listed, workdir)) == {(*r, False) for r in want}


WIDER = StructType([
    *schemas.EVENT.fields[:5],
    StructField("actor", StructType([*schemas.ACCOUNT.fields, StructField("display_login", StringType())])),
    schemas.EVENT["payload"],
])


def _lines(spark, *records):
    """Made-up records: (day of March, account)."""
    rows = [
        (day(f"2020-03-0{d}"), json.dumps({"id": str(i), "type": "PushEvent", "created_at": f"2020-03-0{d}T01:00:00Z",
                                           "actor": actor}))
        for i, (d, actor) in enumerate(records)
    ]
    return spark.createDataFrame(rows, "source_date date, line string")


def test_wider_schema_reaches_the_days_still_in_the_lake(spark, workdir):
    lines = _lines(spark, (1, {"id": 1, "display_login": "A"}), (2, {"id": 2, "display_login": "B"}), (2, None),
                   (2, {"id": 3}))
    widen_raw_table(spark, lines, workdir, schemas.EVENT)
    in_lake = lines.where(F.col("source_date") == F.lit(day("2020-03-02")))
    for _ in range(2):
        got = {r.id: r.actor and tuple(r.actor) for r in widen_raw_table(spark, in_lake, workdir, WIDER).collect()}
        assert got == {"0": (1, None, None), "1": (2, None, "B"), "2": None, "3": (3, None, None)}


def test_misfit_in_a_new_field_names_the_day_and_changes_nothing(spark, workdir):
    good = _lines(spark, (1, {"id": 1}), (2, {"id": 2, "display_login": 7}))
    widen_raw_table(spark, good, workdir, schemas.EVENT)
    with pytest.raises(Exception, match="2020-03-02"):
        widen_raw_table(spark, good, workdir, WIDER).collect()
    assert raw_sink.read_raw(spark, workdir).count() == 2


def test_new_snapshot_rewrites_only_days_of_changed_repositories(spark, workdir):
    create = events.create_events(fixtures.archive_events(spark))
    old = fixtures.repo_langs(spark)
    root, other = f"{workdir}/warehouse", f"{workdir}/other"
    wh.build_warehouse(spark, create, old, root)
    # The order of elements, repeats and elements without a name don't count; c/z and d/w change.
    new = [("a/x", ["C", "Python", "C", None]), ("b/y", ["Python"]), ("c/z", ["Go"]), ("g/t", ["Go"])]
    new = spark.createDataFrame([(n, [(lang, 1) for lang in langs]) for n, langs in new], schemas.REPO_LANGS)
    wh.build_warehouse(spark, create, new, other)
    want = _rows(wh.read(spark, other, wh.DAILY_LANGUAGE_ACTIVITY))
    assert _rows(apply_language_snapshot(spark, new, root)) == {(*r, r[0] != day("2020-03-12")) for r in want}
    assert _rows(wh.read(spark, root, wh.REPO_LANGUAGES)) == _rows(wh.read(spark, other, wh.REPO_LANGUAGES))
    assert _rows(apply_language_snapshot(spark, new, root)) == {(*r, False) for r in want}


def test_day_without_languages_left_is_emptied(spark, workdir):
    create = events.create_events(fixtures.archive_events(spark))
    wh.build_warehouse(spark, create, fixtures.repo_langs(spark), workdir)
    assert _rows(apply_language_snapshot(spark, fixtures.repo_langs(spark).limit(0), workdir)) == set()
