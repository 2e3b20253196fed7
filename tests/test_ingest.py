"""Loading archive days again: other types, vanished types, more fields, the whole path."""

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from repopulse import schemas
from repopulse.plans import ingest
from repopulse.plans.source_to_facts import read_facts, source_to_facts
from repopulse.sinks import raw

DAY = "2020-03-02"


def _archives(folder, types):
    """24 made-up hourly archives with one event of each type at noon."""
    Path(folder).mkdir(exist_ok=True)
    for hour in range(24):
        events = [{"id": str(i), "type": t, "created_at": f"{DAY}T12:00:00Z", "repo": {"id": i, "name": "a/x"},
                   "note": "n"} for i, t in enumerate(types)] if hour == 12 else []
        text = "".join(json.dumps(e) + "\n" for e in events)
        (Path(folder) / f"{DAY}-{hour}.json.gz").write_bytes(gzip.compress(text.encode()))
    return str(folder)


@pytest.fixture()
def run(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "lake", "raw", "state")]

    def load(types, **options):
        status = ingest.ingest_days(spark, *paths, DAY, DAY, types, **options).first().status
        return status, sorted(r.type for r in raw.read_raw(spark, paths[2]).collect())

    return load


def test_a_load_of_other_types_is_not_skipped(run, tmp_path):
    _archives(tmp_path / "landing", ["CreateEvent", "PushEvent"])
    assert run(["CreateEvent"]) == ("loaded", ["CreateEvent"])
    assert run(["CreateEvent"]) == ("skipped", ["CreateEvent"])
    assert run(["PushEvent"]) == ("loaded", ["PushEvent"])
    assert run(["CreateEvent"]) == ("loaded", ["CreateEvent"])


@pytest.mark.parametrize("types", [["CreateEvent"], None])
def test_a_day_that_loses_its_lines_loses_its_rows(run, tmp_path, types):
    _archives(tmp_path / "landing", ["CreateEvent"])
    assert run(types) == ("loaded", ["CreateEvent"])
    _archives(tmp_path / "landing", ["PushEvent"] if types else [])
    assert run(types, resume=False) == ("loaded", [])


def test_whole_path_with_one_more_field(spark, tmp_path):
    source = _archives(tmp_path / "source", ["CreateEvent", "CreateEvent", "PushEvent"])
    langs = spark.createDataFrame([("a/x", [("C", 1)])], schemas.REPO_LANGS)
    wider = StructType([*schemas.EVENT.fields, StructField("note", StringType())])
    target = str(tmp_path / "warehouse")
    want = {("activity", None, 2, 2), ("language", "C", 2, None)}
    for status in ("loaded", "skipped"):
        report = source_to_facts(spark, source, target, langs, DAY, "2020-03-03", schema=wider)
        assert [r.status for r in report.orderBy("source_date").collect()] == [status, "failed"]
        facts = read_facts(spark, target).collect()
        assert {r.report_date for r in facts} == {dt.date(2020, 3, 2)}
        assert {(r.fact, r.language_name, r.active_repos_number, r.create_events_number) for r in facts} == want
    assert {r.note for r in raw.read_raw(spark, f"{target}/raw_events", wider).collect()} == {"n"}
