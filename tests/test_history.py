"""Change points and repository names over time: against SQL and by hand."""

import datetime as dt

import pytest

from repopulse import schemas
from repopulse.reports import change_points as C
from repopulse.reports import repo_history as H
from tests.helpers import assert_matches_sql, duck

CASES = [
    (C.activity_change_points_job, C.ACTIVITY_CHANGE_POINTS_SQL),
    (H.repository_history_job, H.REPOSITORY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = str(data_dir / folder)
    assert_matches_sql(job(spark, tables_dir), duck(tables_dir), sql, rel=1e-6)


def _series(spark, **values):
    rows = [(name, dt.date(2020, 3, 1 + i), float(v)) for name, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "language_name string, report_date date, value double")


def test_step_constant_and_short_series(spark):
    series = _series(spark, step=[1, 1, 1, 5, 5, 5], flat=[0.1] * 6, short=[1, 2, 3], tied=[0, 0, 1, 0, 0])
    got = {r.language_name: tuple(r)[1:] for r in C.change_points(series, min_days=2).collect()}
    assert got["step"] == (dt.date(2020, 3, 4), 1.0, 5.0, 1.0)
    assert got["flat"] == got["short"] == (None,) * 4
    assert got["tied"][0] == dt.date(2020, 3, 3)


def test_names_return_change_case_and_share_a_moment(spark):
    # Made-up events of one repository: (time, name).
    names = [("01 00:00", "a/x"), ("01 09:00", "a/X"), ("01 09:00", "A/x"), ("02 00:00", "a/X"),
             ("03 00:00", "a/x"), ("03 00:00", "a/x")]
    rows = [(str(i), "PushEvent", dt.datetime.fromisoformat(f"2020-03-{t}"), (7, name), None, None, None, True, "")
            for i, (t, name) in enumerate(names)]
    langs = spark.createDataFrame([("a/x", [("C", 1), (None, 1)]), ("a/x", [("Ada", 1), ("C", 2)])], schemas.REPO_LANGS)
    history = H.repository_history(spark.createDataFrame(rows, schemas.ARCHIVE_EVENTS), langs)
    got = [(r.version, r.repo_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.languages)
           for r in history.orderBy("version").collect()]
    assert got == [(1, "a/x", 1, 1, ["Ada", "C"]), (2, "a/X", 1, 3, ["Ada", "C"]), (3, "a/x", 3, None, ["Ada", "C"])]
