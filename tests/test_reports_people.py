"""Language learners and activity with subtotals."""

import datetime as dt

import pytest

from repopulse import schemas
from repopulse.reports import learners, rollup
from tests.helpers import assert_matches_sql, duck

CASES = [
    (rollup.activity_rollup_job, rollup.ACTIVITY_ROLLUP_SQL),
    (learners.new_language_learners_job, learners.NEW_LANGUAGE_LEARNERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = str(data_dir / folder)
    assert_matches_sql(job(spark, tables_dir), duck(tables_dir), sql, rel=1e-6)


def _events(spark, *rows):
    """Made-up events: (type, repository, account, month of 2020)."""
    return spark.createDataFrame([
        (str(i), kind, dt.datetime(2020, month, 3), repo and (repo, f"r{repo}"), None, None if actor is None else (actor, "u"), None, True, "f")
        for i, (kind, repo, actor, month) in enumerate(rows)
    ], schemas.ARCHIVE_EVENTS)


def test_a_language_is_learnt_once_and_never_in_the_first_month(spark):
    events = _events(spark, ("PushEvent", 1, 7, 1), ("PushEvent", 2, 7, 2), ("PushEvent", 2, 7, 3), ("CreateEvent", 2, 8, 2), ("WatchEvent", 2, 9, 1))
    named = spark.createDataFrame([("r1", "C"), ("r2", "Rust")], "repo_name string, language_name string")
    rows = {(r.month.month, r.language_name): (r.active_accounts, r.learners) for r in learners.new_language_learners(events, named).collect()}
    assert rows == {(1, "C"): (1, 0), (2, "Rust"): (2, 1), (3, "Rust"): (1, 0)}
