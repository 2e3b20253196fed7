"""The warehouse models against their equivalent SQL, on clean and odd tables."""

import pytest

from repopulse.plans import models
from tests.helpers import assert_matches_sql, duck

CASES = [
    (models.daily_activity_job, models.DAILY_ACTIVITY_SQL),
    (models.daily_activity_all_types_job, models.DAILY_ACTIVITY_ALL_TYPES_SQL),
    (models.flat_events_job, models.FLAT_EVENTS_SQL),
    (models.repo_languages_job, models.REPO_LANGUAGES_SQL),
    (models.events_with_languages_job, models.EVENTS_WITH_LANGUAGES_SQL),
    (models.daily_language_activity_job, models.DAILY_LANGUAGE_ACTIVITY_SQL),
    (models.filter_event_types_job, models.FILTER_EVENT_TYPES_SQL),
    (models.route_by_type_job, models.ROUTE_BY_TYPE_SQL),
    (models.unique_violations_job, models.UNIQUE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = str(data_dir / folder)
    assert_matches_sql(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_keeps_a_row_from_the_earliest_file(spark, data_dir, folder):
    from tests.helpers import rows_of_spark

    tables_dir = str(data_dir / folder)
    con = duck(tables_dir)
    from tests.helpers import _norm

    candidates = {}
    for row in con.execute(models.DEDUP_CANDIDATES_SQL).fetchall():
        candidates.setdefault(row[0], set()).add(tuple(_norm(v) for v in row))
    got = rows_of_spark(models.dedup_events_job(spark, tables_dir))
    assert len(got) == len(candidates)
    for row in got:
        assert row in candidates[row[0]]
