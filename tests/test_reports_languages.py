"""Language reports against their equivalent SQL."""

import pytest

from repopulse import schemas
from repopulse.reports import languages as L
from tests.helpers import assert_matches_sql, duck, rows_of_spark

CASES = [
    (L.language_shift_job, L.LANGUAGE_SHIFT_SQL),
    (L.language_share_daily_job, L.LANGUAGE_SHARE_DAILY_SQL),
    (L.language_trend_slopes_job, L.LANGUAGE_TREND_SLOPES_SQL),
    (L.monthly_language_activity_job, L.MONTHLY_LANGUAGE_ACTIVITY_SQL),
    (L.top_languages_by_period_job, L.TOP_LANGUAGES_BY_PERIOD_SQL),
    (L.language_cooccurrence_job, L.LANGUAGE_COOCCURRENCE_SQL),
    (L.language_name_variants_job, L.LANGUAGE_NAME_VARIANTS_SQL),
    (L.language_bytes_share_job, L.LANGUAGE_BYTES_SHARE_SQL),
    (L.unmatched_language_repos_job, L.UNMATCHED_LANGUAGE_REPOS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = str(data_dir / folder)
    assert_matches_sql(job(spark, tables_dir), duck(tables_dir), sql, rel=1e-6)


def test_language_shift_order(spark, data_dir):
    rows = L.language_shift_job(spark, str(data_dir / "odd")).collect()
    keys = [(r.growth is None, -(r.growth or 0.0), r.language_name) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_language_activity_within_five_percent(spark, data_dir, folder):
    from repopulse.plans import models

    tables_dir = str(data_dir / folder)
    exact = {(r[0], r[1]): r[2] for r in rows_of_spark(models.daily_language_activity_job(spark, tables_dir)) if r[0]}
    got = {(r.report_date, r.language_name): r.active_repos_estimate
           for r in L.approx_daily_language_activity_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_name_variants_ignore_tabs_around_a_name(spark):
    langs = spark.createDataFrame([("a/x", [("C", 1)]), ("b/y", [("\tc ", 1)]), ("c/z", [("Ada", 1)])], schemas.REPO_LANGS)
    got = {(r.canonical, r.language_name) for r in L.language_name_variants(langs).collect()}
    assert got == {("c", "C"), ("c", "\tc ")}
