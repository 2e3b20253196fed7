"""Activity reports against their equivalent SQL, plus checks without SQL."""

import numpy as np
import pytest

from repopulse.reports import activity as A
from tests.helpers import assert_matches_sql, duck

CASES = [
    (A.activity_shift_job, A.ACTIVITY_SHIFT_SQL),
    (A.weekday_activity_profile_job, A.WEEKDAY_ACTIVITY_PROFILE_SQL),
    (A.year_over_year_activity_job, A.YEAR_OVER_YEAR_ACTIVITY_SQL),
    (A.rolling_week_activity_job, A.ROLLING_WEEK_ACTIVITY_SQL),
    (A.weekly_activity_job, A.WEEKLY_ACTIVITY_SQL),
    (A.hourly_activity_job, A.HOURLY_ACTIVITY_SQL),
    (A.activity_anomaly_days_job, A.ACTIVITY_ANOMALY_DAYS_SQL),
    (A.event_type_daily_counts_job, A.EVENT_TYPE_DAILY_COUNTS_SQL),
    (A.event_type_mix_shift_job, A.EVENT_TYPE_MIX_SHIFT_SQL),
    (A.null_profile_daily_job, A.NULL_PROFILE_DAILY_SQL),
    (A.org_daily_activity_job, A.ORG_DAILY_ACTIVITY_SQL),
    (A.new_repositories_daily_job, A.NEW_REPOSITORIES_DAILY_SQL),
    (A.push_commit_volume_daily_job, A.PUSH_COMMIT_VOLUME_DAILY_SQL),
    (A.bot_activity_share_job, A.BOT_ACTIVITY_SHARE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = str(data_dir / folder)
    assert_matches_sql(job(spark, tables_dir), duck(tables_dir), sql, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_repos_within_five_percent(spark, data_dir, folder):
    tables_dir = str(data_dir / folder)
    con = duck(tables_dir)
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', created_at) AS DATE), count(DISTINCT repo.id) FROM archive_events "
        "WHERE type = 'CreateEvent' AND created_at IS NOT NULL GROUP BY 1").fetchall())
    got = {r.report_date: r.active_repos_estimate for r in A.approx_daily_active_repos_job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_trend_forecast_matches_least_squares(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    daily = A.observed_days(A._loaded(spark, tables_dir)).toPandas()
    daily["t"] = [(d - A.T.EPOCH_DAY).days for d in daily.report_date]
    daily["dow"] = [d.isoweekday() for d in daily.report_date]
    cut = A.T.as_date(A.DEFAULT_CUTOFF)
    fit = daily[daily.report_date < cut]
    design = lambda f: np.column_stack([np.ones(len(f)), f.t] + [(f.dow == k).astype(float) for k in range(2, 8)])
    coef = np.linalg.lstsq(design(fit), fit.active_repos_number.astype(float), rcond=None)[0]
    rest = daily[daily.report_date >= cut].sort_values("report_date")
    want = design(rest) @ coef
    got = A.activity_trend_forecast_job(spark, tables_dir).orderBy("report_date").toPandas()
    assert list(got.report_date) == list(rest.report_date)
    assert np.allclose(got.predicted, want, rtol=1e-6, atol=1e-6)
    assert np.allclose(got.residual, rest.active_repos_number - want, rtol=1e-6, atol=1e-6)
