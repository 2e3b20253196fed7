"""Activity over time: daily, hourly and weekly curves, shifts around a
cutoff date, anomalies and trend departures.

Series reports (shift, weekday profile, anomalies, trend) start from the
daily activity fact, whose size is the number of days, not of events; the
event-level reports aggregate events directly with map-side partial
aggregation, so a hot repository or actor never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.functions import time as T
from repopulse.operators import activity, events
from repopulse.sources import tables

DEFAULT_CUTOFF = "2020-03-15"
BEFORE, AFTER = "before", "after"


def observed_days(events_df: DataFrame) -> DataFrame:
    """Daily activity of Create events, without the NULL day."""
    return activity.daily_activity(events.create_events(events_df)).where(F.col("report_date").isNotNull())


def period(day_col: str, cutoff: str | dt.date) -> F.Column:
    return F.when(F.col(day_col) < F.lit(T.as_date(cutoff)), F.lit(BEFORE)).otherwise(F.lit(AFTER))


def activity_shift(daily: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Observed days and mean daily activity before and after ``cutoff``."""
    return daily.groupBy(period("report_date", cutoff).alias("period")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("active_repos_number").alias("mean_active_repos"),
        F.avg("create_events_number").alias("mean_create_events"),
    )


def weekday_activity_profile(daily: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Mean daily activity per ISO weekday (1 = Monday), before and after."""
    return daily.groupBy(
        period("report_date", cutoff).alias("period"),
        (F.weekday("report_date") + 1).alias("weekday"),
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("active_repos_number").alias("mean_active_repos"),
        F.avg("create_events_number").alias("mean_create_events"),
    )


def year_over_year(daily: DataFrame, year: int = 2020, prior: int = 2019) -> DataFrame:
    """Each day of ``year`` against the same calendar day of ``prior``."""
    current = daily.where(
        (F.year("report_date") == year)
        & ~((F.month("report_date") == 2) & (F.dayofmonth("report_date") == 29))
    ).select(
        "report_date",
        F.make_date(F.lit(prior), F.month("report_date"), F.dayofmonth("report_date")).alias("prior_date"),
        F.col("active_repos_number").alias("active_2020"),
        F.col("create_events_number").alias("creates_2020"),
    )
    earlier = daily.select(
        F.col("report_date").alias("prior_date"),
        F.col("active_repos_number").alias("active_2019"),
        F.col("create_events_number").alias("creates_2019"),
    )
    return current.join(earlier, "prior_date", "left").select(
        "report_date", "prior_date", "active_2020", "active_2019", "creates_2020", "creates_2019",
        F.try_divide(F.col("active_2020").cast("double"), F.col("active_2019")).alias("active_ratio"),
    )


def day_spine(days: DataFrame, day_col: str = "report_date") -> DataFrame:
    """Every date from the first to the last date of ``days``."""
    bounds = days.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(day_col))


def rolling_week(create: DataFrame, width: int = 7) -> DataFrame:
    """Distinct repositories and events over the trailing ``width`` days.

    Events are first reduced to one row per day and repository; each is
    copied into the ``width`` windows that contain it, so the window counts
    are exact distinct counts and the fan-out is bounded by ``width``.
    """
    day_repos = create.where(F.col("created_at").isNotNull()).groupBy(
        T.day("created_at").alias("d"), F.col("repo.id").alias("repo_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    windows = (
        day_repos.select(F.explode(F.sequence("d", F.date_add("d", width - 1))).alias("report_date"), "repo_id", "n")
        .groupBy("report_date", "repo_id").agg(F.sum("n").alias("n"))
        .groupBy("report_date").agg(F.count("repo_id").alias("repos"), F.sum("n").alias("n"))
    )
    # One entry per day; the last day with events is followed by width - 1 more windows.
    found = windows.agg(
        F.min("report_date").alias("first"), F.date_sub(F.max("report_date"), width - 1).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("report_date", F.struct("repos", "n")))).alias("counts"),
    )
    return found.select(F.explode(F.sequence("first", "last")).alias("report_date"), "counts").select(
        "report_date",
        F.coalesce(F.col("counts")[F.col("report_date")]["repos"], F.lit(0)).cast("bigint").alias("active_repos_7d"),
        F.coalesce(F.col("counts")[F.col("report_date")]["n"], F.lit(0)).cast("bigint").alias("create_events_7d"),
    )


def weekly_activity(create: DataFrame) -> DataFrame:
    """Per ISO week: distinct repositories, events and days with events.

    Events are reduced to one row per week and repository, with one bit for
    each weekday seen.
    """
    weekday_bit = F.expr("shiftleft(1, weekday(created_at))")
    return (
        create.where(F.col("created_at").isNotNull())
        .groupBy(T.week_start("created_at").alias("week_start"), F.col("repo.id").alias("repo_id"))
        .agg(F.count(F.lit(1)).alias("events"), F.bit_or(weekday_bit).alias("weekdays"))
        .groupBy("week_start")
        .agg(
            F.count("repo_id").alias("active_repos_number"),
            F.sum("events").alias("create_events_number"),
            F.bit_count(F.bit_or("weekdays")).cast("bigint").alias("days_observed"),
        )
    )


def hourly_activity(loaded: DataFrame) -> DataFrame:
    """Per UTC hour: all events, Create events and distinct repositories."""
    return (
        loaded.where(F.col("created_at").isNotNull())
        .groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("type") == events.CREATE_EVENT).cast("bigint").alias("create_events"),
            F.count_distinct("repo.id").alias("active_repos"),
        )
    )


def anomaly_days(daily: DataFrame, threshold: float = 3.0, history: int = 28) -> DataFrame:
    """Days whose active repositories depart from the trailing ``history`` days.

    Dates between the first and last observed day without activity count as
    0.  The window runs over the day series (one row per date).
    """
    spine = day_spine(daily).join(daily.select("report_date", "active_repos_number"), "report_date", "left")
    x = F.coalesce("active_repos_number", F.lit(0)).cast("bigint")
    w = Window.orderBy("report_date").rowsBetween(-history, -1)
    scored = spine.select(
        "report_date",
        x.alias("active_repos_number"),
        F.avg(x).over(w).alias("trailing_mean"),
        F.stddev_pop(x).over(w).alias("trailing_std"),
        F.count(F.lit(1)).over(w).alias("history_days"),
    ).withColumn(
        "z",
        F.when(F.col("trailing_std") != 0,
               (F.col("active_repos_number") - F.col("trailing_mean")) / F.col("trailing_std")),
    )
    return scored.where((F.col("history_days") >= history) & (F.abs("z") >= threshold)).select(
        "report_date", "active_repos_number", "trailing_mean", "trailing_std", "z"
    )


def _trend_features(day_col: str) -> list[F.Column]:
    """Intercept, elapsed days, and one indicator per ISO weekday 2..7."""
    iso = F.weekday(day_col) + 1
    return [F.lit(1.0), T.days_since_epoch(day_col).cast("double")] + [
        F.when(iso == k, 1.0).otherwise(0.0) for k in range(2, 8)
    ]


def trend_forecast(daily: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Fit y = a + b*t + weekday effects on days before ``cutoff`` by least
    squares, then report actual, predicted and residual from ``cutoff`` on.

    The normal equations are summed by Spark (an 8 x 8 matrix, whatever the
    number of days); only that matrix reaches the driver to be solved.
    """
    cut = F.lit(T.as_date(cutoff))
    feats = _trend_features("report_date")
    y = F.col("active_repos_number").cast("double")
    k = len(feats)
    sums = [F.sum(feats[i] * feats[j]) for i in range(k) for j in range(k)] + [F.sum(feats[i] * y) for i in range(k)]
    row = daily.where(F.col("report_date") < cut).agg(*sums).first()
    values = np.array([0.0 if v is None else float(v) for v in row])
    xtx = values[: k * k].reshape(k, k)
    xty = values[k * k:]
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0] if xtx.any() else np.full(k, np.nan)
    predicted = sum((F.lit(float(c)) * f for c, f in zip(coef, feats)), F.lit(0.0))
    return daily.where(F.col("report_date") >= cut).select(
        "report_date",
        F.col("active_repos_number").alias("actual"),
        predicted.alias("predicted"),
        (F.col("active_repos_number") - predicted).alias("residual"),
    )


def approx_distinct(column: str, precision: int = 14) -> Column:
    """HyperLogLog estimate of distinct values: about 1% standard error with
    2 ** 14 registers, and exact for small groups; 0 without any value."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)), F.lit(0)).cast("double")


def approx_daily_active_repos(create: DataFrame) -> DataFrame:
    """Estimate of distinct repositories per day, for inputs where exact
    distinct counts are too costly."""
    return (
        create.where(F.col("created_at").isNotNull())
        .groupBy(T.day("created_at").alias("report_date"))
        .agg(approx_distinct("repo.id").alias("active_repos_estimate"))
    )


def event_type_daily_counts(loaded: DataFrame) -> DataFrame:
    """Per day and type: events, distinct repositories, distinct actors.

    Repeats of a repository and account are collapsed before the distinct
    counts, which copy each row they read.
    """
    pairs = loaded.groupBy(
        T.day("created_at").alias("report_date"), "type",
        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("report_date", "type").agg(
        F.sum("n").alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("actor_id").alias("actors"),
    )


def event_type_mix_shift(loaded: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Each type's share of all events before and after ``cutoff``."""
    base = loaded.where(F.col("type").isNotNull() & F.col("created_at").isNotNull())
    before = T.day("created_at") < F.lit(T.as_date(cutoff))
    per_type = base.groupBy("type").agg(
        F.count_if(before).alias("nb"), F.count_if(~before).alias("na")
    )
    # One row per event type: the window totals a handful of rows.
    w = Window.partitionBy(F.lit(0))
    shares = per_type.select(
        "type",
        F.try_divide(F.col("nb").cast("double"), F.sum("nb").over(w)).alias("share_before"),
        F.try_divide(F.col("na").cast("double"), F.sum("na").over(w)).alias("share_after"),
    )
    return shares.withColumn("change", F.col("share_after") - F.col("share_before"))


def null_profile_daily(loaded: DataFrame) -> DataFrame:
    """Per day: rows and missing values in the key fields."""
    return loaded.groupBy(T.day("created_at").alias("report_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("type").isNull()).cast("bigint").alias("null_type"),
        F.count_if(F.col("repo").isNull()).cast("bigint").alias("null_repo"),
        F.count_if(F.col("repo.id").isNull()).cast("bigint").alias("null_repo_id"),
        F.count_if(F.col("org").isNull()).cast("bigint").alias("null_org"),
        F.count_if(F.col("actor").isNull()).cast("bigint").alias("null_actor"),
    )


def org_daily_activity(create: DataFrame) -> DataFrame:
    """Per day and organisation: Create events and distinct repositories."""
    return (
        create.where(F.col("created_at").isNotNull() & F.col("org.id").isNotNull())
        .groupBy(T.day("created_at").alias("report_date"), F.col("org.id").alias("org_id"))
        .agg(F.count(F.lit(1)).alias("create_events"), F.count_distinct("repo.id").alias("active_repos"))
    )


def new_repositories_daily(create: DataFrame) -> DataFrame:
    """Per day: repositories created versus branch and tag creations.

    ``ref_type`` is read from the payload only when it is a JSON string.
    """
    ref_type = J.json_field("payload", "ref_type", "STRING")
    rows = create.where(F.col("created_at").isNotNull()).select(
        T.day("created_at").alias("report_date"), F.col("repo.id").alias("repo_id"), ref_type.alias("ref_type")
    )
    known = F.col("ref_type").isin("repository", "branch", "tag")
    return rows.groupBy("report_date").agg(
        F.count_distinct(F.when(F.col("ref_type") == "repository", F.col("repo_id"))).alias("new_repos"),
        F.count_if(F.col("ref_type") == "branch").cast("bigint").alias("branch_creates"),
        F.count_if(F.col("ref_type") == "tag").cast("bigint").alias("tag_creates"),
        F.count_if(~F.coalesce(known, F.lit(False))).cast("bigint").alias("other_creates"),
    )


def push_commit_volume_daily(loaded: DataFrame) -> DataFrame:
    """Per day: distinct pushes, the commits they carry, pushing repositories.

    A push delivered twice counts once, with its largest ``size``.
    """
    pushes = loaded.where((F.col("type") == "PushEvent") & F.col("created_at").isNotNull()).select(
        T.day("created_at").alias("report_date"), "id", F.col("repo.id").alias("repo_id"),
        J.json_field("payload", "size", "BIGINT").alias("size"),
    )
    per_push = pushes.where(F.col("id").isNotNull()).groupBy("report_date", "id").agg(F.max("size").alias("size"))
    volume = per_push.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("pushes"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("commits")
    )
    repos = pushes.groupBy("report_date").agg(F.count_distinct("repo_id").alias("pushing_repos"))
    return repos.join(volume, "report_date", "left").select(
        "report_date",
        F.coalesce("pushes", F.lit(0)).cast("bigint").alias("pushes"),
        F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits"),
        "pushing_repos",
    )


def is_bot(login: str | F.Column = "actor.login") -> F.Column:
    """Bot accounts have logins ending in ``[bot]`` (case-sensitive)."""
    return F.coalesce(F.col(login).endswith("[bot]") if isinstance(login, str) else login.endswith("[bot]"), F.lit(False))


def bot_activity_share(loaded: DataFrame) -> DataFrame:
    """Per day: share of events by bots, and repositories only bots touched."""
    per_repo = (
        loaded.where(F.col("created_at").isNotNull())
        .groupBy(T.day("created_at").alias("report_date"), F.col("repo.id").alias("repo_id"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_bot()).alias("b"),
            F.bool_and(is_bot()).alias("only_bots"),
        )
    )
    return per_repo.groupBy("report_date").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum("b").cast("bigint").alias("bot_events"),
        (F.sum("b") / F.sum("n")).alias("bot_share"),
        F.count_if(F.col("repo_id").isNotNull() & F.col("only_bots")).cast("bigint").alias("repos_bot_only"),
    )


# Runners over the tables in a folder -------------------------------------------------


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.archive_events(spark, tables_dir)


def activity_shift_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return activity_shift(observed_days(_loaded(spark, tables_dir)), cutoff)


def weekday_activity_profile_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return weekday_activity_profile(observed_days(_loaded(spark, tables_dir)), cutoff)


def year_over_year_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_over_year(observed_days(_loaded(spark, tables_dir)))


def rolling_week_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_week(events.create_events(_loaded(spark, tables_dir)))


def weekly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_activity(events.create_events(_loaded(spark, tables_dir)))


def hourly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_activity(_loaded(spark, tables_dir))


def activity_anomaly_days_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    return anomaly_days(observed_days(_loaded(spark, tables_dir)), threshold)


def activity_trend_forecast_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return trend_forecast(observed_days(_loaded(spark, tables_dir)), cutoff)


def approx_daily_active_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_repos(events.create_events(_loaded(spark, tables_dir)))


def event_type_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_type_daily_counts(_loaded(spark, tables_dir))


def event_type_mix_shift_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return event_type_mix_shift(_loaded(spark, tables_dir), cutoff)


def null_profile_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile_daily(_loaded(spark, tables_dir))


def org_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_daily_activity(events.create_events(_loaded(spark, tables_dir)))


def new_repositories_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_repositories_daily(events.create_events(_loaded(spark, tables_dir)))


def push_commit_volume_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return push_commit_volume_daily(_loaded(spark, tables_dir))


def bot_activity_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_activity_share(_loaded(spark, tables_dir))


# Equivalent SQL over views named after the tables ------------------------------------

_DAILY = """
daily AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date,
                 count(DISTINCT repo.id) AS a, count(*) AS n
          FROM archive_events WHERE type = 'CreateEvent' AND created_at IS NOT NULL GROUP BY 1)
"""
_SPINE = """
span AS (SELECT min(report_date) AS lo, max(report_date) AS hi FROM daily),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date FROM span)
"""

ACTIVITY_SHIFT_SQL = f"""
WITH {_DAILY}
SELECT CASE WHEN report_date < DATE '{DEFAULT_CUTOFF}' THEN 'before' ELSE 'after' END AS period,
       CAST(count(*) AS BIGINT) AS days, avg(a) AS mean_active_repos, avg(n) AS mean_create_events
FROM daily GROUP BY 1
"""

WEEKDAY_ACTIVITY_PROFILE_SQL = f"""
WITH {_DAILY}
SELECT CASE WHEN report_date < DATE '{DEFAULT_CUTOFF}' THEN 'before' ELSE 'after' END AS period,
       CAST(isodow(report_date) AS INTEGER) AS weekday,
       CAST(count(*) AS BIGINT) AS days, avg(a) AS mean_active_repos, avg(n) AS mean_create_events
FROM daily GROUP BY 1, 2
"""

YEAR_OVER_YEAR_ACTIVITY_SQL = f"""
WITH {_DAILY}
SELECT d.report_date, make_date(2019, month(d.report_date), day(d.report_date)) AS prior_date,
       CAST(d.a AS BIGINT) AS active_2020, CAST(p.a AS BIGINT) AS active_2019,
       CAST(d.n AS BIGINT) AS creates_2020, CAST(p.n AS BIGINT) AS creates_2019,
       CASE WHEN p.a > 0 THEN d.a / p.a END AS active_ratio
FROM daily d LEFT JOIN daily p ON p.report_date = make_date(2019, month(d.report_date), day(d.report_date))
WHERE year(d.report_date) = 2020 AND NOT (month(d.report_date) = 2 AND day(d.report_date) = 29)
"""

ROLLING_WEEK_ACTIVITY_SQL = f"""
WITH {_DAILY},
c AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, repo.id AS rid
      FROM archive_events WHERE type = 'CreateEvent' AND created_at IS NOT NULL),
{_SPINE}
SELECT s.report_date, CAST(count(DISTINCT c.rid) AS BIGINT) AS active_repos_7d,
       CAST(count(c.d) AS BIGINT) AS create_events_7d
FROM spine s LEFT JOIN c ON c.d BETWEEN s.report_date - 6 AND s.report_date
GROUP BY s.report_date
"""

WEEKLY_ACTIVITY_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week_start,
       CAST(count(DISTINCT repo.id) AS BIGINT) AS active_repos_number,
       CAST(count(*) AS BIGINT) AS create_events_number,
       CAST(count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS BIGINT) AS days_observed
FROM archive_events WHERE type = 'CreateEvent' AND created_at IS NOT NULL
GROUP BY 1
"""

HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE type = 'CreateEvent') AS BIGINT) AS create_events,
       CAST(count(DISTINCT repo.id) AS BIGINT) AS active_repos
FROM archive_events WHERE created_at IS NOT NULL
GROUP BY 1
"""

ACTIVITY_ANOMALY_DAYS_SQL = f"""
WITH {_DAILY}, {_SPINE},
x AS (SELECT s.report_date, coalesce(d.a, 0) AS x FROM spine s LEFT JOIN daily d USING (report_date)),
w AS (SELECT report_date, x, avg(x) OVER h AS m, stddev_pop(x) OVER h AS s, count(*) OVER h AS k
      FROM x WINDOW h AS (ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT report_date, CAST(x AS BIGINT) AS active_repos_number, m AS trailing_mean, s AS trailing_std,
       (x - m) / s AS z
FROM w WHERE k >= 28 AND s <> 0 AND abs((x - m) / s) >= 3
"""

EVENT_TYPE_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date, type,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT repo.id) AS BIGINT) AS repos,
       CAST(count(DISTINCT actor.id) AS BIGINT) AS actors
FROM archive_events GROUP BY 1, 2
"""

EVENT_TYPE_MIX_SHIFT_SQL = f"""
WITH b AS (SELECT type, CAST(timezone('UTC', created_at) AS DATE) < DATE '{DEFAULT_CUTOFF}' AS before
           FROM archive_events WHERE type IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE before) AS tb, count(*) FILTER (WHERE NOT before) AS ta FROM b),
p AS (SELECT type, count(*) FILTER (WHERE before) AS nb, count(*) FILTER (WHERE NOT before) AS na FROM b GROUP BY 1)
SELECT type, CASE WHEN tb > 0 THEN nb / tb END AS share_before, CASE WHEN ta > 0 THEN na / ta END AS share_after,
       (CASE WHEN ta > 0 THEN na / ta END) - (CASE WHEN tb > 0 THEN nb / tb END) AS change
FROM p, t
"""

NULL_PROFILE_DAILY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS null_type,
       CAST(count(*) FILTER (WHERE repo IS NULL) AS BIGINT) AS null_repo,
       CAST(count(*) FILTER (WHERE repo.id IS NULL) AS BIGINT) AS null_repo_id,
       CAST(count(*) FILTER (WHERE org IS NULL) AS BIGINT) AS null_org,
       CAST(count(*) FILTER (WHERE actor IS NULL) AS BIGINT) AS null_actor
FROM archive_events GROUP BY 1
"""

ORG_DAILY_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date, org.id AS org_id,
       CAST(count(*) AS BIGINT) AS create_events, CAST(count(DISTINCT repo.id) AS BIGINT) AS active_repos
FROM archive_events
WHERE type = 'CreateEvent' AND created_at IS NOT NULL AND org.id IS NOT NULL
GROUP BY 1, 2
"""

NEW_REPOSITORIES_DAILY_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, repo.id AS rid,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.ref_type') = 'VARCHAR'
              THEN json_extract_string(payload, '$.ref_type') END AS ref_type
  FROM archive_events WHERE type = 'CreateEvent' AND created_at IS NOT NULL)
SELECT d AS report_date,
       CAST(count(DISTINCT rid) FILTER (WHERE ref_type = 'repository') AS BIGINT) AS new_repos,
       CAST(count(*) FILTER (WHERE ref_type = 'branch') AS BIGINT) AS branch_creates,
       CAST(count(*) FILTER (WHERE ref_type = 'tag') AS BIGINT) AS tag_creates,
       CAST(count(*) FILTER (WHERE ref_type IS NULL OR ref_type NOT IN ('repository', 'branch', 'tag')) AS BIGINT)
         AS other_creates
FROM c GROUP BY 1
"""

PUSH_COMMIT_VOLUME_DAILY_SQL = """
WITH p AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, id, repo.id AS rid,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(payload, '$.size') AS BIGINT) END AS size
  FROM archive_events WHERE type = 'PushEvent' AND created_at IS NOT NULL),
per_push AS (SELECT d, id, max(size) AS size FROM p WHERE id IS NOT NULL GROUP BY 1, 2),
v AS (SELECT d, count(*) AS pushes, coalesce(sum(size), 0) AS commits FROM per_push GROUP BY 1),
r AS (SELECT d, count(DISTINCT rid) AS repos FROM p GROUP BY 1)
SELECT r.d AS report_date, CAST(coalesce(v.pushes, 0) AS BIGINT) AS pushes,
       CAST(coalesce(v.commits, 0) AS BIGINT) AS commits, CAST(r.repos AS BIGINT) AS pushing_repos
FROM r LEFT JOIN v USING (d)
"""

BOT_ACTIVITY_SHARE_SQL = """
WITH e AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, repo.id AS rid,
                  coalesce(suffix(actor.login, '[bot]'), false) AS bot
           FROM archive_events WHERE created_at IS NOT NULL),
r AS (SELECT d, rid, count(*) AS n, count(*) FILTER (WHERE bot) AS b, bool_and(bot) AS only_bots FROM e GROUP BY 1, 2)
SELECT d AS report_date, CAST(sum(n) AS BIGINT) AS events, CAST(sum(b) AS BIGINT) AS bot_events,
       sum(b) / sum(n) AS bot_share,
       CAST(count(*) FILTER (WHERE rid IS NOT NULL AND only_bots) AS BIGINT) AS repos_bot_only
FROM r GROUP BY 1
"""
