"""Language analyses: which languages gained activity, shares, co-use,
name variants and events that the name join leaves out.

Language facts reuse the (day, repository, language) pairs of the daily
language fact: events are reduced to distinct (day, repo_id, repo_name)
before the exact, case-sensitive name join, so the join's input grows with
active repositories rather than raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions import time as T
from repopulse.operators import activity, events, languages, topk
from repopulse.reports.activity import DEFAULT_CUTOFF, approx_distinct, observed_days, period
from repopulse.sources import tables


def language_shift(language_daily: DataFrame, daily: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Mean daily active repositories per language before and after ``cutoff``.

    Means divide by the period's observed days in ``daily`` (a day without
    the language counts as 0); growth is after / before - 1.
    """
    cut = F.lit(T.as_date(cutoff))
    # The two day counts are one aggregate row, inlined as literals.
    counts = daily.agg(
        F.count_if(F.col("report_date") < cut).alias("days_before"),
        F.count_if(F.col("report_date") >= cut).alias("days_after"),
    ).first()
    sums = language_daily.where(F.col("report_date").isNotNull()).groupBy("language_name").agg(
        F.sum(F.when(F.col("report_date") < cut, F.col("active_repos_number")).otherwise(0)).alias("sb"),
        F.sum(F.when(F.col("report_date") >= cut, F.col("active_repos_number")).otherwise(0)).alias("sa"),
    )
    before = F.try_divide(F.col("sb").cast("double"), F.lit(counts["days_before"]))
    after = F.try_divide(F.col("sa").cast("double"), F.lit(counts["days_after"]))
    return sums.select(
        "language_name", before.alias("before"), after.alias("after"),
    ).withColumn(
        "growth", F.when(F.col("before") != 0, F.col("after") / F.col("before") - 1)
    ).orderBy(F.col("growth").desc_nulls_last(), F.col("language_name").asc())


def language_share_daily(language_daily: DataFrame, daily: DataFrame) -> DataFrame:
    """Each language's share of the day's active repositories."""
    day_totals = daily.select("report_date", F.col("active_repos_number").alias("day_active_repos"))
    return language_daily.where(F.col("report_date").isNotNull()).join(day_totals, "report_date").select(
        "report_date", "language_name", "active_repos_number", "day_active_repos",
        F.try_divide(F.col("active_repos_number").cast("double"), F.col("day_active_repos")).alias("share"),
    )


def language_trend_slopes(language_daily: DataFrame, daily: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Least-squares slope per day of each language's daily share, per period.

    Over observed days a language's share is 0 where it is absent, so only
    the days where it is present add to the share sums; the day-count sums
    come from the periods themselves.  Slope is NULL with fewer than two
    observed days in the period.
    """
    cut = F.lit(T.as_date(cutoff))
    periods = {"before": F.col("report_date") < cut, "after": F.col("report_date") >= cut}
    t = T.days_since_epoch("report_date").cast("double")
    # The daily fact has one row per day; each carries the sums of both periods.
    all_days = Window.partitionBy()
    totals = {
        f"{name}_{period}": F.sum(F.when(inside, value)).over(all_days)
        for period, inside in periods.items()
        for name, value in {"n": F.lit(1.0), "t": t, "tt": t * t}.items()
    }
    days = daily.where(F.col("report_date").isNotNull()).select(
        "report_date", F.col("active_repos_number").alias("day_repos"),
        *[total.alias(name) for name, total in totals.items()],
    )
    share = F.coalesce(F.try_divide(F.col("active_repos_number").cast("double"), F.col("day_repos")), F.lit(0.0))
    sums = language_daily.join(days, "report_date").groupBy("language_name").agg(
        *[F.max(name).alias(name) for name in totals],
        *[F.sum(F.when(inside, share).otherwise(0.0)).alias(f"y_{period}") for period, inside in periods.items()],
        *[F.sum(F.when(inside, t * share).otherwise(0.0)).alias(f"ty_{period}") for period, inside in periods.items()],
    )

    def slope(period: str) -> Column:
        n, st, stt, sy, sty = (F.col(f"{name}_{period}") for name in ("n", "t", "tt", "y", "ty"))
        return F.when(n >= 2, (n * sty - st * sy) / (n * stt - st * st)).alias(f"slope_{period}")

    return sums.select("language_name", slope("before"), slope("after"))


def monthly_language_activity(create: DataFrame, repo_languages: DataFrame) -> DataFrame:
    """Per calendar month and language, distinct active repositories."""
    pairs = activity.language_pairs(create.where(F.col("created_at").isNotNull()), repo_languages)
    return pairs.groupBy(F.trunc("report_date", "month").alias("month"), "language_name").agg(
        F.count_distinct("repo_id").alias("active_repos_number")
    )


def approx_daily_language_activity(create: DataFrame, repo_languages: DataFrame) -> DataFrame:
    """HyperLogLog estimate of the daily language fact."""
    pairs = activity.language_pairs(create.where(F.col("created_at").isNotNull()), repo_languages)
    return pairs.groupBy("report_date", "language_name").agg(
        approx_distinct("repo_id").alias("active_repos_estimate")
    )


def top_languages_by_period(
    create: DataFrame, repo_languages: DataFrame, cutoff: str | dt.date, k: int = 10
) -> DataFrame:
    """The ``k`` languages with most distinct active repositories per period."""
    pairs = activity.language_pairs(create.where(F.col("created_at").isNotNull()), repo_languages)
    counts = pairs.groupBy(period("report_date", cutoff).alias("period"), "language_name").agg(
        F.count_distinct("repo_id").alias("repos")
    )
    ranked = topk.top_k_per_group(counts, ["period"], [F.col("repos").desc(), F.col("language_name").asc()], k)
    return ranked.select("period", "rank", "language_name", "repos")


def language_sets(repo_langs: DataFrame) -> DataFrame:
    """Distinct (repo_name, language_name) over all rows of a repository."""
    return languages.named_languages(languages.repo_languages(repo_langs))


def language_cooccurrence(repo_langs: DataFrame) -> DataFrame:
    """Repositories using each unordered pair of languages together.

    Pairs are formed per repository, so the fan-out is the square of one
    repository's language count (tens), never of a whole group of rows.
    """
    sets = language_sets(repo_langs)
    a = sets.select("repo_name", F.col("language_name").alias("language_a"))
    b = sets.select("repo_name", F.col("language_name").alias("language_b"))
    return (
        a.join(b, "repo_name").where(F.col("language_a") < F.col("language_b"))
        .groupBy("language_a", "language_b").agg(F.count(F.lit(1)).alias("repos"))
    )


def language_name_variants(repo_langs: DataFrame) -> DataFrame:
    """Language names that differ only by letter case or surrounding spaces."""
    names = languages.repo_languages(repo_langs).where(F.col("language_name").isNotNull())
    per_name = names.groupBy("language_name").agg(F.count_distinct("repo_name").alias("repos")).withColumn(
        "canonical", F.lower(F.regexp_replace("language_name", r"^\s+|\s+$", ""))
    )
    clashing = per_name.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return per_name.join(clashing, "canonical").select("canonical", "language_name", "repos")


def unmatched_language_repos(create: DataFrame, repo_langs: DataFrame) -> DataFrame:
    """Event repository names that add nothing to the language fact, and why.

    ``no_language``: the snapshot has the name but no named language;
    ``case_only``: only a differently cased name exists; ``no_snapshot``:
    neither.
    """
    names = create.where(F.col("repo.name").isNotNull()).groupBy(F.col("repo.name").alias("repo_name")).agg(
        F.count(F.lit(1)).alias("events")
    )
    snapshot = languages.repo_languages(repo_langs)
    exact = repo_langs.select("repo_name").distinct().withColumn("listed", F.lit(True))
    named = snapshot.where(F.col("language_name").isNotNull()).select("repo_name").distinct().withColumn(
        "has_language", F.lit(True)
    )
    folded = repo_langs.select(F.lower("repo_name").alias("folded")).distinct().withColumn("folds", F.lit(True))
    joined = (
        names.join(exact, "repo_name", "left").join(named, "repo_name", "left")
        .join(folded, F.lower(names["repo_name"]) == folded["folded"], "left")
    )
    reason = (
        F.when(F.col("listed") & F.col("has_language").isNull(), F.lit("no_language"))
        .when(F.col("listed").isNull() & F.col("folds").isNotNull(), F.lit("case_only"))
        .when(F.col("listed").isNull(), F.lit("no_snapshot"))
    )
    return joined.select("repo_name", reason.alias("reason"), "events").where(F.col("reason").isNotNull())


# Runners -------------------------------------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    loaded = tables.archive_events(spark, tables_dir)
    langs = tables.repo_langs(spark, tables_dir)
    return loaded, events.create_events(loaded), languages.repo_languages(langs)


def _facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    loaded, create, repo_languages = _inputs(spark, tables_dir)
    language_daily = activity.daily_language_activity(create, repo_languages)
    return language_daily, observed_days(loaded)


def language_shift_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    language_daily, daily = _facts(spark, tables_dir)
    return language_shift(language_daily, daily, cutoff)


def language_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    language_daily, daily = _facts(spark, tables_dir)
    return language_share_daily(language_daily, daily)


def language_trend_slopes_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    language_daily, daily = _facts(spark, tables_dir)
    return language_trend_slopes(language_daily, daily, cutoff)


def monthly_language_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, create, repo_languages = _inputs(spark, tables_dir)
    return monthly_language_activity(create, repo_languages)


def approx_daily_language_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, create, repo_languages = _inputs(spark, tables_dir)
    return approx_daily_language_activity(create, repo_languages)


def top_languages_by_period_job(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    _, create, repo_languages = _inputs(spark, tables_dir)
    return top_languages_by_period(create, repo_languages, cutoff, k)


def language_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_cooccurrence(tables.repo_langs(spark, tables_dir))


def language_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_name_variants(tables.repo_langs(spark, tables_dir))


def unmatched_language_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = tables.archive_events(spark, tables_dir)
    return unmatched_language_repos(events.create_events(loaded), tables.repo_langs(spark, tables_dir))


# Equivalent SQL -----------------------------------------------------------------------------

_PAIRS = """
langs AS (SELECT repo_name, l.name AS language_name
          FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs)),
pairs AS (SELECT CAST(timezone('UTC', e.created_at) AS DATE) AS d, e.repo.id AS rid, l.language_name
          FROM archive_events e JOIN langs l ON e.repo.name = l.repo_name
          WHERE e.type = 'CreateEvent' AND l.language_name IS NOT NULL)
"""
_DAILY = """
daily AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS report_date, count(DISTINCT repo.id) AS a
          FROM archive_events WHERE type = 'CreateEvent' AND created_at IS NOT NULL GROUP BY 1),
lang_daily AS (SELECT d AS report_date, language_name, count(DISTINCT rid) AS a
               FROM pairs WHERE d IS NOT NULL GROUP BY 1, 2)
"""

LANGUAGE_SHIFT_SQL = f"""
WITH {_PAIRS}, {_DAILY},
days AS (SELECT count(*) FILTER (WHERE report_date < DATE '{DEFAULT_CUTOFF}') AS db,
                count(*) FILTER (WHERE report_date >= DATE '{DEFAULT_CUTOFF}') AS da FROM daily),
s AS (SELECT language_name,
             sum(CASE WHEN report_date < DATE '{DEFAULT_CUTOFF}' THEN a ELSE 0 END) AS sb,
             sum(CASE WHEN report_date >= DATE '{DEFAULT_CUTOFF}' THEN a ELSE 0 END) AS sa
      FROM lang_daily GROUP BY 1),
m AS (SELECT language_name, CASE WHEN db > 0 THEN sb / db END AS before,
             CASE WHEN da > 0 THEN sa / da END AS after FROM s, days)
SELECT language_name, before, after, CASE WHEN before <> 0 THEN after / before - 1 END AS growth FROM m
"""

LANGUAGE_SHARE_DAILY_SQL = f"""
WITH {_PAIRS}, {_DAILY}
SELECT l.report_date, l.language_name, CAST(l.a AS BIGINT) AS active_repos_number,
       CAST(d.a AS BIGINT) AS day_active_repos, CASE WHEN d.a > 0 THEN l.a / d.a END AS share
FROM lang_daily l JOIN daily d USING (report_date)
"""

LANGUAGE_TREND_SLOPES_SQL = f"""
WITH {_PAIRS}, {_DAILY},
grid AS (SELECT n.language_name, d.report_date,
                CASE WHEN d.report_date < DATE '{DEFAULT_CUTOFF}' THEN 'before' ELSE 'after' END AS period,
                CAST(d.report_date - DATE '2019-01-01' AS DOUBLE) AS t,
                coalesce(l.a / d.a, 0.0) AS y
         FROM (SELECT DISTINCT language_name FROM lang_daily) n CROSS JOIN daily d
         LEFT JOIN lang_daily l ON l.language_name = n.language_name AND l.report_date = d.report_date),
fit AS (SELECT language_name, period, CASE WHEN count(*) >= 2 THEN regr_slope(y, t) END AS slope
        FROM grid GROUP BY 1, 2)
SELECT n.language_name,
       (SELECT slope FROM fit f WHERE f.language_name = n.language_name AND period = 'before') AS slope_before,
       (SELECT slope FROM fit f WHERE f.language_name = n.language_name AND period = 'after') AS slope_after
FROM (SELECT DISTINCT language_name FROM lang_daily) n
"""

MONTHLY_LANGUAGE_ACTIVITY_SQL = f"""
WITH {_PAIRS}
SELECT CAST(date_trunc('month', d) AS DATE) AS month, language_name,
       CAST(count(DISTINCT rid) AS BIGINT) AS active_repos_number
FROM pairs WHERE d IS NOT NULL GROUP BY 1, 2
"""

TOP_LANGUAGES_BY_PERIOD_SQL = f"""
WITH {_PAIRS},
c AS (SELECT CASE WHEN d < DATE '{DEFAULT_CUTOFF}' THEN 'before' ELSE 'after' END AS period,
             language_name, count(DISTINCT rid) AS repos FROM pairs WHERE d IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY repos DESC, language_name) AS rank FROM c)
SELECT period, CAST(rank AS INTEGER) AS rank, language_name, CAST(repos AS BIGINT) AS repos FROM r WHERE rank <= 10
"""

LANGUAGE_COOCCURRENCE_SQL = """
WITH s AS (SELECT DISTINCT repo_name, l.name AS language_name
           FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs) WHERE l.name IS NOT NULL)
SELECT a.language_name AS language_a, b.language_name AS language_b, CAST(count(*) AS BIGINT) AS repos
FROM s a JOIN s b ON a.repo_name = b.repo_name AND a.language_name < b.language_name
GROUP BY 1, 2
"""

LANGUAGE_NAME_VARIANTS_SQL = """
WITH n AS (SELECT l.name AS language_name, count(DISTINCT repo_name) AS repos
           FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs) WHERE l.name IS NOT NULL GROUP BY 1),
c AS (SELECT lower(regexp_replace(language_name, '^\\s+|\\s+$', '', 'g')) AS canonical, language_name, repos FROM n)
SELECT canonical, language_name, CAST(repos AS BIGINT) AS repos FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY 1 HAVING count(*) > 1)
"""

UNMATCHED_LANGUAGE_REPOS_SQL = """
WITH names AS (SELECT repo.name AS repo_name, count(*) AS events FROM archive_events
               WHERE type = 'CreateEvent' AND repo.name IS NOT NULL GROUP BY 1),
named AS (SELECT DISTINCT repo_name FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs)
          WHERE l.name IS NOT NULL)
SELECT n.repo_name,
       CASE WHEN n.repo_name IN (SELECT repo_name FROM repo_langs) THEN 'no_language'
            WHEN lower(n.repo_name) IN (SELECT lower(repo_name) FROM repo_langs) THEN 'case_only'
            ELSE 'no_snapshot' END AS reason,
       CAST(n.events AS BIGINT) AS events
FROM names n
WHERE n.repo_name NOT IN (SELECT repo_name FROM named)
"""


def language_bytes_share(langs: DataFrame) -> DataFrame:
    """Bytes of code per language and their share of all code in the snapshot.

    A repository's language counts once, with its largest size; missing and
    negative sizes count as 0.  Shares are NULL when there is no code at all.
    """
    sizes = langs.select("repo_name", F.explode("language").alias("lang")).where(F.col("lang.name").isNotNull())
    largest = sizes.groupBy("repo_name", F.col("lang.name").alias("language_name")).agg(
        F.max(F.greatest(F.coalesce("lang.bytes", F.lit(0)), F.lit(0))).alias("bytes")
    )
    totals = largest.groupBy("language_name").agg(F.sum("bytes").alias("bytes"))
    # One row per language is left, so a window over all of them stays small.
    everything = F.sum("bytes").over(Window.partitionBy(F.lit(0)))
    return totals.select("language_name", "bytes", F.try_divide("bytes", everything).alias("share"))


def language_bytes_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages weighed by size rather than by number of repositories."""
    return language_bytes_share(tables.repo_langs(spark, tables_dir))


LANGUAGE_BYTES_SHARE_SQL = """
WITH s AS (SELECT repo_name, l.name AS language_name, max(greatest(coalesce(l.bytes, 0), 0)) AS bytes
           FROM (SELECT repo_name, unnest(language) AS l FROM repo_langs) WHERE l.name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT language_name, sum(bytes) AS bytes FROM s GROUP BY 1)
SELECT language_name, CAST(bytes AS BIGINT) AS bytes, bytes / nullif(sum(bytes) OVER (), 0) AS share FROM t
"""
