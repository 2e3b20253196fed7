"""When daily activity changed most, found from the data.

A change point cuts a series of days in two so that the values on each side
lie closest to their own mean.  There is one series for all active
repositories and one for each language's share of them, so everything here
grows with days and languages, not with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators import activity, events, languages
from repopulse.reports.activity import observed_days
from repopulse.sources import tables

# Squared errors this close, relative to the whole series' error, are ties.
TIE = 1e-9


def daily_series(daily: DataFrame, language_daily: DataFrame) -> DataFrame:
    """language_name, report_date, value for every observed day of each series.

    The series without a language holds active repositories; a language's
    holds its share of them, 0 on days without it.
    """
    days = daily.agg(F.collect_list(F.struct("report_date", F.col("active_repos_number").alias("total"))))
    per_language = language_daily.groupBy("language_name").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("report_date").isNotNull(), F.struct("report_date", "active_repos_number")))
        ).alias("active")
    )
    overall = language_daily.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("language_name"), F.lit(None).cast("map<date,bigint>").alias("active")
    )
    dense = overall.unionByName(per_language).withColumn("day", F.explode(days.scalar()))
    share = F.try_divide(F.try_element_at("active", "day.report_date").cast("double"), F.col("day.total"))
    return dense.select(
        "language_name",
        "day.report_date",
        F.when(F.col("language_name").isNull(), F.col("day.total").cast("double"))
        .otherwise(F.coalesce(share, F.lit(0.0))).alias("value"),
    )


def change_points(series: DataFrame, min_days: int = 14) -> DataFrame:
    """The first day after the strongest change of each series' mean.

    At least ``min_days`` days lie on each side.  ``explained`` is the part of
    the squared deviations that the two means account for.  A constant series
    and one of under ``2 * min_days`` days have NULLs.
    """
    whole = Window.partitionBy("language_name")
    earlier = whole.orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    moments = series.select(
        "language_name", "report_date", "value",
        F.avg("value").over(whole).alias("mean"),
        (F.min("value").over(whole) == F.max("value").over(whole)).alias("constant"),
        F.count("value").over(whole).alias("n"),
        F.count("value").over(earlier).alias("before"),
    ).withColumn("deviation", F.col("value") - F.col("mean"))
    # Deviations sum to 0 over the series, so the sum before a cut gives both sides.
    after = F.col("n") - F.col("before")
    cuts = moments.select(
        "*",
        F.sum(F.col("deviation") * F.col("deviation")).over(whole).alias("error"),
        F.coalesce(F.sum("deviation").over(earlier), F.lit(0.0)).alias("lead"),
    ).withColumn(
        "gain",
        F.when(
            ~F.col("constant") & (F.col("before") >= min_days) & (after >= min_days),
            F.col("lead") * F.col("lead") * F.col("n") / (F.col("before") * after),
        ),
    )
    best = F.col("gain") >= F.max("gain").over(whole) - TIE * F.col("error")
    first = F.min(F.when(F.col("best"), F.struct(
        F.col("report_date").alias("change_date"),
        (F.col("mean") + F.col("lead") / F.col("before")).alias("mean_before"),
        (F.col("mean") - F.col("lead") / after).alias("mean_after"),
        (F.col("gain") / F.col("error")).alias("explained"),
    )))
    return cuts.withColumn("best", best).groupBy("language_name").agg(first.alias("c")).select(
        "language_name", "c.change_date", "c.mean_before", "c.mean_after", "c.explained"
    )


def activity_change_points_job(spark: SparkSession, tables_dir: str, min_days: int = 14) -> DataFrame:
    """Change points of Create-event activity, overall and per language."""
    loaded = tables.archive_events(spark, tables_dir)
    langs = languages.repo_languages(tables.repo_langs(spark, tables_dir))
    language_daily = activity.daily_language_activity(events.create_events(loaded), langs)
    return change_points(daily_series(observed_days(loaded), language_daily), min_days)


ACTIVITY_CHANGE_POINTS_SQL = """
WITH e AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, repo.id AS rid, repo.name AS name
           FROM archive_events WHERE type = 'CreateEvent'),
days AS (SELECT d, count(DISTINCT rid) AS total FROM e WHERE d IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT repo_name, x.name AS language_name
      FROM (SELECT repo_name, unnest(language) AS x FROM repo_langs) WHERE x.name IS NOT NULL),
ld AS (SELECT d, language_name, count(DISTINCT rid) AS n FROM e JOIN l ON e.name = l.repo_name GROUP BY 1, 2),
s AS (SELECT NULL AS language_name, d, CAST(total AS DOUBLE) AS v FROM days
      UNION ALL
      SELECT g.language_name, days.d, CASE WHEN total = 0 THEN 0 ELSE coalesce(ld.n, 0) / total END
      FROM days CROSS JOIN (SELECT DISTINCT language_name FROM ld) g
      LEFT JOIN ld ON ld.d = days.d AND ld.language_name = g.language_name),
w AS (SELECT *, count(*) OVER b AS nb, count(*) OVER a AS na, avg(v) OVER b AS mb, avg(v) OVER a AS ma,
             var_pop(v) OVER b * count(*) OVER b AS sb, var_pop(v) OVER a * count(*) OVER a AS sa,
             var_pop(v) OVER p * count(*) OVER p AS t, min(v) OVER p = max(v) OVER p AS constant
      FROM s WINDOW p AS (PARTITION BY language_name),
        b AS (PARTITION BY language_name ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        a AS (PARTITION BY language_name ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
c AS (SELECT *, sb + sa AS err, min(sb + sa) OVER (PARTITION BY language_name) AS least
      FROM w WHERE nb >= 14 AND na >= 14 AND NOT constant),
best AS (SELECT * FROM c WHERE err <= least + 1e-9 * t
         QUALIFY row_number() OVER (PARTITION BY language_name ORDER BY d) = 1)
SELECT g.language_name, best.d AS change_date, mb AS mean_before, ma AS mean_after, 1 - err / t AS explained
FROM (SELECT DISTINCT language_name FROM s) g
LEFT JOIN best ON g.language_name IS NOT DISTINCT FROM best.language_name
"""
