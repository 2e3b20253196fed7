"""Taking over a new language snapshot without rebuilding the daily language fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.operators import activity, languages
from repopulse.plans import warehouse as wh
from repopulse.session import scratch_dir
from repopulse.sinks import tables as store


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """(repo_name, language_name) pairs that occur more often in one of the two."""
    counted = old.withColumn("old", F.lit(1)).unionByName(new.withColumn("new", F.lit(1)), allowMissingColumns=True)
    return counted.groupBy("repo_name", "language_name").agg(
        F.count("old").alias("old"), F.count("new").alias("new")
    ).where("old <> new")


def apply_language_snapshot(spark: SparkSession, langs: DataFrame, root: str) -> DataFrame:
    """Bring the warehouse in ``root`` in line with the language snapshot ``langs``.

    Only days on which a repository whose languages changed has a Create
    event are recomputed; days left without rows are emptied.  The stored
    repository languages are replaced last, so a run that was cut off finds
    the same changes when repeated, and a second run writes nothing.
    Returns the daily language fact; ``recomputed`` marks the rewritten days.
    """
    new = languages.repo_languages(langs)
    differences_path = scratch_dir(spark, "language-differences")
    _differences(wh.read(spark, root, wh.REPO_LANGUAGES), new).write.parquet(differences_path)
    differences = spark.read.parquet(differences_path)

    # A repeated element, or one without a name, changes no count of repositories.
    changed = differences.where("language_name IS NOT NULL AND (old = 0 OR new = 0)").select("repo_name").distinct()
    flat = store.read_stored(
        spark, wh.table_path(root, wh.FLAT_EVENTS), schemas.FLAT_EVENTS, "event_date", keep_partition=True
    )
    days = {r.event_date for r in flat.join(changed, "repo_name", "left_semi").select("event_date").distinct().collect()}
    if days:
        fact = activity.daily_language_activity(flat.where(store.in_days("event_date", days)), new)
        store.replace_days(
            spark, fact, wh.table_path(root, wh.DAILY_LANGUAGE_ACTIVITY), "report_date", days,
            wh.COLUMN_DESCRIPTIONS[wh.DAILY_LANGUAGE_ACTIVITY], small=True,
        )
    if not differences.isEmpty():
        store.write_whole(new, wh.table_path(root, wh.REPO_LANGUAGES), wh.COLUMN_DESCRIPTIONS[wh.REPO_LANGUAGES])
    return wh.read(spark, root, wh.DAILY_LANGUAGE_ACTIVITY).withColumn("recomputed", store.in_days("report_date", days))
