"""Removing accounts from every stored table, as a privacy request or a purge of bots demands."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.operators import activity
from repopulse.plans import warehouse as wh
from repopulse.sinks import raw as raw_sink
from repopulse.sinks import tables as store


class ErasureError(RuntimeError):
    """Events of an erased account are still stored."""


def erase_accounts(spark: SparkSession, raw_path: str, root: str, accounts: Iterable[int]) -> DataFrame:
    """Remove the events of ``accounts`` from the raw table and the warehouse in ``root``.

    Events without an account stay.  Only the days that lose Create events
    are recomputed in the facts.  The facts are written first and the raw
    table last, so a run that was cut off finds the same days when repeated.
    Returns the daily activity fact; ``recomputed`` marks the rewritten days.
    """
    accounts = sorted(set(accounts))
    flat_path = wh.table_path(root, wh.FLAT_EVENTS)
    store.finish_replacements(spark, flat_path)
    flat = store.read_stored(spark, flat_path, schemas.FLAT_EVENTS, "event_date", keep_partition=True)
    erased = F.coalesce(F.col("actor_id").isin(accounts), F.lit(False))
    days = {r.event_date for r in flat.where(erased).select("event_date").distinct().collect()}
    if days:
        kept = flat.where(store.in_days("event_date", days) & ~erased)
        facts = {
            wh.DAILY_ACTIVITY: activity.daily_activity(kept),
            wh.DAILY_LANGUAGE_ACTIVITY: activity.daily_language_activity(kept, wh.read(spark, root, wh.REPO_LANGUAGES)),
        }
        for table, fact in facts.items():
            store.replace_days(
                spark, fact, wh.table_path(root, table), "report_date", days, wh.COLUMN_DESCRIPTIONS[table], small=True
            )
        kept = store.with_comments(kept, wh.COLUMN_DESCRIPTIONS[wh.FLAT_EVENTS])
        store.replace_from_itself(spark, kept, flat_path, ["event_date"], store.day_folders("event_date", days))
    raw_sink.erase_rows(spark, raw_path, F.col("actor.id").isin(accounts))

    left = {
        raw_path: raw_sink.read_raw(spark, raw_path).where(F.col("actor.id").isin(accounts)),
        flat_path: wh.read(spark, root, wh.FLAT_EVENTS).where(erased),
    }
    for path, rows in left.items():
        if not rows.isEmpty():
            raise ErasureError(f"events of erased accounts remain in {path}")
    return wh.read(spark, root, wh.DAILY_ACTIVITY).withColumn("recomputed", store.in_days("report_date", days))
