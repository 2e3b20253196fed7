"""Daily lake files and day-partitioned tables, on small made-up events."""

import datetime as dt
import json

from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.plans.widen import widen_raw_table
from repopulse.sinks import lake, tables

DAY = dt.date(2020, 3, 1)


def _slices(spark, *events):
    """Hourly lines: (type, id, day of March) of each event."""
    rows = [
        (kind, dt.date(2020, 3, d), 5, json.dumps({"id": key, "type": kind, "created_at": f"2020-03-{d:02}T05:00:00Z"}))
        for kind, key, d in events
    ]
    return spark.createDataFrame(rows, "type string, source_date date, source_hour int, line string")


def _ids(df):
    return sorted(json.loads(r.line)["id"] for r in df.collect())


def test_a_day_written_again_holds_only_the_new_lines(spark, workdir):
    lake_dir, raw = f"{workdir}/lake", f"{workdir}/raw"
    lake.compact_daily(spark, _slices(spark, ("CreateEvent", "1", 1), ("PushEvent", "2", 1), ("CreateEvent", "3", 2)), lake_dir)
    lake.compact_daily(spark, _slices(spark, ("PushEvent", "4", 1)), lake_dir)
    assert _ids(lake.read_daily(spark, lake_dir)) == ["3", "4"]
    widened = widen_raw_table(spark, lake.read_daily(spark, lake_dir), raw, schemas.EVENT)
    assert sorted(r.id for r in widened.collect()) == ["3", "4"]


def test_files_of_other_types_and_days_stay(spark, workdir):
    lake.compact_daily(spark, _slices(spark, ("CreateEvent", "1", 1), ("PushEvent", "2", 1), ("PushEvent", "3", 2)), workdir)
    none = _slices(spark, ("PushEvent", "2", 1)).limit(0)
    assert lake.compact_daily(spark, none, workdir, days=[DAY], types=["PushEvent"]) == []
    assert _ids(lake.read_daily(spark, workdir)) == ["1", "3"]


def test_days_are_written_by_several_tasks(spark, workdir):
    """Facts of one row a day, grouped by day before, and wider rows of events."""
    days = spark.range(64).select(F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("day"), "id")
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"/{i}")), 512) for i in range(20)])
    facts = days.groupBy("day").agg(F.sum("id").alias("n"))
    for small, table in ((True, facts), (False, days.withColumn("text", text))):
        path = f"{workdir}/{small}"
        tables.write_partitioned(table, path, "day", small=small)
        # Spark numbers a file by the task that wrote it.
        files = spark.read.parquet(path).select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct()
        assert files.count() >= 4
        assert spark.read.parquet(path).count() == 64
