"""Results stay exact when one account and one repository hold a third of
all rows.  The events are made up for the test."""

import duckdb
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.operators import sessions
from repopulse.reports import actors
from tests.helpers import assert_matches_sql


def _skewed_events(spark):
    n = 3000
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    # The hot account acts every 7 minutes with a long pause every 50
    # events; the others act at scattered times.
    minutes = F.when(hot, F.col("id") * 7 + (F.col("id") / 150).cast("int") * 45).otherwise(
        (F.col("id") * 7919) % 86400
    )
    created = F.timestamp_add("MINUTE", minutes.cast("int"), F.lit("2020-01-01 00:00:00").cast("timestamp"))
    actor = F.when(hot, F.lit(1)).otherwise(F.col("id") % 97 + 2)
    repo = F.when(F.col("id") % 3 == 1, F.lit(500)).otherwise(F.col("id") % 41 + 1000)
    df = ids.select(
        F.col("id").cast("string").alias("id"),
        F.lit("PushEvent").alias("type"),
        created.alias("created_at"),
        F.struct(repo.cast("bigint").alias("id"), F.concat(F.lit("o/r"), repo.cast("string")).alias("name")).alias("repo"),
        F.lit(None).cast(schemas.ACCOUNT).alias("org"),
        F.struct(actor.cast("bigint").alias("id"), F.concat(F.lit("u"), actor.cast("string")).alias("login")).alias("actor"),
        F.lit(None).cast("string").alias("payload"),
        F.lit(True).alias("public"),
        F.lit("2020-01-01-0.json.gz").alias("source_file"),
    )
    return spark.createDataFrame(df.rdd, schemas.ARCHIVE_EVENTS)


def _con(df, workdir):
    path = f"{workdir}/events.parquet"
    df.coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW archive_events AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def test_sessions_with_a_hot_account(spark, workdir):
    df = _skewed_events(spark)
    assert_matches_sql(sessions.actor_sessions(df), _con(df, workdir), actors.ACTOR_SESSIONS_SQL)
