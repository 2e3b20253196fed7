"""Repositories ranked by the attention of people behind other influential ones.

Scores flow from a repository to the accounts that push to it, and from them
to the repositories that they watch or fork.  A repository without such an
account spreads its score over all repositories alike.  That part is the same
for every repository, so it only scales the scores: it is left out while they
are computed and comes back when they are made to sum to 1.

Each round is two joins and two grouped sums over the links.  A node with
very many links is cut into slices, and its value is sent to each slice, so
no task holds all its links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.hot_keys import join_values
from repopulse.session import checkpoint_root
from repopulse.sources import tables

WORK = "PushEvent"
ENDORSEMENTS = ("WatchEvent", "ForkEvent")
SLICE_LINKS = 100_000
ROUNDS_A_CHECKPOINT = 4


def _links(loaded: DataFrame, slice_links: int) -> tuple[DataFrame, DataFrame]:
    """Links from repositories to accounts, and from accounts to repositories."""
    kinds = loaded.where(
        F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull() & F.col("type").isin(WORK, *ENDORSEMENTS)
    ).groupBy(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id")).agg(
        F.bool_or(F.col("type") == WORK).alias("works"), F.bool_or(F.col("type") != WORK).alias("endorses")
    )
    # Only accounts that do both pass anything on.
    accounts = kinds.groupBy("actor_id").agg(
        F.count_if("works").alias("worked"), F.count_if("endorses").alias("endorsed")
    ).where((F.col("worked") > 0) & (F.col("endorsed") > 0)).drop("worked")
    kinds = join_values(kinds, accounts, "actor_id").where(F.col("endorsed").isNotNull()).checkpoint()

    def slices(links: str) -> Column:
        return F.ceil(F.col(links) / slice_links).cast("int")

    works = kinds.where("works").select("repo_id", "actor_id", "endorsed")
    works = join_values(works, works.groupBy("repo_id").agg(F.count(F.lit(1)).alias("workers")), "repo_id")
    works = works.select(
        "repo_id", F.pmod(F.xxhash64("actor_id"), slices("workers")).cast("int").alias("slice"), "actor_id",
        (1 / F.col("workers")).alias("share"), slices("workers").alias("repo_slices"), slices("endorsed").alias("actor_slices"),
    ).checkpoint()
    endorses = kinds.where("endorses").select(
        "actor_id", F.pmod(F.xxhash64("repo_id"), slices("endorsed")).cast("int").alias("slice"), "repo_id",
        (1 / F.col("endorsed")).alias("share"),
    )
    return works, endorses


def _to_slices(values: DataFrame) -> DataFrame:
    return values.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")


def _pass_on(state: DataFrame, works: DataFrame, endorses: DataFrame, damping: float) -> DataFrame:
    """What the repositories of ``endorses`` receive: rows ``repo_id, change, score``."""
    parts = works.join(_to_slices(state), ["repo_id", "slice"]).groupBy("actor_id").agg(
        F.sum(F.col("change") * F.col("share")).alias("change"),
        F.sum(F.col("score") * F.col("share")).alias("score"),
        F.max("actor_slices").alias("slices"),
    )
    passed = F.col("share") * damping
    return endorses.join(_to_slices(parts), ["actor_id", "slice"]).select(
        "repo_id", (F.col("change") * passed).alias("change"), (F.col("score") * passed).alias("score")
    )


def repo_influence(
    loaded: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, slice_links: int = SLICE_LINKS
) -> DataFrame:
    """Score of every repository; the scores are positive and sum to 1.

    An account works on repositories that it pushes to, and endorses those
    that it watches or forks.  Repeated events change nothing; events without
    a repository id are ignored.  Every score lies within ``tolerance``
    (relative) of the exact solution: rounds end when no repository's score,
    before scaling at least 1, grows by more than that.
    """
    works, endorses = _links(loaded, slice_links)
    senders = works.groupBy("repo_id").agg(F.max("repo_slices").alias("slices")).select(
        "repo_id", F.lit(0.0).alias("change"), F.lit(1.0).alias("score"), "slices"
    ).checkpoint()
    # Repositories that pass nothing on need their score only once, at the end.
    between = endorses.join(senders.select("repo_id"), "repo_id", "left_semi").checkpoint()
    state = senders.withColumn("change", F.lit(1.0))
    growth = 1.0
    while growth > tolerance:
        for _ in range(ROUNDS_A_CHECKPOINT):
            received = _pass_on(state, works, between, damping).withColumn("slices", F.lit(0))
            state = senders.union(received.select(*senders.columns)).groupBy("repo_id").agg(
                F.sum("change").alias("change"), F.sum("score").alias("score"), F.max("slices").alias("slices")
            )
        state = state.checkpoint()
        growth = state.agg(F.max("change")).first()[0] or 0.0
    nodes = loaded.select(F.col("repo.id").alias("repo_id")).dropna().distinct()
    scores = nodes.withColumn("score", F.lit(1.0)).union(
        _pass_on(state, works, endorses, damping).select("repo_id", "score")
    ).groupBy("repo_id").agg(F.sum("score").alias("score")).checkpoint()
    total = scores.agg(F.sum("score").alias("total"))
    return scores.join(F.broadcast(total)).select("repo_id", (F.col("score") / F.col("total")).alias("score"))


def repo_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence score of every repository."""
    checkpoint_root(spark)
    return repo_influence(tables.archive_events(spark, tables_dir))
