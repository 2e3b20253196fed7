"""Connected components of an undirected edge list.

Used for the repository id / name graph, where renames give one repository
id several names and a name reused after a deletion links several ids.

Components are found with the alternating large-star / small-star scheme of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a few joins and grouped minimums over the edge list, the
number of rounds grows with the logarithm of the component size, and no
component is ever gathered in one task.  The edges of a node with very many
neighbours are spread over tasks.  Lineage is cut with ``checkpoint()`` each
round, in the checkpoint folder the session names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.hot_keys import join_values


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("a").alias("n"), F.col("b").alias("m")).union(
        edges.select(F.col("b").alias("n"), F.col("a").alias("m"))
    )
    least = both.groupBy("n").agg(F.min("m").alias("least"))
    return (
        join_values(both, least, "n")
        .where(F.col("m") > F.col("n"))
        .select(F.col("m").alias("a"), F.least("least", "n").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    spokes = join_values(edges, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return spokes.union(least.toDF("a", "b")).where(F.col("a") != F.col("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and content hash of an edge set: equal only if nothing changed."""
    return tuple(edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
    ).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list ``(a, b)`` with the smallest
    node of its component; returns ``(node, component)``.

    Edges with a null end are ignored; an edge from a node to itself makes it
    a component of its own.  Node keys may be of any orderable type, structs
    included, so nodes of different kinds can share one key space.
    """
    given = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    loops = given.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    current = (
        given.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _state(current)
    while state[0]:
        current = _small_star(_large_star(current)).checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    # Now every edge leads from a node to the smallest node of its component.
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return labels.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
