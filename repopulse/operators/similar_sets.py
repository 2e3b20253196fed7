"""For each item, the other items whose sets of elements are most similar.

Comparing all items of an element with each other is quadratic in the
element's items, so it is done only for elements that few items hold.  Two
items that share nothing but busy elements look the same to a third one
whenever they hold the same busy elements and have sets of equal size.  Such
items form a class.  Classes are compared instead of items, and of each class
only its smallest items can be among the ``k`` best.  The result is exact:
every element counts, however many items hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.hot_keys import join_values
from repopulse.operators.topk import top_k_per_group

BUSY = 100


def _similarity(shared: str, sizes: str) -> F.Column:
    return F.col(shared) / (F.col(sizes) - F.col(shared))


def _class_choices(items: DataFrame, overlaps: DataFrame, k: int) -> DataFrame:
    """Per class, the ``k + 1`` best items (one may be the item that asks)."""
    in_class = items.where(F.size("busy") > 0).select("class", "item")
    first = in_class.groupBy("class").agg(F.min("item").alias("first"))
    # An item can only be chosen if the smallest item of its class is.
    ranked = overlaps.withColumn("similarity", _similarity("shared", "sizes")).join(
        first.withColumnRenamed("class", "other_class"), "other_class"
    )
    near = top_k_per_group(ranked, ["class"], [F.desc("similarity"), F.asc("first")], k + 1).drop("rank", "first")
    smallest = top_k_per_group(in_class, ["class"], [F.asc("item")], k + 1).select(
        F.col("class").alias("other_class"), F.col("item").alias("other")
    )
    chosen = top_k_per_group(
        near.join(smallest, "other_class"), ["class"], [F.desc("similarity"), F.asc("other")], k + 1
    )
    return in_class.join(chosen, "class").where(F.col("item") != F.col("other")).select("item", "other", "sizes", "shared")


def most_similar(members: DataFrame, k: int, busy: int = BUSY) -> DataFrame:
    """The ``k`` items most similar to each item, by shared / united elements.

    ``members`` has pairs ``(item, element)``; repeated pairs count once and
    pairs with a null are ignored.  Equal similarities rank by the smaller
    item; they are told apart exactly while two sets together hold fewer than
    2^26 elements.  Items that share no element with another have no row.
    Elements that more than ``busy`` items hold are compared by classes; the
    value changes the work, not the result.  Returns ``item, rank, other,
    shared, similarity``.
    """
    members = members.select("item", "element").dropna().distinct()
    held = members.groupBy("element").agg(F.count(F.lit(1)).alias("held"))
    members = join_values(members, held, "element").checkpoint()
    items = members.groupBy("item").agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(F.when(F.col("held") > busy, F.col("element")))).alias("busy"),
    ).withColumn("class", F.md5(F.to_json(F.struct("busy", "size")))).checkpoint()

    def pairs_of(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
        return rows, rows.select("element", *[F.col(c).alias(f"other_{c}") for c in keys])

    classes = items.where(F.size("busy") > 0).groupBy("class").agg(F.first("size").alias("size"), F.first("busy").alias("busy"))
    left, right = pairs_of(classes.select("class", "size", F.explode("busy").alias("element")), "class", "size")
    overlaps = left.join(right, "element").groupBy(
        "class", "other_class", (F.col("size") + F.col("other_size")).alias("sizes")
    ).agg(F.count(F.lit(1)).alias("shared")).checkpoint()

    rare = join_values(members.where(F.col("held").between(2, busy)), items.drop("busy"), "item")
    left, right = pairs_of(rare, "item", "class", "size")
    met = left.join(right, "element").where(F.col("item") < F.col("other_item")).groupBy(
        "item", "other_item", "class", "other_class", (F.col("size") + F.col("other_size")).alias("sizes")
    ).agg(F.count(F.lit(1)).alias("rare"))
    met = met.join(overlaps.drop("sizes"), ["class", "other_class"], "left").select(
        "item", F.col("other_item").alias("other"), "sizes", (F.col("rare") + F.coalesce("shared", F.lit(0))).alias("shared")
    )
    both_ways = met.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).select(
        F.when(F.col("back"), F.col("other")).otherwise(F.col("item")).alias("item"),
        F.when(F.col("back"), F.col("item")).otherwise(F.col("other")).alias("other"),
        "sizes", "shared",
    )
    # A pair found by its classes as well was counted there without its rare elements.
    found = both_ways.union(_class_choices(items, overlaps, k)).groupBy("item", "other", "sizes").agg(
        F.max("shared").alias("shared")
    ).withColumn("similarity", _similarity("shared", "sizes"))
    return top_k_per_group(found, ["item"], [F.desc("similarity"), F.asc("other")], k).select(
        "item", "rank", "other", "shared", "similarity"
    )
