"""Mixing the documents of several sources to target weights.

The texts of a source, in shuffled order, are one long row of words, cut into
blocks of equal length, so one very long document weighs no more than many
short ones.  A source's target decides how many of its blocks the mix draws;
blocks are drawn again only after all blocks of the source are used.

The drawn blocks are dealt to output shards by a splitting tree.  Its root
holds the exact number of blocks of every source.  A node with several
shards hands one half of them a random part of its blocks: the number from
each source follows the multivariate hypergeometric distribution, as if all
blocks had been shuffled and cut in two.  The counts add up exactly on every
level, and neither documents nor blocks are moved to find them.  Each shard
then takes the next blocks of each source's permuted order, and puts its
pieces of text in random order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\v\f\r"
BLOCK_WORDS = 2048
# Small sources have shorter blocks, so that whole blocks meet their targets.
LEAST_BLOCKS = 1000
SHARD_BLOCKS = 2048
# Rows of a source that are put in order together.
GROUP_ROWS = 1 << 11
SHUFFLE_ROUNDS = 24
# Levels of the tree between two exchanges: one node becomes 256.
LEVELS_PER_TASK = 8


@dataclass(frozen=True)
class Mix:
    """A mix of documents.

    ``documents`` has one row per document: ``(row, key, size, source_size,
    target)``, sizes in words.  ``pieces`` has the drawn texts: ``(row, key,
    start, n_words, round, shard, place)`` stands for ``n_words`` words of the
    document from word ``start`` (from 0) on, at ``place`` in ``shard``;
    ``round`` counts the times that the source was used up before.
    """

    documents: DataFrame
    pieces: DataFrame


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _chance(*parts: Column) -> Column:
    """A number between 0 and 1 that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def marked_among(draws: Column, marked: Column, population: Column, chance: Column) -> Column:
    """How many marked items are among ``draws`` items of a population.

    The hypergeometric distribution is searched from its peak outwards until
    the probability passed reaches ``chance``.
    """
    n, k, m = population.cast("double"), draws.cast("double"), marked.cast("double")
    least, most = F.greatest(F.lit(0.0), k + m - n), F.least(k, m)
    peak = F.greatest(least, F.least(most, F.floor((k + 1) * (m + 1) / (n + 2)).cast("double")))
    deviation = F.sqrt(k * (m / n) * (1 - m / n) * ((n - k) / F.greatest(n - 1, F.lit(1.0))))
    steps = F.sequence(F.lit(1), F.least(most - least + 1, F.ceil(10 * deviation) + 30).cast("int"))

    def search(at: Column, goal: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            above, below = at + i - 1, at - i + 1
            up = state["up"] * (m - above) * (k - above) / ((above + 1) * (n - m - k + above + 1))
            down = state["down"] * below * (n - m - k + below) / ((m - below + 1) * (k - below + 1))

            def passed(p: Column) -> Column:
                total = state["total"] + p["up"]
                found = F.when(state["found"].isNotNull(), state["found"]).when(total >= goal, at + i).when(
                    total + p["down"] >= goal, at - i
                )
                return F.struct(
                    p["up"].alias("up"), p["down"].alias("down"), (total + p["down"]).alias("total"), found.alias("found")
                )

            return _let(F.struct(up.alias("up"), down.alias("down")), passed)

        start = F.struct(
            F.lit(1.0).alias("up"), F.lit(1.0).alias("down"), F.lit(1.0).alias("total"),
            F.when(goal <= 1, at).alias("found"),
        )
        return F.aggregate(steps, start, step)

    def drawn(at: Column) -> Column:
        whole = search(at, F.lit(float("inf")))["total"]
        return _let(whole * chance, lambda goal: F.coalesce(search(at, goal)["found"], at))

    return (
        F.when((marked == 0) | (draws == 0), F.lit(0)).when(marked == population, draws)
        .otherwise(_let(peak, drawn)).cast("long")
    )


def permuted(place: Column, size: Column, *seed: Column) -> Column:
    """A permutation of the numbers below ``size``, the same for the same ``seed``.

    In every round, pairs of numbers swap places or stay, as one random bit
    per pair decides (swap-or-not shuffle; Hoang, Morris and Rogaway 2012).
    """
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seed, i), size) - x, size)
        return _let(partner, lambda y: F.when(F.xxhash64(F.greatest(x, y), *seed, i) % 2 == 0, x).otherwise(y))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), place, swap)


def word_count(text: str) -> Column:
    """Words of a text; null has none."""
    # Every word shrinks to one character, together with the blanks behind it.
    marks = F.regexp_replace(F.btrim(F.col(text), F.lit(BLANKS)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _measured(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Number, size and place in the shuffled order of each document, stored."""
    path = scratch_dir(docs.sparkSession, "document-sizes")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("spread"),
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The words to take from each source, from its ``source`` and ``source_size``.

    Sources in code point order, null last, have ``weights`` in turn, and get
    ``share`` times all words in proportion to them.  No source gives more
    than ``most`` times its size; what is left over goes to the others by
    weight.  There is one row per source here, so one task does it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("number", F.row_number().over(in_order) - 1).withColumn("weight", weight)
    # Sources that reach their limit first come first.  Each row's level is
    # the words per weight left if all earlier sources are at their limits;
    # the highest one that no later source's limit contradicts holds for all.
    fill = most * F.col("source_size") / F.col("weight")
    by_fill = Window.orderBy("fill", "number")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    leveled = weighted.withColumn("fill", fill).withColumn(
        "level",
        (share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        / F.sum("weight").over(later),
    )
    level = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything)
    return leveled.withColumn(
        "target", F.least(most * F.col("source_size"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    ).select("source", "number", "source_size", "target")


def _halves(node_blocks: str, total: int, shards: int, seed: int) -> Column:
    """The two children of a node of the splitting tree."""
    first, n = F.col("first"), F.col("n_shards")
    half = (n / 2).cast("long")

    def before(shard: Column) -> Column:
        return F.floor(shard * F.lit(total) / F.lit(shards)).cast("long")

    def take(state: Column, source: Column) -> Column:
        chance = _chance(F.lit(seed), first, n, source["number"])
        taken = marked_among(state["draws"], source["n"], state["population"], chance)
        return _let(taken, lambda t: F.struct(
            (state["draws"] - t).alias("draws"), (state["population"] - source["n"]).alias("population"),
            F.array_append(state["taken"], t).alias("taken"),
        ))

    everything = F.aggregate(node_blocks, F.lit(0).cast("long"), lambda sum_, s: sum_ + s["n"])
    start = F.struct(
        (before(first + half) - before(first)).alias("draws"), everything.alias("population"),
        F.array().cast("array<long>").alias("taken"),
    )

    def part(taken: Column, left: bool) -> Column:
        def of_source(source: Column, t: Column) -> Column:
            return F.struct(
                source["number"].alias("number"), source["width"].alias("width"), source["n_blocks"].alias("n_blocks"),
                (source["at"] if left else source["at"] + t).alias("at"), (t if left else source["n"] - t).alias("n"),
            )

        return F.struct(
            (first if left else first + half).alias("first"), (half if left else n - half).alias("n_shards"),
            F.zip_with(node_blocks, taken, of_source).alias("blocks"),
        )

    split = _let(F.aggregate(node_blocks, start, take)["taken"], lambda t: F.array(part(t, True), part(t, False)))
    return F.when(n > 1, split).otherwise(F.array(F.struct("first", "n_shards", "blocks")))


def _dealt_blocks(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Every drawn block with its shard: ``(number, block, round, shard)``."""
    drawn = sources.where("n_drawn > 0")
    total = drawn.agg(F.coalesce(F.sum("n_drawn"), F.lit(0))).first()[0]
    shards = max(1, -(-total // shard_blocks))
    root = F.sort_array(F.collect_list(
        F.struct("number", "width", "n_blocks", F.lit(0).cast("long").alias("at"), F.col("n_drawn").alias("n"))
    ))
    nodes = drawn.agg(root.alias("blocks")).select(
        F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("n_shards"), "blocks"
    )
    children = F.explode(_halves("blocks", total, shards, seed)).alias("node")
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_TASK == 0:
            nodes = nodes.repartition("first")
        nodes = nodes.select(children).select("node.*")
    parts = nodes.repartition("first").select(F.col("first").alias("shard"), F.explode("blocks").alias("s")).where("s.n > 0")
    draws = parts.select("shard", "s.number", "s.n_blocks", F.explode(F.expr("sequence(s.at, s.at + s.n - 1)")).alias("draw"))
    turn = F.floor(F.col("draw") / F.col("n_blocks")).cast("int")
    return draws.withColumn("round", turn).select(
        "number", "round", "shard",
        permuted(F.col("draw") % F.col("n_blocks"), F.col("n_blocks"), F.lit(seed), F.col("number"), F.col("round")).alias("block"),
    )


def mix(
    docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
    key: str = "doc_id", text: str = "text", source: str = "source", shard_blocks: int = SHARD_BLOCKS, seed: int = 0,
) -> Mix:
    """Mix ``docs`` so that sources appear in proportion to ``weights``.

    See :func:`source_targets` for the target of each source; the words taken
    differ from it by less than a block, a thousandth of the source at most.
    Every word is taken at most ``most`` times, rounded up.  A null source is
    a source of its own.  Null, empty and blank texts have no words and no
    pieces, and an empty table gives an empty mix.  Keys may be null or
    repeated: every row counts by itself.  Other columns are ignored.  The
    same rows and ``seed`` give the same mix, however they are partitioned.
    """
    rows = _measured(docs, key, text, source, seed)
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    path = scratch_dir(docs.sparkSession, "mix-sources")
    width = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    n_drawn = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")))
    (
        source_targets(totals, weights, share, most).withColumn("width", width)
        .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("width")).cast("long"))
        .withColumn("n_drawn", F.coalesce(n_drawn, F.lit(0)).cast("long"))
        .write.parquet(path)
    )
    sources = docs.sparkSession.read.parquet(path)

    # Running sums within groups of rows, and over the groups of a source.
    groups = rows.count() // GROUP_ROWS + 1
    grouped = rows.withColumn("part", F.pmod("spread", F.lit(groups)))
    earlier_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("source", "part").agg(F.sum("size").alias("part_size")).select(
        "source", "part", F.coalesce(F.sum("part_size").over(earlier_parts), F.lit(0)).alias("part_start")
    )
    s, p, r = sources.alias("s"), starts.alias("p"), grouped.alias("r")
    known = p.join(s, F.col("p.source").eqNullSafe(F.col("s.source"))).select("p.*", *[f"s.{c}" for c in sources.columns[1:]])
    earlier_rows = Window.partitionBy("r.source", "r.part").orderBy("spread", "row").rowsBetween(Window.unboundedPreceding, -1)
    documents = r.join(
        known.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.part") == F.col("p.part"))
    ).select(
        "row", "key", "size", "source_size", "target", "number", "width",
        (F.col("part_start") + F.coalesce(F.sum("size").over(earlier_rows), F.lit(0))).alias("at"),
    )

    blocks = F.explode(F.expr("sequence(at div width, (at + size - 1) div width)"))
    cut = documents.where("size > 0").select("row", "key", "number", "width", "at", "size", blocks.alias("block"))
    start = F.greatest(F.lit(0), F.col("block") * F.col("width") - F.col("at"))
    stop = F.least("size", (F.col("block") + 1) * F.col("width") - F.col("at"))
    texts = cut.select("row", "key", "number", "block", start.alias("start"), (stop - start).alias("n_words"))
    drawn = texts.join(_dealt_blocks(sources, shard_blocks, seed), ["number", "block"])
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "number", "block", "start", "row", "round"), "row")
    pieces = drawn.select("row", "key", "start", "n_words", "round", "shard", F.row_number().over(shuffled).alias("place"))
    return Mix(documents.select("row", "key", "size", "source_size", "target"), pieces)


def mixed_texts(docs: DataFrame, pieces: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The words of every piece, joined by one space: ``(shard, place, key, text)``.

    Keys must be unique and not null in ``docs``; number the rows where they may not be.
    """
    words = docs.select(F.col(key).alias("key"), F.regexp_extract_all(F.col(text), F.lit(f"({WORD})")).alias("words"))
    piece = F.array_join(F.expr("slice(words, cast(start + 1 as int), cast(n_words as int))"), " ")
    return words.join(pieces.hint("shuffle_hash"), "key").select("shard", "place", F.col("key").alias(key), piece.alias(text))


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with source weights 3, 1, 2 in turn to one and a half times their words."""
    mixed = mix(spark.read.parquet(f"{tables_dir}/documents.parquet"), weights=(3, 1, 2))
    taken = mixed.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mixed.documents.join(taken, "row", "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
