import random
from collections import Counter, defaultdict
from math import comb

from pyspark.sql import functions as F

from repopulse.llm import source_mixing
from tests.llm.rows import docs, odd_docs


def plain_targets(sizes, weights, share, most):
    """Shares by weight; what exceeds a limit is shared again among the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), share * sum(sizes.values())
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= most * sizes[s]}
        for s in full:
            target[s] = most * sizes[s]
        open_ -= full
    return target


def test_targets_share_the_excess_by_weight(spark):
    rng = random.Random(1)
    for _ in range(5):
        sizes = {s: rng.choice([0, 1, rng.randrange(100), rng.randrange(10_000)]) for s in ["", "a", "b", "é", "z", None]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_mixing.source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
        expected = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in sizes)


def test_numbers_drawn_follow_the_hypergeometric_distribution(spark):
    """Evenly spread chances must give each number as often as it is likely."""
    steps = 2000
    for draws, marked, population in [(5, 3, 9), (30, 40, 100), (7, 7, 7), (0, 4, 9), (4, 0, 9), (8, 9, 10)]:
        chance = (F.col("id") + 0.5) / steps
        columns = [F.lit(x).cast("long") for x in (draws, marked, population)]
        drawn = Counter(r[0] for r in spark.range(steps).select(source_mixing.marked_among(*columns, chance)).collect())
        for n in range(min(draws, marked) + 1):
            likely = 0 if draws - n > population - marked else comb(marked, n) * comb(population - marked, draws - n) / comb(population, draws)
            assert abs(drawn[n] - steps * likely) <= 1.01


def test_permutation_hits_every_number_once(spark):
    for size in (1, 2, 7, 100):
        place = source_mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(5), F.lit(0))
        order = [r[0] for r in spark.range(size).select(place).collect()]
        assert sorted(order) == list(range(size))
    assert order != sorted(order)


def mixed_rows(rng):
    texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([0, 1, 5, 60, 900]))) for _ in range(150)]
    return [(i, t, rng.choice(["big", "big", "big", "small", "tiny" if i % 9 == 0 else "big", None])) for i, t in enumerate(texts)]


def test_sources_meet_their_targets_and_pieces_tile_the_texts(spark):
    rows = mixed_rows(random.Random(2))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix(table, (3, 1, 2), shard_blocks=64)
    words = {i: t.split() for i, t, _ in rows}
    sizes, taken, used = Counter(), Counter(), defaultdict(Counter)
    for i, _, s in rows:
        sizes[s] += len(words[i])
    pieces = mixed.pieces.collect()
    source = {i: s for i, _, s in rows}
    for p in pieces:
        taken[source[p.key]] += p.n_words
        used[p.key, p.round].update(range(p.start, p.start + p.n_words))
    for (key, round_), places in used.items():
        assert max(places.values()) == 1 and max(places) < len(words[key]) and round_ in (0, 1)
        assert round_ == 0 or used[key, 0]
    for s, target in plain_targets(sizes, (3, 1, 2), 1.5, 2.0).items():
        assert abs(taken[s] - target) <= max(1, sizes[s] / 500)
    shards = defaultdict(list)
    for p in pieces:
        shards[p.shard].append(p)
    assert len(shards) > 8
    for shard in shards.values():
        assert sorted(p.place for p in shard) == list(range(1, len(shard) + 1))
    texts = source_mixing.mixed_texts(table, mixed.pieces).collect()
    expected = Counter((p.shard, p.place, p.key, " ".join(words[p.key][p.start:p.start + p.n_words])) for p in pieces)
    assert Counter(map(tuple, texts)) == expected


def test_the_mix_does_not_depend_on_partitions(spark):
    table = spark.createDataFrame(mixed_rows(random.Random(3)), "doc_id long, text string, source string")
    one, other = (
        sorted(map(tuple, source_mixing.mix(t, (1, 2)).pieces.select("key", "start", "n_words", "round", "shard").collect()))
        for t in (table.coalesce(1), table.repartition(7))
    )
    assert one == other


def test_odd_rows(spark):
    table = odd_docs(spark).withColumns({c: F.lit("x") for c in ("row", "key", "size", "shard", "number")})
    mixed = source_mixing.mix(table, (3, 1, 2))
    assert mixed.documents.count() == table.count()
    for nothing in (table.limit(0), docs(spark, [None, "", " \t"])):
        mixed = source_mixing.mix(nothing, (3, 1, 2))
        assert mixed.documents.count() == nothing.count() and mixed.pieces.count() == 0
