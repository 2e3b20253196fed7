import random
import re
from collections import Counter, defaultdict

from repopulse.llm import packing
from tests.llm.rows import docs, odd_docs


def plain_best_fit(lengths, sources, clusters, capacity, per_source):
    """The same rule with a search over all sequences."""
    bins = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [
            b for b in bins
            if capacity - sum(lengths[j] for j in b) >= lengths[i]
            and capacity > sum(lengths[j] for j in b)
            and clusters[i] not in [clusters[j] for j in b if clusters[j] is not None]
            and (sources[i] is None or sum(sources[j] == sources[i] for j in b) < per_source)
        ]
        if fits:
            min(fits, key=lambda b: (capacity - sum(lengths[j] for j in b), bins.index(b))).append(i)
        else:
            bins.append([i])
    return {i: n for n, b in enumerate(bins) for i in b}


def test_search_finds_the_tightest_compatible_sequence():
    rng = random.Random(1)
    for _ in range(30):
        n = rng.randrange(60)
        lengths = [rng.choice([0, 3, rng.randrange(1, 101)]) for _ in range(n)]
        sources = [rng.choice(["a", "a", "b", None]) for _ in range(n)]
        clusters = [rng.choice([1, 2, None, i + 10]) for i in range(n)]
        placed = packing.best_fit(lengths, sources, clusters, 100, 2)
        assert {i: s for i, (s, _) in enumerate(placed)} == plain_best_fit(lengths, sources, clusters, 100, 2)


def test_cuts_are_at_every_so_many_words():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["a", "é", "\u00a0", "\x1c", " ", "\n"], k=rng.randrange(40)))
        capacity = rng.randrange(1, 5)
        starts = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        bounds = [0, *starts[capacity::capacity], len(text)]
        pieces = packing.cut(text, capacity)
        assert [p[:2] for p in pieces] == list(zip(bounds, bounds[1:]))
        assert [p[2] for p in pieces[:-1]] == [capacity] * (len(pieces) - 1)
        assert sum(p[2] for p in pieces) == len(starts)


def test_pieces_restore_texts_and_sequences_obey_the_rules(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: (r.text, r.source) for r in table.collect()}
    plan = packing.plan_sequences(table, capacity=500)
    rows = packing.packed_texts(table, plan).collect()
    restored, sequences = defaultdict(str), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        restored[r.doc_id] += r.text
        assert r.n_words == len(r.text.split())
        sequences[r.sequence_id].append(r)
    assert restored == {k: t for k, (t, _) in texts.items()}
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: (r.offset, r.n_words)):
            assert r.offset == at
            at += r.n_words
        assert at <= 500
        assert max(Counter(texts[r.doc_id][1] for r in pieces).values()) <= packing.PER_SOURCE
        whole = [r.text.lower() for r in pieces]
        assert len(set(whole)) == len(whole)
    assert sum(r.n_words for r in rows) > 0.9 * 500 * len(sequences)


def test_odd_rows(spark):
    table = odd_docs(spark)
    rows = packing.plan_sequences(table).collect()
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter(r.doc_id for r in table.collect())
    assert len({r.sequence_id for r in rows if r.doc_id in (5, 6)}) == 2
    assert packing.plan_sequences(table.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, workdir):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:50] + [f"edit{i}"] + words[51:]) for i in range(3)]
    docs(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    rows = packing.document_sequences_job(spark, workdir).collect()
    assert len(rows) == len({r.sequence_id for r in rows}) == 3


def test_copies_of_near_texts_are_compared_once(spark):
    """300 copies each of two near texts: one set per text, not one per copy."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:50] + ["edited"] + words[51:])]
    table = docs(spark, [texts[i % 2] for i in range(600)])
    groups = packing.near_copies(table).collect()
    assert len(groups) == 2 and len({r.near for r in groups}) == 1
    plan = packing.plan_sequences(table, near=packing.near_copies(table))
    assert plan.count() == plan.select("sequence_id").distinct().count() == 600
