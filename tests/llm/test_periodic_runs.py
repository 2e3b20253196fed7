import hashlib
import random

import pyarrow as pa

from repopulse.llm import periodic_runs
from tests.llm.rows import docs, odd_docs


def plain_runs(words):
    """(start, stop, period) of all runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, stop, period) for (start, stop), period in found.items())


def repetitive(rng):
    words = []
    while rng.random() < 0.85 and len(words) < 300:
        words += [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 9)
        if rng.random() < 0.3:
            words *= rng.randrange(1, 4)
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randrange(1, 6))]
        runs, counts, collapsed = periodic_runs.text_runs(pa.array([None, *map(" ".join, texts), ""]))
        rows, at = list(map(tuple, runs.tolist())), counts[0]
        for words, n, rest in zip(texts, counts[1:], collapsed.to_pylist()[1:]):
            expected = plain_runs(words)
            assert rows[at:at + n] == expected
            at += n
            dropped = {i for start, stop, period in expected for i in range(start + period, stop)}
            assert rest == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_long_period_and_a_long_text():
    words = [str(i % 5000) for i in range(60_000)]
    runs, _, collapsed = periodic_runs.text_runs(pa.array([" ".join(["x", *words, "y"])]))
    assert runs.tolist() == [[1, 60_001, 5000]]
    assert collapsed[0].as_py().split() == ["x", *words[:5000], "y"]
    runs, _, _ = periodic_runs.text_runs(pa.array(["ha " * 100_000]))
    assert runs.tolist() == [[0, 100_000, 1]]


def test_report_of_runs(spark):
    texts = ["a b a b a b a b\tc c c c c c", "one two three", None, "", "\u00a0 " * 6]
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs(spark, texts)).collect()}
    assert rows[0][1:6] == (2, 8, 6, 1, 6000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert rows[4].n_runs == 1  # a no-break space is a word, not white space
    nothing = hashlib.sha256(b"").hexdigest()
    assert [tuple(rows[i])[1:] for i in (2, 3)] == [(0, None, None, None, None, nothing, nothing)] * 2


def test_odd_rows(spark):
    table = odd_docs(spark).selectExpr("*", "1 AS runs", "2 AS collapsed", "3 AS key")
    found = periodic_runs.find_runs(table).collect()
    assert len(found) == table.count()
    assert {len(r.runs) for r in found if r.doc_id == 4} == {1}
    assert periodic_runs.find_runs(table.limit(0)).count() == 0
