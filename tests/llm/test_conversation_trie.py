import hashlib
import random
from collections import defaultdict

from repopulse.llm.conversation_trie import centroid_totals, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(talks):
    """The same columns, from the list of turns of each conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    )


def found(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie.collect())


def test_totals_match_a_plain_sum():
    rng = random.Random(1)
    for shape in (lambda i: rng.randrange(i), lambda i: i - 1, lambda i: 0, lambda i: max(0, i - rng.randrange(1, 4))):
        for n in (1, 2, 3, 50, 300):
            parents = [None, *[None if rng.random() < 0.05 else shape(i) for i in range(1, n)]]
            values = [(rng.randrange(10), 1) for _ in parents]
            expected = [list(v) for v in values]
            for node in reversed(range(n)):
                if parents[node] is not None:
                    expected[parents[node]] = [a + b for a, b in zip(expected[parents[node]], expected[node])]
            assert centroid_totals(parents, values) == expected


def test_trie_matches_a_plain_one(spark):
    """Made-up conversations of few different turns, one of them very long."""
    rng = random.Random(2)
    turns = [("user", "hello there"), ("bot", "hello"), ("user", ""), ("", "yes  indeed\tso"), ("user", "hel"), ("userhel", "lo")]
    talks = {i: [rng.choice(turns) for _ in range(rng.randrange(7))] for i in range(120)}
    talks |= {i: [turns[0]] * 40 for i in range(200, 230)} | {10_000_000_000: [turns[1]] * 300, 300: [turns[1]] * 200}
    rows = [(c, i, *turn) for c, said in talks.items() for i, turn in enumerate(said)]
    rng.shuffle(rows)
    table, ids = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long")
    expected = plain_trie(talks)
    assert found(prefix_trie(table, ids)) == expected
    assert found(prefix_trie(table, ids, part_nodes=100)) == expected


def test_odd_rows(spark):
    """Made-up turns: nulls in every column, repeated rows, a clashing column."""
    rows = [(1, None, None, "first"), (1, 2, "user", None), (2, None, "", "first"), (2, 2, "user", ""), (None, 1, "user", "lost"),
            (3, 1, "user", "twice"), (3, 1, "user", "twice")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS node", "2 AS depth", "3 AS conv")
    first, last, twice = ("", "first"), ("user", ""), ("user", "twice")
    assert found(prefix_trie(table)) == plain_trie({1: [first, last], 2: [first, last], 3: [twice, twice]})
    assert prefix_trie(table.limit(0)).count() == 0
    assert found(prefix_trie(table.limit(0), table)) == plain_trie({1: [], 2: [], 3: []})
