import random
import re

from repopulse.llm import near_duplicates
from tests.llm.rows import docs, odd_docs


def sets_of(texts, size):
    out = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        out[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return out


def plain_components(texts, size, limit=80):
    """Smallest reachable key, from comparing all pairs."""
    sets = sets_of(texts, size)
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= limit * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in keys}


def components(table, **settings):
    rows = near_duplicates.group_duplicates(table, **settings).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_groups_match_comparison_of_all_pairs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in table.collect()}
    for size in (2, 5):
        assert components(table, size=size) == plain_components(texts, size)


def test_large_group_with_members_that_only_link_to_each_other(spark):
    """Edited copies of one text, some edited so much that a chain connects them."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 4, 7, 9, 12])):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    chain = [" ".join(base[k:] + [f"c{i}" for i in range(k)]) for k in range(0, 60, 5)]
    table = docs(spark, texts + chain + [texts[0]] * 40)
    expected = plain_components({r.doc_id: r.text for r in table.collect()}, 2)
    assert components(table, size=2) == expected


def test_odd_rows(spark):
    table = odd_docs(spark)
    rows = near_duplicates.group_duplicates(table).collect()
    assert len(rows) == table.count()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[5][1] == found[6][1] == 5 and found[7] == (1, 7) and found[None][1] is None
    assert near_duplicates.group_duplicates(table.limit(0)).count() == 0


def test_links_are_computed_once(spark, monkeypatch):
    """Components read their links several times, so these must come from storage."""
    plans, find = [], near_duplicates.connected_components

    def watched(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return find(edges)

    monkeypatch.setattr(near_duplicates, "connected_components", watched)
    words = [f"w{i}" for i in range(100)]
    table = docs(spark, [" ".join(words[:50] + [f"edit{i}"] + words[51:]) for i in range(3)])
    assert len({component for _, component in components(table).values()}) == 1
    assert len(plans) == 2
    assert not any("Join" in plan or "Exchange" in plan or "InArrow" in plan for plan in plans)


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    for kind in ("long", "string"):
        rows = spark.range(20_000).selectExpr(f"cast(id - 5000 AS {kind}) AS doc", "id")
        keys = rows.where("id % 10 = 0").select("doc")
        found = {r.id for r in near_duplicates._likely(rows, keys, "doc").collect()}
        assert found >= set(range(0, 20_000, 10)) and len(found) < 2_100
        assert near_duplicates._likely(rows, keys.limit(0), "doc").count() == 0


def test_repeated_keys_have_one_set_each(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "hub long, doc long")
    table = docs(spark, ["a b c d e f g h i j"] * 3, first_id=1)
    sets = near_duplicates._sets(table.selectExpr("doc_id AS doc", "cast(text AS binary) AS text"), 5)
    assert sorted(tuple(r) for r in near_duplicates._links(pairs, sets, 80).collect()) == [(1, 2), (1, 3)]
    copies = table.union(table).union(table)
    rows = near_duplicates.group_duplicates(copies).collect()
    assert len(rows) == 9 and {r.component_id for r in rows} == {1}
