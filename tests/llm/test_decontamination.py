import random
import re

import pytest

from repopulse.llm import decontamination
from tests.llm.rows import docs, odd_docs


def words_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for key, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1) if own else []:
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(key))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_random_passages_match_window_search(spark, block_words):
    """Few different words, so passages overlap, repeat and contain each other."""
    rng = random.Random(3)
    some = lambda n, kinds: " ".join(rng.choice("abcdefgh"[:kinds]) for _ in range(n))
    items = [(i, some(rng.choice([1, 2, 3, 5, 8, 14, 20, 30]), 4)) for i in range(2, 14)] + [(1, "ä!"), (20, ""), (21, None)]
    texts = [some(rng.randrange(60), 8 if i % 2 else 4) for i in range(60)]
    texts += [f"x x {items[i][1]} Ä y {items[-4 - i][1]}" for i in range(8)]
    table = docs(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.find_items(table, benchmark, block_words=block_words, window=6).collect():
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == plain(r.text, items, 6)


def test_documents_match_window_search(spark, data_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    rows = decontamination.document_benchmark_overlap_job(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, n_hit, found = plain(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_removal(spark):
    passage = " ".join(f"q{i}" for i in range(15))
    filler = " ".join(f"f{i}" for i in range(400))
    table = docs(spark, [f"Start. {filler} {passage}, end.", f"{passage} more", filler, None])
    benchmark = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    left = {r.doc_id: r.text for r in decontamination.remove_items(table, benchmark).collect()}
    assert left == {0: f"Start. {filler} , end.", 2: filler, 3: None}


def test_odd_rows(spark):
    table = odd_docs(spark).withColumnRenamed("lang", "found_lang")
    benchmark = spark.createDataFrame([(None, "same text twice"), (1, "nowhere")], "item_id long, text string")
    found = decontamination.find_items(table, benchmark)
    assert found.count() == table.count()
    assert found.where("found.n_hit = 3 and size(found.items) = 0").count() == 2
    assert decontamination.find_items(table, benchmark.limit(0)).where("found.n_hit = 0").count() == table.count()
    assert decontamination.find_items(table.limit(0), benchmark).count() == 0
