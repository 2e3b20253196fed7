import re
from math import comb

from pyspark.sql import functions as F

from repopulse.llm import quality_rules
from tests.llm.rows import docs, odd_docs


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    hit = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_match_plain_search(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    extra = docs(spark, [
        "a b c d e f g h " * 3, "x y z \x1c\x0b q", "one\n two\none\n\n \n two\n one", "a " * 9, " lead\n lead",
        "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 0",
    ], first_id=10**9).select("doc_id", "text", "lang")
    table = table.union(extra)
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in quality_rules.judge(table, spark.createDataFrame([], "doc_id long, quality int")).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 7, 50, 400, 3000) for k in range(0, n + 1, max(1, n // 60))]
    p = 0.03
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), p).alias("tail")
    )
    for r in rows.collect():
        exact = sum(comb(r.n, i) * p**i * (1 - p) ** (r.n - i) for i in range(r.k + 1)) if r.k < r.n * p else 1.0
        assert abs(r.tail - exact) <= 1e-9 * max(exact, 1e-300) + 1e-300


def test_cutoffs_need_enough_clean_labels(spark):
    """Symbols are common in good French texts, so only English gets a cutoff."""
    good = spark.range(6000).select(
        F.when(F.col("id") % 2 == 0, "en").otherwise("fr").alias("stratum"),
        F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), F.lit(0).alias("n_upper"),
        F.when((F.col("id") % 2 == 1) & (F.col("id") % 10 == 1), 400).otherwise(0).alias("n_symbols"),
        F.lit(0).alias("n_repeat_words"), F.lit(5).alias("n_lines"), F.lit(0).alias("n_dup_lines"),
        F.lit(100).alias("n_different"),
    )
    cutoffs = {(r.stratum, r.measure): r.cutoff for r in quality_rules.certified_cutoffs(good).collect()}
    assert cutoffs["en", "symbols_per_word"] == min(quality_rules.CUTOFFS["symbols_per_word"])
    assert ("fr", "symbols_per_word") not in cutoffs and ("fr", "upper_share") in cutoffs
    assert quality_rules.certified_cutoffs(good.limit(50)).count() == 0


def test_odd_rows(spark):
    table = odd_docs(spark)
    labels = spark.createDataFrame([(1, 1), (4, 1), (5, None), (None, 1), (99, 0)], "doc_id long, quality int")
    found = quality_rules.judge(table, labels)
    assert found.count() == table.count()
    assert found.where("doc_id in (1, 2, 3) and n_words = 0 and base_failed and not kept").count() == 3
    assert quality_rules.judge(table.limit(0), labels).count() == 0
