import zlib

import numpy as np

from repopulse.llm import quality_classifier
from tests.llm.rows import odd_docs


def test_accuracy_on_held_out_labels(spark, data_dir):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").collect()}
    rows = quality_classifier.document_scores_job(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    judged = [(r.predicted, quality[r.doc_id]) for r in rows if r.held_out and r.doc_id in quality]
    assert np.mean([a == b for a, b in judged]) > 0.95


def test_fit_separates_two_kinds_and_survives_one(spark):
    rows = [np.array([i % 2, 2 + i % 3], np.int32) for i in range(60)]
    good = np.array([i % 2 == 0 for i in range(60)])
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == k]), minlength=8) for k in (True, False)]
    model = quality_classifier.fit(rows, good, quality_classifier.log_count_ratios(*counts))
    assert all((model.score(r) > 0.5) == g for r, g in zip(rows, good))
    assert quality_classifier.fit(rows, good | True, model.ratios).score(rows[0]) > 0.5
    assert quality_classifier.fit([], np.array([], bool), model.ratios).score(rows[0]) == 0.5


def test_odd_rows(spark):
    table = odd_docs(spark)
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, None), (None, 1), (7, 0)], "doc_id long, quality int")
    model = quality_classifier.learn(table, labels)
    assert quality_classifier.score(table, model).where("score between 0 and 1").count() == table.count()
    empty = quality_classifier.learn(table.limit(0), labels.limit(0))
    assert quality_classifier.score(table.limit(0), empty).count() == 0
