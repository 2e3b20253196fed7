import random

import corpus_pipeline
from repopulse.llm import secret_scan
from tests.llm.rows import DOCS, docs


def text(rng, n=120):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_each_stage_takes_effect(spark, workdir):
    """Made-up texts: junk, copies, a benchmark passage and a made-up password."""
    rng = random.Random(2)
    good, item = text(rng), text(rng, 30)
    edited = good.replace(good.split()[60], "changed", 1)
    texts = [good, edited, "spam " * 200, "too short", f"{text(rng)} {item}", f"{text(rng)} password=abcdefgh1 end", None, good]
    docs(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    packed = {r.doc_id: r.text for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(packed) == {0, 5}
    assert packed[0] == good and packed[5].endswith(" [assign] end")


def test_null_and_repeated_ids_pass_once(spark, workdir):
    """Made-up texts and passwords: repeated rows, rows without an id, two texts under one id."""
    rng = random.Random(3)
    secret, unnamed, clean, one, other = (text(rng) for _ in range(5))
    rows = [(1, f"{secret} password=abcdefgh1 end")] * 3 + [
        (None, f"{unnamed} password=abcdefgh2 end"), (None, clean), (None, clean), (None, "spam " * 200), (2, one), (2, other),
    ]
    table = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], DOCS)
    table.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    packed = sorted(((r.doc_id or 0, r.text) for r in corpus_pipeline.run(spark, workdir).collect()))
    assert packed == sorted([
        (1, f"{secret} [assign] end"), (0, f"{unnamed} [assign] end"), (0, clean), (2, one), (2, other),
    ])
    assert secret_scan.redact(table, f"{workdir}/ledger").where("text like '%password%'").count() == 0
    assert secret_scan.redact(table, f"{workdir}/ledger").count() == len(rows)


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, f"{data_dir}/sf0.001").schema.simpleString() == table.schema.simpleString()


def test_columns_with_clashing_names_keep_their_values(spark, workdir):
    """Made-up text and password; the names are those that the stages use themselves."""
    rng = random.Random(5)
    texts = [f"{text(rng)} password=abcdefgh{i} end" for i in range(4)]
    names = ["row", "_row", "found", "findings", "_findings", "secrets", "number", "key", "text_", "quality", "component_id"]
    table = docs(spark, texts).selectExpr("*", *[f"concat('{name}', doc_id) AS {name}" for name in names])
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, "nowhere")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, table, workdir).collect()
        assert len(rows) == 4
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert corpus_pipeline.pack_sequences(spark, table, workdir).count() == 4
