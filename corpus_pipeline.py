"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept; results are
stored between stages, so a failed run loses one stage at most.  Ids may be
null or repeated: stages tell rows apart by numbers of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from repopulse.operators.row_numbers import numbered, unused_name
from repopulse.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    row = unused_name(docs, "row")
    rows = numbered(docs, row)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    good = rows.select(row, "doc_id").join(labels.select("doc_id"), "doc_id", "left_semi").select(row, F.lit(1).alias("quality"))
    rejected = quality_rules.judge(rows, good, key=row).where("not kept").select(row)
    return rows.join(rejected.hint("shuffle_hash"), row, "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates.

    The one with the smallest id stays.  Rows are compared by their texts
    alone, so repeated rows are duplicates, and different texts under one id
    are not.
    """
    row = unused_name(docs, "row")
    rows = numbered(docs, row)
    groups = near_duplicates.group_duplicates(rows.select(row, "text"), key=row).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order)["row"].alias(row))
    return rows.join(kept.select(row).hint("shuffle_hash"), row, "left_semi").select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop contaminated documents and cut stray benchmark passages out of the others."""
    clean = decontamination.remove_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by their kind."""
    clean = secret_scan.redact(docs, scratch_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into pieces and pack these into sequences."""
    rows = numbered(docs.select("doc_id", "text", "source"))
    packed = packing.packed_texts(rows, packing.plan_sequences(rows, key="row"), key="row", also=["doc_id"])
    return packed.select("doc_id", *[c for c in packed.columns if c not in ("doc_id", "row")])


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
