"""Scoring text quality with a Naive Bayes support vector machine.

A text is the set of its n-grams: words, pairs of words, and triples of word
shapes (letter case, digits, punctuation, repetition), hashed into a fixed
number of buckets.  Each indicator is scaled by the log-count ratio of its
bucket between good and bad texts (Wang and Manning 2012), and a linear model
with hinge loss is fitted to the scaled indicators by dual coordinate descent
(Hsieh et al. 2008).

The log-count ratios come from all labelled texts.  The linear model, whose
size is fixed, is fitted on a bounded sample of them (``FIT_ROWS``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import slices
from repopulse.session import scratch_dir, ship_package

BUCKETS = 1 << 18
FIT_ROWS = 8_000
ROUNDS = 12
COST = 1.0

TOKEN = re.compile(rb"[\x80-\xffA-Za-z]+|[0-9]+|[^\x80-\xffA-Za-z0-9\s]+|\n")


def shape(token: bytes, before: bytes) -> bytes:
    """What kind of token it is; punctuation stands for itself."""
    if token == before:
        return b"same"
    if token.isupper() and len(token) > 1:
        return b"UPPER"
    if token[:1].isupper():
        return b"Title"
    if token[:1].isdigit():
        return b"number"
    if token[:1].islower() or token[0] >= 128:
        return b"word"
    return token[:8]


def buckets(text: bytes | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, sorted."""
    tokens = TOKEN.findall(text or b"")
    shapes, word = [], b""
    for token in tokens:
        shapes.append(shape(token, word))
        if token[:1].isalnum() or token[0] >= 128:
            word = token
    grams = set(tokens)
    grams.update(map(b" ".join, zip(tokens, tokens[1:])))
    grams.update(map(b"/".join, zip(shapes, shapes[1:], shapes[2:])))
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, grams), np.int64, len(grams))
    return np.unique(hashed % BUCKETS).astype(np.int32)


def log_count_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Per bucket, from the number of good and of bad texts that have it."""
    good, bad = good + 1.0, bad + 1.0
    return np.log((good / good.sum()) / (bad / bad.sum()))


@dataclass(frozen=True)
class Model:
    """Weights of the scaled indicators, already multiplied by the ratios."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, found: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[found]).sum()) or 1.0
        return float(self.weights[found].sum() / length + self.bias)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(2 * self.margin(found), -500, 500))))


def fit(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, rounds: int = ROUNDS, cost: float = COST) -> Model:
    """Dual coordinate descent for hinge loss; rows are scaled to unit length.

    Errors on the rarer class cost more, in proportion.  With one class only,
    or no rows, every text gets that class, or the middle score.
    """
    sign = np.where(good, 1.0, -1.0)
    if len(rows) == 0 or (sign == sign[0]).all():
        return Model(ratios, np.zeros_like(ratios), float(sign[0]) if len(rows) else 0.0)
    most = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    scaled = [ratios[row] / (np.sqrt(np.square(ratios[row]).sum()) or 1.0) for row in rows]
    weights, bias, dual = np.zeros_like(ratios), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            # Each row has length 1, and 1 more for the bias.
            moved = min(max(dual[i] - slope / 2, 0.0), most[i])
            step = (moved - dual[i]) * sign[i]
            if step:
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i] = moved
    return Model(ratios, weights * ratios, bias)


def held_out(key) -> Column:
    """A fixed third of all keys, never learnt from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def _features(texts: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [buckets(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["good"], batch["place"], pa.array(found, pa.list_(pa.int32()))], names=["good", "place", "buckets"]
            )

    return texts.mapInArrow(read, "good boolean, place long, buckets array<int>")


def _bucket_counts(features: DataFrame) -> DataFrame:
    """Good and bad texts per bucket, added up inside each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            column = batch["buckets"]
            good = np.repeat(batch["good"].to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy()))
            found = column.flatten().to_numpy()
            for row, wanted in enumerate((good, ~good)):
                texts[row] += np.bincount(found[wanted], minlength=BUCKETS)
        seen = np.flatnonzero(texts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(texts[0, seen]), pa.array(texts[1, seen])], names=["bucket", "good", "bad"]
        )

    counts = features.select("good", "buckets").mapInArrow(count, "bucket long, good long, bad long")
    return counts.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", fit_rows: int = FIT_ROWS) -> Model:
    """A model of the ``quality`` (1 good, 0 bad) of labelled documents.

    Held-out keys, null keys and null labels are left out.  The driver
    receives one pair of counts per bucket and at most ``fit_rows`` texts as
    bucket numbers, picked by a hash of their keys.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col(key))).groupBy(key).agg(
        (F.max("quality") == 1).alias("good")
    )
    texts = docs.where(~held_out(F.col(key))).select(
        key, F.col(text).cast("binary").alias("text"), F.xxhash64(F.col(key).cast("string")).alias("place")
    )
    features_dir = scratch_dir(spark, "quality-features")
    _features(texts.join(known.hint("shuffle_hash"), key).select("good", "place", "text")).write.parquet(features_dir)
    features = spark.read.parquet(features_dir)

    good, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in _bucket_counts(features).collect():
        good[row["bucket"]], bad[row["bucket"]] = row["good"], row["bad"]
    last = features.select("place").orderBy("place").limit(fit_rows).agg(F.max("place")).first()[0]
    sample = features.where(F.col("place") <= (last or 0)).orderBy("place").limit(fit_rows).toArrow()
    rows = [row.values.to_numpy() for chunk in sample["buckets"].chunks for row in chunk]
    return fit(rows, sample["good"].to_numpy(), log_count_ratios(good, bad))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for every row; a null or empty text has no n-grams and
    gets the score of the model's bias.  Other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(buckets(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores, pa.float64())], names=["key", "score"])

    return rows.mapInArrow(read, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def document_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
