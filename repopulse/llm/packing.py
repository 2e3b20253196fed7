"""Packing documents into training sequences of a fixed length.

Texts are cut at word boundaries into pieces that fit, and pieces are packed
longest first, each into the fullest sequence that still takes it.  Sequences
are ordered by the room left, and carry bitmaps of the sources and duplicate
clusters in them; the search moves on to the next roomier sequence until one
is compatible, so copies of a text never share a sequence and no source fills
one alone.

Pieces are dealt out evenly into shards of a few thousand, each packed by one
task on its own.  That is where the packing is already within a fraction of a
per cent of the best possible, and only lengths and keys are shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.near_duplicates import group_duplicates
from repopulse.llm.words import blank_words, slices
from repopulse.operators.hot_keys import join_values
from repopulse.session import scratch_dir, ship_package

CAPACITY = 2048  # words
PER_SOURCE = 4  # pieces of one source in a sequence
SHARD_PIECES = 8192
# A source or cluster is common if more than one piece in this many has it.
COMMON_ONE_IN = 16

@cache
def _full_piece(capacity: int) -> re.Pattern[str]:
    """So many words, up to the start of the next one."""
    blank = r"\x20\x09-\x0D"
    return re.compile(rf"[{blank}]*+(?:[^{blank}]++[{blank}]++){{{capacity}}}+(?=[^{blank}])")


def cut(text: str, capacity: int) -> list[tuple[int, int, int]]:
    """Pieces (start, stop, words) of a text, in code points; together they are
    the whole text, and every piece but the first begins with a word."""
    pieces, start = [], 0
    while full := _full_piece(capacity).match(text, start):
        pieces.append((start, full.end(), capacity))
        start = full.end()
    return [*pieces, (start, len(text), len(blank_words(text[start:].encode())))]


def best_fit(
    lengths: Sequence[int], sources: Sequence[object], clusters: Sequence[object],
    capacity: int = CAPACITY, per_source: int = PER_SOURCE,
) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece; pieces without a source or cluster are free of its rule."""
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources)) if s is not None}
    shared = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(shared)}
    common_sources, common_clusters = (
        sum(bit[v] for v, n in Counter(values).items() if v in bit and n * COMMON_ONE_IN > len(lengths))
        for values, bit in ((sources, source_bit), (clusters, cluster_bit))
    )
    # (words left, sequence), sorted, by the common sources and clusters that
    # a sequence takes no more of; a search passes over these as a whole.
    rooms: dict[tuple[int, int], list[tuple[int, int]]] = {}
    # Per sequence: its clusters, and its sources by how often they occur.
    in_clusters: list[int] = []
    in_sources: list[list[int]] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[piece]
        source, cluster = source_bit.get(sources[piece], 0), cluster_bit.get(clusters[piece], 0)
        found: list[tuple[tuple[int, int], list[tuple[int, int]]]] = []
        for (full, taken), room in rooms.items():
            if full & source or taken & cluster:
                continue
            at = bisect_left(room, (length, -1))
            while at < len(room) and (in_clusters[room[at][1]] & cluster or in_sources[room[at][1]][-1] & source):
                at += 1
            if at < len(room):
                found.append((room[at], room))
        if found:
            tightest, room = min(found, key=lambda f: f[0])
            del room[bisect_left(room, tightest)]
            left, sequence = tightest
        else:
            left, sequence = capacity, len(in_clusters)
            in_clusters.append(0)
            in_sources.append([0] * per_source)
        placed[piece] = (sequence, capacity - left)
        in_clusters[sequence] |= cluster
        for i, seen in enumerate(in_sources[sequence]):
            if not seen & source:
                in_sources[sequence][i] |= source
                break
        if left > length:
            kind = in_sources[sequence][-1] & common_sources, in_clusters[sequence] & common_clusters
            insort(rooms.setdefault(kind, []), (left - length, sequence))
    return placed


def _pieces(docs: DataFrame, capacity: int) -> DataFrame:
    kind = docs.schema["doc"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at, rows = [], []
            for i, data in enumerate(batch["text"].to_pylist()):
                words = blank_words(data)
                cluster = xxhash.xxh64_intdigest(b" ".join(words)) >> 1 if words else None
                text = (data or b"").decode(errors="replace")
                found = cut(text, capacity) if len(words) > capacity else [(0, len(text), len(words))]
                at += [i] * len(found)
                rows += [(n, *piece, cluster) for n, piece in enumerate(found)]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(at)), batch["source"].take(pa.array(at)), batch["content"].take(pa.array(at)), *columns],
                names=["doc", "source", "content", "piece", "start", "stop", "n_words", "cluster"],
            )

    return docs.mapInArrow(
        read, f"doc {kind}, source string, content long, piece long, start long, stop long, n_words long, cluster long"
    )


def _content(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("binary"))


def near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """The group of near duplicates of each distinct text, as ``(content, near)``."""
    texts = docs.select(_content(text).alias("content"), F.col(text).alias("text"))
    groups = group_duplicates(texts, key="content")
    return groups.groupBy("content").agg(F.min("component_id").alias("near"))


def plan_sequences(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    capacity: int = CAPACITY, per_source: int = PER_SOURCE, near: DataFrame | None = None,
) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``(key, piece, start, stop, n_words, sequence_id, offset)``: the
    piece is ``text[start:stop]`` in code points and takes ``n_words`` words
    of its sequence from ``offset`` on.  Texts that are equal word by word
    form a cluster; so do near copies, if ``near`` has the groups that
    ``near_copies`` finds.  Every row of ``docs`` has at least one piece; that of a
    null or wordless text is empty.  Rows without a source are not limited
    by it.  Repeated rows are copies like any others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.col(key).alias("doc"), F.col(source).cast("string").alias("source"), F.col(text).cast("binary").alias("text"),
        _content(text).alias("content"),
    )
    pieces_dir = scratch_dir(spark, "pieces")
    _pieces(texts, capacity).withColumn("number", F.monotonically_increasing_id()).write.parquet(pieces_dir)
    pieces = spark.read.parquet(pieces_dir)
    if near is not None:
        grouped = F.when(F.col("cluster").isNotNull(), F.coalesce("near", "cluster"))
        pieces = join_values(pieces, near, "content").withColumn("cluster", grouped)
    shards = -(-pieces.count() // SHARD_PIECES) or 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(shards)))

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        columns = [shard[c].to_pylist() for c in ("n_words", "source", "cluster")]
        placed = best_fit(*columns, capacity, per_source)
        first = shard["shard"][0].as_py() << 32
        return shard.select(["doc", "piece", "start", "stop", "n_words"]).append_column(
            "sequence_id", pa.array([first + sequence for sequence, _ in placed], pa.int64())
        ).append_column("offset", pa.array([offset for _, offset in placed], pa.int64()))

    kind = texts.schema["doc"].dataType.simpleString()
    return dealt.groupBy("shard").applyInArrow(
        pack, f"doc {kind}, piece long, start long, stop long, n_words long, sequence_id long, offset long"
    ).withColumnRenamed("doc", key)


def packed_texts(
    docs: DataFrame, plan: DataFrame, key: str = "doc_id", text: str = "text", also: Sequence[str] = (),
) -> DataFrame:
    """The plan with the text of every piece, and the columns ``also`` of its document.

    Keys must be unique and not null in ``docs``; number the rows where they may not be.
    """
    texts = docs.select(key, *also, F.col(text).alias("_text"))
    piece = F.substring(F.col("_text"), (F.col("start") + 1).cast("int"), (F.col("stop") - F.col("start")).cast("int"))
    return texts.join(plan.hint("shuffle_hash"), key).select(*plan.columns, *also, piece.alias(text))


def document_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return plan_sequences(docs, near=near_copies(docs))
