"""Groups of near-duplicate documents, by circulant MinHash and exact Jaccard similarity.

A document is the set of its word shingles.  One permutation of the shingle
space shuffles the set, a second one, shifted by 1, 2, 3 ... places, gives
all coordinates of the signature (C-MinHash, Li and Li 2021), so no family
of hash functions is kept.  Signatures are cut into bands; documents that
agree in a band are candidates, and a candidate pair becomes a link only if
the Jaccard similarity of the two whole sets reaches the limit.

Documents with equal sets are first reduced to one of them.  A group of
candidates is never expanded into all its pairs: its members are compared
with one of them, and only parts of the group that are still apart are
compared further, until every pair within it is either connected or has been
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import blank_words, slices
from repopulse.operators.components import connected_components
from repopulse.operators.hot_keys import HOT_ONE_IN, join_values
from repopulse.session import scratch_dir, ship_package

# A pair at a similarity of 0.8 shares no band with a chance of
# (1 - 0.8 ** ROWS) ** BANDS = 6e-5, one at 0.85 with 5e-7.
BANDS = 32
ROWS = 6
# Shingles hashed at a time, so that the arrays stay in the processor's cache.
BLOCK = 1 << 15
# Shingles per block when the parts of a group are compared with each other.
BLOCK_INSIDE = 1 << 21
BLOCK_OUTSIDE = 1 << 20

# Partners of a document that are compared with it in one task.
PARTNERS = 1 << 10

# Bits of the filter that texts pass before they are shuffled: 4 MB.
FILTER_BITS = 1 << 25

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = (0x85EBCA6B, 0xC2B2AE35)
_SECOND = (0xCC9E2D51, 0x1B873593)


def _mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _permute32(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """One of the permutations of the 32-bit numbers, in place; factors must be odd."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(factors[0])
    x ^= x >> np.uint32(13)
    x *= np.uint32(factors[1])
    return x


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes.

    A shorter text is one shingle, a text without words has none.
    """
    words = blank_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        total = total * _ODD + hashes[i:i + count]
    found = np.sort(_mix64(total))
    return found[np.append(True, found[1:] != found[:-1])]


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """One row of ``length`` coordinates per non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    # The second permutation is shifted for each coordinate.
    places = _permute32((np.concatenate(sets) & np.uint64(0xFFFFFFFF)).astype(np.uint32), _FIRST)
    out = np.empty((length, len(sets)), np.uint32)
    for shift in range(length):
        out[shift] = np.minimum.reduceat(_permute32(places + np.uint32(shift), _SECOND), starts)
    return out.T


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per document and band; equal only within the same band."""
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(rows):
        keys = _mix64(keys * _ODD + parts[:, :, i])
    return keys.view(np.int64)


def _sketch(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per row: number of shingles, a 128-bit digest of the set, and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            sets = [shingles(text, size) for text in batch["text"].to_pylist()]
            keys: list = [None] * len(sets)
            block: list[int] = []
            for i, one in enumerate(sets):
                if len(one):
                    block.append(i)
                if block and (i == len(sets) - 1 or sum(len(sets[j]) for j in block) >= BLOCK):
                    for j, row in zip(block, band_keys(signatures([sets[j] for j in block], bands * rows), bands, rows)):
                        keys[j] = row
                    block = []
            yield pa.RecordBatch.from_arrays([
                batch["doc"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ], names=["doc", "n_shingles", "content", "keys"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc {kind}, n_shingles long, content binary, keys array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: its whole set of shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            sets = [shingles(text, size).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(sets, pa.list_(pa.int64()))], names=["doc", "set"])

    return docs.mapInArrow(read, f"doc {docs.schema['doc'].dataType.simpleString()}, set array<long>")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _likely(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``keys``, and a few others.

    A filter of fixed size, made of one bit per key, spares most other rows
    the shuffle of an exact join.
    """
    slot = 1 + F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bucket", bucket).join(F.broadcast(bitmaps), "_bucket")
        .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)
    )


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs ``(hub, doc)``: within each group of documents that agree in a
    band, every member with the one that shares bands with the most others."""
    bands = classes.select("doc", F.explode("keys").alias("band"))
    sizes = _stored(bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "band-sizes")
    total = sizes.agg(F.sum("size").alias("total"))
    hot = sizes.join(F.broadcast(total), F.col("size") * HOT_ONE_IN > F.col("total")).select("band")
    members = _stored(join_values(bands, sizes, "band", hot).where("size is not null"), "band-members")

    company = members.groupBy("doc").agg(F.sum("size").alias("company"))
    hubs = (
        members.join(company, "doc").groupBy("band")
        .agg(F.max(F.struct("company", "doc"))["doc"].alias("hub"))
    )
    return join_values(members.select("doc", "band"), hubs, "band", hot).where("doc != hub").select("hub", "doc").distinct()


def _similar(common, left, right, limit: int):
    """Whether the Jaccard similarity reaches ``limit`` per cent, in whole numbers."""
    return 100 * common >= limit * (left + right - common)


def _links(pairs: DataFrame, sets: DataFrame, limit: int) -> DataFrame:
    """The pairs whose whole sets are similar enough, as edges ``(a, b)``.

    The partners of a hub are dealt into parts, each with a copy of its set.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).cast("int").alias("parts"))
    dealt = join_values(pairs, parts, "hub").select("hub", "doc", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part"))
    hub_sets = sets.join(parts.withColumnRenamed("hub", "doc"), "doc").select(
        F.col("doc").alias("hub"), F.col("set").alias("hub_set"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    both = dealt.join(hub_sets, ["hub", "part"]).join(sets, "doc")
    common = F.size(F.array_intersect("set", "hub_set"))
    return both.where(_similar(common, F.size("set"), F.size("hub_set"), limit)).select(
        F.col("hub").alias("a"), F.col("doc").alias("b")
    )


def compare_block(block: pa.Table, limit: int) -> set[tuple]:
    """Pairs of parts with a link between an outside member and any other member."""
    outside = block["outside"].to_numpy()
    part = np.array(block["part"].to_pylist())
    column = block["set"].combine_chunks()
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    sizes, others = np.diff(offsets), np.flatnonzero(~outside)
    found: set[tuple] = set()
    if not len(others):
        return found
    shingles_of_others = np.concatenate([values[offsets[i]:offsets[i + 1]] for i in others])
    starts = np.cumsum([0, *sizes[others][:-1]])
    for x in np.flatnonzero(outside):
        one = np.sort(values[offsets[x]:offsets[x + 1]])
        at = np.minimum(np.searchsorted(one, shingles_of_others), len(one) - 1)
        common = np.add.reduceat((one[at] == shingles_of_others).astype(np.int64), starts)
        near = _similar(common, len(one), sizes[others], limit) & (part[others] != part[x])
        found.update((part[x].item(), other.item()) for other in np.unique(part[others][near]))
    return found


def _late_links(pairs: DataFrame, labels: DataFrame, sets: DataFrame, limit: int) -> DataFrame:
    """Links between parts of a hub's group that the hub itself did not connect.

    Members outside the largest part are compared with all others, block by
    block inside tasks; only one link per pair of parts leaves a block.
    """
    members = pairs.union(pairs.select("hub", F.col("hub").alias("doc")).distinct())
    placed = (
        members.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
        .join(sets.select("doc", F.size("set").alias("weight")), "doc")
        .select("hub", "doc", F.coalesce("component", "doc").alias("part"), "weight")
    )
    parts = placed.groupBy("hub", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"))
    largest = F.max(F.struct("n", "part", "weight"))
    groups = parts.groupBy("hub").agg(
        largest["part"].alias("largest"),
        F.ceil(F.sum("weight") / BLOCK_INSIDE).cast("int").alias("n_inside"),
        F.ceil((F.sum("weight") - largest["weight"]) / BLOCK_OUTSIDE).cast("int").alias("n_outside"),
    ).where("n_outside > 0")
    apart = _stored(join_values(placed.drop("weight"), groups, "hub").where("largest is not null"), "apart")

    def one_of(blocks: str):
        return F.pmod(F.xxhash64("doc"), F.col(blocks)).cast("int")

    def all_of(blocks: str):
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    whole = apart.select("hub", "doc", "part", F.lit(False).alias("outside"),
                         one_of("n_inside").alias("i"), all_of("n_outside").alias("o"))
    outside = apart.where("part != largest").select("hub", "doc", "part", F.lit(True).alias("outside"),
                                                    all_of("n_inside").alias("i"), one_of("n_outside").alias("o"))
    kind = pairs.schema["doc"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        found = compare_block(block, limit)
        kind_of_part = block.schema.field("part").type
        return pa.table({name: pa.array([p[i] for p in found], kind_of_part) for i, name in enumerate("ab")})

    return whole.union(outside).join(sets, "doc").groupBy("hub", "i", "o").applyInArrow(compare, f"a {kind}, b {kind}")


def group_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, limit: int = 80,
    bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """One row per row of ``docs``: ``(key, n_shingles, component_id, kept)``.

    Documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of ``limit`` per cent or more; ``component_id`` is the
    smallest key that can be reached over links, and ``kept`` marks the rows
    that carry it.  Texts without words, null ones included, have no
    shingles and are linked with nothing, and neither is a null key.  Equal
    keys count as one document and get the same component; if their texts
    differ, the smallest is compared with others.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("text"))
    sketches = _stored(_sketch(texts, size, bands, rows), "sketches")
    classes = _stored(
        sketches.where("doc is not null and content is not null")
        .groupBy("content").agg(F.min("doc").alias("doc"), F.first("keys").alias("keys")),
        "classes",
    )
    pairs = _stored(_candidates(classes), "pairs")
    wanted = pairs.select("doc").union(pairs.select("hub")).distinct()
    one_each = _likely(texts.where("doc is not null"), wanted, "doc").groupBy("doc").agg(F.min("text").alias("text"))
    sets = _stored(_sets(one_each.join(wanted.hint("shuffle_hash"), "doc", "left_semi"), size), "sets")

    # Links are stored, since components read them more than once.
    links = _stored(_links(pairs, sets, limit), "links")
    first = _stored(connected_components(links), "first-components")
    late_links = _stored(_late_links(pairs, first, sets, limit), "late-links")
    late = connected_components(late_links).select(
        F.col("node").alias("component"), F.col("component").alias("joined")
    )
    joined = classes.select("content", F.col("doc").alias("node")).join(first, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component")
    )
    component = joined.join(late, "component", "left").select(
        "content", F.coalesce("joined", "component").alias("component")
    )
    found = join_values(sketches.select("doc", "n_shingles", "content"), component, "content")
    own = F.coalesce("component", "doc")
    return found.select(F.col("doc").alias(key), "n_shingles", own.alias("component_id"), (own == F.col("doc")).alias("kept"))


def duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return group_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=2)
