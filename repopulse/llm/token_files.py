"""Token ids in Arrow files of equal-length sequences.

Documents are written in ascending order of their keys, each followed by an
end id, as one run of ids per file, cut into rows of a fixed length.  A row
holds the ids and a mask that is 0 for the padding after the last document.
Both are fixed-size lists, so a memory-mapped file gives any sequence as a
view on its bytes, without copying or decoding.

Every task writes files of its own under new names.  The index, a table that
lists where each document lies, is committed only when all tasks are done and
names only their files, so what a lost or repeated task left behind is never
read.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.words import slices
from repopulse.session import scratch_dir, ship_package
from repopulse.sinks.fs import arrow_filesystem

LENGTH = 2048
ROWS_PER_BATCH = 64
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
# Encoded words that a Python process remembers: their number, about 200
# bytes each, and the longest, since text without white space is one word.
KNOWN_WORDS = 1_500_000
LONGEST_KNOWN = 64
# ASCII punctuation that is a piece of its own after a letter: all but the apostrophe.
MARKS = string.punctuation.replace("'", "").encode()
# Below this character, letters next to each other are never composed into one.
FIRST_COMPOSED = 0x1100


class Letters(dict[int, str]):
    """What the model reads for each letter; a space for characters that depend on their neighbours."""

    def __init__(self, normalize: Callable[[str], str], pieces: Callable[[str], list]):
        self.normalize, self.pieces = normalize, pieces

    def __missing__(self, code: int) -> str:
        letter = self.normalize(chr(code))
        pieces = self.pieces(letter) if letter.isalpha() and code < FIRST_COMPOSED else []
        self[code] = pieces[0][0] if len(pieces) == 1 else " "
        return self[code]


class Encoder(dict[bytes, bytes]):
    """Encodes texts as little-endian ids, of 16 bits if the vocabulary allows it.

    For tokenizers that never join text across white space, which lets each
    different word be encoded once; the dictionary holds the known ones.  They
    must also take letters that stand together as one piece, without the marks
    after them.  Such a piece goes straight to the model, which is several
    times faster; other words go through the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.letters = Letters(normalizer.normalize_str if normalizer else str, self.tokenizer.pre_tokenizer.pre_tokenize_str)
        size = 1 + max(self.tokenizer.get_vocab().values())
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.stored = [number.tobytes() for number in np.arange(size, dtype=self.kind)]

    def __missing__(self, word: bytes) -> bytes:
        head = word.rstrip(MARKS)
        piece = head.decode(errors="replace").translate(self.letters)
        if not piece or " " in piece:
            (found,) = self.tokenizer.encode_batch_fast([word.decode(errors="replace")], add_special_tokens=False)
            ids = np.array(found.ids, self.kind).tobytes()
        elif len(head) < len(word):
            ids = self[head] + self[word[len(head):]]
        else:
            ids = b"".join([self.stored[token.id] for token in self.model.tokenize(piece)])
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.split())) if text else b"" for text in texts]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python process, kept between tasks."""
    return Encoder(path)


def schema(length: int, kind: np.dtype) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceFile:
    """Writes a run of ids as rows of equal length."""

    def __init__(self, folder: str, length: int, kind: np.dtype):
        self.path = f"{folder}/{uuid.uuid4().hex}.arrow"
        self.length, self.kind, self.schema = length, kind, schema(length, kind)
        self.ids, self.count = bytearray(), 0
        filesystem, path = arrow_filesystem(self.path)
        self.sink = filesystem.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: bytes) -> int:
        """Add the ids; returns their place in the file."""
        at, self.count = self.count, self.count + len(ids) // self.kind.itemsize
        self.ids += ids
        full = self.kind.itemsize * self.length * ROWS_PER_BATCH
        while len(self.ids) >= full:
            self._write(bytes(self.ids[:full]))
            del self.ids[:full]
        return at

    def _write(self, ids: bytes) -> None:
        real = np.frombuffer(ids, self.kind)
        values = np.pad(real, (0, -len(real) % self.length))
        mask = np.arange(len(values)) < len(real)
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (values, mask)],
            schema=self.schema,
        ))

    def close(self) -> None:
        if self.ids:
            self._write(bytes(self.ids))
        self.writer.close()
        self.sink.close()


class Sequences:
    """Random access to the ids of a file."""

    def __init__(self, path: str):
        filesystem, inner = arrow_filesystem(path)
        self.reader = pa.ipc.open_file(filesystem.open_input_file(inner))
        self.per_batch = ROWS_PER_BATCH * self.reader.schema.field("input_ids").type.list_size
        self.number = -1

    def _batch(self, number: int) -> np.ndarray:
        if number != self.number:
            batch = self.reader.get_batch(number)
            real = batch["mask"].flatten().true_count
            self.number, self.ids = number, batch["input_ids"].flatten().to_numpy()[:real]
        return self.ids

    def read(self, at: int, count: int) -> Iterator[np.ndarray]:
        """The ids from a place on, batch by batch."""
        while count > 0:
            number, start = divmod(at, self.per_batch)
            ids = self._batch(number)[start:start + count]
            if not len(ids):
                raise ValueError("the file ends before the document does")
            yield ids
            at, count = at + len(ids), count - len(ids)


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
    length: int = LENGTH, end_id: int = END_ID,
) -> None:
    """Write all documents to ``folder``: ``sequences/*.arrow`` and the table ``index``.

    ``vocabulary`` is a tokenizer file that every executor can read.  A null
    or empty text is written as the end id alone.  Rows with equal keys
    follow each other; a null key comes first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sequences = f"{folder}/sequences"
    filesystem, path = arrow_filesystem(sequences)
    filesystem.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind, file = encoder(vocabulary).encode, encoder(vocabulary).kind, None
        end = np.array([end_id], kind).tobytes()
        for batch in slices(batches, 512):
            file = file or SequenceFile(sequences, length, kind)
            ids = [found + end for found in encode(batch["text"].to_pylist())]
            at = [file.append(found) for found in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([file.path] * len(ids)), pa.array(at, pa.int64()),
                 pa.array([len(found) // kind.itemsize for found in ids], pa.int64())],
                names=["key", "file", "at", "n_tokens"],
            )
        if file:
            file.close()

    ordered = (
        docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key")
    )
    kind = ordered.schema["key"].dataType.simpleString()
    ordered.mapInArrow(write, f"key {kind}, file string, at long, n_tokens long").write.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its key, ``start`` in the run of all ids, ``n_tokens`` and
    ``ids_crc32``, a checksum of its ids in the files, taken as 32-bit numbers."""
    ship_package(spark)
    index = spark.read.parquet(f"{folder}/index")
    # One row per file: files follow each other in the order of their keys.
    files = index.groupBy("file").agg(F.min("key").alias("first"), F.sum("n_tokens").alias("count"))
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            sums = []
            for row in batch.select(["file", "at", "n_tokens"]).to_pylist():
                if row["file"] != path:
                    path, file = row["file"], Sequences(row["file"])
                total = 0
                for ids in file.read(row["at"], row["n_tokens"]):
                    total = zlib.crc32(ids.astype("<u4").tobytes(), total)
                sums.append(total)
            start = pa.compute.add(batch["offset"], batch["at"])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], start, batch["n_tokens"], pa.array(sums, pa.int64())],
                names=["key", "start", "n_tokens", "ids_crc32"],
            )

    placed = index.join(offsets, "file").repartition("file").sortWithinPartitions("file", "at")
    kind = index.schema["key"].dataType.simpleString()
    return placed.select("key", "file", "offset", "at", "n_tokens").mapInArrow(
        check, f"key {kind}, start long, n_tokens long, ids_crc32 long"
    )


def document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files, read back and checked."""
    folder = scratch_dir(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, vocabulary)
    return read_documents(spark, folder).withColumnRenamed("key", "doc_id")
