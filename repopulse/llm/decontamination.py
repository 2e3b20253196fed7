"""Finding and removing benchmark passages in training documents.

The test items are held in a generalised suffix automaton over words: one
walk over a document gives, at every word, the length of the longest passage
ending there that also stands in some item.  A document word is hit if it
lies in such a passage of at least ``WINDOW`` words, or in a whole item that
is shorter than that.

Items are dealt into blocks of bounded size, stored in the shared scratch
folder.  Tasks read a block there and build its automaton themselves, and
results are stored between blocks, so a large benchmark costs more passes
over the documents, never more memory.  Documents are not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import lower_words, slices, word_places
from repopulse.operators.row_numbers import unused_name
from repopulse.session import scratch_dir, ship_package
from repopulse.sinks.fs import arrow_filesystem

WINDOW = 13
# A document is contaminated if at least one word in this many is hit.
COVERAGE = 20
BLOCK_WORDS = 200_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class SuffixAutomaton:
    """All passages of a set of items; states share passages with equal ends."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.word_ids: dict[bytes, int] = {}
        self.shortest = window
        self.items: dict[int, set] = defaultdict(set)  # of states with passages of window length
        self.whole: dict[int, set] = defaultdict(set)  # items shorter than a window, by their state
        known = [(item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]) for item, words in items if words]
        for _, ids in known:
            state = 0
            for word in ids:
                state = self._extend(state, word)
        for item, ids in known:
            self._place(item, ids)
        self._link_whole()

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the passages of ``target`` that follow ``state`` directly."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        """The state of the item so far with one more word."""
        target = self.next[state].get(word)
        if target is not None:
            direct = self.length[target] == self.length[state] + 1
            return target if direct else self._split(state, word, target)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            direct = self.length[target] == self.length[state] + 1
            self.link[new] = target if direct else self._split(state, word, target)
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer passage."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _place(self, item: object, ids: list[int]) -> None:
        state = 0
        for at, word in enumerate(ids, 1):
            state = self.next[state][word]
            if at >= self.window:
                self.items[self._window_state(state)].add(item)
        if len(ids) < self.window:
            self.whole[state].add(item)
            self.shortest = min(self.shortest, len(ids))

    def _link_whole(self) -> None:
        """For each state, the nearest one up its links that is a short item."""
        self.short = [-1] * len(self.next)
        if self.whole:
            for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
                self.short[state] = state if state in self.whole else self.short[self.link[state]]

    def _walk(self, ids: list[int], offset: int, spans: list[list[int]], items: set) -> None:
        state = matched = 0
        for at, word in enumerate(ids, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            hit = 0
            if matched >= self.window:
                hit = matched
                items |= self.items[self._window_state(state)]
            short = self.short[state]
            if short == state and matched < self.length[state]:
                short = self.short[self.link[state]]
            while short > 0:
                hit = max(hit, self.length[short])
                items |= self.whole[short]
                short = self.short[self.link[short]]
            if hit:
                spans.append([at - hit, at])

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Hit spans ``[first word, end)`` and the items with passages in them."""
        spans: list[list[int]] = []
        items: set = set()
        if len(words) >= self.shortest:
            ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), np.int64, len(words))
            # Only runs of words that occur in items, long enough for a passage.
            breaks = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
            for i in np.flatnonzero(np.diff(breaks) > self.shortest):
                self._walk(ids[breaks[i] + 1:breaks[i + 1]].tolist(), int(breaks[i]) + 1, spans, items)
        return merged(spans), items


def merged(spans: Iterable[list[int]]) -> list[list[int]]:
    """Spans that overlap or touch, joined."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text with spans of words cut out."""
    places, kept, at = word_places(text), [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _store_blocks(items: DataFrame, key: str, text: str, most_words: int) -> list[str]:
    """Deal the items into folders of about ``most_words`` words; at least one folder."""
    spark = items.sparkSession
    folder = scratch_dir(spark, "benchmark-items")
    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).cast("string").alias("text")).where("text is not null")
    n_words = rows.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    blocks = max(1, -(-n_words // most_words))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    dealt.repartition(blocks, "block").write.partitionBy("block").parquet(folder)
    return [f"{folder}/block={i}" for i in range(blocks)]


@lru_cache(maxsize=1)
def automaton_of(folder: str, window: int) -> SuffixAutomaton:
    """The automaton of a stored block; a Python process keeps the last one."""
    filesystem, path = arrow_filesystem(folder)
    files = filesystem.get_file_info(pa.fs.FileSelector(path, allow_not_found=True, recursive=True))
    items = []
    for file in sorted(f.path for f in files if f.path.endswith(".parquet")):
        with filesystem.open_input_file(file) as source:
            table = pa.parquet.read_table(source)
        items += [(item, lower_words(text.encode())) for item, text in zip(table["item"].to_pylist(), table["text"].to_pylist())]
    return SuffixAutomaton(items, window)


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS, result: str = "found",
) -> DataFrame:
    """``docs`` with a column ``result`` on the benchmark passages in each text.

    It has ``n_words``, ``spans`` (first word and end), ``n_hit``,
    ``items`` (keys as sorted strings) and ``rest``, the text with the spans
    cut out, or null if there are none.  A null text has no words.  Items
    without words match nothing; items with a null key cause hits but are not
    listed.  All rows of ``docs`` are kept, repeated ones too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found_type = "struct<n_words: long, spans: array<array<int>>, n_hit: long, items: array<string>, rest: binary>"
    found_arrow = pa.struct([
        ("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int32()))), ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())), ("rest", pa.binary()),
    ])
    columns = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*columns)
    out = plain.select(
        F.struct(*columns).alias("row"), F.col(columns[docs.columns.index(text)]).cast("binary").alias("text"),
        F.lit(None).cast(found_type).alias("found"),
    )
    blocks = _store_blocks(items, item_key, item_text, block_words)
    for block in blocks:

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            automaton = automaton_of(block, window)
            for batch in slices(batches):
                results = []
                for data, before in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
                    words = lower_words(data)
                    spans, keys = automaton.find(words)
                    if before:
                        spans = merged(spans + before["spans"])
                        keys = keys | set(before["items"])
                    results.append({
                        "n_words": len(words), "spans": spans, "n_hit": sum(b - a for a, b in spans),
                        "items": sorted(keys - {None}), "rest": without(data, spans) if spans else None,
                    })
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["text"], pa.array(results, found_arrow)], names=["row", "text", "found"]
                )

        schema = out.schema
        out = out.mapInArrow(search, schema)
        if block != blocks[-1]:
            path = scratch_dir(spark, "passages-so-far")
            out.write.parquet(path)
            out = spark.read.schema(schema).parquet(path)
    own = [F.col("row")[c].alias(name) for c, name in zip(columns, docs.columns)]
    return out.select(*own, F.col("found").alias(result))


def is_contaminated(found: str = "found", coverage: int = COVERAGE):
    """At least one word is hit, and at least one in ``coverage``."""
    return (F.col(found)["n_hit"] > 0) & (coverage * F.col(found)["n_hit"] >= F.col(found)["n_words"])


def remove_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without contaminated rows; passages below the coverage limit are
    cut out of the others, and texts without passages stay as they are."""
    name = unused_name(docs, "found")
    found = find_items(docs, items, text, result=name).where(~is_contaminated(name))
    rest = F.coalesce(F.col(name)["rest"].cast("string"), F.col(text))
    return found.select(*[rest.alias(c) if c == text else F.col(c) for c in docs.columns])


def document_benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
