"""Stretches of a text that repeat the same words over and over, found in compressed form.

Re-Pair replaces the word pairs that occur most often by new symbols, again
and again, so a passage that recurs is one symbol wherever it stands, and a
stretch of equal words shrinks to a few.  What is left of each text is joined
in pairs up to one symbol per text.  Every symbol then stands for two parts,
and a run either lies in one of the parts or crosses the boundary between
them.  Runs across the boundary are therefore looked for once per symbol, and
carried to all places where the symbol occurs.  A run cut off at the edge of
a small symbol lies whole in a larger one; overlapping finds are merged.

Texts are compressed together in blocks of limited size, so copies in a block
cost no more than one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import slices
from repopulse.session import ship_package

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Texts compressed together; a longer text is a block of its own.
BLOCK_BYTES = 3 << 19
# Periods tried at a time.
TRIALS = 1 << 21
# Re-Pair ends when a round replaces fewer than one symbol in so many.
WORTHWHILE = 32

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 69069169)

RUNS = "array<struct<start: long, length: long, period: long>>"


def split_words(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts in one array, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    counts = pc.fill_null(pc.list_value_length(parts), 0).to_numpy()
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[np.concatenate([[0], np.cumsum(counts)])]
    return words.filter(full), np.diff(ends)


@dataclass
class Grammar:
    """Symbols above the words; symbol ``i`` is the part of the block's words
    ``[at[i], at[i] + length[i])``, made of the symbols ``left[i]`` and ``right[i]``.
    Words are their own symbols, of length 1 and without parts (-1)."""

    at: np.ndarray
    length: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: np.ndarray  # one symbol per text that has words
    starts: np.ndarray  # first word of these texts


def compress(words: np.ndarray, sizes: np.ndarray) -> Grammar:
    """Re-Pair over several texts, one after another, whose words are numbered from 0."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    symbols = words.astype(np.int64)
    made = int(words.max()) + 1
    first = np.zeros(made, np.int64)
    first[words[::-1]] = np.arange(len(words))[::-1]
    at, length = [first], [np.ones(made, np.int64)]
    left, right = [np.full(made, -1)], [np.full(made, -1)]
    places = np.arange(len(words))
    spans = np.ones(len(words), np.int64)
    paired = True
    while len(symbols) > 1:
        inside = owner[1:] == owner[:-1]
        if not inside.any():
            break
        codes, pairs = pd.factorize((symbols[:-1] << 32) | symbols[1:])
        changes = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        if paired:
            # A pair is replaced where no overlapping pair is more frequent.
            counts = np.bincount(codes[inside], minlength=len(pairs))
            order = np.where(inside & (counts[codes] > 1), counts[codes] * len(pairs) + codes, -1)
            around = np.concatenate([[-1], order, [-1]])
            # Equal words in a row are taken two by two.
            offset = np.arange(len(codes)) - np.repeat(changes, np.diff(np.append(changes, len(codes))))
            chosen = (order >= 0) & (order >= around[:-2]) & (order >= around[2:]) & (offset % 2 == 0)
            paired = chosen.sum() * WORTHWHILE >= len(symbols)
        else:
            text_starts = np.flatnonzero(np.concatenate([[True], ~inside]))
            offset = np.arange(len(symbols)) - np.repeat(text_starts, np.diff(np.append(text_starts, len(symbols))))
            chosen = inside & (offset[:-1] % 2 == 0)
        where = np.flatnonzero(chosen)
        if not len(where):
            continue
        used, first, new = np.unique(codes[where], return_index=True, return_inverse=True)
        at.append(places[where[first]])
        length.append(spans[where[first]] + spans[where[first] + 1])
        left.append(symbols[where[first]])
        right.append(symbols[where[first] + 1])
        symbols[where] = made + new
        spans[where] += spans[where + 1]
        made += len(used)
        kept = np.ones(len(symbols), bool)
        kept[where + 1] = False
        symbols, owner, places, spans = symbols[kept], owner[kept], places[kept], spans[kept]
    return Grammar(*map(np.concatenate, (at, length, left, right)), symbols, places)


class _Prints:
    """Fingerprints of any stretch of words, from running sums modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            self.powers.append(powers)
            values = (words.astype(np.int64) * 2654435761 + 12345) % prime
            self.sums.append(np.concatenate([[0], np.cumsum(values * powers[:len(words)] % prime)]))

    def equal(self, i: np.ndarray, j: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``i`` and from ``j`` (behind ``i``) on are the same."""
        same = np.ones(len(i), bool)
        for prime, powers, sums in zip(_PRIMES, self.powers, self.sums):
            one, other = (sums[i + n] - sums[i]) % prime, (sums[j + n] - sums[j]) % prime
            same &= one * powers[j - i] % prime == other
        return same

    def shared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words, at most ``most``, agree from ``i`` and ``j`` on, or before them."""
        low, high = np.zeros(len(i), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if ahead else middle
            same = self.equal(i - back, j - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(words: np.ndarray, prints: _Prints, at, middle, stop) -> np.ndarray:
    """Runs across the boundary ``middle`` within the words from ``at`` to ``stop``.

    Rows are (number of the symbol, start, stop, period).  At least half of a
    run of four periods lies on one side, so two periods there are equal.
    """
    found = [np.empty((0, 4), np.int64)]
    for ahead in (True, False):
        side = stop - middle if ahead else middle - at
        most = np.minimum(side // 2, (stop - at) // LEAST_REPEATS)
        ends = np.cumsum(most)
        begin = 0
        while begin < len(most):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + TRIALS, "right")))
            n = most[begin:end]
            number = np.repeat(np.arange(begin, end), n)
            period = np.arange(1, len(number) + 1) - np.repeat(np.cumsum(n) - n, n)
            begin = end
            one = middle[number] if ahead else middle[number] - 2 * period
            near = words[one] == words[one + period]
            number, period, one = number[near], period[near], one[near]
            near = words[one + period - 1] == words[one + 2 * period - 1]
            number, period, one = number[near], period[near], one[near]
            near = prints.equal(one, one + period, period)
            number, period, one = number[near], period[near], one[near]
            two = one + period
            first = one - prints.shared(one, two, one - at[number], False)
            last = two + prints.shared(one, two, stop[number] - two, True)
            run = (last - first >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
            run &= (first < middle[number]) & (last > middle[number])
            found.append(np.stack([number, first, last, period], 1)[run])
    return _shortest(np.concatenate(found))


def _shortest(runs: np.ndarray) -> np.ndarray:
    """Of runs over the same words, the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    again = (runs[1:, :-1] == runs[:-1, :-1]).all(1)
    return runs[np.concatenate([[True], ~again])] if len(runs) else runs


def _merged(runs: np.ndarray) -> np.ndarray:
    """Finds (start, stop, period) of equal period that overlap by a period, joined."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    start, stop, period = runs.T
    reach = int(stop.max()) + 1
    furthest = np.maximum.accumulate(period * reach + stop)
    new = np.concatenate([[True], (period[1:] != period[:-1]) | (furthest[:-1] - period[1:] * reach < start[1:] + period[1:])])
    heads = np.flatnonzero(new)
    return _shortest(np.stack([start[heads], np.maximum.reduceat(stop, heads), period[heads]], 1))


def block_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs (start, stop, period) in several texts, given one after another."""
    grammar = compress(words, sizes)
    prints = _Prints(words)
    long = np.flatnonzero((grammar.left >= 0) & (grammar.length >= LEAST_WORDS))
    at = grammar.at[long]
    middle = at + grammar.length[grammar.left[long]]
    found = _crossing(words, prints, at, middle, at + grammar.length[long])
    found[:, 1:3] -= at[found[:, 0]][:, None]
    found[:, 0] = long[found[:, 0]]

    # Follow only symbols that hold runs; parts have smaller numbers than the whole.
    n_own = np.bincount(found[:, 0], minlength=len(grammar.at))
    from_row = np.cumsum(n_own) - n_own
    holds = _with_holders(grammar, n_own > 0)
    node, place = grammar.roots, grammar.starts
    runs = [np.empty((0, 3), np.int64)]
    while len(node):
        node, place = node[holds[node]], place[holds[node]]
        n = n_own[node]
        row = np.repeat(from_row[node], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        here = np.repeat(place, n)
        runs.append(np.stack([found[row, 1] + here, found[row, 2] + here, found[row, 3]], 1))
        left, right = grammar.left[node], grammar.right[node]
        whole = left >= 0
        node, place, left, right = node[whole], place[whole], left[whole], right[whole]
        node, place = np.concatenate([left, right]), np.concatenate([place, place + grammar.length[left]])
    return _merged(np.concatenate(runs))


def _with_holders(grammar: Grammar, holds: np.ndarray) -> np.ndarray:
    """The symbols in ``holds`` and all that contain them."""
    whole = np.flatnonzero(grammar.left >= 0)
    left, right = grammar.left[whole], grammar.right[whole]
    while True:
        more = holds[left] | holds[right] | holds[whole]
        if (more == holds[whole]).all():
            return holds
        holds = holds.copy()
        holds[whole] = more


def text_runs(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The runs (start, stop, period) of all texts by start and period, how many
    each text has, and the texts without repeats: their words, joined by one
    space, with only the first period of each run."""
    words, sizes = split_words(texts)
    starts = np.cumsum(sizes) - sizes
    runs = np.empty((0, 3), np.int64)
    if len(words):
        runs = block_runs(words.dictionary_encode().indices.to_numpy(), sizes)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[np.append(starts, len(words))]
    rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
    # Texts without words begin where the next one does, which owns the run.
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, :2] -= starts[owner][:, None]
    return runs, np.bincount(owner, minlength=len(texts)), pc.binary_join(rest, " ")


def _blocks(texts: pa.StringArray) -> Iterator[tuple[int, pa.StringArray]]:
    """Texts in blocks of about ``BLOCK_BYTES``, with the number of the first."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    start = 0
    while start < len(texts):
        n = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), BLOCK_BYTES, "right")))
        yield start, texts.slice(start, n)
        start += n


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every text: ``(key, runs, collapsed)``.

    A run is a stretch of words in which each word equals the one ``period``
    words before; it has six words and four periods at least, and no
    neighbouring word continues it.  ``runs`` lists them by start and period,
    counting words from 0.  ``collapsed`` is the text with only the first
    period of each run, words joined by one space.  Words are separated by
    ASCII white space and compared exactly.  Null, empty and blank texts have
    no runs and an empty ``collapsed``.  There is one row per row of ``docs``,
    null and repeated keys included; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            for start, texts in _blocks(batch["text"]):
                runs, counts, collapsed = text_runs(texts)
                columns = [pa.array(c) for c in (runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2])]
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                each = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(start, len(texts)), each, collapsed], names=["key", "runs", "collapsed"]
                )

    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(read, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its number of runs, the most repetitive one, and digests.

    The most repetitive run has the greatest number of periods, the first of
    these if there are several; its columns are null for texts without runs.
    ``runs_sha256`` covers all runs, one line ``start,length,period`` each,
    and ``collapsed_sha256`` the text without repeats.  See :func:`find_runs`.
    """
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    kind = "struct<start: long, length: long, period: long>"
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.aggregate("runs", F.lit(None).cast(kind), better)
    return find_runs(docs, key, text).select(
        key, F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        key, "n_runs", "best.*", F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
