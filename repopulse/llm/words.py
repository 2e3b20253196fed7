"""Splitting UTF-8 text into words the same way in every scan."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa

# Letters are lower-cased, other ASCII characters separate words, and every
# byte of a character outside ASCII belongs to a word.
_WORD_TABLE = bytearray(b" " * 128 + bytes(range(128, 256)))
for _character in string.ascii_letters + string.digits:
    _WORD_TABLE[ord(_character)] = ord(_character.lower())


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD_TABLE).split() if text else []


def word_places(text: bytes) -> list[tuple[int, int]]:
    """Byte offsets (start, stop) of the words of :func:`lower_words`."""
    return [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_TABLE))]


def blank_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, punctuation kept."""
    return text.lower().split() if text else []


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that few texts are held as objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
