"""Words of whole Arrow text columns as NumPy arrays.

A word is a maximal run of characters other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are handled as the UTF-8 bytes Arrow already holds, so no
Python string is made per word; equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes handled at once; NumPy temporaries take some forty times as much.
PIECE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); another seed, another order."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, from one running sum."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[end] - total[start]) * down[start]


@dataclass
class Words:
    """``data`` holds the bytes of all texts; word ``i`` is ``data[start[i]:end[i]]`` and the
    words of text ``d`` are ``first[d]`` to ``first[d + 1]``; its bytes ``offsets[d]`` to ``offsets[d + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return mix(_span_sums(_BYTE[self.data], self.start, self.end), seed)

    def windows(self, hashes: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies in one text."""
        if len(hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.arange(len(hashes) - size + 1)
        text = self.text_of
        at = at[text[: len(at)] == text[size - 1 :]]
        return at, mix(_span_sums(hashes, at, at + size), seed)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """The words of each text; ``lower`` turns A-Z to a-z first, ``between`` marks the bytes that part words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    space = between[data]
    begin = ~space
    finish = begin.copy()
    begin[1:] &= space[:-1]
    finish[:-1] &= space[1:]
    full = np.flatnonzero(np.diff(offsets))
    begin[offsets[full]] = ~space[offsets[full]]
    finish[offsets[full + 1] - 1] = ~space[offsets[full + 1] - 1]
    start = np.flatnonzero(begin)
    return Words(data, offsets, start, np.flatnonzero(finish) + 1, np.searchsorted(start, offsets))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[d]:first[d + 1]]`` for every text ``d``; 0 where that is empty."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes; a longer text comes alone, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def with_fields(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` with the fields of the DDL string ``added`` behind it."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
