"""Vectorised word splitting and hashing for batches of texts.

A batch of texts is one byte buffer with document offsets, as Arrow stores it.  Words
are found and hashed for the whole buffer at once, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_tables: list[np.ndarray] = []


class Words(NamedTuple):
    """The words of a slice of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return span_hashes(self.data, self.starts, self.ends)


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few are Python objects at a time: a single one if it is large."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.num_rows > 1 and part.nbytes > 4 * SLICE_BYTES:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of whole texts: first row, bytes, and offsets of the texts.

    A null text counts as empty.  A text longer than a slice gets a slice of its own.
    """
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words are runs without space, tab, line feed, vertical tab, form feed and carriage return."""
    inside = ~_SPACES[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of a 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers() -> list[np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, as many as a slice needs."""
    if not _tables:
        for factor in (_FACTOR, _INVERSE):
            table = np.full(SLICE_BYTES, factor, np.uint64)
            table[0] = 1
            _tables.append(np.multiply.accumulate(table))
    return _tables


def _far_powers(factor: int, length: int) -> np.ndarray:
    """Powers of a factor at every multiple of the slice size up to ``length``."""
    return np.array([pow(factor, i, 1 << 64) for i in range(0, length + 1, SLICE_BYTES)], np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for every span; equal contents have equal hashes anywhere."""
    power, inverse = _powers()
    total = np.zeros(len(values) + 1, np.uint64)
    for at, far in zip(range(0, len(values), SLICE_BYTES), _far_powers(_FACTOR, len(values))):
        part = values[at : at + SLICE_BYTES].astype(np.uint64) + np.uint64(1)
        part *= power[: len(part)] * far
        total[at + 1 : at + 1 + len(part)] = np.cumsum(part) + total[at]
    back = inverse[starts % SLICE_BYTES]
    if len(values) >= SLICE_BYTES:
        back *= _far_powers(_INVERSE, len(values))[starts // SLICE_BYTES]
    return mix((total[ends] - total[starts]) * back)
