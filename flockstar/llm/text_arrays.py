"""Texts of an Arrow batch as numpy arrays: bytes, words and word hashes.

Words are the runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  These bytes never occur inside a UTF-8
character, so words are found on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93))
_LANE_MASK = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts (one more offset than texts); NULL counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about ``size`` bytes of text (one row at least), to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        share = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Words(NamedTuple):
    """``start`` and ``end`` of each word in ``data``; document d has the words ``first[d]`` to ``first[d + 1] - 1``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def place(self) -> np.ndarray:
        """The position of each word in its document, from 0."""
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], np.diff(self.first))


def words_of(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    gap = SEPARATOR[data]
    begins, ends = ~gap, ~gap
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    begins[1:] &= gap[:-1]
    begins[bounds] = ~gap[bounds]
    ends[:-1] &= gap[1:]
    ends[bounds - 1] = ~gap[bounds - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD[2]
    h = (h ^ (h >> np.uint64(29))) * _ODD[0]
    return h ^ (h >> np.uint64(32))


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes of all words at a time."""
    lanes = np.ndarray(len(words.data) + 1, "<u8", np.concatenate([words.data, np.zeros(8, np.uint8)]), strides=(1,))
    length = words.end - words.start
    out = mix(lanes[words.start] & _LANE_MASK[np.minimum(length, 8)] ^ (length.astype(np.uint64) + np.uint64(seed)) * _ODD[1])
    long, k = np.flatnonzero(length > 8), 8
    while len(long):
        left = np.minimum(length[long] - k, 8)
        out[long] = mix(out[long] * _ODD[0] + (lanes[words.start[long] + k] & _LANE_MASK[left]))
        k += 8
        long = long[length[long] > k]
    return out


def window_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive values, made by joining runs of half the length.

    Has an entry for each value; those of runs that pass the end mean nothing.
    """
    padded, size, done, out = h, 1, 0, None
    while size <= length:
        if length & size:
            part = np.roll(padded, -done)
            out = part if out is None else mix(out * _ODD[1] + part)
            done += size
        padded = mix(padded * _ODD[0] + np.roll(padded, -size) + np.uint64(size))
        size *= 2
    return out


def int64(column: pa.Array, null: int = -1) -> np.ndarray:
    return pc.fill_null(column.cast(pa.int64()), null).to_numpy(zero_copy_only=False)
