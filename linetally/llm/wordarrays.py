"""Whole batches of texts as flat word arrays, so per-word work runs in numpy, not in Python loops.

A word is a maximal run of characters other than space and the controls from tab
to carriage return; as those are single bytes in UTF-8, the scan runs over bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """``data`` holds the bytes of all texts; word ``i`` is ``data[start[i]:end[i]]``;
    text ``d`` owns the words from ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every batch."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        powers, inverses = _powers_up_to(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=sums[1:])
        return mixed((sums[self.end] - sums[self.start]) * inverses[self.start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def words_of(texts: pa.Array) -> Words:
    """The words of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[low:high] if body is not None and high > low else np.zeros(0, np.uint8)
    offsets = offsets - low
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs whose texts hold about ``most_bytes``, a longer text being a run of its own."""
    lengths = np.array([n or 0 for n in pa.compute.binary_length(batch.column(column)).to_pylist()], np.int64)
    group = np.cumsum(lengths) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


_PUNCTUATION = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])


def plain(texts: pa.Array) -> pa.Array:
    """A string column in lower case and without ASCII punctuation; null counts as empty."""
    texts = pa.compute.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return texts
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    kept = ~_PUNCTUATION[data]
    moved = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(moved), pa.py_buffer(data[kept]))
