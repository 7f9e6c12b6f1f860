"""Words and word n-grams of whole Arrow text columns, hashed with numpy.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return (``[^\\x20\\x09-\\x0D]+``). Texts are never decoded or
split into Python strings: all texts of a batch are hashed together, in
stretches of bounded length, so memory stays a small multiple of the batch.
Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD = r"[^\x20\x09-\x0D]+"
# What may stand before a word.
BLANK = r"[\x20\x09-\x0D]*"

_STRETCH = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = 0xD1342543DE82EF95
_TWIN_STEP = 0xAF251AF3B0F025B5
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# All bytes but those of ASCII letters and of characters beyond ASCII.
NOT_LETTERS = np.arange(256) < 0x80
NOT_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all the others."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest stretch met."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _STRETCH)
            cls.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE))), dtype=np.uint64)
            cls.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE_INVERSE))), dtype=np.uint64)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``data`` holds the bytes of all texts; word ``i`` is ``data[start[i]:end[i]]``.
    Text ``t`` owns words ``first[t]`` to ``first[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    fold_case: bool = False

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of each word."""
        return next(self._spans(self.end))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; a shorter text has the hash of all its words at its first."""
        values, counts = self.grams(n), self.counts
        for k in range(1, n):
            if len(at := self.first[:-1][counts == k]):
                values[at] = self.grams(k)[at]
        return values

    def sets(self, shingles: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct ``shingles`` in ascending order, and where each text's begin."""
        parts = [shingles[:0]]
        for first, count in zip(self.first.tolist(), self.counts.tolist()):
            part = np.sort(shingles[first : first + (max(1, count - n + 1) if count else 0)])
            if len(part) > 1:
                keep = np.empty(len(part), dtype=bool)
                keep[0] = True
                np.not_equal(part[1:], part[:-1], out=keep[1:])
                part = part[keep]
            parts.append(part)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        return np.concatenate(parts), np.cumsum(sizes)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; only meaningful where they lie in one text."""
        return mix(roll(self.hashes, n))

    def twin_grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``grams`` and a second hash independent of them: 128 bits for each run of ``n`` words."""
        return self.grams(n), mix(roll(self.hashes, n, _TWIN_STEP))

    def without(self, removed: np.ndarray, column: pa.Array) -> pa.Array:
        """The texts less the marked words, each with the white space after it; nulls as in ``column``."""
        ends = np.concatenate((self.start[1:], [len(self.data)])).astype(np.int64)[: len(self.start)]
        last = self.first[1:][self.counts > 0] - 1
        ends[last] = self.offsets[1:][self.counts > 0]
        marks = np.zeros(len(self.data) + 1, dtype=np.int8)
        np.add.at(marks, self.start[removed], 1)
        np.add.at(marks, ends[removed], -1)
        kept = np.cumsum(marks[:-1], dtype=np.int8) == 0
        offsets = np.concatenate(([0], np.cumsum(kept)))[self.offsets]
        texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(self.data[kept]))
        return pa.compute.if_else(column.is_valid(), texts.cast(pa.string()), None)

    def prefixes(self, *lengths: int) -> Iterator[np.ndarray]:
        """For each length, the hashes of the words' first bytes; a word that is no longer has its own hash."""
        return self._spans(*[np.minimum(self.end, self.start + length) for length in lengths])

    def _spans(self, *ends: np.ndarray) -> Iterator[np.ndarray]:
        """For each array of ends, the hashes of the bytes from the words' starts to there."""
        table = _BYTE_FOLDED if self.fold_case else _BYTE
        hashes = [np.empty(len(self.start), dtype=np.uint64) for _ in ends]
        at = 0
        while at < len(self.start):
            to = max(at + 1, int(np.searchsorted(self.end, self.start[at] + _STRETCH, side="right")))
            low, high = self.start[at], self.end[to - 1]
            up, down = _Powers.upto(int(high - low) + 1)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(table[self.data[low:high]] * up[: high - low], dtype=np.uint64)))
            start = self.start[at:to] - low
            for found, end in zip(hashes, ends):
                found[at:to] = (sums[end[at:to] - low] - sums[start]) * down[start]
            at = to
        return (mix(found + (end - self.start).astype(np.uint64) * _BASE) for found, end in zip(hashes, ends))

    def inside(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one text."""
        last = np.repeat(self.first[1:], self.counts)
        return np.arange(len(self.hashes)) + n <= last


def roll(values: np.ndarray, n: int, step: int = _STEP) -> np.ndarray:
    """Order-aware 64-bit sum of ``n`` successive values from each position (zeros follow the end)."""
    total, width, have = np.zeros_like(values), 1, 0
    power = values
    while n:
        if n & 1:
            total = total * np.uint64(step) + _ahead(power, have)
            have += width
        n >>= 1
        if n:
            power = power * np.uint64(step) + _ahead(power, width)
            step, width = step * step % (1 << 64), width * 2
    return total


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    if not by:
        return values
    out = np.zeros_like(values)
    out[:-by] = values[by:]
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of about ``size`` text bytes; a longer text is a run of its own."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; a null text has no bytes."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(column: pa.Array, fold_case: bool = False, blank: np.ndarray = _BLANK) -> Words:
    """All words of a text column; ``fold_case`` hashes A-Z as a-z, and ``blank`` marks the bytes between words."""
    data, offsets = text_buffers(column)
    filled = ~blank[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], filled[:-1])) & ~edge[:-1]
    start = np.flatnonzero(filled & ~before)
    after = np.concatenate((filled[1:], [False])) & ~edge[1:]
    end = np.flatnonzero(filled & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), fold_case)
