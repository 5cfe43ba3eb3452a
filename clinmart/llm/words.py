"""Splitting whole Arrow text columns into hashed words with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Each word gets a 64-bit hash that depends on its bytes
alone, so every executor gives the same word the same number. Texts are cut into
slices of a few megabytes, which bounds the memory of a task whatever the size of
an Arrow batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_PIECE = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_PIECE, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(_PIECE, pow(_BASE, -1, 2**64), np.uint64)])
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of some texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    #: Where each text begins in ``data``, and where the last one ends.
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _long_word(data: np.ndarray) -> int:
    total, factor = 0, 1
    for at in range(0, len(data), _PIECE):
        part = _BYTE_VALUES[data[at : at + _PIECE]]
        total += int((part * _POWERS[: len(part)]).sum(dtype=np.uint64)) * factor
        factor = factor * pow(_BASE, _PIECE, 2**64) % 2**64
    return total % 2**64


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        low = begin[i]
        j = int(np.searchsorted(end, low + _PIECE, "right"))
        if j <= i:
            out[i] = _long_word(data[low : end[i]])
            i += 1
            continue
        part = data[low : end[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        start = begin[i:j] - low
        out[i:j] = (sums[end[i:j] - low] - sums[start]) * _INVERSES[start]
        i = j
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more at the end); null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text in order; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, begin, end, np.searchsorted(begin, bounds), _hashes(data, begin, end), bounds)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice have at most ``limit`` bytes, or the slice has one row."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.r_[0, np.cumsum(size)]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the index of the run's first word."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words.hashes[k : k + n]
    last = np.repeat(words.first[1:], words.counts())[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(total[at]), at


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and where each text's begin.

    A text of fewer than ``width`` words, but at least one, has its whole word
    sequence as its only shingle; a text without words has none.
    """
    values, at = runs(words, width)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.array([_fold(words.hashes[words.first[i] : words.first[i + 1]]) for i in short], np.uint64)
        at = np.r_[at, words.first[short]]
        order = np.argsort(at, kind="stable")
        values, at = np.r_[values, mix(whole)][order], at[order]
    bounds = np.searchsorted(at, words.first)
    new = np.ones(len(values), bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[new], np.r_[0, np.cumsum(new)][bounds]


def _fold(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * _BASE + h) % 2**64
    return total


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return values.view(np.int64)
