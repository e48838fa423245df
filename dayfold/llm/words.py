"""Word hashes and shingles of whole texts, a block of documents at a time.

A word is a run of characters other than blank and ``\\t\\n\\v\\f\\r``; letters
A-Z count as a-z.  Texts are read as UTF-8 bytes straight from Arrow buffers and
hashed with array operations, in blocks of about ``BLOCK_BYTES`` so that memory
stays small however many rows a batch has.  A null text has no words, like an
empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
                   0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9FB21C651E98DF25], dtype=np.uint64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Letters, digits and every byte of a character beyond ASCII.
LETTERS = np.array([b > 0x7F or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


@dataclass
class Block:
    """Some documents: their bytes and, for each word, where it lies and its hash."""

    rows: range
    data: np.ndarray
    bounds: np.ndarray  # of the documents, in data
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # of each document: its first word; one more at the end

    @property
    def doc(self) -> np.ndarray:
        """Each word's document, counted within the block."""
        return np.repeat(np.arange(len(self.rows)), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def word_hash(word: str) -> int:
    """The hash that :func:`blocks` gives to this word."""
    return int(next(blocks(pa.array([word]))).hash[0])


def byte_ranges(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the bounds of its rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows, bytes and bounds of consecutive documents, about ``size`` bytes together; a longer text stands alone."""
    data, bounds = byte_ranges(texts)
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        to = min(to, len(bounds) - 1)
        yield range(at, to), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def blocks(texts: pa.Array, kept: np.ndarray | None = None, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of all texts, block by block of about ``size`` bytes, in order.

    With ``kept``, a flag for each byte, only those bytes count for the hash, so
    that a word is the same with and without the marks around it.
    """
    for rows, data, bounds in slices(texts, size):
        n = len(data)
        word = np.empty(n + 2, dtype=bool)
        word[0] = word[-1] = False
        np.logical_not(SPACE[data], out=word[1:-1])
        starts = word[1:-1] & ~word[:-2]
        ends = word[1:-1] & ~word[2:]
        inner = bounds[(bounds > 0) & (bounds < n)]
        starts[inner] = word[1:-1][inner]
        ends[inner - 1] = word[1:-1][inner - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _power(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        values = LOWER[data].astype(np.uint64) + np.uint64(1)
        if kept is None:
            np.cumsum(values * up[:n], out=sums[1:])
            shift = down[start]
        else:
            counted = kept[data]
            place = np.cumsum(counted) - counted
            np.cumsum(values * up[place] * counted, out=sums[1:])
            shift = down[place[start]]
        yield Block(rows, data, bounds, start, end, mix((sums[end] - sums[start]) * shift), np.searchsorted(start, bounds))


def runs(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbours; one run of all if there are fewer."""
    if len(h) == 0:
        return h
    n = min(size, len(h))
    out = np.zeros(len(h) - n + 1, dtype=np.uint64)
    for k in range(n):
        out += h[k : len(h) - n + 1 + k] * _STEPS[k]
    return mix(out + np.uint64(n))


def distinct(h: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    h = np.sort(h)
    return h[np.append(True, h[1:] != h[:-1])] if len(h) else h


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    for block in blocks(texts):
        for a, b in zip(block.first[:-1], block.first[1:], strict=True):
            yield distinct(runs(block.hash[a:b], size))
