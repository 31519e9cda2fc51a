"""Words of whole text columns as 64-bit hashes, computed on Arrow's buffers.

A word is a run of bytes other than blank (0x20) and 0x09-0x0D, with A-Z
lower-cased.  The texts of a batch lie in one buffer, so all its words are
hashed by a few passes of numpy: the hash of a word is the difference of two
running sums of (byte value x power of the base), shifted to the word's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_VALUES = np.random.default_rng(20).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the output, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse, as far as any text has needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(data: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each ``at`` up to each ``to``, with A-Z lower-cased."""
    up, down = _POWERS.to(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up, out=sums[1:])
    return mix((sums[to] - sums[at]) * down[at])


@dataclass
class Words:
    """Word hashes of consecutive texts; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def column_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets (one more than values) of a text or binary column."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        width = np.int64
    else:
        width = np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw, ends


def pieces(ends: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` bytes together."""
    first, n = 0, len(ends) - 1
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hashed_words(column: pa.Array) -> Iterator[Words]:
    """The words of all texts of a column, piece by piece; NULL has none."""
    raw, ends = column_buffers(column)
    for first, last in pieces(ends):
        lo, hi = int(ends[first]), int(ends[last])
        starts = ends[first : last + 1] - lo
        data = raw[lo:hi]
        if not len(data):
            yield Words(first, np.zeros(0, dtype=np.uint64), np.zeros(last - first + 1, dtype=np.int64))
            continue
        inside = ~_BLANK[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins here, or the piece ends
        edge[starts] = True
        begin = inside.copy()
        begin[1:] &= ~inside[:-1] | edge[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | edge[1:-1]
        at, to = np.flatnonzero(begin), np.flatnonzero(end)
        yield Words(first, span_hashes(data, at, to + 1), np.searchsorted(at, starts))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each lies in.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    n, counts = len(words.hashes), np.diff(words.bounds)
    texts = words.text_of_word()
    full = max(n - size + 1, 0)
    total = np.zeros(full, dtype=np.uint64)
    factor = 1
    for i in range(size):
        total += words.hashes[i : i + full] * np.uint64(factor)
        factor = factor * _BASE & _MASK
    whole = texts[: len(total)] == texts[size - 1 :] if len(total) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = np.zeros(len(short), dtype=np.uint64)
    for i in range(size - 1):
        has = counts[short] > i
        single[has] += words.hashes[words.bounds[short[has]] + i] * np.uint64(pow(_BASE, i, 1 << 64))
    single += np.uint64(1) + counts[short].astype(np.uint64)  # a short sequence differs from every full run
    return mix(np.concatenate([total[whole], single])), np.concatenate([texts[: len(total)][whole], short])


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as ``(hashes, bounds)``."""
    values, texts = shingles(words, size)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    if len(values):
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
        values, texts = values[new], texts[new]
    return values, np.searchsorted(texts, np.arange(words.texts + 1))
