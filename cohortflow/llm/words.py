"""Words of many texts at once, and their hashes, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that are worked on together, so that the arrays stay small.
BLOCK = 1 << 20
#: Odd base of the polynomial hashes, which are taken modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 texts of an Arrow column; nulls become empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes], size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes; a longer text stands alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one running sum."""
    power, inverse = _powers(1 << max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * inverse[starts]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (one more at the end)."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    if lower:
        data = np.where(data - np.uint8(65) < 26, data + np.uint8(32), data)
    inside = np.empty(len(data) + 1, bool)
    inside[0] = False
    inside[1:] = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        low = starts[at]
        part = data[low : ends[to - 1]].astype(np.uint64) + np.uint64(1)
        hashes[at:to] = _rolling(part, starts[at:to] - low, ends[at:to] - low)
        at = to
    return mixed(hashes), first


def window_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of ``length`` words that lie in one text, and where they start."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    starts = np.repeat(first[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return mixed(_rolling(words, starts, starts + length)), starts


def packed(ascending: np.ndarray) -> bytes:
    """Ascending 64-bit values as byte planes of their gaps; the upper planes are mostly zero."""
    gaps = np.diff(ascending, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The values given to ``packed``."""
    gaps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(gaps, dtype=np.uint64)
