"""Word shingles of many texts at once, as sets of 64-bit hashes, in NumPy.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A to Z count as a to z. A text's set holds
the distinct runs of ``width`` words; a text with fewer words has its whole
word sequence as its only member, and a text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 2_000_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_BREAKS] = 0
    return values


_BYTES = _byte_values()


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, kept between chunks."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_PRIME), -1, 2**64))
            self.up, self.down = (np.cumprod(np.full(n, p, np.uint64)) for p in (_PRIME, inverse))
        return self.up[:n], self.down[:n]


powers = Powers()


def _chunk_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted set of each text; text i is ``data[bounds[i]:bounds[i + 1]]``."""
    values = _BYTES[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    first[cuts] |= inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        for _ in range(len(bounds) - 1):
            yield np.empty(0, np.uint64)
        return
    up, down = powers(len(data))
    words = mix(np.add.reduceat(values * up, starts) * down[starts])
    edges = np.searchsorted(starts, bounds)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        rolled[: len(words) - k] += words[k:] * up[k]
    rolled = mix(rolled)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield mix(np.array([np.sum(words[a:b] * up[: b - a]) + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """An Arrow column of texts in pieces of about two megabytes of bytes.

    Yields the number of the first text, the bytes, and where each text begins
    in them, with the end of the last. A text is never divided, and null counts
    as empty, so memory depends on the longest text, not on the batch.
    """
    column = texts.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _CHUNK_BYTES, "right")) - 1)
        to = min(to, len(column))
        yield at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text of an Arrow column; null counts as empty."""
    for _, data, bounds in text_chunks(texts):
        yield from _chunk_sets(data, bounds, width)


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both, len(a) + len(b) - both
