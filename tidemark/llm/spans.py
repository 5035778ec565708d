"""Vectorised hashing and coding of many byte spans, such as the words of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return power_table(base, max(2 * BLOCK, 1 << n.bit_length()))[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, the same wherever the values stand.

    Neither starts nor ends may fall. Values are worked on a block of BLOCK at a time.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        after = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        size = int(ends[after - 1]) - low
        sums = np.zeros(size + 1, np.uint64)
        terms = (values[low : low + size].astype(np.uint64) + np.uint64(1)) * powers(BASE, size)
        np.cumsum(terms, out=sums[1:])
        first, last = starts[at:after] - low, ends[at:after] - low
        out[at:after] = (sums[last] - sums[first]) * powers(INVERSE, size + 1)[first]
        at = after
    return mix(out)


def bounded_runs(texts: Iterable[str | None], most: int = 1 << 20) -> Iterator[slice]:
    """Cut texts into runs of at most `most` characters together; a longer text is a run of its own."""
    first = at = total = 0
    for at, text in enumerate(texts, 1):
        size = len(text or "")
        if total + size > most and at - 1 > first:
            yield slice(first, at - 1)
            first, total = at - 1, 0
        total += size
    if at > first:
        yield slice(first, at)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, count numbers each, in a row."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class SpanCodes:
    """Token ids of byte spans; each distinct span is encoded once and then found by its hash.

    encode takes distinct spans and returns all their ids in a row and how many each has. At most `most` spans are kept.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each span has."""
        if len(self.keys) > self.most:
            self._clear()
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            self._add(keys[~known], place[~known], data, starts[first[~known]], ends[first[~known]])
            place = np.searchsorted(self.keys, keys)
        place = place[which]
        counts = self.counts[place]
        return self.ids[ranges(self.at[place], counts)], counts

    def _add(self, keys, place, data, starts, ends) -> None:
        raw = data.tobytes()
        ids, counts = self.encode([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        at = len(self.ids) + np.cumsum(counts) - counts
        self.keys, self.at, self.counts = (
            np.insert(old, place, new) for old, new in ((self.keys, keys), (self.at, at), (self.counts, counts))
        )
        self.ids = np.concatenate([self.ids, ids])
