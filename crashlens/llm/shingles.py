"""Word shingles of texts as sets of 64-bit numbers, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

LOWER = bytes(range(256)).lower()
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word.  Sums over all bytes, weighted by powers of an odd
    number, give each word's sum as a difference, freed from its place by the inverse power."""
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(BASE, size)[: len(data)], dtype=np.uint64)])
    return starts, mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), size)[starts])


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A text
    with fewer than ``words`` words has its whole sequence as its only shingle; without
    any word, or missing, it has none.
    """
    group, size = [], 0
    for text in texts:
        data = (text or "").encode().translate(LOWER)
        if group and size + len(data) > CHUNK_BYTES:
            yield from _group_sets(group, words)
            group, size = [], 0
        group.append(data)
        size += len(data)
    yield from _group_sets(group, words)


def _group_sets(group: list[bytes], words: int) -> Iterator[np.ndarray]:
    starts, hashes = word_hashes(np.frombuffer(b" ".join(group), np.uint8))
    offsets = np.cumsum([0, *(len(g) + 1 for g in group)])
    cuts = np.searchsorted(starts, offsets)
    n = max(0, len(hashes) - words + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(words):
        rolled = mixed(rolled * np.uint64(3) + hashes[i : i + n])
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high - low >= words:
            yield np.unique(rolled[low : high - words + 1])
        else:
            short = np.zeros(min(1, high - low), np.uint64)
            for h in hashes[low:high]:
                short = mixed(short * np.uint64(5) + h)
            yield short
