"""Vectorised hashing of words, word n-grams and byte windows in Arrow batches.

A word is a longest run of characters other than the space and the control
characters 9 to 13, with A-Z lower-cased. Everything works on the UTF-8 bytes
of a whole batch at once. Hashes have 64 bits and are the same in every
process, so they can be joined and compared between tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The word pattern for regular expressions, same as the byte table below.
WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the multiplier and of its inverse; only short runs are kept between calls."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)
    most_kept = 1 << 20

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) >= n:
            return cls.up, cls.down
        found = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            found.append(np.multiply.accumulate(steps, out=steps))
        if n <= cls.most_kept:
            cls.up, cls.down = found
        return found[0], found[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``window_hashes`` takes the hash of any stretch of bytes."""
    up, _ = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end; equal bytes give equal hashes anywhere."""
    _, down = _Powers.to(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words of a batch: hash and byte span of each, and where each text's words start."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def words(texts: pa.Array, punctuation: bool = True) -> Words:
    """Split every text of a batch into words; without ``punctuation``, ASCII marks part words as spaces do."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = (_IN_WORD if punctuation else _ALPHANUMERIC)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = window_hashes(prefix_sums(data), starts, stops)
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets), data)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside one text, and the index of each run's first word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + size]
    left = np.repeat(offsets[1:], np.diff(offsets))[:size] - np.arange(size)
    first = np.flatnonzero(left >= n)
    return mix(total[first]), first


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text that each word (or byte) belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
