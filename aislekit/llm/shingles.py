"""Hashed word shingles of many texts at once, with NumPy on the texts' bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

SHINGLE_WORDS = 5
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: A random 64-bit value per byte (capital letters share those of small ones, white space has 0) and powers of an odd base.
BYTES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
BYTES[65:91] = BYTES[97:123]
BYTES[WHITE] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 2_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finisher of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    factors = np.full(count, BASE, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` and the byte where it begins; no word crosses a position in ``starts``."""
    solid = ~WHITE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = starts[starts < len(data)]
    first[inner] = solid[inner]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), begins
    place = np.arange(begins[0], len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    return mixed(np.add.reduceat(BYTES[data[begins[0]:]] * powers(int(place.max()) + 1)[place], begins - begins[0])), begins


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes (as signed 64-bit integers) of each text, in order.

    A shingle is five consecutive words, with A-Z in lower case. A text of one
    to four words has one shingle, the whole sequence; NULL and empty texts
    have none.
    """
    texts = texts.cast(pa.large_binary())
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64)
    first = 0
    while first < len(texts):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), CHUNK_BYTES)))
        data = np.frombuffer(b"".join(x.as_py() or b"" for x in texts[first:last]), np.uint8)
        starts = np.concatenate([[0], np.cumsum(sizes[first:last])])
        words, begins = word_hashes(data, starts)
        bounds = np.searchsorted(begins, starts)
        scale = powers(SHINGLE_WORDS)
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        runs = mixed(sum(padded[k:k + len(words)] * scale[k] for k in range(SHINGLE_WORDS))).view(np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((words[a:b] * scale[:b - a]).sum(keepdims=True) + np.uint64(b - a)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)
        first = last
