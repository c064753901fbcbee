"""Minimal perfect hashing of 64-bit keys with NumPy.

Every key goes to one bit of a first bit array. Keys that share a bit go on to
a smaller second array, and so on until none is left. A key's number is the
count of set bits before its own, so the keys number 0 to n-1 without gaps, in
about four bits a key. Keys outside the set may get any number: what is stored
under the number has to tell them apart.
"""

from __future__ import annotations

import numpy as np

#: Bits of a level for each key that reaches it.
LOAD = 1.5
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bit that each key takes at a level of ``bits`` bits."""
    with np.errstate(over="ignore"):
        mixed = (keys ^ (np.uint64(level + 1) * SPREAD)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(bits)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of the levels in 64-bit words, and the words of all levels, for distinct unsigned ``keys``."""
    sizes, words, level = [], [], 0
    while len(keys):
        size = int(len(keys) * LOAD) // 64 + 1
        place = slots(keys, level, size * 64)
        alone = np.bincount(place, minlength=size * 64) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys, level = keys[~alone[place]], level + 1
    return np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, np.uint64)


def number(keys: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The number of each key; -1 for some keys outside the set, any number for the others."""
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    found, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = slots(keys[left], level, int(size) * 64)
        word, bit = words[first + (place >> 6)], (place & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        inside = np.bitwise_count(word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1)))
        found[left[hit]] = before[first + (place[hit] >> 6)] + inside
        left, first = left[~hit], first + int(size)
    return found
