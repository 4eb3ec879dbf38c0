"""A minimal perfect hash: numbers n known keys from 0 to n - 1 in about three bits each."""

from __future__ import annotations

import numpy as np

from tessera.llm.bytewords import mix

#: Places per key on each level. More places need fewer levels.
SPARE = 1.5


class PerfectHash:
    """Levels of bits. A key takes the first level where no other key has its place; its number is the rank of that bit."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.ranks = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys`` are distinct 64-bit hashes."""
        levels = []
        while len(keys):
            size = 64 * (1 + int(SPARE * len(keys)) // 64)
            places = cls._places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        bits = np.concatenate(levels or [np.zeros(0, bool)])
        return cls(np.array([len(level) for level in levels], np.int64), np.packbits(bits, bitorder="little").view("<u8"))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that is not known gets any number, or -1."""
        found = np.full(len(keys), -1)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = start + self._places(keys[left], level, size)
            word, bit = self.words[places >> 6], (places & 63).astype(np.uint64)
            taken = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[taken]] = (self.ranks[places >> 6] + before)[taken]
            left, start = left[~taken], start + size
        return found
