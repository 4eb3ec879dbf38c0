"""A compact trie of word pairs: Elias-Fano coded levels, quantised probabilities, memory-mapped."""

from __future__ import annotations

import tempfile

import numpy as np


def to_file(*levels: np.ndarray) -> list[np.ndarray]:
    """Write arrays to an unnamed temporary file and map them into memory; the file goes with them."""
    file = tempfile.TemporaryFile()
    places = []
    for level in levels:
        places.append(file.tell())
        file.write(level.tobytes() or b"\0")
    file.flush()
    return [np.memmap(file, level.dtype, "r", place, level.shape) if level.size else level for level, place in zip(levels, places)]


class EliasFano:
    """A sorted array of non-negative integers: whole low bytes, and the rest in unary."""

    def __init__(self, values: np.ndarray):
        values = values.astype("<u8")
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.low_bytes = min(7, -(-spread.bit_length() // 8))
        low = values.view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        ones = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(64 * (1 + int(ones[-1]) // 64) if self.size else 0, bool)
        bits[ones] = True
        words = np.packbits(bits, bitorder="little").view("<u8")
        before = np.append(0, np.cumsum(np.bitwise_count(words), dtype="<i8"))
        # Where the search for every 64th value begins.
        hints = np.searchsorted(before, np.arange(0, self.size + 64, 64), "right") - 1
        self.low, self.words, self.before, self.hints = to_file(np.ascontiguousarray(low), words, before, hints)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places; nothing else is decoded."""
        word = self.hints[places >> 6]
        behind = self.before[word + 1] <= places
        while behind.any():
            word = word + behind
            behind = self.before[word + 1] <= places
        left = places - self.before[word]
        bits, place = self.words[word], np.zeros(len(places), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            past = left >= ones
            left = left - ones * past
            moved = past * np.uint64(width)
            bits = bits >> moved
            place += moved
        value = (word * 64 + place.astype(np.int64) - places).astype(np.uint64) << np.uint64(8 * self.low_bytes)
        for byte in range(self.low_bytes):
            value |= self.low[places, byte].astype(np.uint64) << np.uint64(8 * byte)
        return value

    def search(self, sought: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Binary search: the place of each value between its own bounds, or -1."""
        found = np.full(len(sought), -1)
        open_, low, high = np.flatnonzero(begin < end), begin.copy(), end.copy()
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            value, target = self.at(middle), sought[open_]
            hit, above = value == target, value < target
            found[open_[hit]] = middle[hit]
            low[open_[above]] = middle[above] + 1
            high[open_[~above]] = middle[~above]
            open_ = open_[~hit & (low[open_] < high[open_])]
        return found


class PairTrie:
    """Contexts, pointers to the successors of each, and the successors with their probabilities.

    Successors are stored relative to their context: the context's number is added
    above their 32 bits, which makes the whole level one rising sequence.
    """

    STEPS_PER_DECADE = 20

    def __init__(self, contexts: np.ndarray, words: np.ndarray, chances: np.ndarray):
        """Rows sorted by context, then word; each pair once."""
        heads = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])) if len(contexts) else np.zeros(0, np.int64)
        number = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(contexts))))
        self.contexts = EliasFano(contexts[heads])
        self.pointers = EliasFano(np.append(heads, len(contexts)))
        self.successors = EliasFano((number.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64))
        (self.chances,) = to_file(np.clip(np.rint(-np.log10(chances) * self.STEPS_PER_DECADE), 0, 255).astype(np.uint8))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The probability stored for each (context, word), 0 where there is none.

        Each context is searched once; its pointers bound the successors among which its words are searched.
        """
        whole = np.zeros(len(contexts))
        if not len(contexts):
            return whole
        order = np.lexsort((words, contexts))
        contexts, words = contexts[order], words[order]
        new_context = np.append(True, contexts[1:] != contexts[:-1])
        new = np.flatnonzero(new_context | np.append(True, words[1:] != words[:-1]))
        sought = contexts[new_context]
        number = self.contexts.search(sought, np.zeros(len(sought), np.int64), np.full(len(sought), self.contexts.size))
        known = number >= 0
        begin, end = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        begin[known], end[known] = self.pointers.at(number[known]), self.pointers.at(number[known] + 1)
        of_pair = (np.cumsum(new_context) - 1)[new]
        relative = (np.maximum(number, 0)[of_pair].astype(np.uint64) << np.uint64(32)) | words[new].astype(np.uint64)
        place = self.successors.search(relative, begin[of_pair], end[of_pair])
        chance = np.where(place >= 0, 10.0 ** (-self.chances[np.maximum(place, 0)].astype(float) / self.STEPS_PER_DECADE), 0.0) if self.successors.size else np.zeros(len(new))
        whole[order] = np.repeat(chance, np.diff(np.append(new, len(order))))
        return whole
