"""Hash the words of UTF-8 texts with numpy, straight from Arrow's buffers.

A word is a run of word bytes. Its hash is a polynomial over per-byte random
64-bit values, so a whole piece of many documents is hashed with a few passes
over its bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C55)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(size, _BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=4)
def _letters(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@dataclass
class Words:
    """The words of some consecutive documents.

    ``hashes`` has one non-zero value per word; document i owns the words
    ``first[i]`` to ``first[i + 1]``. ``starts`` has the byte where each word begins.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column at document bounds: (first row, bytes, byte offset of each row and the end).

    A piece has at most ``piece_bytes`` unless one document alone is longer. A
    null text counts as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, fold_case: bool = True) -> Words:
    """Hash the words of one piece; words never run over the end of a document."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    size = max(PIECE_BYTES, 1 << int(len(data) - 1).bit_length()) if len(data) > 1 else PIECE_BYTES
    up, down = _powers(size)
    values = _letters(fold_case)[data]
    values *= up[: len(data)]
    values *= inside
    hashes = mix(np.add.reduceat(values, starts) * down[starts])
    hashes |= np.uint64(hashes == 0)
    return Words(hashes, first, starts)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``length`` words: (hashes, owning document).

    A document with fewer words, but not none, gives one window of them all.
    """
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for i in range(min(length, n)):
        total[: n - i] += mix(words.hashes[i:] + np.uint64(i + 1))
    owner, counts = words.owner, words.counts
    place = np.arange(n) - words.first[:-1][owner] if n else np.zeros(0, np.int64)
    whole = place + length <= counts[owner]
    for doc in np.flatnonzero((counts > 0) & (counts < length)):
        at = words.first[doc]
        own = words.hashes[at : at + counts[doc]]
        total[at] = mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)).sum()
        whole[at] = True
    return mix(total[whole]), owner[whole]


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash the bytes from each start to each stop; equal bytes give equal hashes wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(PIECE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters(fold_case)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])
