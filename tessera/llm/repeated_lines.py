"""Keep each line in one document only.

Lines are known by a 64-bit hash of their key: the line without the white space around it,
in lower case. The lines found more than once are dealt to shards. A shard is a
minimal perfect hash that numbers its lines, with arrays of fingerprints, counts
and first holders. Documents send the hashes of their lines to the shards, which look
them up in those arrays; the lines themselves are never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytewords import NOT_SPACE, hash_ranges, mix, pieces
from tessera.llm.perfect_hash import PerfectHash
from tessera.llm.staging import staged

#: Keys with fewer code points stay in every document.
MIN_CHARS = 10
#: Lines of documents that one shard looks up, on average.
SHARD_LINES = 2_000_000
#: Lines with at least this share of all lines are looked up in a broadcast table, which thus has at most 1,000 rows.
FREQUENT_SHARE = 1 / 1000
FINGERPRINT_BYTES = 6
_INDEX = {"sizes": "<i8", "words": "<u8", "fingerprints": "u1", "counts": "<u4", "holders": "<i8"}


@dataclass
class Lines:
    """The lines of some consecutive texts: where each begins and ends, the text it is in, and its key's hash (0: too short)."""

    starts: np.ndarray
    stops: np.ndarray
    owner: np.ndarray
    keys: np.ndarray


def split_lines(data: np.ndarray, offsets: np.ndarray, min_chars: int = MIN_CHARS) -> Lines:
    """An empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.append(offsets[:-1], breaks + 1)
    owner = np.append(np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1)
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    stops = np.append(starts[1:] - 1, len(data))
    last = np.append(owner[1:] != owner[:-1], True)
    stops[last] = offsets[1:][owner[last]]
    letters = np.flatnonzero(NOT_SPACE[data])
    first, end = np.searchsorted(letters, starts), np.searchsorted(letters, stops)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    keys = np.zeros(len(starts), np.uint64)
    filled = np.flatnonzero(end > first)
    begin, close = letters[first[filled]], letters[end[filled] - 1] + 1
    filled, begin, close = (x[chars[close] - chars[begin] >= min_chars] for x in (filled, begin, close))
    hashes = hash_ranges(data, begin, close)
    keys[filled] = hashes | (hashes == 0)
    return Lines(starts, stops, owner, keys)


def _line_holders(texts: DataFrame, min_chars: int, but: np.ndarray | None = None) -> DataFrame:
    """(line, doc_id) for each different key of each row, without the keys in the sorted array ``but``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                lines = split_lines(data, offsets, min_chars)
                sent = lines.keys != 0
                if but is not None:
                    sent &= ~np.isin(lines.keys, but)
                keys, owner = lines.keys[sent], lines.owner[sent]
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), batch.column(0).take(pa.array(row + owner[new]))], ["line", "doc_id"])

    return texts.mapInArrow(run, "line long, doc_id long")


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix(~keys).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES]


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    """Number the lines of a shard and fill its arrays."""
    keys = lines["line"].to_numpy().view(np.uint64)
    numbering = PerfectHash.build(keys)
    at = np.argsort(numbering.numbers(keys))
    arrays = {
        "sizes": numbering.sizes, "words": numbering.words, "fingerprints": _fingerprints(keys[at]),
        "counts": np.minimum(lines["n"].to_numpy()[at], 2**32 - 1), "holders": lines["holder"].to_numpy()[at],
    }
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), **{k: pa.array([np.ascontiguousarray(v, _INDEX[k]).tobytes()], pa.binary()) for k, v in arrays.items()}})


def _look_up(lines: pa.Table, index: pa.Table, copies: int) -> pa.Table:
    """The rows of ``lines`` whose line is held ``copies`` times and first by another document."""
    dropped = np.zeros(len(lines), bool)
    if len(lines) and len(index):
        sizes, words, fingerprints, counts, holders = (np.frombuffer(index[k][0].as_py(), t) for k, t in _INDEX.items())
        keys = lines["line"].to_numpy().view(np.uint64)
        at = PerfectHash(sizes, words).numbers(keys)
        known = (at >= 0) & (fingerprints.reshape(-1, FINGERPRINT_BYTES)[at] == _fingerprints(keys)).all(axis=1)
        elsewhere = (holders[at] != lines["doc_id"].fill_null(0).to_numpy()) | lines["doc_id"].is_null().to_numpy()
        dropped = known & (counts[at] >= copies) & elsewhere
    return lines.filter(pa.array(dropped)).select(["doc_id", "line"])


def _without(data: np.ndarray, offsets: np.ndarray, lines: Lines, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of texts that keep only the other lines, joined by line breaks."""
    kept = np.flatnonzero(~dropped)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, lines.starts[kept], 1)
    np.add.at(change, lines.stops[kept], -1)
    stays = np.cumsum(change)[:-1] > 0
    followed = kept[:-1][lines.owner[kept[1:]] == lines.owner[kept[:-1]]]
    stays[lines.stops[followed]] = True
    return data[stays], np.append(0, np.cumsum(stays))[offsets]


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, copies: int = 2, shard_lines: int = SHARD_LINES, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Each document with the lines that it holds first or alone: doc_id, n_lines, n_dropped, text.

    A line whose key has at least ``min_chars`` code points and is found in at least ``copies``
    rows stays only in the document with the smallest doc_id that holds it, there as often as it occurs.
    Other lines stay. ``n_lines`` counts the lines before. A null or empty text is one empty line.
    doc_id is an integer; rows that share one hold their lines together, and so do rows without
    one, which come last.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = staged(_line_holders(texts, min_chars).groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("holder")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    shards = 1 + total // shard_lines
    repeated = counted.where((F.col("n") >= copies) & F.col("holder").isNotNull())
    is_frequent = F.col("n") >= F.lit(total * frequent_share)
    frequent = repeated.where(is_frequent).orderBy("line").collect()
    frequent_keys = np.array([r["line"] for r in frequent], np.int64).view(np.uint64)
    frequent_holders = np.array([r["holder"] for r in frequent], np.int64)
    by_key = np.argsort(frequent_keys)
    frequent_keys, frequent_holders = frequent_keys[by_key], frequent_holders[by_key]

    shard = F.pmod("line", F.lit(shards)).alias("shard")
    index = repeated.where(~is_frequent).groupBy(shard).applyInArrow(_build_shard, "shard long, " + ", ".join(f"{k} binary" for k in _INDEX))
    sent = _line_holders(texts, min_chars, but=frequent_keys).select(shard, "line", "doc_id")
    found = sent.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(lambda lines, index: _look_up(lines, index, copies), "doc_id long, line long")
    dropped = found.groupBy(F.col("doc_id").alias("_holder")).agg(F.collect_set("line").alias("_dropped"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            no_id = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            for row, data, offsets in pieces(batch.column(1)):
                rows = len(offsets) - 1
                lines = split_lines(data, offsets, min_chars)
                listed = batch.column(2).slice(row, rows)
                of_list = np.repeat(np.arange(rows), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                of_text = lambda keys, owner: mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
                drop = np.isin(of_text(lines.keys, lines.owner), of_text(listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64), of_list))
                if len(frequent_keys):
                    at = np.minimum(np.searchsorted(frequent_keys, lines.keys), len(frequent_keys) - 1)
                    drop |= (frequent_keys[at] == lines.keys) & ((frequent_holders[at] != ids[row + lines.owner]) | no_id[row + lines.owner])
                kept, bounds = _without(data, offsets, lines, drop)
                text = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(kept)))
                counts = (np.bincount(lines.owner, weight, rows).astype(np.int64) for weight in (None, drop))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, rows), *map(pa.array, counts), text.cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    joined = texts.join(dropped, texts["doc_id"].eqNullSafe(dropped["_holder"]), "left").select("doc_id", "text", "_dropped")
    return joined.mapInArrow(run, "doc_id long, n_lines long, n_dropped long, text string")
