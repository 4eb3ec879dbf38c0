"""Find benchmark passages in training documents with suffix arrays.

Each task lists the suffixes of its documents that can start a benchmark
passage, sorts them into a suffix array, and binary-searches every benchmark
suffix in it. All comparisons are on 64-bit word hashes; a false match would need
13 colliding words in a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytewords import ALPHANUMERIC, Words, mix, pieces, split_words
from tessera.llm.spans import bounded, let, touches
from tessera.llm.staging import drop_rejected, staged

WINDOW = 13
#: A document is contaminated if at least this share of its words is hit.
HIT_SHARE = 0.05
#: Benchmark text searched at once. A larger benchmark is searched in several such blocks.
BLOCK_CHARS = 16_000_000
#: Benchmark windows whose sort keys are in memory at once.
SEARCHED = 200_000

MATCH = "struct<start:long,length:long,item:string,item_start:long>"
FOUND = f"n_words long, items array<string>, matches array<{MATCH}>"
_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]))
_ANCHOR_BITS = 22


@dataclass
class Passages:
    """The distinct windows of a block of benchmark items, and where each occurs."""

    hashes: np.ndarray  # the words of all items
    starts: np.ndarray  # one occurrence of each window
    length: np.ndarray
    places: np.ndarray  # all occurrences of window i: places[bounds[i]:bounds[i + 1]]
    bounds: np.ndarray
    first: np.ndarray  # the first word of each row of the benchmark, and the end
    item: np.ndarray  # the item of each row
    names: np.ndarray
    anchors: np.ndarray  # a table of bits: may a window start with these words?
    anchor_words: int


def _sort_keys(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int, pad: int) -> np.ndarray:
    """Each suffix's next ``width`` words as bytes that sort like the words."""
    at = starts[:, None] + np.arange(width)
    rows = np.where(at < stops[:, None], hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(pad))
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * width}").ravel()


def _anchor(hashes: np.ndarray, width: int) -> np.ndarray:
    """A small hash of the ``width`` words that start at each word."""
    total = hashes.copy()
    for i in range(1, width):
        total[: len(hashes) - i] += hashes[i:] * np.uint64(2 * i + 1)
    return (mix(total) >> np.uint64(64 - _ANCHOR_BITS)).astype(np.int64)


def index_passages(items: list[tuple[str, str]], width: int = WINDOW) -> Passages | None:
    """Prepare (name, text) items for the search; None if they have no words.

    Rows that share a name count as one item. Null texts have no words.
    """
    names = np.array(sorted({name for name, _ in items}), object)
    rank = {name: i for i, name in enumerate(names)}
    texts = pa.array([text or "" for _, text in items], pa.large_string())
    parts = [split_words(data, offsets, ALPHANUMERIC) for _, data, offsets in pieces(texts)]
    words = Words(np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(np.concatenate([p.counts for p in parts] or [np.zeros(0, np.int64)]))]))
    if not len(words.hashes):
        return None
    owner = words.owner
    stops = words.first[1:][owner]
    starts = np.arange(len(words.hashes))
    whole = (starts + width <= stops) | ((starts == words.first[:-1][owner]) & (stops - starts < width))
    starts, stops, owner = starts[whole], stops[whole], owner[whole]
    length = np.minimum(width, stops - starts)
    # The key of a short window cannot equal that of a longer one: word hashes are never zero.
    keys = _sort_keys(words.hashes, starts, starts + length, width, 0)
    order = np.argsort(keys, kind="stable")
    bounds = np.append(np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])), len(order))
    once = order[bounds[:-1]]
    anchor_words = int(min(3, length.min()))
    anchors = np.zeros(1 << _ANCHOR_BITS, bool)
    anchors[_anchor(words.hashes, anchor_words)[starts]] = True
    item = np.array([rank[name] for name, _ in items])
    return Passages(words.hashes, starts[once], length[once], starts[order], bounds, words.first, item, names, anchors, anchor_words)


def search(words: Words, passages: Passages, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Where benchmark windows occur: (word position, window), by position."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    candidates = np.flatnonzero(passages.anchors[_anchor(words.hashes, passages.anchor_words)])
    stops = words.first[1:][np.searchsorted(words.first, candidates, "right") - 1]
    keys = _sort_keys(words.hashes, candidates, stops, width, 0)
    order = np.argsort(keys, kind="stable")
    suffixes = keys[order]
    positions, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(passages.starts), SEARCHED):
        starts, length = passages.starts[low : low + SEARCHED], passages.length[low : low + SEARCHED]
        key = lambda pad: _sort_keys(passages.hashes, starts, starts + length, width, pad)
        begin = np.searchsorted(suffixes, key(0), "left")
        count = np.searchsorted(suffixes, key(2**64 - 1), "right") - begin
        found = np.flatnonzero(count > 0)
        positions.append(candidates[order[_ranges(begin[found], count[found])]])
        windows.append(np.repeat(low + found, count[found]))
    position, window = np.concatenate(positions), np.concatenate(windows)
    by_position = np.lexsort((window, position))
    return position[by_position], window[by_position]


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin``, ``count`` of them, one range after the other."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _matches(position: np.ndarray, window: np.ndarray, words: Words, passages: Passages) -> tuple[np.ndarray, ...]:
    """The longest verbatim matches: (document, start, length, item, start in the item).

    Hits that follow one another in the document and in a row of the benchmark are one match. Matches
    inside another are left out; of equal ones, the first item's first stays.
    """
    count = passages.bounds[window + 1] - passages.bounds[window]
    place = passages.places[_ranges(passages.bounds[window], count)]
    position, length = np.repeat(position, count), np.repeat(passages.length[window], count)
    row = np.searchsorted(passages.first, place, "right") - 1
    document = np.searchsorted(words.first, position, "right") - 1
    order = np.lexsort((position, place - position, row, document))
    document, row, position, place, length = (x[order] for x in (document, row, position, place, length))
    follows = (document[1:] == document[:-1]) & (row[1:] == row[:-1]) & (position[1:] == position[:-1] + 1) & (place[1:] == place[:-1] + 1)
    heads = np.flatnonzero(np.append(True, ~follows)[: len(position)])
    length = length[heads] + np.diff(np.append(heads, len(position))) - 1
    document, row, position, place = (x[heads] for x in (document, row, position, place))
    item = passages.item[row]
    order = np.lexsort((place - passages.first[row], item, -length, position))
    end = (position + length)[order]
    outside = order[np.append(True, end[1:] > np.maximum.accumulate(end)[:-1])[: len(end)]]
    document, row, position, place, length, item = (x[outside] for x in (document, row, position, place, length, item))
    return document, position - words.first[document], length, item, place - passages.first[row]


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _found_in(texts: pa.Array, passages: Passages | None) -> Iterator[tuple[int, pa.Array, pa.Array, pa.Array]]:
    for row, data, offsets in pieces(texts):
        words = split_words(data, offsets, ALPHANUMERIC)
        rows = len(words.counts)
        if passages is None:
            yield rows, pa.array(words.counts, pa.int64()), pa.array([[]] * rows, pa.list_(pa.string())), pa.array([[]] * rows, _MATCHES)
            continue
        position, window = search(words, passages)
        document, start, length, item, place = _matches(position, window, words, passages)
        matches = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(passages.names[item], pa.string()), pa.array(place, pa.int64())], fields=list(_MATCHES.value_type))
        pairs = np.unique((np.searchsorted(words.first, position, "right") - 1) * len(passages.bounds) + window)
        in_document, held = pairs // len(passages.bounds), pairs % len(passages.bounds)
        count = passages.bounds[held + 1] - passages.bounds[held]
        holder = passages.item[np.searchsorted(passages.first, passages.places[_ranges(passages.bounds[held], count)], "right") - 1]
        named = np.unique(np.repeat(in_document, count) * len(passages.names) + holder)
        yield rows, pa.array(words.counts, pa.int64()), _lists(pa.array(passages.names[named % len(passages.names)], pa.string()), named // len(passages.names), rows), _lists(matches, document, rows)


def _search_block(rows: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """``rows`` has two columns, row and text; each row's ``row`` comes back with what was found."""
    passages = rows.sparkSession.sparkContext.broadcast(index_passages(items))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for size, n_words, names, matches in _found_in(batch.column(1), passages.value):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, size), n_words, names, matches], ["row", "n_words", "items", "matches"])
                done += size

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {FOUND}")


def _outside(matches: Column) -> Column:
    """Matches that lie in no other; of equal ones, the first item's first stays."""
    spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"), m.alias("match")))
    rank = lambda s: F.struct(-s["match"]["length"], s["match"]["item"], s["match"]["item_start"])
    holds = lambda s: lambda other: (other["start"] <= s["start"]) & (other["end"] >= s["end"]) & (rank(other) < rank(s))
    apart = let(spans, lambda all_: let(bounded(all_), lambda blocks: F.filter(all_, lambda s: ~touches(s, blocks, holds(s)))))
    return F.array_sort(F.transform(apart, lambda s: s["match"]))


def _search(rows: DataFrame, benchmark: DataFrame, block_chars: int) -> DataFrame:
    """What the benchmark has in common with each of ``rows`` (row, text): one row for each, repeated or not."""
    # A generous size per row keeps empty texts from making blocks of endless rows.
    sized = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    total = sized.agg(F.sum(F.length("text") + 50)).first()[0] or 0
    blocks = 1 + total // block_chars
    of_block = lambda block: [(r["name"], r["text"]) for r in sized.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect()]
    if blocks == 1:
        return _search_block(rows, of_block(0))
    numbered = staged(rows.withColumn("number", F.monotonically_increasing_id()))
    texts = numbered.select(F.col("number").alias("row"), "text")
    found = reduce(DataFrame.unionByName, (_search_block(texts, of_block(block)) for block in range(blocks)))
    merged = found.groupBy(F.col("row").alias("number")).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("matches")).alias("matches"),
    )
    return numbered.select("number", "row").join(merged, "number").select("row", "n_words", "items", _outside(F.col("matches")).alias("matches"))


def find_passages(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The longest verbatim benchmark matches of every document, with their locations.

    ``documents`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored. Returns doc_id, n_words, items (the items with a window
    in the document, by name) and matches (start and length in words, the first
    item that holds the match, and where). A match has at least 13 words, or is a
    whole shorter item, and lies in no longer one. A null or empty text has no words and no match;
    repeated rows each get a row. A benchmark item without an id goes by the name ''.

    The benchmark is broadcast in blocks of at most ``block_chars`` characters
    (or one item); their number does not change the result.
    """
    found = _search(documents.select(F.col("doc_id").alias("row"), "text"), benchmark, block_chars)
    return found.withColumnRenamed("row", "doc_id")


def contamination(documents: DataFrame, benchmark: DataFrame, hit_share: float = HIT_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds to ``find_passages``: n_hit, the words inside any match, and contaminated.

    A document is contaminated if it has a hit and at least ``hit_share`` of its
    words are hit.
    """
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda acc, m: F.struct(
            (acc["hit"] + F.greatest(F.lit(0).cast("long"), m["start"] + m["length"] - F.greatest(acc["end"], m["start"]))).alias("hit"),
            F.greatest(acc["end"], m["start"] + m["length"]).alias("end"),
        ),
        lambda acc: acc["hit"],
    )
    per_hit = round(1 / hit_share)
    return find_passages(documents, benchmark, block_chars).withColumn("n_hit", covered).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * per_hit >= F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, hit_share: float = HIT_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents without those that benchmark passages contaminate. Rows with equal texts stay or go together."""
    return drop_rejected(documents, ["text"], lambda rows: contamination(rows, benchmark, hit_share, block_chars).where("contaminated"))
