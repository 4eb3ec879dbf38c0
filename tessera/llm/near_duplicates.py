"""Link documents whose word shingles are nearly the same, and keep one of each group.

A document's signature holds 32 MinHash values of 16 bits. The signatures are
joined by their Hamming distance with several indexes: each signature is split
into 8 chunks of 4 values, and each chunk is indexed once per value that may
differ. Two signatures that differ in at most 15 values have a chunk with at most one
difference (pigeonhole), so they always meet in an index. Pairs that meet are
checked on their full shingle sets.

At the default similarity of 0.8, a pair that is just similar enough differs in
6.4 values on average. It misses every index with a probability of about one in a
million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytewords import NOT_SPACE, mix, pieces, split_words, windows
from tessera.llm.staging import join_few, staged

CHUNKS, CHUNK = 8, 4
#: Shingles of one block of a group that are compared in one task.
BLOCK_SHINGLES = 1_000_000
_SEEDS = mix(np.arange(1, 2 * CHUNKS * CHUNK + 1, dtype=np.uint64)).reshape(2, -1) | np.uint64(1)


def _shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece: the sorted distinct shingles of each document, and where each document's begin."""
    for _, data, offsets in pieces(texts):
        shingles, owner = windows(split_words(data, offsets, NOT_SPACE), length)
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        yield shingles[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _index_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """32 keys for each non-empty set: a chunk of its signature without one of the chunk's values."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    if not len(heads):
        return np.zeros((0, CHUNKS * CHUNK), np.uint64)
    signature = np.stack([mix(np.minimum.reduceat((shingles ^ flip) * times, heads)) & np.uint64(0xFFFF) for flip, times in _SEEDS.T], 1)
    places = np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)
    values = mix(signature + (places << np.uint64(16))).reshape(-1, CHUNKS, CHUNK)
    without = values.sum(2, keepdims=True) - values
    return mix(without.reshape(-1, CHUNKS * CHUNK) + places)


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two fingerprints of the whole set, and the index keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, bounds in _shingle_sets(batch.column(1), shingle_words):
                rows, full = len(bounds) - 1, np.diff(bounds) > 0
                marks = np.zeros((2, rows), np.uint64)
                if full.any():
                    marks[:, full] = [np.add.reduceat(mix(shingles ^ seed), bounds[:-1][full]) for seed in _SEEDS[:, 0]]
                keys = _index_keys(shingles, bounds).view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * CHUNKS * CHUNK)), pa.int32()), pa.array(keys))
                columns = [batch.column(0).slice(done, rows), pa.array(np.diff(bounds), pa.int64()), *map(pa.array, marks.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "mark", "mark2", "keys"])
                done += rows

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_shingles long, mark long, mark2 long, keys array<long>")


def _sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle set of each document as bytes, beside ``doc_id`` and ``meets``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, bounds in _shingle_sets(batch.column(1), shingle_words):
                rows = len(bounds) - 1
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, rows), batch.column(2).slice(done, rows), pa.array(sets, pa.binary())], ["doc_id", "meets", "shingles"])
                done += rows

    chosen = documents.select("doc_id", "text", "meets")
    return chosen.mapInArrow(run, f"doc_id long, meets {chosen.schema['meets'].dataType.simpleString()}, shingles binary")


def _linked(group: np.ndarray, side: np.ndarray, sets: list[bytes], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect the similar rows of each group, as pairs of row numbers, and a label for all that they connect.

    Rows of one group that share an index key are compared, unless earlier links
    connect them already. With two sides, only rows of different sides are.
    """
    lengths = np.array([len(s) // 8 for s in sets])
    bounds = np.append(0, np.cumsum(lengths))
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    keys = mix(_index_keys(shingles, bounds) ^ mix(group.view(np.uint64))[:, None])
    _, bucket, size = np.unique(keys, return_inverse=True, return_counts=True)
    members = np.argsort(bucket.ravel(), kind="stable") // keys.shape[1]
    ends = np.cumsum(size)
    bucket = bucket.reshape(keys.shape)
    _, numbers = np.unique(shingles, return_inverse=True)
    mine = np.zeros(numbers.max() + 1, bool)
    label = np.arange(len(sets))
    links = []
    for row in np.flatnonzero((size[bucket] > 1).any(1)):
        shared = np.unique(bucket[row][size[bucket[row]] > 1])
        others = np.unique(np.concatenate([members[ends[b] - size[b] : ends[b]] for b in shared]))
        others = others[(others > row) & (label[others] != label[row]) & ((side[others] != side[row]) | (side[row] < 0))]
        fits = 100 * np.minimum(lengths[others], lengths[row]) >= percent * np.maximum(lengths[others], lengths[row])
        others = others[fits]
        if not len(others):
            continue
        count = lengths[others]
        heads = np.cumsum(count) - count
        at = np.repeat(bounds[others] - heads, count) + np.arange(count.sum())
        own = numbers[bounds[row] : bounds[row + 1]]
        mine[own] = True
        common = np.add.reduceat(mine[numbers[at]].astype(np.int64), heads)
        mine[own] = False
        for other in others[100 * common >= percent * (count + lengths[row] - common)]:
            if label[other] != label[row]:
                links.append((row, other))
                label[label == label[other]] = label[row]
    return links, label


def _compare(sets: DataFrame, percent: int) -> DataFrame:
    """Link the rows of each meeting place; all its rows are in one task, in order.

    Rows that name a ``pivot`` and stay unconnected to it are returned with a null ``b``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            ids, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
            pairs, label = _linked(place, table["side"].to_numpy(), table["shingles"].to_pylist(), percent)
            pairs = np.array(pairs, np.int64).reshape(-1, 2)
            named = table["pivot"].is_valid().to_numpy()
            pivots = table["pivot"].fill_null(0).to_numpy()
            of_place = dict(zip(place[named & (ids == pivots)], label[named & (ids == pivots)]))
            left = np.array([i for i in np.flatnonzero(named) if of_place[place[i]] != label[i]], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(ids[pairs[:, 0]], ids[left])), pa.array([*ids[pairs[:, 1]].tolist(), *[None] * len(left)], pa.int64()), pa.array([*[None] * len(pairs), *pivots[left].tolist()], pa.int64())],
                ["a", "b", "pivot"],
            )

        for batch in batches:
            waiting.append(batch)
            if waiting[0]["place"][0] != batch["place"][-1]:
                table = pa.Table.from_batches(waiting)
                place = table["place"].to_numpy()
                cut = int(np.flatnonzero(place != place[-1])[-1]) + 1
                yield links(table[:cut])
                waiting = table[cut:].combine_chunks().to_batches()
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return sets.repartition("place").sortWithinPartitions("place").mapInArrow(run, "a long, b long, pivot long")


def _meet(documents: DataFrame, places: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare documents at their ``places``: rows of doc_id and an array of (place, side, pivot)."""
    meets = staged(places.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("meets")))
    sets = _sets(join_few(documents.select("doc_id", "text"), meets, "doc_id", meets.count()), shingle_words)
    return staged(_compare(sets.select("doc_id", "shingles", F.inline("meets")), percent))


def similar_links(documents: DataFrame, prints: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents with different shingle sets.

    ``prints`` has one row per different set. Documents that share an index key
    meet at the smallest doc_id of that key, the pivot. A large group is split into blocks. The
    pivot visits all of them first; then only documents that are not connected to it by
    then visit the other blocks. A group of near copies is thus compared in about linear time.
    """
    keyed = prints.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    members = staged(keyed.join(shared, "key").select("pivot", "doc_id", "n_shingles").distinct())
    number = lambda name: F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name)
    sized = members.join(members.groupBy("pivot").agg(number("blocks")), "pivot")
    numbers = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    place = lambda block, other, side, pivot=F.lit(None): F.struct(
        F.xxhash64("pivot", F.lit(block) if isinstance(block, int) else block, F.lit(other) if isinstance(other, int) else other).alias("place"), F.lit(side).alias("side"), pivot.cast("long").alias("pivot")
    )
    visited = F.when(F.col("doc_id") == F.col("pivot"), numbers("blocks")).otherwise(F.array(own("blocks")))
    split = F.when(F.col("blocks") > 1, F.col("pivot"))
    first = _meet(documents, sized.select("doc_id", F.transform(visited, lambda block: place(block, -1, -1, split)).alias("places")), shingle_words, percent)
    links = first.where("b is not null").select("a", "b")
    unconnected = first.where("b is null").select("pivot", F.col("a").alias("doc_id")).distinct()
    if unconnected.isEmpty():
        return links
    apart = staged(unconnected.join(sized, ["pivot", "doc_id"]))
    groups = apart.groupBy("pivot").agg(number("others"))
    visitors = apart.join(groups, "pivot").select("doc_id", F.transform(numbers("blocks"), lambda block: place(block, own("others"), 1)).alias("places"))
    hosts = sized.join(groups, "pivot").select("doc_id", F.transform(numbers("others"), lambda other: place(own("blocks"), other, 0)).alias("places"))
    return links.union(_meet(documents, visitors.union(hosts), shingle_words, percent).where("b is not null").select("a", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ends of links (a, b) with the smallest node they reach: (node, component).

    Each round draws a new order of the nodes, merges every node into its first
    neighbour in that order, and contracts the graph, until no link is left. A random order
    shrinks long chains by a constant share per round. The graph stays distributed; only
    link counts reach the driver.
    """
    links = staged(links.where("a != b"))
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("group"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        drawn = lambda node: F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("draw"), F.col(node).alias("node"))
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")
        parents = staged(ends.groupBy("a").agg(F.min(drawn("b")).alias("first")).select(F.col("a").alias("group"), F.least("first", drawn("a"))["node"].alias("parent")))
        labels = staged(labels.join(parents, "group", "left").select("node", F.coalesce("parent", "group").alias("group")))
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("group", end), end).drop(end).withColumnRenamed("parent", end)
        links = staged(links.where("a != b").distinct())
    smallest = labels.groupBy("group").agg(F.min("node").alias("component"))
    return labels.join(smallest, "group").select("node", "component")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets: doc_id, n_shingles, component_id, kept.

    Words are runs of non-space characters, with A-Z lower-cased. Two documents are linked
    if their distinct shingles have a Jaccard similarity of at least ``percent``
    hundredths. ``component_id`` is the smallest doc_id that links reach, and only that document is kept.
    A text shorter than a shingle is one shingle of all its words. Null and empty texts
    have no shingle and are linked with nothing. Each input row gives a row; rows that
    repeat a doc_id belong to the same document.
    """
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id").cast("long"))
    prints = staged(fingerprints(documents.withColumn("doc_id", F.col("doc_id").cast("long")), shingle_words).withColumn("mark", F.coalesce(alone, "mark")))
    whole_set = ["mark", "mark2", "n_shingles"]
    different = staged(prints.groupBy(*whole_set).agg(F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys")))
    components = connected_components(similar_links(documents, different, shingle_words, percent))
    labels = different.drop("keys").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*whole_set, F.coalesce("component", "doc_id").alias("component_id"))
    return (
        prints.drop("keys").join(labels, whole_set)
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    surplus = staged(near_duplicates(documents, shingle_words, percent).where("not kept").select("doc_id").distinct())
    return join_few(documents, surplus, "doc_id", surplus.count(), "left_anti")
