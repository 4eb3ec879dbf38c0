"""Mix document sources to target weights by apportioning equal blocks of words.

Blocks go to the sources, and then to the shards of each source, by the
Sainte-Laguë method: each next block goes where words / (2 * blocks + 1) is
highest. A shard lines its documents up in a seeded order and gives its quota of
consecutive blocks, from a seeded block on and around the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import join_few, staged
from tessera.llm.words import words

BLOCK_WORDS = 64
WEIGHTS = (5, 2, 1)


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, most: str, order: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group, given to its parties by highest quotients.

    ``most`` bounds the quota of a party. Equal quotients are ranked by ``order``.
    A party's quota differs from its exact share by at most share * parties / (2 * seats) + 1,
    so only the quotients in that range are listed and ranked: about four per party.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) * F.col(seats) / F.greatest(F.sum(votes).over(whole), F.lit(1))
    slack = share * F.count(F.lit(1)).over(whole) / (2 * F.greatest(F.col(seats), F.lit(1))) + 1
    ranged = parties.withColumns({"_share": share, "_slack": slack}).withColumns({
        "_low": F.least(F.col(most), F.greatest(F.lit(0), F.floor(F.col("_share") - F.col("_slack")))).cast("long"),
        "_high": F.least(F.col(most), F.ceil(F.col("_share") + F.col("_slack"))).cast("long"),
    })
    ranged = staged(ranged.withColumn("_open", F.col(seats) - F.sum("_low").over(whole)))
    open_seats = F.explode(F.sequence("_low", F.col("_high") - 1)).alias("_seat")
    quotient = F.col(votes) / (2 * F.col("_seat") + 1)
    won = (
        ranged.where("_high > _low and " + votes + " > 0").select(*group, order, votes, "_open", open_seats)
        .withColumn("_rank", F.row_number().over(whole.orderBy(quotient.desc(), order)))
        .where("_rank <= _open").groupBy(*group, order).agg(F.count(F.lit(1)).alias("_won"))
    )
    keys = list(dict.fromkeys([*group, order]))
    return ranged.join(won, keys, "left").withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0))).drop("_share", "_slack", "_low", "_high", "_open", "_won")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words to take from each source: source, source_no, source_size, target.

    Sources in code point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words. No target exceeds ``repeats`` times its source; the
    other sources take the excess by weight.
    """
    # Filled in the order of room per weight, sources are full until the level stops rising.
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumns({"weight": weight, "room": repeats * F.col("source_size")})
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("room").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_no", "source_size", "target")
    )


def _overlap(start: Column, length: Column, other: Column, other_length: Column) -> Column:
    return F.greatest(F.lit(0), F.least(start + length, other + other_length) - F.greatest(start, other))


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, size, source_size, target, taken.

    A document is taken at most twice; it may be cut where a block ends. Null and
    empty texts have size 0 and give nothing. Rows that repeat a doc_id count as
    documents of their own. The same rows and seed give the same mix.
    """
    return _mix(documents, [], block_words, seed, weights, share).select("doc_id", "source", "size", "source_size", "target", "taken")


def _mix(documents: DataFrame, keys: list[Column], block_words: int = BLOCK_WORDS, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """``mix_sources`` with the columns ``keys`` and ``readings``: the words (begin, end) that each reading takes."""
    repeats = 2
    sizes = staged(documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), *keys))
    sources = source_targets(sizes, weights, share, repeats).withColumns({
        "all": F.lit(0), "blocks": F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"),
        "most": F.ceil(repeats * F.col("source_size") / block_words),
        # Both the shards of a source and the words of a shard grow with the root of its size.
        "shards": F.ceil(F.sqrt("source_size") / 200) + 1,
    })
    sources = staged(apportion(sources, ["all"], "target", "blocks", "most", "source_no").drop("all", "blocks", "most"))
    few = sources.select(F.col("source").alias("its_source"), "source_no", "shards", "source_size", "target")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = join_few(sizes, few, F.col("source").eqNullSafe(F.col("its_source")), sources.count()).drop("its_source").withColumns({"draw": draw, "shard": F.pmod(F.xxhash64(draw), F.col("shards"))})
    shards = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("length"))
    shards = shards.join(sources.select("source_no", F.col("quota").alias("seats")), "source_no").withColumn("most", F.ceil(repeats * F.col("length") / block_words))
    first_block = F.pmod(F.xxhash64(F.lit(seed), F.col("source_no"), F.col("shard")), F.greatest(F.ceil(F.col("length") / block_words), F.lit(1)))
    shards = (
        apportion(shards, ["source_no"], "length", "seats", "most", "shard").where("length > 0")
        .withColumn("words", F.least(F.col("quota") * block_words, repeats * F.col("length")))
        .select("source_no", "shard", "length", F.expr("words div length").alias("rounds"), F.expr("words % length").alias("rest"), (first_block * block_words).alias("first"))
    )
    line = Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id", "size")
    lined = placed.withColumn("start", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    part = _overlap(F.col("start"), F.col("size"), F.col("first"), F.col("rest")) + _overlap(F.col("start"), F.col("size"), F.col("first") - F.col("length"), F.col("rest"))
    taken = F.coalesce(F.col("rounds") * F.col("size") + part, F.lit(0)).cast("long")
    reading = lambda begin, end: F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"))
    piece = lambda first: reading(F.greatest(first - F.col("start"), F.lit(0)), F.least(first + F.col("rest") - F.col("start"), F.col("size")))
    readings = F.concat(F.array_repeat(reading(F.lit(0), F.col("size")), F.col("rounds").cast("int")), F.array(piece(F.col("first")), piece(F.col("first") - F.col("length"))))
    return lined.join(shards, ["source_no", "shard"], "left").withColumns({"taken": taken, "readings": F.filter(readings, lambda r: r["end"] > r["begin"])})


def take_mix(documents: DataFrame) -> DataFrame:
    """The texts of the mix: a row for each reading of a document, with ``taken_words``.

    ``text`` is cut to the words that the reading takes; other columns stay as they are.
    Rows are told apart by all their columns, so doc_id may be null or repeat.
    """
    documents = documents.drop("taken_words")
    # Rows with equal keys are copies of each other; the n-th takes the n-th list of readings.
    key = F.struct(F.xxhash64(*documents.columns).alias("a"), F.xxhash64(F.lit(1), *documents.columns).alias("b"))
    taken = _mix(documents, [key.alias("_key")]).where("taken > 0").groupBy("_key").agg(F.collect_list("readings").alias("_readings"))
    copies = documents.withColumn("_key", key).withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    read = copies.join(taken, "_key").withColumn("_reading", F.explode(F.get("_readings", F.col("_copy") - 1)))
    begin, count = F.col("_reading.begin"), F.col("_reading.end") - F.col("_reading.begin")
    apart = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))
    cut = F.array_join(F.slice(apart, (begin + 1).cast("int"), count.cast("int")), "")
    whole = (begin == 0) & (count == F.size(words(F.col("text"))))
    return read.withColumn("text", F.when(whole, F.col("text")).otherwise(cut)).withColumn("taken_words", count).select(*documents.columns, "taken_words")
