"""Score texts with a word-pair language model that is trained on the same corpus.

The chance of a word after another mixes their counted frequency with the word's own
share of all words. Unseen words count as one word that occurs once. Word pairs are dealt
to shards by their first word; each shard builds a compact trie from the training pairs and
looks up the pairs of all texts. Common first words, which could overfill a shard, are dealt
out by both words. The other words are counted in shards of their own, which send each
count to the pair shards where the word comes second.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bytewords import NOT_SPACE, mix, pieces, split_words
from tessera.llm.ngram_trie import PairTrie
from tessera.llm.staging import staged

#: Pairs that one task handles at once.
SHARD_PAIRS = 2_000_000
#: Words with this share of all tokens or twice as much are common.
COMMON_SHARE = 1 / 50_000
#: A word that occurs n times is followed by about n to this power different words (Heaps' law).
#: The next word's own chance counts for as many pairs.
FOLLOWERS = 0.75
#: Words' own chances travel as whole steps of this many per decade.
STEPS_PER_DECADE = 4
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(1)
_PACKED = {"contexts": "<u8", "runs": "<u4", "words": "<u4", "owner": "<u4"}
#: The words of a block, how often each is learned from, and the pair shards that need its count.
_ASKED = {"words": "<u8", "learned": "<u4", "runs": "<u4", "shards": "<u4"}
#: Words as pairs name them, and their own chances in steps.
_OWN = {"words": "<u4", "own": "u1"}
#: What a shard returns for each text of a block that has pairs there.
_SUMS = {"owner": "<u4", "pairs": "<u4", "known": "<u4", "log_counts": "<f8", "log_chance": "<f4"}


def _pack(values: np.ndarray, dtype: str) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.astype(dtype).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, dtype: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), dtype)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of a piece, each text closed by an END: (tokens, texts, positions of the ENDs)."""
    words = split_words(data, offsets, NOT_SPACE)
    tokens = np.insert(words.hashes, words.first[1:], END)
    ends = words.first[1:] + np.arange(len(offsets) - 1)
    return tokens, np.repeat(np.arange(len(offsets) - 1), words.counts + 1), ends


def _own_weight(seen: np.ndarray) -> np.ndarray:
    return np.maximum(seen, 1.0) ** FOLLOWERS


def _survey(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Common words, and the number of tokens."""
    total = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    share = max(round(1 / COMMON_SHARE), total // SHARD_PAIRS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                tokens, *_ = _tokens(data, offsets)
                values, counts = np.unique(tokens, return_counts=True)
                common = counts * share >= len(tokens)
                # The row without a word holds the number of tokens.
                yield pa.RecordBatch.from_arrays([pa.array([None, *values[common].view(np.int64).tolist()], pa.int64()), pa.array(np.append(len(tokens), counts[common]))], ["word", "n"])

    counted = staged(texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens = counted.where("word is null").agg(F.sum("n")).first()[0] or 0
    # A word with twice this share of all tokens is sure to be here, and at most ``share`` words are.
    common = [row["word"] for row in counted.where(F.col("word").isNotNull() & (F.col("n") * share >= tokens)).collect()]
    return np.sort(np.array(common, np.int64).view(np.uint64)), tokens


def _count_learned(texts: DataFrame, common: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each common word occurs in the training texts, and how many tokens those have."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(common) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                tokens, *_ = _tokens(data, offsets)
                total[-1] += len(tokens)
                if len(common):
                    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    total[:-1] += np.bincount(at[common[at] == tokens], minlength=len(common))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

    counts = np.zeros(len(common) + 1, np.int64)
    for row in texts.where("learned").select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    return counts[:-1], int(counts[-1])


def _own_cost(counts: np.ndarray, total: int) -> np.ndarray:
    """The chance of words with these counts, as steps below 1; unseen words count as one seen once."""
    chance = np.where(counts > 0, counts / max(total, 1), 1 / (total + 1))
    return np.clip(np.rint(-np.log10(chance) * STEPS_PER_DECADE), 0, 255).astype(np.uint8)


def _is_common(common: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(tokens), bool)
    return common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens


def _pairs(tokens: np.ndarray, ends: np.ndarray, common: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """What comes before each token, and the shard of the pair."""
    before = np.append(END, tokens[:-1])
    before[ends[:-1] + 1] = END
    split = _is_common(common, before)
    return before, (mix(before + np.where(split, mix(tokens), np.uint64(0))) % np.uint64(shards)).astype(np.int64)


def _own_chances(texts: DataFrame, common: np.ndarray, total: int, tokens_learned: int, shards: int) -> DataFrame:
    """For each pair shard, the chances of the words that come second there and are not common.

    ``total`` counts all tokens, ``tokens_learned`` those of the training texts.
    """
    counters = 1 + total // (4 * SHARD_PAIRS)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for row, data, offsets in pieces(batch.column(0), 8 << 20):
                tokens, text, ends = _tokens(data, offsets)
                _, shard = _pairs(tokens, ends, common, shards)
                rare = ~_is_common(common, tokens)
                words, at = np.unique(tokens[rare], return_inverse=True)
                counts = np.bincount(at, learned[row : row + len(ends)][text[rare]], len(words))
                needed = np.unique(at * shards + shard[rare])
                runs = np.bincount(needed // shards, minlength=len(words))
                counter = (mix(words) % np.uint64(counters)).astype(np.int64)
                order = np.argsort(counter, kind="stable")
                bounds = np.searchsorted(counter[order], np.arange(counters + 1))
                by_counter = needed[np.argsort(counter[needed // shards], kind="stable")] % shards
                ends_of_runs = np.append(0, np.cumsum(runs[order]))
                for number in np.flatnonzero(np.diff(bounds)):
                    low, high = bounds[number], bounds[number + 1]
                    mine = order[low:high]
                    packed = {"words": words[mine], "learned": counts[mine], "runs": runs[mine], "shards": by_counter[ends_of_runs[low] : ends_of_runs[high]]}
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([_pack(packed[k], t)], pa.binary()) for k, t in _ASKED.items())], ["counter", *_ASKED])

    def answer(table: pa.Table) -> pa.Table:
        asked = {k: np.concatenate([_unpack(x, t) for x in table[k].to_pylist()]) for k, t in _ASKED.items()}
        words, at = np.unique(asked["words"], return_inverse=True)
        own = _own_cost(np.bincount(at, asked["learned"], len(words)), tokens_learned)
        needed = np.unique(asked["shards"].astype(np.int64) * len(words) + np.repeat(at, asked["runs"]))
        shard, at = needed // len(words), needed % len(words)
        numbers, first = np.unique(shard, return_index=True)
        parts = np.split(at, first[1:])
        packed = {"words": [_pack(words[x] >> np.uint64(32), _OWN["words"]) for x in parts], "own": [_pack(own[x], _OWN["own"]) for x in parts]}
        return pa.table({"shard": pa.array(numbers, pa.int64()), **{k: pa.array(v, pa.binary()) for k, v in packed.items()}})

    asked = texts.select("text", "learned").mapInArrow(ask, "counter long, " + ", ".join(f"{k} binary" for k in _ASKED))
    return asked.groupBy("counter").applyInArrow(answer, "shard long, " + ", ".join(f"{k} binary" for k in _OWN))


def _deal(texts: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """The word pairs of all texts, packed by shard and block of texts.

    Pairs name their text by twice its place in the block, plus 1 if the text is learned
    from. The ids of a block travel with one of its rows only.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            learned = batch.column(2).to_numpy(zero_copy_only=False)
            for row, data, offsets in pieces(batch.column(0), 8 << 20):
                block += 1
                tokens, text, ends = _tokens(data, offsets)
                before, shard = _pairs(tokens, ends, common, shards)
                order = np.lexsort((before, shard))
                bounds = np.searchsorted(shard[order], np.arange(shards + 1))
                rows = len(ends)
                owner = 2 * text + learned[row : row + rows][text]
                for number in np.union1d(np.flatnonzero(np.diff(bounds)), [block % shards]):
                    mine = order[bounds[number] : bounds[number + 1]]
                    contexts, runs = np.unique(before[mine], return_counts=True)
                    packed = {"contexts": contexts, "runs": runs, "words": tokens[mine] >> np.uint64(32), "owner": owner[mine]}
                    named = [0, rows if number == block % shards else 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number], pa.int64()), pa.array([block], pa.int64()), *(pa.ListArray.from_arrays(pa.array(named, pa.int32()), batch.column(c).slice(row, rows)) for c in (1, 2)), *(pa.array([_pack(packed[k], t)], pa.binary()) for k, t in _PACKED.items())],
                        ["shard", "block", "ids", "learned", *_PACKED],
                    )

    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("text", "doc_id", "learned").mapInArrow(run, f"shard long, block long, ids array<{key}>, learned array<boolean>, " + ", ".join(f"{k} binary" for k in _PACKED))


def _score_shard(table: pa.Table, chances: pa.Table, common: np.ndarray, common_counts: np.ndarray, tokens_learned: int) -> pa.Table:
    """Train on the learned pairs of a shard and add up the logarithms of all its pairs per text and block.

    ``chances`` has the own chances of the words that are not common.
    """
    parts = {k: [_unpack(x, t) for x in table[k].to_pylist()] for k, t in _PACKED.items()}
    rows = [len(x) for x in parts["owner"]]
    owner = np.concatenate(parts["owner"])
    contexts = np.repeat(np.concatenate(parts["contexts"]), np.concatenate(parts["runs"]))
    words = np.concatenate(parts["words"])
    del parts
    named, own = (np.concatenate([first, *(_unpack(x, _OWN[k]) for x in chances[k].to_pylist())]) for k, first in (("words", (common >> np.uint64(32)).astype("<u4")), ("own", _own_cost(common_counts, tokens_learned))))
    by_word = np.lexsort((own, named))
    own = own[by_word][np.searchsorted(named[by_word], words)]
    training = owner % 2 == 1
    order = np.flatnonzero(training)[np.lexsort((words[training], contexts[training]))]
    heads = np.flatnonzero(np.append(True, (contexts[order][1:] != contexts[order][:-1]) | (words[order][1:] != words[order][:-1]))) if len(order) else order
    pair_contexts, pair_words, pairs = contexts[order][heads], words[order][heads], np.diff(np.append(heads, len(order)))

    known, counts = np.unique(contexts[order], return_counts=True)
    if len(common):
        at = np.minimum(np.searchsorted(common, known), len(common) - 1)
        whole = common[at] == known
        types = int((~whole).sum())
    else:
        types = len(known)

    def occurrences(sought: np.ndarray) -> np.ndarray:
        found = np.zeros(len(sought), np.int64)
        for values, n in ((known, counts), (common, common_counts)):
            if len(values):
                at = np.minimum(np.searchsorted(values, sought), len(values) - 1)
                found = np.where(values[at] == sought, n[at], found)
        return found

    before = occurrences(pair_contexts)
    trie = PairTrie(pair_contexts, pair_words, pairs / (before + _own_weight(before)))
    seen = occurrences(contexts)
    weight = _own_weight(seen)
    chance = trie.find(contexts, words) + weight / (seen + weight) * 10.0 ** (-own.astype(float) / STEPS_PER_DECADE)
    log_counts, log_chance = np.log10(seen + 1), np.log10(chance)
    sums, begin = {k: [] for k in _SUMS}, 0
    for size in rows:
        mine = slice(begin, begin + size)
        begin += size
        present, at = np.unique(owner[mine] // 2, return_inverse=True)
        add = lambda values: np.bincount(at, values, len(present))
        packed = {"owner": present, "pairs": add(None), "known": add(seen[mine] > 0), "log_counts": add(log_counts[mine]), "log_chance": add(log_chance[mine])}
        for k, t in _SUMS.items():
            sums[k].append(_pack(packed[k], t))
    return pa.table({"block": table["block"], "ids": table["ids"], "learned": table["learned"], "types": pa.array([types] + [0] * (len(rows) - 1), pa.int64()), **{k: pa.array(v, pa.binary()) for k, v in sums.items()}})


def _merge_block(table: pa.Table) -> pa.Table:
    """Add up what the shards returned for the texts of one block."""
    ids, learned = (table[c].combine_chunks().flatten() for c in ("ids", "learned"))
    total = {k: np.zeros(len(ids)) for k in _SUMS if k != "owner"}
    for packed in zip(*(table[k].to_pylist() for k in _SUMS)):
        owner, *values = (_unpack(x, t) for x, t in zip(packed, _SUMS.values()))
        for k, v in zip(total, values):
            total[k][owner] += v
    types = np.zeros(len(ids), np.int64)
    types[:1] = sum(table["types"].to_pylist())
    return pa.table({"doc_id": ids, "learned": learned, "types": types, **{k: v.astype(np.int64) if k in ("pairs", "known") else v for k, v in total.items()}})


def score_texts(documents: DataFrame, learns_from: str = "true") -> DataFrame:
    """Score every whole text with a model of those for which ``learns_from`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. Tokens are
    the words, with A-Z lower-cased, and one end per text; a null text has only its end.
    ``base_score`` is the log10 probability under add-one smoothed token counts, and
    ``score`` that under the pair model. Rows that share a doc_id are added up.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.expr(learns_from), F.lit(False)).alias("learned"))
    common, total = _survey(texts)
    common_counts, tokens_learned = _count_learned(texts, common)
    key = texts.schema["doc_id"].dataType.simpleString()
    shards = 1 + total // SHARD_PAIRS
    chances = _own_chances(texts, common, total, tokens_learned, shards)
    by_block = _deal(texts, common, shards).groupBy("shard").cogroup(chances.groupBy("shard")).applyInArrow(
        lambda pairs, chances: _score_shard(pairs, chances, common, common_counts, tokens_learned),
        f"block long, ids array<{key}>, learned array<boolean>, types long, " + ", ".join(f"{k} binary" for k in _SUMS),
    )
    scored = by_block.groupBy("block").applyInArrow(_merge_block, f"doc_id {key}, learned boolean, types long, pairs long, known long, log_counts double, log_chance double")
    sums = staged(scored.groupBy("doc_id").agg(
        F.sum("pairs").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum(F.when(F.col("learned"), F.col("pairs")).otherwise(0)).alias("train"),
        F.sum("log_counts").alias("log_counts"), F.sum("log_chance").alias("score"), F.sum("types").alias("types"),
    ))
    whole = sums.agg(F.sum("train").alias("tokens"), F.sum("types").alias("types")).first()
    tokens = whole["tokens"] or 0
    types = (whole["types"] or 0) + int((common_counts > 0).sum())
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + types + 1))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
