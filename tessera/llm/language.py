"""Identify languages with averaged hashed subword embeddings and a linear softmax.

A text's subwords are its 3- and 4-byte runs, with case and everything but letters
folded away. Each hashes to an embedding; the mean embedding feeds a softmax over
the languages. Both are trained by stochastic gradient descent in numpy on a
bounded sample. Since the model is linear, prediction adds up one precomputed
score per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bytewords import pieces
from tessera.llm.staging import drawn_early, join_few, staged

UNKNOWN = "und"
#: The training sample: rows per language, and characters of a passage drawn from each.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 1500
BUCKET_BITS, DIMENSIONS = 16, 16
EPOCHS, RATE = 6, 0.2
#: Predictions count as accepted where the calibrated scores above them are right this often.
PRECISION = 0.99

_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row per language, one column per subword bucket
    offsets: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the 3- and 4-byte runs that begin at each byte (0 for white space)."""
    folded = _FOLDED[data]
    # Capitals of the Latin-1 letters: the byte after 0xC3.
    capitals = np.flatnonzero((folded[1:] >= 0x80) & (folded[1:] <= 0x9E) & (folded[:-1] == 0xC3)) + 1
    folded[capitals] += 32
    wide = np.zeros(len(folded) + 3, np.uint32)
    wide[: len(folded)] = folded
    three = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16)
    four = three | wide[3:] << np.uint32(24)
    blank = three == 0x202020
    return tuple(np.where(blank, 0, (run * np.uint32(factor)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64) for run, factor in ((three, 2654435761), (four, 2246822519)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(samples: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit on (language, text) pairs; a fifth of them calibrates the scores."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    rows = [(languages.index(language), np.concatenate(subwords(np.frombuffer(text.encode(), np.uint8)))) for language, text in samples if text]
    order = rng.permutation(len(rows))
    held, fitted = order[: len(rows) // 5], order[len(rows) // 5 :]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, offsets = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for row in rng.permutation(fitted):
            language, ids = rows[row]
            hidden = embeddings[ids].mean(0)
            wrong = _softmax(hidden @ weights + offsets)
            wrong[language] -= 1
            embeddings[ids] -= rate * (weights @ wrong)
            weights -= rate * np.outer(hidden, wrong)
            offsets -= rate * wrong
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T.astype(np.float32)), offsets)
    if len(held):
        truth = np.array([rows[i][0] for i in held])
        logits = np.stack([model.scores[:, rows[i][1]].mean(1) + offsets for i in held])
        fits = {t: np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
        model.temperature = float(max(fits, key=fits.get))
        chance = _softmax(logits / model.temperature)
        best = np.argsort(-chance.max(1))
        right = np.cumsum(chance.argmax(1)[best] == truth[best]) / np.arange(1, len(best) + 1)
        enough = np.flatnonzero(right >= PRECISION)
        model.accept = float(chance.max(1)[best[enough[-1]]]) if len(enough) else 1.0
    return model


def _predict(model: LanguageModel, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per piece of the texts: its rows, and for each the best language's number (-1: no letter) and score."""
    for row, data, offsets in pieces(texts):
        rows, lengths = len(offsets) - 1, np.diff(offsets)
        best, score = np.full(rows, -1), np.zeros(rows)
        letters = np.append(0, np.cumsum(_FOLDED[data] != 32))[offsets]
        some = np.flatnonzero(np.diff(letters) > 0)
        ascii_letters = np.append(0, np.cumsum((_FOLDED[data] != 32) & (data < 128)))[offsets]
        # Bytes beyond ASCII may be punctuation, so texts without ASCII letters are looked at by character.
        some = np.array([i for i in some if ascii_letters[i + 1] > ascii_letters[i] or any(map(str.isalpha, texts[row + i].as_py()))], np.int64)
        if len(some) and model.languages:
            three, four = subwords(data)
            logits = np.stack([np.add.reduceat(s[three] + s[four], offsets[some], dtype=np.float64) for s in model.scores], 1)
            following = np.append(offsets[some][1:], len(data))
            if len(some) < rows:  # the sums of some rows ran on over rows without letters
                extra = [(k, a, b) for k, (a, b) in enumerate(zip(offsets[some + 1], following)) if a < b]
                for k, a, b in extra:
                    logits[k] -= [float((s[three[a:b]] + s[four[a:b]]).sum(dtype=np.float64)) for s in model.scores]
            chance = _softmax((logits / (2 * lengths[some, None]) + model.offsets) / model.temperature)
            best[some], score[some] = chance.argmax(1), chance.max(1)
        yield rows, best, score


def identify_languages(documents: DataFrame, learns_from: str = "true") -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, accepted.

    The model learns from ``lang`` and ``text`` of rows for which the SQL condition
    ``learns_from`` holds: of each language, the SAMPLE_ROWS rows that come first in
    a seeded order, one passage each. ``score`` is the calibrated chance of
    ``lang_pred``; ``accepted`` is false where scores as low as this are wrong too
    often. Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if there is nothing to learn from.
    """
    draw = F.xxhash64(F.lit(7), F.col("doc_id"))
    start = (F.pmod(draw, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1).cast("int")
    passage = F.substring("text", start, F.lit(SAMPLE_CHARS))
    known = documents.where(learns_from).where("lang is not null and text is not null")
    sizes = staged(known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")))
    sample = (
        join_few(known.select("lang", passage.alias("text"), draw.alias("draw"), "doc_id"), sizes, "lang", sizes.count())
        .where(drawn_early(F.col("draw"), SAMPLE_ROWS, F.col("rows")))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "text")))
        .where(f"place <= {SAMPLE_ROWS}").orderBy("lang", "place").select("lang", "text")
    )
    shared = documents.sparkSession.sparkContext.broadcast(train([tuple(r) for r in sample.collect()]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            done = 0
            for rows, best, score in _predict(model, batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, rows), pa.array(names[best], pa.string()), pa.array(score), pa.array((best >= 0) & (score >= model.accept))], ["doc_id", "lang_pred", "score", "accepted"])
                done += rows

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, lang_pred string, score double, accepted boolean")
