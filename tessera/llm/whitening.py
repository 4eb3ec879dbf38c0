"""Whiten embeddings: rotate them to uncorrelated components of variance 1.

Each task reduces its centred vectors block by block to a small triangular factor (QR);
the factors are merged in groups until few are left. The singular values and
vectors of the last factor are those of the whole table, found without ever
squaring the data into a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bidiagonal import singular
from tessera.llm.staging import staged

#: Triangular factors that are merged at once.
MERGED = 32
#: Components whose deviation is below this share of the largest are rounding errors.
NEGLIGIBLE = 1e-10
WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _rounded(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """The vectors of a batch as whole steps of 1/scale."""
    return np.floor(scale * vectors.flatten().to_numpy().astype(float)).astype(np.int64).reshape(-1, dimensions)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """A square triangular factor R with the same R.T @ R as ``rows``."""
    missing = max(0, rows.shape[1] - len(rows))
    return np.linalg.qr(np.pad(rows, ((0, missing), (0, 0))), mode="r")


def _exact_squares(deviations: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, null where it does not fit a long."""
    largest = float(np.abs(deviations).max(initial=0))
    if largest**2 * deviations.shape[1] < 2**62:
        return pa.array((deviations**2).sum(axis=1))
    sums = (sum(int(x) ** 2 for x in row) for row in deviations)
    return pa.array([x if x < 2**63 else None for x in sums], pa.int64())


def _largest_factor(vectors: DataFrame, sums: np.ndarray, n: int, scale: int) -> np.ndarray:
    """One triangular factor of all centred vectors."""
    dimensions = len(sums)

    def reduce_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, dimensions))
        for batch in batches:
            factor = _triangle(np.vstack([factor, (n * _rounded(batch.column(0), dimensions, scale) - sums) / n]))
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([factor.tobytes()])], ["part", "factor"])

    def stacked(factors: Iterable[bytes]) -> np.ndarray:
        return _triangle(np.vstack([np.frombuffer(f).reshape(-1, dimensions) for f in factors]))

    def merge(key: tuple, factors: pa.Table) -> pa.Table:
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "factor": pa.array([stacked(factors["factor"].to_pylist()).tobytes()])})

    factors = staged(vectors.select("vector").mapInArrow(reduce_part, "part long, factor binary"))
    parts = 1 + factors.agg(F.max("part")).first()[0]
    while parts > MERGED:
        factors = factors.withColumn("part", F.expr(f"part div {MERGED}")).groupBy("part").applyInArrow(merge, "part long, factor binary")
        parts = -(-parts // MERGED)
    return stacked(row["factor"] for row in factors.orderBy("part").collect())


def whiten(embeddings: DataFrame, scale: int = 64, components: int = 32) -> DataFrame:
    """The whitened components of each usable vector: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``embeddings`` has vec_id and vector. Vectors that are null or empty, or hold null or non-finite
    entries, are left out, and so are vectors whose length is not the commonest (of equally
    common ones, the greatest). Entries are rounded down to whole steps of 1/``scale``.
    All usable vectors are learned from, repeated ones as often as they occur.

    Components are numbered from 1 by falling variance, up to ``components``; those without variance
    are left out, so equal vectors give no rows. ``whitened`` is the centred vector along the
    component, divided by its standard deviation. ``explained`` is the component's share of the total
    variance, ``n`` the number of usable vectors, ``deviation`` the sum over the dimensions of
    (n * steps - sum of steps) squared (null where it does not fit a long), and
    ``identity_error`` the largest difference between the covariance of the result and the identity.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.select("vec_id", "vector").where(F.coalesce(F.forall("vector", finite), F.lit(False)) & (F.size("vector") > 0))
    key = embeddings.schema["vec_id"].dataType.simpleString()
    commonest = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not commonest:
        return embeddings.sparkSession.createDataFrame([], f"vec_id {key}, {WHITENED}")
    dimensions, n = commonest[0]["size"], commonest[0]["count"]
    vectors = usable.where(F.size("vector") == dimensions)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_rounded(batch.column(0), dimensions, scale).sum(axis=0) for batch in batches), np.zeros(dimensions, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(total)], ["at", "total"])

    def collected(df: DataFrame, dtype: type) -> np.ndarray:
        return np.array([row["total"] for row in df.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()], dtype)

    sums = collected(vectors.select("vector").mapInArrow(add_up, "at long, total long"), np.int64)
    squares, directions = singular(_largest_factor(vectors, sums, n, scale))
    explained = squares / (squares.sum() or 1.0)
    kept = min(components, int((squares > NEGLIGIBLE**2 * squares[0]).sum()))
    to_white = directions[:, :kept] / np.sqrt(squares[:kept] / n)

    def covariance(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            white = (n * _rounded(batch.column(0), dimensions, scale) - sums) / n @ to_white
            total += white.T @ white / n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(kept * kept)), pa.array(total.ravel())], ["at", "total"])

    measured = collected(vectors.select("vector").mapInArrow(covariance, "at long, total double"), float).reshape(kept, kept)
    error = float(np.abs(measured - np.eye(kept)).max(initial=0))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = n * _rounded(batch.column(1), dimensions, scale) - sums
            rows = len(deviations)
            each = pa.array(np.repeat(np.arange(rows), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each), pa.array(np.tile(np.arange(1, kept + 1), rows), pa.int32()), pa.array(np.full(rows * kept, n)),
                    _exact_squares(deviations).take(each), pa.array((deviations / n @ to_white).ravel()), pa.array(np.tile(explained[:kept], rows)), pa.array(np.full(rows * kept, error)),
                ],
                ["vec_id", *(field.split()[0] for field in WHITENED.split(", "))],
            )

    return vectors.select("vec_id", "vector").mapInArrow(project, f"vec_id {key}, {WHITENED}")
