"""Session settings and intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# Rows of text handed to a Python worker at once. Texts may be long, so the
# batch is kept well under Spark's default of 10,000 rows.
ARROW_ROWS = "1000"


def prepare(spark: SparkSession) -> None:
    """Bound the Arrow batches of text that Python workers hold."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps reread the written rows instead of recomputing them, also after
    an executor is lost. Spark's cleaner removes the files with the frame.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_few(left: DataFrame, right: DataFrame, on, rows: int, how: str = "inner", limit: int = 100_000) -> DataFrame:
    """Join with a side of ``rows`` counted short rows: broadcast up to ``limit``, else shuffle."""
    return left.join(F.broadcast(right) if rows <= limit else right, on, how)


def drawn_early(draw: Column, wanted: Column | int, rows: Column | int) -> Column:
    """True for the first ``wanted`` of ``rows`` in the order of a 64-bit hash, and for about as many after them.

    Dropping the others first keeps a later ranking small, however many rows there are.
    """
    share = F.least(F.lit(1.0), (2.0 * F.lit(wanted) + 100) / F.greatest(F.lit(rows), F.lit(1)))
    return draw.cast("double") <= (share - 0.5) * 2.0**64


def drop_rejected(documents: DataFrame, judged_by: list[str], rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without those that ``rejected`` returns, given the columns ``judged_by`` and their hash as doc_id.

    Rows are known by what is judged, so they need no doc_id, and equal rows stay or go together.
    """
    key = F.struct(*(F.xxhash64(F.lit(seed), *judged_by).alias(f"part{seed}") for seed in (0, 1)))
    keyed = documents.withColumn("_judged", key)
    gone = staged(rejected(keyed.select(F.col("_judged").alias("doc_id"), *judged_by)).select(F.col("doc_id").alias("_judged")).distinct())
    return join_few(keyed, gone, "_judged", gone.count(), "left_anti").drop("_judged")
