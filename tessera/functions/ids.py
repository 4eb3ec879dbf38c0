"""Dense, distributed id assignment for rows appended to the ledger.

``monotonically_increasing_id`` is unique but sparse and depends on how the
data is partitioned; a global ``row_number`` runs in a single task. Here the
rows are first written to the checkpoint folder (so task retries and
recomputation see exactly the same partitions), then each partition's row count
is turned into a starting offset. The offset table has one row per partition,
so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def attach_dense_ids(df: DataFrame, id_col: str, start: int, order_by: list[str]) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... with no gaps, following ``order_by``.

    ``order_by`` must identify each row; ids then follow that order across the
    whole frame, so a rerun over the same input gives the same ids.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_seq_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_seq_mid"), _ROW_BITS)
    offsets = (
        ranged.groupBy(part.alias("_seq_part"))
        .agg(F.count(F.lit(1)).alias("_seq_n"))
        .withColumn(
            "_seq_base",
            F.sum("_seq_n").over(Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_seq_part", F.coalesce("_seq_base", F.lit(0)).alias("_seq_base"))
    )
    row_in_part = F.col("_seq_mid") - F.shiftleft(F.col("_seq_part"), _ROW_BITS)
    return (
        ranged.withColumn("_seq_part", part)
        .join(F.broadcast(offsets), "_seq_part")
        .withColumn(id_col, (F.lit(start) + F.col("_seq_base") + row_in_part).cast("long"))
        .drop("_seq_mid", "_seq_part", "_seq_base")
    )
