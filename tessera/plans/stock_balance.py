"""A lasting daily balance of free codes, kept up to date from new and changed ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import balance
from tessera.plans.store import Warehouse
from tessera.schemas import CODES
from tessera.sources import Tables
from tessera.sources.tables import table_path

CHANGED = balance.CODE_DAYS + ", old struct<good_id: bigint, loaded: date, printed: date>"
CHANGES = "good_id bigint, day date, n_loaded bigint, n_printed bigint"


def apply_code_changes(wh: Warehouse, codes: DataFrame, batch: str) -> None:
    """Bring the balance up to date with these ledger rows, whether new, changed or seen before.

    Rows are compared with what earlier batches applied. Those are kept sorted by code_id, so
    only the range that ``codes`` covers is read: for newly loaded codes, next to nothing.
    """
    done = wh.batches("stock")
    new = balance.code_days(codes)
    low, high = new.agg(F.min("code_id"), F.max("code_id")).first()
    applied = wh.read_batches(done, balance.CODE_DAYS, "stock", "codes").where(F.col("code_id").between(low, high))
    latest = applied.groupBy("code_id").agg(F.max_by(F.struct("good_id", "loaded", "printed"), "batch").alias("last")).select("code_id", "last.*")
    changed = balance.changed_days(new, latest).repartitionByRange("code_id").sortWithinPartitions("code_id")
    wh.write_partition(changed, "batch", batch, "stock", "codes")
    written = wh.spark.read.schema(CHANGED).parquet(wh.path("stock", "codes", f"batch={batch}"))
    wh.write_partition(balance.daily_changes(written), "batch", batch, "stock", "changes")


def daily_free_stock(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Each product's loads, prints and free codes per day, from the changes since the last run.

    Only ledger files that no earlier run read are opened. Publishes the balance as a new
    version and returns it.
    """
    wh = wh or Warehouse.for_source(spark, base, "daily_free_stock")
    files, _ = wh.unread_files(wh.batches("stock"), table_path(base, "codes"))
    if files:
        batch = wh.next_batch("stock")
        apply_code_changes(wh, spark.read.schema(CODES).parquet(*[path for path, *_ in files]), batch)
        wh.note_files(files, batch)
        wh.commit(batch)
    changes = wh.read_batches(wh.batches("stock"), CHANGES, "stock", "changes")
    return wh.publish(balance.daily_free_stock(Tables(spark, base).goods, changes), "stock", "balance")
