"""Daily balances of free codes: what was loaded and printed each day, carried forward.

Balances are sums of small changes per product and day. A changed code takes its old
days back and adds its new ones, so the ledger itself is never recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODE_DAYS = "code_id bigint, good_id bigint, loaded date, printed date"

DAILY_FREE_STOCK_SQL = """
with ledger as (select distinct code_id, good_id, loaded_from_gate, sended_to_aw from codes),
moves as (select good_id, cast(loaded_from_gate as date) as day, 1 as loaded, 0 as printed from ledger
          union all select good_id, cast(sended_to_aw as date), 0, 1 from ledger where sended_to_aw is not null),
days as (select good_id, day, sum(loaded) as n_loaded, sum(printed) as n_printed
         from moves where good_id in (select good_id from goods) group by good_id, day)
select good_id, day, cast(n_loaded as bigint) as n_loaded, cast(n_printed as bigint) as n_printed,
       cast(sum(n_loaded - n_printed) over (partition by good_id order by day) as bigint) as free_codes
from days
"""


def code_days(codes: DataFrame) -> DataFrame:
    """The days on which each code was loaded and printed, one row per code."""
    return codes.select("code_id", "good_id", F.to_date("loaded_from_gate").alias("loaded"), F.to_date("sended_to_aw").alias("printed")).distinct()


def changed_days(new: DataFrame, known: DataFrame) -> DataFrame:
    """Codes of ``new`` that ``known`` lacks or has otherwise, with their ``old`` values (null: none)."""
    values = F.struct("good_id", "loaded", "printed")
    old = known.select("code_id", values.alias("old"))
    return new.join(old, "code_id", "left").where(~F.col("old").eqNullSafe(values))


def daily_changes(changed: DataFrame) -> DataFrame:
    """What changed codes add to each product's day: good_id, day, n_loaded, n_printed (negative for values taken back)."""
    move = lambda good, day, loaded, printed: F.struct(good.alias("good_id"), day.alias("day"), F.lit(loaded).cast("long").alias("n_loaded"), F.lit(printed).cast("long").alias("n_printed"))
    good, old = F.col("good_id"), F.col("old")
    moves = changed.select(F.inline(F.array(
        move(good, F.col("loaded"), 1, 0), move(good, F.col("printed"), 0, 1),
        move(old["good_id"], old["loaded"], -1, 0), move(old["good_id"], old["printed"], 0, -1),
    )))
    return moves.where("good_id is not null and day is not null").groupBy("good_id", "day").agg(F.sum("n_loaded").alias("n_loaded"), F.sum("n_printed").alias("n_printed"))


def daily_free_stock(goods: DataFrame, changes: DataFrame) -> DataFrame:
    """Loads, prints and free codes of each product at the end of each day on which anything moved."""
    days = changes.groupBy("good_id", "day").agg(F.sum("n_loaded").alias("n_loaded"), F.sum("n_printed").alias("n_printed")).where("n_loaded != 0 or n_printed != 0")
    so_far = Window.partitionBy("good_id").orderBy("day")
    known = days.join(goods.select("good_id"), "good_id", "left_semi")
    return known.withColumn("free_codes", F.sum(F.col("n_loaded") - F.col("n_printed")).over(so_far))
