"""Damaged product numbers: repair those that have one clear reading, and load the marks they hid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import attach_dense_ids
from tessera.operators.intake import next_code_id
from tessera.operators.sql_fragments import ISSUE_DECODED, MARK_LINES


def repaired_gtins(goods: DataFrame) -> DataFrame:
    """(good_id, gtin) of products whose number was damaged, with the repaired number.

    A number of 8, 12, 13 or 14 digits between spaces is filled with leading
    zeros up to 14. It counts only if it changes the stored number and no other
    product has it, as stored or as repaired.
    """
    bare = F.trim("gtin")
    fixed = F.when(bare.rlike(r"\A([0-9]{8}|[0-9]{12,14})\z"), F.lpad(bare, 14, "0"))
    readings = goods.select("good_id", "gtin", fixed.alias("fixed"))
    held = readings.select(F.explode(F.array_compact(F.array_distinct(F.array("gtin", "fixed")))).alias("fixed"))
    alone = held.groupBy("fixed").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("fixed")
    changed = readings.where(F.col("fixed") != F.col("gtin"))
    return changed.join(alone, "fixed", "left_semi").select("good_id", F.col("fixed").alias("gtin"))


def repaired_goods(goods: DataFrame, repairs: DataFrame) -> DataFrame:
    """Product settings with the repaired numbers in place."""
    fixed = goods.join(repairs.withColumnRenamed("gtin", "_fixed"), "good_id", "left")
    return fixed.withColumn("gtin", F.coalesce("_fixed", "gtin")).select(*goods.columns)


def reloadable_marks(unknown: DataFrame, repairs: DataFrame) -> DataFrame:
    """Marks of unknown products (source, source_id, pos, gtin, serial, crypto) that a repair names."""
    return unknown.join(repairs, "gtin").select("source", "source_id", "pos", "good_id", "serial", "crypto")


def reloaded_rows(marks: DataFrame, codes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger rows for reloaded marks, with new ids above the ledger's."""
    with_ids = attach_dense_ids(marks, "code_id", next_code_id(codes), ["source", "source_id", "pos"])
    return with_ids.withColumn("loaded_from_gate", F.lit(as_of).cast("timestamp_ntz"))


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

RELOAD_UNKNOWN_MARKS_SQL = ISSUE_DECODED + "," + MARK_LINES.strip().removeprefix("with ") + """,
readings as (select good_id, gtin, case when regexp_full_match(trim(gtin, ' '), '[0-9]{8}|[0-9]{12,14}')
                                        then lpad(trim(gtin, ' '), 14, '0') end as fixed from goods),
repairs as (select * from readings r where fixed <> gtin and not exists (
              select 1 from readings o where o.good_id <> r.good_id and (o.gtin = r.fixed or o.fixed = r.fixed))),
marks as (select 'reply' as source, d.reply_id as source_id, d.pos, d.gtin, d.serial, d.crypto
          from i_dec d where d.reason is null and not exists (select 1 from goods g where g.gtin = d.gtin)
          union all select 'file', line_id, line_no, gtin, serial, crypto from cl where outcome = 'unknown_gtin')
select m.source, m.source_id, m.pos, r.good_id, m.serial, m.crypto from marks m join repairs r on r.fixed = m.gtin
"""
