"""Ledger snapshot and health checks.

All functions take ``codes`` with one row per code_id (see
:class:`tessera.sources.Tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.frames import left_join_spread
from tessera.schemas import LEDGER_COLUMNS

QUANTILE_ACCURACY = 10000  # rank error of at most 1/10000 of each group's size

DUPLICATE_MARKS_SQL = """
with ledger as (select distinct * from codes)
select good_id, serial, crypto, count(*) as n_codes, min(code_id) as first_code_id,
       count(sended_to_gate) as n_reported
from ledger where good_id is not null
group by good_id, serial, crypto having count(*) >= 2
"""

ORPHAN_CODES_SQL = """
with ledger as (select distinct * from codes)
select c.code_id, c.good_id, c.serial, c.crypto,
       case when c.good_id is null then 'null_good' else 'unknown_good' end as reason
from ledger c where c.good_id is null or c.good_id not in (select good_id from goods)
"""

LEDGER_ANOMALIES_SQL = """
with ledger as (select distinct * from codes)
select code_id, good_id, 'reported_not_produced' as kind from ledger where sended_to_gate is not null and prod_date is null
union all select code_id, good_id, 'produced_not_printed' from ledger where prod_date is not null and sended_to_aw is null
union all select code_id, good_id, 'printed_before_load' from ledger where sended_to_aw < loaded_from_gate
union all select code_id, good_id, 'reported_before_load' from ledger where sended_to_gate < loaded_from_gate
union all select code_id, good_id, 'produced_before_print' from ledger where prod_date < cast(sended_to_aw as date)
"""

DAILY_CODE_FLOW_SQL = """
with ledger as (select distinct * from codes),
ev as (
  select cast(loaded_from_gate as date) as day, 1 as l, 0 as p, 0 as r, 0 as g from ledger
  union all select cast(sended_to_aw as date), 0, 1, 0, 0 from ledger where sended_to_aw is not null
  union all select prod_date, 0, 0, 1, 0 from ledger where prod_date is not null
  union all select cast(sended_to_gate as date), 0, 0, 0, 1 from ledger where sended_to_gate is not null
)
select day, cast(sum(l) as bigint) as n_loaded, cast(sum(p) as bigint) as n_printed,
       cast(sum(r) as bigint) as n_produced, cast(sum(g) as bigint) as n_reported
from ev group by day
"""

CODETYPE_MIX_SQL = """
with ledger as (select distinct * from codes)
select good_id, codetype, count(*) as n from ledger where good_id is not null group by good_id, codetype
"""

LOAD_LEDGER_SQL = """
select distinct code_id, good_id, serial, crypto, loaded_from_gate, sended_to_aw, prod_date, codetype, sended_to_gate,
  sended_to_aw is null as is_free, prod_date is not null and sended_to_gate is null as is_pending,
  sended_to_gate is not null as is_reported
from codes
"""


def load_ledger(codes: DataFrame) -> DataFrame:
    """Typed ledger snapshot with the three overlapping state flags."""
    return codes.select(
        *LEDGER_COLUMNS,
        F.col("sended_to_aw").isNull().alias("is_free"),
        (F.col("prod_date").isNotNull() & F.col("sended_to_gate").isNull()).alias("is_pending"),
        F.col("sended_to_gate").isNotNull().alias("is_reported"),
    )


def duplicate_marks(codes: DataFrame) -> DataFrame:
    """Marks (good_id, serial, crypto) held by two or more code_ids; exact comparison."""
    return (
        codes.where(F.col("good_id").isNotNull())
        .groupBy("good_id", "serial", "crypto")
        .agg(
            F.count(F.lit(1)).alias("n_codes"),
            F.min("code_id").alias("first_code_id"),
            F.count("sended_to_gate").alias("n_reported"),
        )
        .where(F.col("n_codes") >= 2)
    )


def orphan_codes(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes whose good_id is NULL (``null_good``) or names no product (``unknown_good``)."""
    known = goods.select("good_id", F.lit(True).alias("_known"))
    joined = left_join_spread(codes.select("code_id", "good_id", "serial", "crypto"), known, "good_id", ["code_id"])
    reason = F.when(F.col("good_id").isNull(), "null_good").when(F.col("_known").isNull(), "unknown_good")
    return joined.select("code_id", "good_id", "serial", "crypto", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def ledger_anomalies(codes: DataFrame) -> DataFrame:
    """One row per (code_id, kind) whose life-cycle columns break load -> print -> produce -> report.

    All kinds are tested in one pass; comparisons with NULL never hold.
    """
    kinds = F.array(
        F.when(F.col("sended_to_gate").isNotNull() & F.col("prod_date").isNull(), F.lit("reported_not_produced")),
        F.when(F.col("prod_date").isNotNull() & F.col("sended_to_aw").isNull(), F.lit("produced_not_printed")),
        F.when(F.col("sended_to_aw") < F.col("loaded_from_gate"), F.lit("printed_before_load")),
        F.when(F.col("sended_to_gate") < F.col("loaded_from_gate"), F.lit("reported_before_load")),
        F.when(F.col("prod_date") < F.to_date("sended_to_aw"), F.lit("produced_before_print")),
    )
    return codes.select("code_id", "good_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"))


def daily_code_flow(codes: DataFrame) -> DataFrame:
    """Codes loaded, sent to print, produced and reported per calendar day."""
    events = codes.select(
        F.explode(
            F.array(
                F.struct(F.to_date("loaded_from_gate").alias("day"), F.lit(0).alias("kind")),
                F.struct(F.to_date("sended_to_aw").alias("day"), F.lit(1).alias("kind")),
                F.struct(F.col("prod_date").alias("day"), F.lit(2).alias("kind")),
                F.struct(F.to_date("sended_to_gate").alias("day"), F.lit(3).alias("kind")),
            )
        ).alias("e")
    ).where(F.col("e.day").isNotNull())

    def n(kind):
        return F.count(F.when(F.col("e.kind") == kind, 1))

    return events.groupBy(F.col("e.day").alias("day")).agg(
        n(0).alias("n_loaded"), n(1).alias("n_printed"), n(2).alias("n_produced"), n(3).alias("n_reported")
    )


def codetype_mix(codes: DataFrame) -> DataFrame:
    """Codes per (good_id, codetype); a NULL codetype is its own group."""
    return codes.where(F.col("good_id").isNotNull()).groupBy("good_id", "codetype").agg(F.count(F.lit(1)).alias("n"))


def code_lifecycle_quantiles(codes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of hours from load to report, per product.

    ``percentile_approx`` keeps a mergeable sketch per task, so a product with
    a large share of the ledger is summarised map-side, not in one task.
    """
    micros = F.expr("timestampdiff(MICROSECOND, loaded_from_gate, sended_to_gate)")
    hours = (micros / F.lit(3_600_000_000.0)).alias("hours")
    done = codes.where(
        F.col("good_id").isNotNull() & F.col("sended_to_gate").isNotNull() & (F.col("sended_to_gate") >= F.col("loaded_from_gate"))
    ).select("good_id", hours)
    q = F.percentile_approx("hours", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return done.groupBy("good_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "good_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
