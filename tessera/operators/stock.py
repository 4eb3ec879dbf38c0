"""Free stock per product and the replenishment plan.

A code is *free* while it has not been sent to print (``sended_to_aw`` NULL);
production and reporting do not matter. Products keep ``how_many_code_store``
free codes; a short product requests the shortfall, at most ``cap`` per cycle.

All counts are one pass over the ledger with map-side partial aggregation, so a
product holding a large share of the codes costs one partial row per task in
the shuffle, not one row per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.goods import enabled, ensure_unique_gtin

DEFAULT_CAP = 10

# Reference SQL (DuckDB) for free_stock over views goods and codes.
FREE_STOCK_SQL = """
with ledger as (select distinct code_id, good_id, sended_to_aw from codes)
select g.good_id, g.gtin,
       cast(count(l.code_id) filter (where l.sended_to_aw is null) as bigint) as free_codes
from goods g left join ledger l on l.good_id = g.good_id
group by g.good_id, g.gtin
"""

# Reference SQL (DuckDB) for replenishment_plan with cap 10.
REPLENISHMENT_PLAN_SQL = """
with ledger as (select distinct code_id, good_id, sended_to_aw from codes),
free as (select good_id, count(*) as n from ledger where sended_to_aw is null group by good_id)
select g.good_id, g.gtin, g.how_many_code_store as target,
       cast(coalesce(f.n, 0) as bigint) as free_codes,
       cast(least(cast(g.how_many_code_store as bigint) - coalesce(f.n, 0), 10) as bigint) as request_qty
from goods g left join free f on f.good_id = g.good_id
where g.get_codes and g.how_many_code_store is not null
  and coalesce(f.n, 0) < g.how_many_code_store
"""

STOCK_REPORT_SQL = """
with ledger as (select distinct code_id, good_id, sended_to_aw from codes),
free as (select good_id, count(*) as n from ledger where sended_to_aw is null group by good_id)
select g.good_id, g.gtin, g.description, g.how_many_code_store as target,
       cast(coalesce(f.n, 0) as bigint) as free_codes,
       case when coalesce(f.n, 0) < g.how_many_code_store then 'short' else 'sufficient' end as status
from goods g left join free f on f.good_id = g.good_id
where g.get_codes and g.how_many_code_store is not null
"""

CODE_STATE_COUNTS_SQL = """
with ledger as (select distinct * from codes)
select g.good_id,
  cast(count(l.code_id) as bigint) as n_codes,
  cast(count(l.code_id) filter (where l.sended_to_aw is null) as bigint) as n_free,
  cast(count(l.code_id) filter (where l.prod_date is not null and l.sended_to_gate is null) as bigint) as n_pending,
  cast(count(l.code_id) filter (where l.sended_to_gate is not null) as bigint) as n_reported,
  cast(count(l.code_id) filter (where l.sended_to_aw is null and l.prod_date is not null and l.sended_to_gate is null) as bigint) as n_free_and_pending
from goods g left join ledger l on l.good_id = g.good_id
group by g.good_id
"""

REPLENISHMENT_CONVERGENCE_SQL = """
with plan as (""" + REPLENISHMENT_PLAN_SQL + """)
select good_id, cast(target - free_codes as bigint) as shortfall,
       cast(ceil((target - free_codes) / 10.0) as bigint) as cycles,
       cast(target - free_codes as bigint) as codes_received
from plan
"""


def _free_counts(codes: DataFrame) -> DataFrame:
    return (
        codes.where(F.col("sended_to_aw").isNull() & F.col("good_id").isNotNull())
        .groupBy("good_id")
        .agg(F.count(F.lit(1)).alias("free_codes"))
    )


def free_stock(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Free codes per product; products without any have 0.

    ``codes`` must hold one row per code_id. Codes with a NULL or unknown
    good_id are counted nowhere.
    """
    return (
        goods.select("good_id", "gtin")
        .join(_free_counts(codes), "good_id", "left")
        .select("good_id", "gtin", F.coalesce("free_codes", F.lit(0)).cast("long").alias("free_codes"))
    )


def _targets_with_stock(goods: DataFrame, codes: DataFrame) -> DataFrame:
    targeted = goods.where(enabled("get_codes") & F.col("how_many_code_store").isNotNull())
    return targeted.join(_free_counts(codes), "good_id", "left").withColumn(
        "free_codes", F.coalesce("free_codes", F.lit(0)).cast("long")
    )


def replenishment_plan(goods: DataFrame, codes: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Short replenish-enabled products and how many codes each requests now.

    A product is short when free_codes < target (strict, 64-bit); it requests
    ``least(target - free_codes, cap)``, so a target of 0 or below never asks.
    Fails with :class:`DuplicateGtinError` when two products share a gtin.
    """
    ensure_unique_gtin(goods)
    target = F.col("how_many_code_store").cast("long")
    return (
        _targets_with_stock(goods, codes)
        .where(F.col("free_codes") < target)
        .select(
            "good_id",
            "gtin",
            F.col("how_many_code_store").alias("target"),
            "free_codes",
            F.least(target - F.col("free_codes"), F.lit(cap).cast("long")).alias("request_qty"),
        )
    )


def stock_report(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Every replenish-enabled product with a target, marked ``short`` or ``sufficient``."""
    short = F.col("free_codes") < F.col("how_many_code_store").cast("long")
    return _targets_with_stock(goods, codes).select(
        "good_id",
        "gtin",
        "description",
        F.col("how_many_code_store").alias("target"),
        "free_codes",
        F.when(short, "short").otherwise("sufficient").alias("status"),
    )


def code_state_counts(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Per product: all, free, pending, reported, and free-and-pending codes.

    The states overlap: free is ``sended_to_aw`` NULL, pending is produced and
    unreported, reported is stamped by the gateway.
    """
    free = F.col("sended_to_aw").isNull()
    pending = F.col("prod_date").isNotNull() & F.col("sended_to_gate").isNull()
    reported = F.col("sended_to_gate").isNotNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    counts = (
        codes.where(F.col("good_id").isNotNull())
        .groupBy("good_id")
        .agg(
            F.count(F.lit(1)).alias("n_codes"),
            n(free).alias("n_free"),
            n(pending).alias("n_pending"),
            n(reported).alias("n_reported"),
            n(free & pending).alias("n_free_and_pending"),
        )
    )
    cols = ["n_codes", "n_free", "n_pending", "n_reported", "n_free_and_pending"]
    return goods.select("good_id").join(counts, "good_id", "left").select(
        "good_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def replenishment_convergence(goods: DataFrame, codes: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Cycles each short product needs when every request is answered in full.

    Each cycle a planned product receives ``least(remaining, cap)`` free codes
    and nothing is printed meanwhile, so the shortfall shrinks by ``cap`` per
    cycle: ``cycles = ceil(shortfall / cap)`` and all of it is received.
    """
    plan = replenishment_plan(goods, codes, cap)
    shortfall = (F.col("target").cast("long") - F.col("free_codes")).alias("shortfall")
    return plan.select(
        "good_id",
        shortfall,
        F.ceil(shortfall / F.lit(cap)).cast("long").alias("cycles"),
        shortfall.alias("codes_received"),
    )
