"""Audits over the whole history: ledger against gateway traffic, and times without stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.goods import enabled
from tessera.operators.reconcile import MARK_KEY
from tessera.operators.sql_fragments import ISSUE_DECODED, UPLOAD_DECODED


def audit_exchange(issued: DataFrame, accepted: DataFrame, codes: DataFrame) -> DataFrame:
    """Marks whose ledger rows and gateway traffic disagree: one row per mark and finding.

    ``issued`` and ``accepted`` hold the marks (good_id, serial, crypto) the
    gateway issued and accepted. All three sides meet in one aggregation by
    mark, so repeats give no further rows and a busy product spreads over its marks.
    """
    no = F.lit(False)

    def side(marks: DataFrame, issued=no, accepted=no, reported=no, unreported=no) -> DataFrame:
        flags = {"issued": issued, "accepted": accepted, "reported": reported, "unreported": unreported}
        return marks.where(F.col("good_id").isNotNull()).select(*MARK_KEY, *[flag.alias(name) for name, flag in flags.items()])

    stamped = F.col("sended_to_gate").isNotNull()
    sides = side(issued, issued=F.lit(True)).unionByName(side(accepted, accepted=F.lit(True)))
    sides = sides.unionByName(side(codes, reported=stamped, unreported=~stamped))
    marks = sides.groupBy(*MARK_KEY).agg(*[F.max(name).alias(name) for name in ("issued", "accepted", "reported", "unreported")])
    loaded = F.col("reported") | F.col("unreported")
    findings = F.array(
        F.when(F.col("issued") & ~loaded, "issued_not_loaded"),
        F.when(F.col("accepted") & ~loaded, "accepted_not_loaded"),
        F.when(F.col("accepted") & F.col("unreported"), "accepted_not_reported"),
        F.when(F.col("reported") & ~F.col("accepted"), "reported_not_accepted"),
    )
    return marks.select(*MARK_KEY, F.explode(F.array_compact(findings)).alias("finding"))


def stock_outs(goods: DataFrame, codes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Spans in which a replenish-enabled product had no free code, up to ``as_of``.

    A code is free from its load until it is sent to print. Each product's free
    codes are a running count over those moments. The count runs within hours, on
    top of the total of the hours before, so the codes of a busy product spread over tasks.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    loaded, sent = F.col("loaded_from_gate"), F.col("sended_to_aw")
    known = codes.where(F.col("good_id").isNotNull() & (loaded < end))
    free = known.where(sent.isNull() | (sent > loaded))

    def moments(rows: DataFrame, at, change: int) -> DataFrame:
        return rows.select("good_id", at.alias("at"), F.lit(change).alias("change"))

    # A product's history begins with its first code, even one that was never free.
    begins = known.groupBy("good_id").agg(F.min(loaded).alias("at")).select("good_id", "at", F.lit(0).alias("change"), F.lit(True).alias("begins"))
    changes = moments(free, loaded, 1).unionByName(moments(free.where(sent < end), sent, -1)).withColumn("begins", F.lit(False))
    events = (
        changes.unionByName(begins)
        .groupBy("good_id", F.date_trunc("hour", "at").alias("hour"), "at")
        .agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
        .where("change != 0 or begins")
    )
    by_hour = Window.partitionBy("good_id").orderBy("hour")
    hours = (
        events.groupBy("good_id", "hour")
        .agg(F.sum("change").alias("change"), F.min("at").alias("first"))
        .select(
            "good_id",
            "hour",
            (F.sum("change").over(by_hour) - F.col("change")).alias("before"),
            F.lead("first").over(by_hour).alias("later"),
        )
    )
    within = Window.partitionBy("good_id", "hour").orderBy("at")
    counted = events.join(hours, ["good_id", "hour"]).select(
        "good_id",
        F.col("at").alias("starts_at"),
        (F.col("before") + F.sum("change").over(within)).alias("free_codes"),
        F.coalesce(F.lead("at").over(within), "later").alias("again"),
    )
    replenished = goods.where(enabled("get_codes")).select("good_id")
    return counted.where("free_codes = 0").join(replenished, "good_id", "left_semi").select(
        "good_id", "starts_at", F.coalesce("again", end).alias("ends_at"), F.col("again").isNull().alias("still_out")
    )


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

AUDIT_EXCHANGE_SQL = ISSUE_DECODED + "," + UPLOAD_DECODED + """,
issued as (select distinct good_id, serial, crypto from i_out where outcome = 'appended'),
accepted as (select distinct good_id, serial, crypto from u_rd where reason is null and good_id is not null),
loaded as (select distinct good_id, serial, crypto from u_ledger)
select *, 'issued_not_loaded' as finding from (from issued except from loaded)
union all select *, 'accepted_not_loaded' from (from accepted except from loaded)
union all select *, 'accepted_not_reported' from (
  from accepted intersect select good_id, serial, crypto from u_ledger where sended_to_gate is null)
union all select *, 'reported_not_accepted' from (
  select good_id, serial, crypto from u_ledger where sended_to_gate is not null except from accepted)
"""

STOCK_OUTS_SQL = """
with ledger as (
  select distinct code_id, good_id, loaded_from_gate as a,
         least(coalesce(sended_to_aw, timestamp '2024-07-01'), timestamp '2024-07-01') as b
  from codes where loaded_from_gate < timestamp '2024-07-01'),
spans as (
  select good_id, a, b from ledger where b > a
  union all select good_id, min(a), min(a) from ledger group by good_id
  union all select distinct good_id, timestamp '2024-07-01', timestamp '2024-07-01' from ledger),
seen as (
  select good_id, a, max(b) over (partition by good_id order by a, b rows between unbounded preceding and 1 preceding) as free_until
  from spans)
select good_id, free_until as starts_at, a as ends_at, a = timestamp '2024-07-01' as still_out
from seen semi join (from goods where get_codes) g using (good_id) where free_until < a
"""
