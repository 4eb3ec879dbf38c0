"""Spans of time in which the gateway could not be reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 3600

GATEWAY_OUTAGES_SQL = """
with errors as (select distinct 'issue' as phase, reply_id, request_gtin, received_at from issue_replies where body is null
                union all select distinct 'upload', reply_id, request_gtin, received_at from upload_replies where body is null),
marked as (select *, coalesce(received_at - lag(received_at) over (order by received_at) >= interval 1 hour, true) as begins from errors),
numbered as (select *, count(*) filter (where begins) over (order by received_at range unbounded preceding) as outage from marked)
select min(min(received_at)) over (partition by outage) as starts_at, max(max(received_at)) over (partition by outage) as ends_at,
       request_gtin, count(*) as n_errors
from numbered group by outage, request_gtin
"""


def gateway_outages(issue_replies: DataFrame, upload_replies: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Errors less than ``gap_seconds`` apart form an outage: one row per outage and product with an error in it.

    Both tables hold one row per reply. Errors are first summed per product and slot of
    ``gap_seconds``. A slot never holds two outages, so only the slots, as many as the time
    covered has, are put in order.
    """
    failed = lambda replies: replies.where("body is null").select("request_gtin", "received_at")
    slot = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.date_trunc("second", "received_at").cast("timestamp_ntz")) / gap_seconds)
    per_product = failed(issue_replies).unionByName(failed(upload_replies)).groupBy("request_gtin", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("n_errors"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    slots = per_product.groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.orderBy("slot")
    since = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = F.when(F.coalesce(since >= gap_seconds * 1_000_000, F.lit(True)), F.col("first"))
    outages = slots.withColumn("begins", begins).select("slot", "last", F.last("begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("starts_at"))
    spans = outages.select("slot", "starts_at", F.max("last").over(Window.partitionBy("starts_at")).alias("ends_at"))
    return per_product.join(spans, "slot").groupBy("starts_at", "ends_at", "request_gtin").agg(F.sum("n_errors").alias("n_errors"))
