"""Share a limited number of new codes among all short products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import attach_dense_ids
from tessera.operators.stock import REPLENISHMENT_PLAN_SQL

BUDGETED_REQUESTS_SQL = "with plan as (" + REPLENISHMENT_PLAN_SQL + """),
codes_wanted as (select good_id, target, free_codes, unnest(range(1, request_qty + 1)) as k from plan),
ranked as (select good_id, row_number() over (
             order by cast(target - free_codes - k + 1 as double) / target desc, good_id, k) as place from codes_wanted),
granted as (select good_id, count(*) as n from ranked where place <= (select sum(request_qty) // 2 from plan) group by good_id)
select p.good_id, p.gtin, p.request_qty, coalesce(g.n, 0) as granted from plan p left join granted g on g.good_id = p.good_id
"""


def budgeted_requests(plan: DataFrame, budget: int) -> DataFrame:
    """Grant ``budget`` of the codes that a replenishment plan requests: the plan with ``granted``.

    A code is worth the share of its product's target that is still missing before it. The
    worthiest codes are granted; of equal ones, those of the lower good_id. Codes are ranked over
    all products in ranges, so no task ranks them all.
    """
    # Unequal shares of two ints differ by more than 1e-19, so 22 digits tell them apart exactly.
    missing = (F.col("target").cast("long") - F.col("free_codes") - F.col("k") + 1).cast("decimal(12,0)")
    worth = (missing.cast("decimal(34,22)") / F.col("target").cast("decimal(12,0)")).cast("decimal(38,22)")
    wanted = plan.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("request_qty")))).select("good_id", "k", (-worth).alias("order"))
    ranked = attach_dense_ids(wanted, "place", 0, ["order", "good_id", "k"])
    granted = ranked.where(F.col("place") < budget).groupBy("good_id").agg(F.count(F.lit(1)).alias("granted"))
    return plan.join(granted, "good_id", "left").withColumn("granted", F.coalesce("granted", F.lit(0)).cast("long"))
