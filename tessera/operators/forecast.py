"""Print demand per product, to set the free-code target from history.

Demand is the number of codes sent to print per day (``sended_to_aw``). Over
a trailing window of ``days`` days ending the day before ``as_of``, the
forecast is the mean daily demand (days without prints count as 0) and the
peak day. A product should keep enough free codes for ``cover_days`` of mean
demand, and never fewer than its peak day:

    suggested_target = max(ceil(daily_mean * cover_days), daily_peak)

Products with no prints in the window get 0. Every product appears once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_DAYS = 28
DEFAULT_COVER_DAYS = 2

# Reference SQL (DuckDB) with as_of 2024-07-01, a 28-day window and 2 days of cover.
PRINT_DEMAND_FORECAST_SQL = """
with printed as (
  select distinct code_id, good_id, cast(sended_to_aw as date) as day from codes
  where good_id is not null and sended_to_aw is not null
    and cast(sended_to_aw as date) >= date '2024-06-03' and cast(sended_to_aw as date) < date '2024-07-01'
),
daily as (select good_id, day, count(*) as n from printed group by good_id, day),
per as (select good_id, sum(n) as printed, max(n) as peak from daily group by good_id)
select g.good_id, g.gtin, g.how_many_code_store as current_target, 28 as window_days,
       cast(coalesce(p.printed, 0) as bigint) as printed_in_window,
       coalesce(p.printed, 0) / 28.0 as daily_mean,
       cast(coalesce(p.peak, 0) as bigint) as daily_peak,
       cast(greatest(ceil(coalesce(p.printed, 0) * 2 / 28.0), coalesce(p.peak, 0)) as bigint) as suggested_target
from goods g left join per p on p.good_id = g.good_id
"""


def print_demand_forecast(
    goods: DataFrame,
    codes: DataFrame,
    as_of: dt.datetime,
    days: int = DEFAULT_WINDOW_DAYS,
    cover_days: int = DEFAULT_COVER_DAYS,
) -> DataFrame:
    """Per product: prints in the window, mean and peak daily demand, suggested target."""
    end = F.to_date(F.lit(as_of))
    start = F.date_sub(end, days)
    printed = codes.where(F.col("good_id").isNotNull() & F.col("sended_to_aw").isNotNull()).select(
        "good_id", F.to_date("sended_to_aw").alias("day")
    ).where((F.col("day") >= start) & (F.col("day") < end))
    daily = printed.groupBy("good_id", "day").agg(F.count(F.lit(1)).alias("n"))
    per_product = daily.groupBy("good_id").agg(F.sum("n").alias("printed"), F.max("n").alias("peak"))
    joined = goods.select("good_id", "gtin", F.col("how_many_code_store").alias("current_target")).join(
        per_product, "good_id", "left"
    )
    printed_n = F.coalesce("printed", F.lit(0)).cast("long")
    mean = (printed_n / F.lit(days)).alias("daily_mean")
    peak = F.coalesce("peak", F.lit(0)).cast("long")
    suggested = F.greatest(F.ceil(printed_n * F.lit(cover_days) / F.lit(days)), peak).cast("long")
    return joined.select(
        "good_id",
        "gtin",
        "current_target",
        F.lit(days).alias("window_days"),
        printed_n.alias("printed_in_window"),
        mean,
        peak.alias("daily_peak"),
        suggested.alias("suggested_target"),
    )
