"""How many different marks the gateway answered for in any period, from one small summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sql_fragments import replies_cte

#: Summaries are HyperLogLog sketches of 2**14 counters: 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14
DAYS = 30

DISTINCT_MARKS_SQL = "with " + replies_cte("upload_replies") + """,
acks as (select distinct cast(received_at as date) as day, code from el where has_code and has_result),
days as (select distinct day from acks)
select d.day, count(distinct a.code) as n_marks
from days d join acks a on a.day between d.day - interval 29 day and d.day group by d.day
"""


def daily_summaries(acks: DataFrame) -> DataFrame:
    """(day, marks): a sketch of the different code texts acknowledged on each day."""
    return acks.groupBy(F.to_date("received_at").alias("day")).agg(F.hll_sketch_agg("code", SKETCH_BITS).alias("marks"))


def distinct_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Different marks from ``first`` to ``last``, both included."""
    period = summaries.where(F.col("day").between(first, last))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("marks"))).first()[0] or 0


def distinct_marks(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """For each day with a summary, the different marks of the ``days`` days that end with it. Days may have several summaries."""
    per_day = summaries.groupBy("day").agg(F.hll_union_agg("marks").alias("marks"))
    counted_in = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1), F.expr("interval 1 day")))
    periods = per_day.select(counted_in.alias("day"), "marks").join(per_day.select("day"), "day", "left_semi")
    return periods.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("marks")).alias("n_marks"))
