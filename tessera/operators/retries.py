"""Upload batches that codes refused again and again cannot block.

Each refusal doubles the time that a code waits before it is offered again, and codes with
fewer refusals go first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import reconcile
from tessera.operators.sql_fragments import VALID_PENDING, decode_cte, replies_cte
from tessera.operators.upload import DEFAULT_LIMIT

#: How long a code waits after its first refusal.
WAIT = dt.timedelta(days=7)

UPLOAD_RETRIES_SQL = "with " + replies_cte("upload_replies", "a_") + """,
bad as (select * from a_el where has_code and has_result and result <> 'ok'),""" + decode_cte("bad", "a_") + """,
refused as (select l.code_id, count(distinct d.reply_id) as n_refusals, max(d.received_at) as last_refusal
            from a_dec d join goods g on g.gtin = d.gtin
            join (select distinct code_id, good_id, serial, crypto from codes) l
              on l.good_id = g.good_id and l.serial = d.serial and l.crypto = d.crypto
            where d.reason is null group by l.code_id),""" + VALID_PENDING + """,
due as (select v.code_id, v.good_id, coalesce(r.n_refusals, 0) as n_refusals
        from valid v left join refused r on r.code_id = v.code_id
        where r.code_id is null
           or epoch(timestamp '2024-07-01 00:00:00') - epoch(r.last_refusal) >= 7 * 86400 * pow(2, r.n_refusals - 1))
select code_id, good_id, cast(n_refusals as bigint) as n_refusals
from (select *, row_number() over (partition by good_id order by n_refusals, code_id) as place from due) where place <= 300
"""


def refusals(split: DataFrame, goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Refused ledger codes: code_id, n_refusals (replies that refused it) and last_refusal."""
    matches, _ = reconcile.match_to_ledger(split.where(~F.col("accepted")), goods, codes)
    # One row per code and reply first: a mark may be repeated in a reply, and ledger rows may be copies.
    replies = matches.groupBy("code_id", "reply_id").agg(F.max("received_at").alias("refused_at"))
    return replies.groupBy("code_id").agg(F.count(F.lit(1)).alias("n_refusals"), F.max("refused_at").alias("last_refusal"))


def retry_batch(valid: DataFrame, refused: DataFrame, as_of: dt.datetime, wait: dt.timedelta = WAIT, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Up to ``limit`` due codes per product, those with the fewest refusals first, then by code_id.

    A code is due when it was never refused, or ``wait`` * 2^(n - 1) after the last of its n refusals.
    """
    waited = F.timestamp_diff("MICROSECOND", F.col("last_refusal"), F.lit(as_of).cast("timestamp_ntz"))
    needed = F.lit(wait / dt.timedelta(microseconds=1)) * F.pow(F.lit(2.0), F.col("n_refusals") - 1)
    counted = valid.join(refused, "code_id", "left")
    due = counted.where(F.col("n_refusals").isNull() | (waited >= needed)).withColumn("n_refusals", F.coalesce("n_refusals", F.lit(0)).cast("long"))
    place = F.row_number().over(Window.partitionBy("good_id").orderBy("n_refusals", "code_id"))
    return due.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place", "last_refusal")
