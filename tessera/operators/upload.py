"""Upload side: pending codes, validation, batching, wire encoding and payloads.

A code is *pending* when it has been produced (``prod_date`` set) and the
gateway has not accepted it yet (``sended_to_gate`` NULL). Pending codes of
upload-enabled products are reported in batches of at most ``limit`` per
product and cycle, ordered by code_id so the choice is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.frames import left_join_spread
from tessera.functions.marks import encode_mark, is_exportable_part, is_plain_gtin
from tessera.operators.goods import enabled
from tessera.operators.sql_fragments import VALID_PENDING

DEFAULT_LIMIT = 300
DEFAULT_TOP = 20
DEFAULT_STALE_DAYS = 30

PENDING_CODES_SQL = """
select distinct c.code_id, c.good_id, g.gtin, c.serial, c.crypto, c.prod_date, c.codetype
from codes c join goods g on g.good_id = c.good_id
where c.prod_date is not null and c.sended_to_gate is null and g.upload_codes
"""

NULL_FIELD_REJECTS_SQL = """
with pending as (""" + PENDING_CODES_SQL + """)
select code_id, good_id, case when gtin is null then 'gtin' else 'codetype' end as field,
       'null_field' as reason
from pending where gtin is null or codetype is null
"""

VALID_PENDING_SQL = """
select * from (""" + PENDING_CODES_SQL + """) where gtin is not null and codetype is not null
"""

ENCODE_MARKS_SQL = """
select code_id, good_id, strftime(prod_date, '%Y%m%d') as proddate,
       to_base64(encode('01' || gtin || '21' || serial || chr(29) || '93' || crypto)) as code,
       codetype as type
from (""" + VALID_PENDING_SQL + """)
"""

BACKLOG_DRAIN_SCHEDULE_SQL = """
select good_id, count(*) as n_pending, cast(ceil(count(*) / 300.0) as bigint) as cycles,
       cast(count(*) - 300 * (ceil(count(*) / 300.0) - 1) as bigint) as last_batch
from (""" + VALID_PENDING_SQL + """) group by good_id
"""

HEAVIEST_BACKLOGS_SQL = """
select * from (
  select good_id, gtin, count(*) as n_pending,
         cast(rank() over (order by count(*) desc) as integer) as rank
  from (""" + VALID_PENDING_SQL + """) group by good_id, gtin
) where rank <= 20
"""

STALE_PENDING_SQL = """
select good_id, gtin, count(distinct code_id) as n_stale, min(prod_date) as oldest_prod_date
from (""" + PENDING_CODES_SQL + """)
where prod_date < date '2024-07-01' - interval 30 day
group by good_id, gtin
"""

BACKLOG_AGE_HISTOGRAM_SQL = """
select good_id,
  case when age <= 1 then '0-1' when age <= 7 then '2-7' when age <= 30 then '8-30' else '31+' end as bucket,
  count(distinct code_id) as n
from (select *, date_diff('day', prod_date, date '2024-07-01') as age from (""" + PENDING_CODES_SQL + """))
group by 1, 2
"""

UNEXPORTABLE_CODES_SQL = """
with ledger as (select distinct * from codes)
select c.code_id, c.good_id, c.serial, c.crypto,
  case when g.good_id is null then 'unknown_product'
       when g.gtin is null or not regexp_full_match(g.gtin, '[0-9]{14}') then 'bad_gtin'
       when length(c.serial) <> 6 or strpos(c.serial, chr(10)) > 0 then 'bad_serial'
       else 'bad_crypto' end as reason
from ledger c left join goods g on g.good_id = c.good_id
where g.good_id is null or g.gtin is null or not regexp_full_match(g.gtin, '[0-9]{14}')
   or length(c.serial) <> 6 or strpos(c.serial, chr(10)) > 0
   or length(c.crypto) <> 4 or strpos(c.crypto, chr(10)) > 0
"""


def is_pending():
    return F.col("prod_date").isNotNull() & F.col("sended_to_gate").isNull()


def pending_codes(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Produced, unreported codes of upload-enabled products.

    ``codes`` must hold one row per code_id. Whether a code was printed does
    not matter. The filter runs before the join, so only pending codes reach
    the shuffle.
    """
    uploading = goods.where(enabled("upload_codes")).select("good_id", "gtin")
    return (
        codes.where(is_pending())
        .join(uploading, "good_id")
        .select("code_id", "good_id", "gtin", "serial", "crypto", "prod_date", "codetype")
    )


def null_field_rejects(pending: DataFrame) -> DataFrame:
    """Pending codes that cannot be uploaded: product gtin or codetype is NULL.

    ``field`` names the first NULL column among gtin, codetype. A NULL
    description never rejects anything.
    """
    field = F.when(F.col("gtin").isNull(), "gtin").when(F.col("codetype").isNull(), "codetype")
    return pending.select("code_id", "good_id", field.alias("field"), F.lit("null_field").alias("reason")).where(
        F.col("field").isNotNull()
    )


def valid_pending(pending: DataFrame) -> DataFrame:
    """Pending codes with every field an upload needs."""
    return pending.where(F.col("gtin").isNotNull() & F.col("codetype").isNotNull())


def next_batch(goods: DataFrame, codes: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The upload batch of every product, cut to ``limit`` codes before products are joined.

    All pending codes of a product share its gtin and switches, so cutting first
    gives the same batch, and a large backlog never meets in one task.
    """
    complete = codes.where(is_pending() & F.col("good_id").isNotNull() & F.col("codetype").isNotNull())
    return valid_pending(pending_codes(goods, upload_batch(complete, limit)))


def upload_batch(valid: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """At most ``limit`` valid pending codes per product, lowest code_id first.

    The limit is a literal on ``row_number``, so Spark plans a partial
    per-task top-``limit`` (WindowGroupLimit) before the shuffle: a product
    with a huge backlog ships at most ``limit`` rows per task, not its backlog.
    """
    w = Window.partitionBy("good_id").orderBy("code_id")
    return (
        valid.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= limit)
        .drop("_rn")
    )


def encode_marks(valid: DataFrame) -> DataFrame:
    """Wire records: base64 mark, production date as yyyyMMdd and the code type.

    Serials and gtins are encoded exactly as stored, never cleaned.
    """
    return valid.select(
        "code_id",
        "good_id",
        F.date_format("prod_date", "yyyyMMdd").alias("proddate"),
        encode_mark(F.col("gtin"), F.col("serial"), F.col("crypto")).alias("code"),
        F.col("codetype").alias("type"),
    )


def build_payloads(batch: DataFrame) -> DataFrame:
    """One compact JSON upload document per product from its batch.

    ``batch`` is upload_batch output (at most ``limit`` rows per product), so
    each collected list is bounded. Marks are ordered by code_id; the body is
    ``{"marks":[{"proddate":..,"code":..,"type":..}],"page_size":N}``.
    """
    encoded = batch.select(
        "code_id",
        "good_id",
        "gtin",
        F.date_format("prod_date", "yyyyMMdd").alias("proddate"),
        encode_mark(F.col("gtin"), F.col("serial"), F.col("crypto")).alias("code"),
        F.col("codetype").alias("type"),
    )
    grouped = encoded.groupBy("good_id", "gtin").agg(
        F.array_sort(F.collect_list(F.struct("code_id", "proddate", "code", "type"))).alias("_marks")
    )
    marks = F.transform("_marks", lambda m: F.struct(m["proddate"].alias("proddate"), m["code"].alias("code"), m["type"].alias("type")))
    page_size = F.size("_marks").cast("long")
    return grouped.select(
        "good_id",
        "gtin",
        page_size.alias("page_size"),
        F.to_json(F.struct(marks.alias("marks"), page_size.alias("page_size"))).alias("body"),
    )


def pending_by_day(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Number ``n`` of pending codes per upload-enabled product, production date and code type.

    Codes are counted before products are joined, so a product with a huge
    backlog sends a few rows per task to the join, not its backlog.
    """
    counts = codes.where(is_pending() & F.col("good_id").isNotNull()).groupBy("good_id", "prod_date", "codetype").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(goods.where(enabled("upload_codes")).select("good_id", "gtin"), "good_id")


def pending_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("good_id", "gtin").agg(F.sum("n").alias("n_pending"))


def heaviest_backlogs(valid: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` products with the most valid pending codes; ties share a rank.

    ``rank() <= k`` keeps every product tied at the boundary. The ranking runs
    over per-product counts, with a per-task top-k before the final sort.
    """
    ranked = pending_counts(valid).withColumn("rank", F.rank().over(Window.orderBy(F.desc("n_pending"))))
    return ranked.where(F.col("rank") <= k).select("good_id", "gtin", "n_pending", F.col("rank").cast("int"))


def backlog_drain_schedule(valid: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Cycles to clear each backlog when every upload is accepted and nothing new is produced.

    Each cycle uploads ``limit`` codes per product, so a backlog of n needs
    ``ceil(n / limit)`` cycles and the last batch holds ``n - limit * (cycles - 1)``.
    """
    n = F.col("n_pending")
    cycles = F.ceil(n / F.lit(limit)).cast("long")
    return pending_counts(valid).select(
        "good_id",
        "n_pending",
        cycles.alias("cycles"),
        (n - F.lit(limit) * (cycles - 1)).cast("long").alias("last_batch"),
    )


def stale_pending(pending: DataFrame, as_of: dt.datetime, days: int = DEFAULT_STALE_DAYS) -> DataFrame:
    """Products with pending codes produced before ``date(as_of) - days``."""
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), days)
    return (
        pending.where(F.col("prod_date") < cutoff)
        .groupBy("good_id", "gtin")
        .agg(F.sum("n").alias("n_stale"), F.min("prod_date").alias("oldest_prod_date"))
    )


def backlog_age_histogram(pending: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending codes per product and age bucket (days from production to ``as_of``)."""
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("prod_date"))
    bucket = F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+")
    return pending.groupBy("good_id", bucket.alias("bucket")).agg(F.sum("n").alias("n"))


def unexportable_codes(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Ledger codes whose wire mark would not decode back, with the first problem.

    ``unknown_product`` (no such product), ``bad_gtin`` (not 14 ASCII
    digits), ``bad_serial`` / ``bad_crypto`` (not 6 / 4 characters, or
    holding a newline).
    """
    products = goods.select("good_id", F.col("gtin").alias("_gtin"), F.lit(True).alias("_known"))
    joined = left_join_spread(codes.select("code_id", "good_id", "serial", "crypto"), products, "good_id", ["code_id"])
    reason = (
        F.when(F.col("_known").isNull(), "unknown_product")
        .when(~is_plain_gtin(F.col("_gtin")), "bad_gtin")
        .when(~is_exportable_part(F.col("serial"), 6), "bad_serial")
        .when(~is_exportable_part(F.col("crypto"), 4), "bad_crypto")
    )
    return joined.select("code_id", "good_id", "serial", "crypto", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

UPLOAD_BATCH_SQL = "with " + VALID_PENDING + """
select code_id, good_id, gtin, serial, crypto, prod_date, codetype from (
  select *, row_number() over (partition by good_id order by code_id) as rn from valid
) where rn <= 300
"""
BUILD_PAYLOADS_SQL = "with " + VALID_PENDING + """,
batch as (select * from (select *, row_number() over (partition by good_id order by code_id) as rn from valid) where rn <= 300)
select good_id, gtin, count(*) as page_size,
  to_json({'marks': list({'proddate': strftime(prod_date, '%Y%m%d'),
                          'code': to_base64(encode('01' || gtin || '21' || serial || chr(29) || '93' || crypto)),
                          'type': codetype} order by code_id),
           'page_size': count(*)})::varchar as body
from batch group by good_id, gtin
"""
