"""Product settings: validation, enabled products and gtin lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.marks import is_plain_gtin


class DuplicateGtinError(ValueError):
    """Two product rows share a gtin, so a mark could not name one product."""


def enabled(flag: str) -> Column:
    """A product flag counts as enabled only when true; NULL means disabled."""
    return F.coalesce(F.col(flag), F.lit(False))


def duplicate_gtins(goods: DataFrame) -> DataFrame:
    """gtin texts (compared as stored) held by two or more products."""
    return goods.where(F.col("gtin").isNotNull()).groupBy("gtin").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def ensure_unique_gtin(goods: DataFrame) -> DataFrame:
    """Fail when any gtin is repeated; a gtin lookup would otherwise multiply rows.

    Runs one small aggregation over ``goods`` and returns ``goods`` unchanged.
    """
    if getattr(goods, "_gtin_checked", False):
        return goods
    dup = duplicate_gtins(goods).limit(1).collect()
    if dup:
        raise DuplicateGtinError(f"gtin {dup[0]['gtin']!r} is held by {dup[0]['n']} products")
    # A DataFrame is immutable, so one check per frame is enough for every step of a job.
    goods._gtin_checked = True
    return goods


def check_goods(goods: DataFrame) -> DataFrame:
    """Problems in product settings, one row per (good_id, reason).

    * ``duplicate_gtin`` - another product has exactly the same gtin text;
    * ``bad_gtin`` - gtin is NULL or not exactly 14 ASCII digits;
    * ``null_target`` - replenishment is enabled but the target is NULL.
    """
    dup = duplicate_gtins(goods).select("gtin", F.lit(True).alias("_dup"))
    flagged = goods.join(dup, "gtin", "left")
    reasons = F.array(
        F.when(F.col("_dup"), F.lit("duplicate_gtin")),
        F.when(~is_plain_gtin(F.col("gtin")), F.lit("bad_gtin")),
        F.when(enabled("get_codes") & F.col("how_many_code_store").isNull(), F.lit("null_target")),
    )
    return flagged.select(
        "good_id", "gtin", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def goods_to_replenish(goods: DataFrame) -> DataFrame:
    """Products whose free-code stock is kept topped up from the gateway."""
    return goods.where(enabled("get_codes")).select("good_id", "gtin", "description", "how_many_code_store")


def goods_to_upload(goods: DataFrame) -> DataFrame:
    """Products whose produced codes are reported to the gateway."""
    return goods.where(enabled("upload_codes")).select("good_id", "gtin", "description")


def products_without_codes(goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Products that appear in no ledger row."""
    used = codes.where(F.col("good_id").isNotNull()).select("good_id").distinct()
    return goods.join(used, "good_id", "left_anti").select("good_id", "gtin", "get_codes", "upload_codes")


def resolve_gtin(
    rows: DataFrame, goods: DataFrame, gtin_col: str = "gtin", row_key: tuple[str, ...] = ("reply_id", "pos")
) -> DataFrame:
    """Add ``good_id`` of the product whose stored gtin equals ``gtin_col`` exactly.

    No trimming or digit normalisation: a 13-digit or padded stored gtin never
    matches. Callers must have checked that gtins are unique.

    Rows without a gtin (undecodable marks, failed replies) match nothing, and
    NULL keys would all hash to one shuffle partition when the products are
    too many to broadcast. Each such row gets a salt of its own (a hash of
    ``row_key``) as an extra join key; products have salt 0, written as an
    expression over the gtin so Spark keeps it in the shuffle key instead of
    folding it into a filter after the join.
    """
    lookup = goods.where(F.col("gtin").isNotNull()).select(
        F.col("gtin").alias("_lookup_gtin"),
        F.col("good_id").alias("_lookup_good_id"),
        (F.length("gtin") - F.length("gtin")).cast("long").alias("_lookup_salt"),
    )
    salt = F.when(F.col(gtin_col).isNotNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(*row_key))
    keyed = rows.withColumn("_row_salt", salt)
    cond = (F.col("_row_salt") == F.col("_lookup_salt")) & (F.col(gtin_col) == F.col("_lookup_gtin"))
    joined = keyed.join(lookup, cond, "left")
    return joined.drop("_row_salt", "_lookup_salt", "_lookup_gtin").withColumnRenamed("_lookup_good_id", "good_id")


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

CHECK_GOODS_SQL = """
with d as (select gtin from goods where gtin is not null group by gtin having count(*) > 1)
select good_id, gtin, 'duplicate_gtin' as reason from goods where gtin in (select gtin from d)
union all
select good_id, gtin, 'bad_gtin' from goods where gtin is null or not regexp_full_match(gtin, '[0-9]{14}')
union all
select good_id, gtin, 'null_target' from goods where get_codes and how_many_code_store is null
"""
GOODS_TO_REPLENISH_SQL = "select good_id, gtin, description, how_many_code_store from goods where get_codes"
GOODS_TO_UPLOAD_SQL = "select good_id, gtin, description from goods where upload_codes"
PRODUCTS_WITHOUT_CODES_SQL = """
select good_id, gtin, get_codes, upload_codes from goods g
where not exists (select 1 from codes c where c.good_id = g.good_id)
"""
