"""Keep versions of the ledger and list what changed between any two of them.

A version is a table in parts by code_id, with a checksum for each small range of ids. Versions are
compared by their checksums first; only parts that hold a range that differs are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.jobs import DEFAULT_AS_OF
from tessera.plans.store import Warehouse
from tessera.schemas import CODES, LEDGER_COLUMNS
from tessera.sources import Tables

#: Ids in the range of one checksum, and parts of a version.
RANGE_IDS, PARTS = 4096, 512
SUMS = "range bigint, n bigint, checksum bigint"
EARLIER = dt.datetime(2024, 6, 1)

LEDGER_CHANGES_SQL = """
with ledger as (select distinct * from codes),
v as (select t, code_id, good_id, serial, crypto, loaded_from_gate, codetype,
             case when sended_to_aw < t then sended_to_aw end as sended_to_aw,
             case when prod_date < cast(t as date) then prod_date end as prod_date,
             case when sended_to_gate < t then sended_to_gate end as sended_to_gate
      from ledger, (values (timestamp '2024-06-01'), (timestamp '2024-07-01')) times(t) where loaded_from_gate < t),
o as (select * from v where t = timestamp '2024-06-01'), n as (select * from v where t = timestamp '2024-07-01')
select code_id, 'added' as change from n where code_id not in (select code_id from o)
union all select code_id, 'removed' from o where code_id not in (select code_id from n)
""" + "".join(
    f"union all select code_id, '{column}' from o join n using (code_id) where o.{column} is distinct from n.{column}\n"
    for column in LEDGER_COLUMNS if column != "code_id"
)


def ledger_at(codes: DataFrame, time: dt.datetime) -> DataFrame:
    """The ledger as it was at a time: codes loaded before it, without what happened to them later."""
    at = F.lit(time).cast("timestamp_ntz")
    before = lambda name, limit: F.when(F.col(name) < limit, F.col(name)).alias(name)
    times = {"sended_to_aw": at, "prod_date": F.to_date(at), "sended_to_gate": at}
    return codes.where(F.col("loaded_from_gate") < at).select(*[before(c, times[c]) if c in times else c for c in LEDGER_COLUMNS])


def save_version(wh: Warehouse, codes: DataFrame, name: str) -> None:
    """Write a ledger as the version ``name``, replacing an earlier one; copies of a row count once.

    All copies of a row belong to the same part, so dealing the rows out by part is the only shuffle.
    """
    top = codes.agg(F.max("code_id")).first()[0] or 0
    ranges_per_part = 1 + top // (RANGE_IDS * PARTS)
    in_range = F.floor(F.col("code_id") / RANGE_IDS)
    parts = codes.withColumn("part", F.floor(in_range / ranges_per_part))
    once = parts.repartition("part").distinct().sortWithinPartitions("part", "code_id")
    once.write.partitionBy("part").mode("overwrite").option("compression", "zstd").parquet(wh.path("ledger", "saved", name, "codes"))
    written = _codes_of(wh, name)
    sums = written.groupBy(in_range.alias("range")).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*LEDGER_COLUMNS)).alias("checksum"))
    wh.write_table(sums.withColumn("part", F.floor(F.col("range") / ranges_per_part)), "ledger", "saved", name, "sums")


def _codes_of(wh: Warehouse, name: str) -> DataFrame:
    return wh.spark.read.schema(CODES.simpleString()[7:-1].replace(":", " ") + ", part bigint").parquet(wh.path("ledger", "saved", name, "codes"))


def _in_parts(wh: Warehouse, name: str, ranges: DataFrame) -> DataFrame:
    """The codes of a version in the given ranges; other parts are not read."""
    sums = wh.read("ledger", "saved", name, "sums")
    parts = [row["part"] for row in sums.join(ranges, "range", "left_semi").select("part").distinct().collect()]
    codes = _codes_of(wh, name).where(F.col("part").isin(parts))
    return codes.withColumn("range", F.floor(F.col("code_id") / RANGE_IDS)).join(ranges, "range", "left_semi").select(*LEDGER_COLUMNS)


def compare_versions(wh: Warehouse, old: str, new: str) -> DataFrame:
    """(code_id, change) between two saved versions: ``added``, ``removed``, or the name of a column that differs."""
    sums = [wh.read("ledger", "saved", name, "sums").select("range", F.struct("n", "checksum").alias(side)) for name, side in ((old, "old"), (new, "new"))]
    ranges = sums[0].join(sums[1], "range", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("range")
    others = [c for c in LEDGER_COLUMNS if c != "code_id"]
    sides = [_in_parts(wh, name, ranges).select("code_id", F.struct(*others).alias(side)) for name, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], "code_id", "full")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in others)))
    change = F.when(F.col("old").isNull(), F.array(F.lit("added"))).when(F.col("new").isNull(), F.array(F.lit("removed"))).otherwise(differing)
    return both.select("code_id", F.explode(change).alias("change"))


def ledger_changes(spark: SparkSession, base: str, old: dt.datetime = EARLIER, new: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """What changed in the ledger between two times, column by column. Saves both versions."""
    wh = wh or Warehouse.for_source(spark, base, "ledger_changes")
    names = [f"at-{time:%Y%m%dT%H%M%S}" for time in (old, new)]
    for name, time in zip(names, (old, new)):
        save_version(wh, ledger_at(Tables(spark, base).raw("codes"), time), name)
    return compare_versions(wh, *names)
