"""The mark index: same matches as a full join, new files only, and no shuffle of the ledger."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.reconcile import MATCH_ACKS_SQL
from tessera.plans import jobs, mark_index
from tessera.plans.store import Warehouse

from duckdb_rows import assert_same_rows


def _sorted(df):
    return sorted(tuple(r) for r in df.select("reply_id", "pos", "code_id", "good_id").collect())


def test_arriving_acks_match_like_the_reference_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        for _ in range(2):
            assert_same_rows(mark_index.match_arriving_acks(spark, base), base, MATCH_ACKS_SQL)


def test_a_refresh_reads_new_files_only_and_sees_changed_ones(spark, data_root, scratch_dir):
    source, base = f"{data_root}/sf0.001", os.path.join(scratch_dir, "tables")
    codes = spark.read.parquet(f"{source}/codes.parquet")
    place = f"{base}/codes.parquet"
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    index = mark_index.MarkIndex(wh, bucket_rows=500)
    marks = codes.select("good_id", "serial", "crypto").distinct()
    found = lambda: {r.code_id for r in index.codes_of(marks).collect()}
    ids = lambda where: {r.code_id for r in codes.where(where).where("good_id is not null").collect()}

    assert found() == set()
    codes.where("code_id % 2 = 0").coalesce(1).write.parquet(place)
    assert index.refresh(place) == 1 and index.refresh(place) == 0
    assert found() == ids("code_id % 2 = 0")
    codes.where("code_id % 4 = 1").coalesce(1).write.mode("append").parquet(place)
    assert index.refresh(place) == 1
    assert found() == ids("code_id % 4 in (0, 1, 2)")
    # A session that does not know the table yet finds it again.
    spark.sql(f"drop table {index.table}")
    assert found() == ids("code_id % 4 in (0, 1, 2)")
    codes.where("code_id % 4 = 3").coalesce(1).write.mode("overwrite").parquet(place)
    assert index.refresh(place) == 1 and found() == ids("code_id % 4 = 3")


def test_a_lookup_does_not_shuffle_the_ledger(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    index = mark_index.MarkIndex(Warehouse(spark, scratch_dir), bucket_rows=500)
    index.refresh(f"{base}/codes.parquet")
    few = jobs.decode_marks(spark, base).select(F.col("reply_id").alias("good_id"), "serial", "crypto")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = index.codes_of(few)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    # The join's sides: the marks sought are exchanged, the bucketed scan is not.
    sides = plan.split("SortMergeJoin")[1]
    marks, ledger = sides.split("issue_replies.parquet")
    assert "Exchange hashpartitioning(good_id" in marks and "Exchange" not in ledger and "Bucketed: true" in ledger
