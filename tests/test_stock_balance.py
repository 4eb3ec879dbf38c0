"""The daily balance equals a full recount after loads, prints, changes and reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.balance import DAILY_FREE_STOCK_SQL
from tessera.plans import jobs, stock_balance
from tessera.plans.store import Warehouse

from duckdb_rows import assert_same_rows


def test_balance_matches_reference_sql_and_free_stock(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        for _ in range(2):
            found = stock_balance.daily_free_stock(spark, base)
            assert_same_rows(found, base, DAILY_FREE_STOCK_SQL)
        last = found.groupBy("good_id").agg(F.max_by("free_codes", "day").alias("free_codes"))
        assert sorted(last.collect()) == sorted(jobs.free_stock(spark, base).join(last.select("good_id"), "good_id").select("good_id", "free_codes").collect())


def test_new_and_changed_rows_are_applied_once(spark, data_root, scratch_dir):
    source, base = f"{data_root}/sf0.001", os.path.join(scratch_dir, "tables")
    place, wh = f"{base}/codes.parquet", Warehouse(spark, f"{scratch_dir}/wh")
    codes = spark.read.parquet(f"{source}/codes.parquet").withColumn("printed_before", F.col("sended_to_aw"))
    unprinted = codes.withColumn("sended_to_aw", F.when(F.col("code_id") % 5 != 0, F.col("sended_to_aw"))).drop("printed_before")
    spark.read.parquet(f"{source}/goods.parquet").write.parquet(f"{base}/goods.parquet")
    expected = lambda: sorted(stock_balance.daily_free_stock(spark, base, Warehouse(spark, f"{scratch_dir}/{os.urandom(4).hex()}")).collect())

    unprinted.where("code_id % 3 != 0").write.parquet(place)
    assert sorted(stock_balance.daily_free_stock(spark, base, wh).collect()) == expected()
    unprinted.where("code_id % 3 != 1").write.mode("append").parquet(place)  # half of it was there before
    assert sorted(stock_balance.daily_free_stock(spark, base, wh).collect()) == expected()
    codes.drop("printed_before").write.mode("overwrite").parquet(place)  # codes were printed since
    assert sorted(stock_balance.daily_free_stock(spark, base, wh).collect()) == expected()
    assert wh.read("stock", "codes", "batch=stock-000003").where("code_id % 5 != 0").isEmpty()
    assert_same_rows(stock_balance.daily_free_stock(spark, source), source, DAILY_FREE_STOCK_SQL)
