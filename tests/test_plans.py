"""Physical plans: no Python in the jobs, limits before shuffles, pushdown and pruning."""

from __future__ import annotations

import inspect

import pytest

from tessera.operators import reconcile
from tessera.plans import jobs
from tessera.sources import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")
# Alarms depend on each score before them, which column expressions cannot follow.
PYTHON_JOBS = {"refusal_alarms"}
READ_ONLY_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in PYTHON_JOBS
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_run_without_python(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_upload_limit_trims_before_the_shuffle(spark, data_root):
    df = jobs.upload_batch(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ranking_keeps_top_rows_per_task(spark, data_root):
    text = jobs.heaviest_backlogs(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_free_stock_scan_is_pruned_and_filtered(spark, data_root):
    text = jobs.free_stock(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    codes_scan = [line for line in text.splitlines() if "codes.parquet" in line or "IsNull(sended_to_aw)" in line]
    assert any("IsNull(sended_to_aw)" in line for line in codes_scan)
    assert "serial" not in " ".join(line for line in text.splitlines() if "FileScan" in line and "sended_to_aw" in line)


@pytest.mark.parametrize("name", ["replenishment_plan", "upload_batch", "match_acks", "exchange_log", "append_codes"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    base = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(getattr(jobs, name)(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(getattr(jobs, name)(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize(
    "name, marker",
    [
        ("unmatched_acks", "serial"), ("reconcile_acks", "serial"), ("resolve_products", "gtin"),
        ("bulk_load_mark_files", "gtin"), ("orphan_codes", "good_id"), ("unexportable_codes", "good_id"),
    ],
)
def test_rows_that_cannot_match_are_salted_in_the_shuffle(spark, data_root, name, marker):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    join = [line for line in text.splitlines() if "SortMergeJoin" in line and marker in line]
    assert join and all("_salt" in line.split("]")[0] for line in join)


def test_a_few_acks_do_not_shuffle_the_ledger(spark, data_root, scratch_dir):
    t = Tables(spark, f"{data_root}/sf0.001")
    reconcile.decoded_acks(t.upload_replies, t.goods).limit(50).write.parquet(f"{scratch_dir}/acks")
    found = reconcile.named_codes(spark.read.parquet(f"{scratch_dir}/acks"), t.raw("codes"))
    lines = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert "BroadcastHashJoin" in lines[join] and "LeftSemi" in lines[join]
    scan = next(i for i, line in enumerate(lines) if "codes.parquet" in line)
    assert not any("Aggregate" in line or "Exchange" in line for line in lines[join:scan])
