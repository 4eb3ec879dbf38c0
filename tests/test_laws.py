"""Laws that tie the jobs together, checked on the folder with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs

from duckdb_rows import duckdb_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_decode_splits_every_mark_once(spark, odd):
    marks = keys(jobs.parse_issue_replies(spark, odd), "reply_id", "pos")
    good = keys(jobs.decode_marks(spark, odd), "reply_id", "pos")
    bad = keys(jobs.decode_mark_rejects(spark, odd), "reply_id", "pos")
    assert not set(good) & set(bad)
    assert sorted(good + bad) == marks


def test_every_line_loads_or_is_rejected(spark, odd):
    loaded = keys(jobs.bulk_load_mark_files(spark, odd), "line_id")
    rejected = keys(jobs.mark_line_rejects(spark, odd), "line_id")
    lines = keys(spark.read.parquet(f"{odd}/mark_lines.parquet").select("line_id").distinct(), "line_id")
    assert sorted(loaded + rejected) == lines
    summary = jobs.mark_file_summary(spark, odd)
    assert summary.where("n_loaded + n_rejected <> n_lines").count() == 0


def test_state_counts_law(spark, odd):
    assert jobs.code_state_counts(spark, odd).where("n_pending + n_reported > n_codes").count() == 0


def test_plan_quantities_within_cap(spark, odd):
    plan = jobs.replenishment_plan(spark, odd)
    assert plan.where("request_qty < 1 or request_qty > 10").count() == 0


def test_ingest_total_equals_appended_rows(spark, odd):
    total = jobs.ingest_issue_replies(spark, odd).agg(F.sum("n_appended")).collect()[0][0]
    assert total == jobs.append_codes(spark, odd).count()


def test_upload_batch_law(spark, odd):
    valid = jobs.encode_marks(spark, odd).groupBy("good_id").agg(F.count("*").alias("n"))
    batch = jobs.upload_batch(spark, odd).groupBy("good_id").agg(F.count("*").alias("b"))
    joined = valid.join(batch, "good_id", "full")
    assert joined.where("b is null or b <> least(n, 300)").count() == 0


def test_stamp_keeps_row_count(spark, odd):
    stamped = jobs.stamp_uploaded(spark, odd)
    assert stamped.count() == stamped.select("code_id").distinct().count() == jobs.load_ledger(spark, odd).count()


def _nearest_rank_bounds(values, q):
    values = sorted(values)
    n = len(values)

    def rank(p):
        import math

        return values[min(n, max(1, math.ceil(p * n))) - 1]

    return rank(max(q - 0.01, 0.0)), rank(min(q + 0.01, 1.0))


def test_lifecycle_quantiles_within_one_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r["good_id"]: r for r in jobs.code_lifecycle_quantiles(spark, base).collect()}
    hours = duckdb_rows(base, """
        select good_id, date_diff('microsecond', loaded_from_gate, sended_to_gate) / 3600e6 as h
        from (select distinct * from codes)
        where good_id is not null and sended_to_gate >= loaded_from_gate""")
    for good_id, group in hours.groupby("good_id"):
        values = group["h"].tolist()
        row = got[good_id]
        assert row["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = _nearest_rank_bounds(values, q)
            assert lo - 1e-9 <= row[col] <= hi + 1e-9


def test_latency_quantiles_within_one_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {str(r["day"]): r for r in jobs.reply_latency_quantiles(spark, base).collect()}
    lat = duckdb_rows(base, """
        select cast(r.requested_at as date) as day,
               date_diff('microsecond', r.requested_at, min(p.received_at)) / 1e6 as s
        from issue_requests r join (select distinct * from issue_replies) p
          on p.cycle_id = r.cycle_id and p.request_gtin = r.gtin
        group by r.request_id, r.requested_at""")
    for day, group in lat.groupby("day"):
        values = group["s"].tolist()
        row = got[str(day)[:10]]
        assert row["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo, hi = _nearest_rank_bounds(values, q)
            assert lo - 1e-6 <= row[col] <= hi + 1e-6
