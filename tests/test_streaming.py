"""Streaming intake and reconcile: batch equality, repeats across batches, restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tessera.operators import intake, reconcile, stock, upload
from tessera.plans import jobs
from tessera.sources import Tables
from tessera.streaming import exchange


def _emitted_rows(df):
    return sorted(tuple(r) for r in df.select("kind", "good_id", "gtin", "quantity").collect())


def test_exchange_asks_once_and_offers_unacknowledged_codes_again(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    folders = exchange.ExchangeFolders(spark, inbox, base, os.path.join(scratch_dir, "exchange"))

    # Cycle 1: only issue replies have arrived, so every pending code is offered.
    shutil.copy(f"{base}/issue_replies.parquet", os.path.join(inbox, "issue_replies.parquet"))
    assert exchange.run_exchange(spark, inbox, base, folders=folders) == 1
    appended = intake.as_ledger_rows(jobs.append_codes(spark, base))
    plan = stock.replenishment_plan(t.goods, t.codes.unionByName(appended))
    want_requests = [("request", r.good_id, r.gtin, r.request_qty) for r in plan.where("gtin is not null").collect()]
    payloads = jobs.build_payloads(spark, base)
    want_first = [("payload", r.good_id, r.gtin, r.page_size) for r in payloads.collect()]
    assert _emitted_rows(exchange.emitted(folders, 1)) == sorted(want_requests + want_first)

    # Cycle 2: acknowledgements arrive; accepted codes leave the payloads, the rest come back.
    shutil.copy(f"{base}/upload_replies.parquet", os.path.join(inbox, "upload_replies.parquet"))
    assert exchange.run_exchange(spark, inbox, base, folders=folders) == 2
    split = reconcile.split_acks(reconcile.parse_ack_replies(t.upload_replies))
    matched = reconcile.match_acks(split, t.goods, t.codes).select("code_id")
    left = upload.pending_codes(t.goods, t.codes.join(matched, "code_id", "left_anti"))
    again = upload.build_payloads(upload.upload_batch(upload.valid_pending(left)))
    want_second = [("payload", r.good_id, r.gtin, r.page_size) for r in again.collect()]
    # No request was answered: the recorded replies belong to earlier cycles.
    assert _emitted_rows(exchange.emitted(folders, 2)) == sorted(want_second)
    bodies = exchange.emitted(folders, 2)
    assert bodies.where(F.col("quantity") > upload.DEFAULT_LIMIT).count() == 0

    # A silent gateway holds nothing up; requests that were lost are made again.
    assert exchange.run_exchange(spark, inbox, base, folders=folders, patience=0) == 3
    assert _emitted_rows(exchange.emitted(folders, 3)) == sorted(want_requests + want_second)


def test_exchange_applies_the_answers_to_its_own_requests(spark, data_root):
    base = f"{data_root}/odd"
    rows = exchange.stream_exchange(spark, base, cycles=2)
    first, second = (rows.where(F.col("cycle_id") == cycle) for cycle in (9452161, 9452162))
    asked = first.where("kind = 'request'").select("gtin")
    answers = spark.read.parquet(f"{base}/gate_answers.parquet").where("cycle_id = 9452161 and phase = 'issue'")
    unanswered = asked.join(answers.select(F.col("request_gtin").alias("gtin")), "gtin", "left_anti")
    assert asked.count() > 0
    assert second.where("kind = 'request'").join(unanswered, "gtin").count() == 0
    # Running again goes on where the exchange stopped: nothing is left of these two cycles.
    assert sorted(exchange.stream_exchange(spark, base, cycles=2).collect(), key=str) == sorted(rows.collect(), key=str)
