"""Jobs that write tables: idempotent reruns, quarantine and gateway failures."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import repair
from tessera.plans import answered, cycle, jobs, ledger_jobs
from tessera.plans.store import Warehouse

AS_OF = dt.datetime(2024, 7, 1)


def test_new_input_under_the_same_time_is_added_and_old_input_is_not_repeated(spark, data_root, scratch_dir):
    odd, base = f"{data_root}/odd", os.path.join(scratch_dir, "tables")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))

    def deliver(part):
        for name, key in (("issue_replies", "reply_id"), ("mark_lines", "line_id"), ("upload_replies", "reply_id")):
            spark.read.parquet(f"{odd}/{name}.parquet").where(F.col(key) % 2 == part).write.mode("append").parquet(f"{base}/{name}.parquet")

    for name in ("goods", "codes"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    for part in (0, 1):
        deliver(part)
        replies = ledger_jobs.ingest_issue_replies(spark, base, AS_OF, wh)
        lines = ledger_jobs.bulk_load_mark_files(spark, base, AS_OF, wh)
        acks = ledger_jobs.reconcile_acks(spark, base, AS_OF, wh)
    assert sorted(replies.collect()) == sorted(jobs.ingest_issue_replies(spark, odd).collect())
    assert sorted(lines.collect(), key=str) == sorted(jobs.bulk_load_mark_files(spark, odd).collect(), key=str)
    assert acks.count() == jobs.reconcile_acks(spark, odd).count()
    appends = wh.read("ledger", "appends")
    loaded = lines.count() + replies.agg(F.sum("n_appended")).first()[0]
    assert appends.count() == appends.select("code_id").distinct().count() == loaded
    assert appends.agg(F.min("code_id")).first()[0] > jobs.load_ledger(spark, odd).agg(F.max("code_id")).first()[0]
    rejected = replies.where("outcome != 'ok'").count() + replies.agg(F.sum("n_rejected")).first()[0]
    assert wh.read("quarantine", "issue_replies").count() == rejected > 0
    assert wh.read("quarantine", "mark_lines").count() == jobs.mark_line_rejects(spark, odd).count() > 0


def test_a_batch_that_stopped_half_way_is_written_anew(spark, data_root, scratch_dir):
    base, wh = f"{data_root}/odd", Warehouse(spark, scratch_dir)
    # A run that failed after a first part of its appends; the row is made up.
    half = spark.createDataFrame([("reply", 1, 1, 5, 1, "serial", "code", AS_OF)], ledger_jobs.APPENDS)
    wh.write_partition(half, "batch", wh.next_batch("issue"), "ledger", "appends")
    assert ledger_jobs.current_ledger(spark, base, wh).count() == jobs.load_ledger(spark, base).count()
    want = jobs.append_codes(spark, base)
    assert sorted(ledger_jobs.append_codes(spark, base, AS_OF, wh).collect()) == sorted(want.collect())
    assert wh.read("ledger", "appends").count() == want.count()


def test_older_stamps_keep_their_time(spark, data_root, scratch_dir):
    base, wh = f"{data_root}/sf0.001", Warehouse(spark, scratch_dir)
    once = sorted(ledger_jobs.stamp_uploaded(spark, base, AS_OF, wh).collect(), key=str)
    later = ledger_jobs.stamp_uploaded(spark, base, AS_OF + dt.timedelta(days=1), wh)
    assert sorted(later.collect(), key=str) == once
    assert once == sorted(jobs.stamp_uploaded(spark, base).collect(), key=str)


def test_codes_added_between_runs_are_seen(spark, data_root, scratch_dir):
    source, base = f"{data_root}/sf0.001", os.path.join(scratch_dir, "tables")
    codes = spark.read.parquet(f"{source}/codes.parquet")
    for name in ("goods", "issue_requests", "issue_replies", "upload_replies"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    codes.where("code_id % 3 != 0").write.parquet(f"{base}/codes.parquet")
    stamps, resumed = Warehouse(spark, f"{scratch_dir}/stamps"), Warehouse(spark, f"{scratch_dir}/resumed")
    ledger_jobs.stamp_uploaded(spark, base, AS_OF, stamps).collect()
    before = ledger_jobs.resume_exchange(spark, base, AS_OF, resumed).collect()
    codes.where("code_id % 3 = 0").write.mode("append").parquet(f"{base}/codes.parquet")
    after = ledger_jobs.stamp_uploaded(spark, base, AS_OF, stamps)
    assert sorted(after.collect(), key=str) == sorted(jobs.stamp_uploaded(spark, source).collect(), key=str)
    again = ledger_jobs.resume_exchange(spark, base, AS_OF, resumed).collect()
    assert sum(r.quantity for r in again if r.phase == "upload") > sum(r.quantity for r in before if r.phase == "upload")


def test_rejected_rows_are_published(spark, data_root):
    base = f"{data_root}/odd"
    written = ledger_jobs.quarantine_unmatched_acks(spark, base)
    assert sorted(written.collect(), key=str) == sorted(jobs.unmatched_acks(spark, base).collect(), key=str)
    assert all("quarantine/unmatched_acks/version=" in name for name in written.inputFiles())


def test_marks_of_repaired_products_load_once(spark, scratch_dir):
    # Products and marks are made up: 2 lost a zero, 3 and 4 would repair to the same number.
    goods = [(1, "00000000000001"), (2, "1000000000002 "), (3, "1000000000003"), (4, " 1000000000003"), (5, None), (6, "12345")]
    readings = repair.repaired_gtins(spark.createDataFrame(goods, "good_id long, gtin string"))
    assert [tuple(r) for r in readings.collect()] == [(2, "01000000000002")]
    mark = base64.b64encode("0101000000000002" "21serial\u001d93code".encode()).decode()
    frames = {
        "goods": spark.createDataFrame([(*g, None, 1, True, True) for g in goods], schemas.GOODS),
        "codes": spark.createDataFrame([], schemas.CODES),
        "issue_replies": spark.createDataFrame([(1, 1, "x", json.dumps({"marks": [{"code": mark}] * 2}), None, AS_OF)], schemas.REPLIES),
        "mark_lines": spark.createDataFrame([(7, "file", 3, mark, AS_OF), (8, "file", 4, None, AS_OF)], schemas.MARK_LINES),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{scratch_dir}/in/{name}.parquet")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    for _ in range(2):
        loaded = ledger_jobs.reload_unknown_marks(spark, f"{scratch_dir}/in", AS_OF, wh)
        assert sorted(tuple(r) for r in loaded.collect()) == [("file", 7, 3, 2, "serial", "code"), ("reply", 1, 1, 2, "serial", "code"), ("reply", 1, 2, 2, "serial", "code")]
        assert wh.read("ledger", "appends").count() == 3


def test_upload_cycle_rerun_replaces_outbox(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    wh = Warehouse(spark, scratch_dir)
    a = ledger_jobs.upload_cycle(spark, base, 7, wh).count()
    b = ledger_jobs.upload_cycle(spark, base, 7, wh).count()
    assert a == b == jobs.build_payloads(spark, base).count()
    assert wh.read("outbox", "payloads").count() == a


class EchoGateway:
    """Made-up gateway for the test: issues well-formed marks and accepts every upload.

    Requests for ``broken_gtin`` raise, as a network failure would.
    """

    def __init__(self, broken_gtin):
        self.broken_gtin = broken_gtin

    def issue(self, gtin, limit, cycle_id):
        if gtin == self.broken_gtin:
            raise ConnectionError("gateway unreachable")
        marks = []
        for i in range(limit):
            text = f"01{gtin}21{cycle_id:02d}{i:04d}\u001d93test"
            marks.append({"code": base64.b64encode(text.encode()).decode()})
        return json.dumps({"marks": marks})

    def upload(self, gtin, body, cycle_id):
        doc = json.loads(body)
        return json.dumps({"marks": [{"code": m["code"], "result": "ok"} for m in doc["marks"]]})


# Python workers cannot import this test module, so its gateway class travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_cycle_isolates_a_failing_product(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    wh = Warehouse(spark, scratch_dir)
    plan = jobs.replenishment_plan(spark, base).orderBy("good_id").collect()
    broken = plan[0]["gtin"]
    fetch_issue, fetch_upload = cycle.via_transport(EchoGateway(broken))
    log = cycle.run_cycle(spark, base, 1, AS_OF, fetch_issue, fetch_upload, wh)
    rows = {(r["phase"], r["request_gtin"], r["outcome"]): r["n"] for r in log.collect()}
    assert rows[("issue", broken, "transport_error")] == 1
    resolved = sum(n for (phase, _, outcome), n in rows.items() if phase == "issue" and outcome == "appended")
    expected = sum(r["request_qty"] for r in plan[1:] if r["gtin"] and len(r["gtin"]) == 14 and r["gtin"].isdigit())
    assert resolved == expected
    # Every uploaded code was accepted and is now reported in the cycle's ledger.
    after = cycle.ledger_before(spark, base, 2, wh)
    batch = jobs.upload_batch(spark, base).select("code_id")
    stamped = after.join(batch, "code_id").where(F.col("sended_to_gate") == F.lit(AS_OF)).count()
    assert stamped == batch.count()
    assert after.count() == jobs.load_ledger(spark, base).count() + resolved
    assert after.select("code_id").distinct().count() == after.count()
    # Cycle 2 never ran: cycle 3 goes on from cycle 1, not from the input.
    ledger = sorted(after.collect(), key=str)
    assert sorted(cycle.ledger_before(spark, base, 3, wh).collect(), key=str) == ledger
    # A rerun replaces the cycle's changes.
    cycle.run_cycle(spark, base, 1, AS_OF, fetch_issue, fetch_upload, wh)
    assert sorted(cycle.ledger_before(spark, base, 2, wh).collect(), key=str) == ledger


class CountingGateway:
    """A made-up gateway that answers nothing useful and leaves one file per call."""

    def __init__(self, folder: str):
        self.folder = folder

    def _note(self, kind: str) -> str:
        handle, _ = tempfile.mkstemp(prefix=kind, dir=self.folder)
        os.close(handle)
        return '{"marks":[]}'

    def issue(self, gtin, limit, cycle_id):
        return self._note("issue")

    def upload(self, gtin, body, cycle_id):
        return self._note("upload")


def test_gateway_is_called_once_per_request_and_gaps_keep_the_ledger(spark, data_root, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    calls = tempfile.mkdtemp(dir=scratch_dir)
    issue, upload = cycle.via_transport(CountingGateway(calls))
    base = f"{data_root}/sf0.001"
    cycle.run_cycle(spark, base, 1, AS_OF, issue, upload, wh).collect()
    sent = {kind: wh.read("outbox", kind).count() for kind in ("requests", "payloads")}
    noted = os.listdir(calls)
    assert sent == {"requests": sum(x.startswith("issue") for x in noted), "payloads": sum(x.startswith("upload") for x in noted)}
    assert min(sent.values()) > 0


def test_later_jobs_see_what_earlier_ones_wrote(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    wh = Warehouse(spark, scratch_dir)
    asked = ledger_jobs.plan_requests(spark, base, 1, wh).agg(F.sum("free_codes")).first()[0]
    ledger_jobs.ingest_issue_replies(spark, base, AS_OF, wh).collect()
    ledger_jobs.reconcile_acks(spark, base, AS_OF, wh).collect()
    ledger = ledger_jobs.current_ledger(spark, base, wh)
    plan = ledger_jobs.plan_requests(spark, base, 2, wh)
    free = ledger.where("sended_to_aw is null").groupBy("good_id").count()
    assert plan.join(free, "good_id").where("free_codes != `count`").count() == 0
    assert plan.agg(F.sum("free_codes")).first()[0] != asked
    reported = ledger_jobs.ledger_version(spark, base, wh).where("sended_to_gate is not null")
    offered = ledger_jobs.upload_cycle(spark, base, 2, wh).agg(F.sum("page_size")).first()[0]
    left = jobs.pending_codes(spark, base).join(reported, "code_id", "left_anti").where("codetype is not null and gtin is not null")
    assert 0 < offered == left.groupBy("good_id").count().agg(F.sum(F.least("count", F.lit(300)))).first()[0]


def test_a_table_of_answers_plays_the_gateway(spark, data_root):
    base = f"{data_root}/odd"
    answers = spark.read.parquet(f"{base}/gate_answers.parquet").where("cycle_id = 9452161")
    asked = jobs.replenishment_plan(spark, base).select(F.col("gtin").alias("request_gtin"), "request_qty")
    want = answers.where("phase = 'issue'").drop("answer_id", "phase").distinct().join(asked, "request_gtin")
    got = answered.fetch_marks(spark, base)
    columns = ["cycle_id", "request_gtin", "request_qty", "body", "error", "received_at"]
    assert sorted(got.select(columns).collect(), key=str) == sorted(want.select(columns).collect(), key=str)
    assert got.count() > 0
    log = answered.run_cycle(spark, base)
    assert {row["phase"] for row in log.select("phase").distinct().collect()} == {"issue", "upload"}
