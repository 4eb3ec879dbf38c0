"""Alarms, outages, distinct counts and near misses against plain readings of their rules. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessera.operators import alarms, budget, distinct, ledger, near_miss
from tessera.plans import jobs, ledger_jobs, ledger_versions
from tessera.plans.store import Warehouse

from duckdb_rows import duckdb_rows

START = dt.datetime(2024, 1, 1)


def _alarms(acks):
    """(reply_id, pos, gtin, accepted, at) one by one."""
    found, scores, since = [], {}, {}
    for reply, pos, gtin, accepted, at in sorted(acks, key=lambda a: (a[4], a[0], a[1])):
        score = scores.get(gtin, 0)
        if not accepted and score == 0:
            since[gtin] = at
        score = max(score - 1, 0) if accepted else score + 4
        if score >= 20:
            found.append((reply, pos, gtin, at, since[gtin]))
            score = 0
        scores[gtin] = score
    return sorted(found)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_alarms_do_not_depend_on_how_a_product_is_cut(spark, partitions):
    rng = random.Random(partitions)
    acks = []
    for reply in range(900):
        gtin = "busy" if rng.random() < 0.7 else rng.choice("abcdef")
        share = 0.5 if gtin == "busy" and reply % 300 > 200 else 0.1
        at = START + dt.timedelta(minutes=rng.randint(0, 3000))
        acks += [(reply, pos, gtin, rng.random() > share, at) for pos in range(1, rng.randint(1, 6))]
    table = spark.createDataFrame(acks, "reply_id long, pos int, request_gtin string, accepted boolean, received_at timestamp_ntz")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = sorted(tuple(r) for r in alarms.refusal_alarms(table).collect())
        assert alarms.refusal_alarms(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == _alarms(acks) and got


def test_alarms_of_the_recorded_acks(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        acks = jobs.split_acks(spark, base).join(spark.read.parquet(f"{base}/upload_replies.parquet").distinct().drop("body"), "reply_id")
        want = _alarms([tuple(r) for r in acks.select("reply_id", "pos", "request_gtin", "accepted", "received_at").collect()])
        assert sorted(tuple(r) for r in jobs.refusal_alarms(spark, base).collect()) == want


def test_false_alarms_are_as_rare_as_computed():
    rng = random.Random(9)
    for share in (0.05, 0.1, 0.3):
        n = 200_000
        acks = [(i, 1, "x", rng.random() >= share, START + dt.timedelta(seconds=i)) for i in range(n)]
        rate = alarms.steady_alarm_rate(share)
        assert abs(len(_alarms(acks)) - rate * n) < 5 * (rate * n) ** 0.5 + 1
    assert alarms.steady_alarm_rate(0.02) < 1e-5 and alarms.steady_alarm_rate(0) == 0


def test_distinct_marks_stay_within_five_percent(spark, data_root, scratch_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        want = dict(duckdb_rows(base, distinct.DISTINCT_MARKS_SQL).itertuples(index=False))
        want = {day.date() if hasattr(day, "date") else day: n for day, n in want.items()}
        for _ in range(2):
            got = {r.day: r.n_marks for r in ledger_jobs.distinct_marks(spark, base).collect()}
            assert got.keys() == want.keys() and all(abs(got[day] - n) <= 0.05 * n for day, n in want.items())


def test_near_misses_match_all_pairs(spark):
    rng = random.Random(6)
    goods = [(1, "00000000000017"), (2, "00000000000024"), (3, "12345"), (4, None), (5, "")]
    text = lambda n: "".join(rng.choice("abé\t1") for _ in range(n))
    codes = [(i, rng.randint(1, 5), text(rng.choice([5, 6, 6, 7, 0])), text(rng.choice([4, 4, 3]))) for i in range(150)]
    marks = {i: "01" + dict(goods)[good] + "21" + serial + "\u001d93" + crypto for i, good, serial, crypto in codes if dict(goods)[good] is not None}

    def changed(mark):
        at, kind = rng.randrange(len(mark) + 1), rng.random()
        return mark[:at] + ("" if kind < 0.3 else "x") + mark[at + (kind < 0.7) :]

    acks = [(i, 1, changed(changed(mark)) if i % 3 else mark if i % 2 else changed(mark)) for i, mark in marks.items()]

    def one_edit(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:]

    want = sorted((reply, pos, i, int(a != b)) for reply, pos, a in acks for i, b in marks.items() if one_edit(a, b))
    sent = spark.createDataFrame(acks, "reply_id long, pos int, text string").select("reply_id", "pos", F.base64(F.encode("text", "utf-8")).alias("code"), F.lit("unmatched_ack").alias("reason"))
    tables = spark.createDataFrame(goods, "good_id long, gtin string"), spark.createDataFrame(codes + codes[:9], "code_id long, good_id long, serial string, crypto string")
    assert sorted(tuple(r) for r in near_miss.near_miss_acks(sent, *tables).collect()) == want and len(want) > 30


def test_a_budget_of_any_size_is_spent_on_the_emptiest(spark):
    plan = [(i, f"{i:014}", target, free, min(10, target - free)) for i, (target, free) in enumerate([(10, 2), (5, 1), (2**31 - 1, 2**31 - 3), (100, 10), (3, 0), (1, 0), (20, 4)])]
    table = spark.createDataFrame(plan, "good_id long, gtin string, target int, free_codes long, request_qty long")
    codes = sorted((-Fraction(target - free - k + 1, target), i, k) for i, _, target, free, n in plan for k in range(1, n + 1))
    for size in (0, 1, 7, 20, len(codes), len(codes) + 5):
        granted = {r.good_id: r.granted for r in budget.budgeted_requests(table, size).collect()}
        assert granted == {i: sum(g == i for _, g, _ in codes[:size]) for i, *_ in plan}


def test_equal_parts_of_versions_are_not_read(spark, data_root, scratch_dir):
    wh, codes = Warehouse(spark, scratch_dir), ledger.load_ledger(spark.read.parquet(f"{data_root}/sf0.001/codes.parquet").distinct()).select(*ledger_versions.LEDGER_COLUMNS)
    spread = codes.withColumn("code_id", F.col("code_id") * 5000)
    one = spread.agg(F.min("code_id")).first()[0]
    ledger_versions.save_version(wh, spread, "a")
    ledger_versions.save_version(wh, spread.withColumn("codetype", F.when(F.col("code_id") == one, 77).otherwise(F.col("codetype"))), "b")
    changes = ledger_versions.compare_versions(wh, "a", "b")
    assert [tuple(r) for r in changes.collect()] == [(one, "codetype")]
    assert re.search(r"PartitionFilters: \[[^\]]*part#", changes._jdf.queryExecution().executedPlan().toString())
    assert ledger_versions.compare_versions(wh, "a", "a").count() == 0
    ledger_versions.save_version(wh, spread.where(F.col("code_id") > one), "c")
    assert [r.change for r in ledger_versions.compare_versions(wh, "a", "c").collect()] == ["removed"]
    assert [r.change for r in ledger_versions.compare_versions(wh, "c", "a").collect()] == ["added"]


def test_copies_of_a_code_are_saved_once(spark, data_root, scratch_dir):
    wh, codes = Warehouse(spark, scratch_dir), spark.read.parquet(f"{data_root}/sf0.001/codes.parquet").select(*ledger_versions.LEDGER_COLUMNS).distinct()
    ledger_versions.save_version(wh, codes, "once")
    ledger_versions.save_version(wh, codes.union(codes), "twice")
    saved = wh.read("ledger", "saved", "twice", "codes").select(*ledger_versions.LEDGER_COLUMNS)
    assert saved.count() == codes.count() and saved.exceptAll(codes).count() == 0
    assert ledger_versions.compare_versions(wh, "once", "twice").count() == 0
