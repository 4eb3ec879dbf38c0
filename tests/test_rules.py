"""Hand-written edge cases for the mark codec, reply bodies, stock, upload and reconcile rules."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.ids import attach_dense_ids
from tessera.functions.marks import decode_mark, encode_mark
from tessera.functions.replies import parse_body
from tessera.operators import goods as goods_ops
from tessera.operators import reconcile, stock, upload

GOODS_SCHEMA = "good_id bigint, gtin string, description string, how_many_code_store int, get_codes boolean, upload_codes boolean"
CODES_SCHEMA = (
    "code_id bigint, good_id bigint, serial string, crypto string, loaded_from_gate timestamp_ntz, "
    "sended_to_aw timestamp_ntz, prod_date date, codetype int, sended_to_gate timestamp_ntz"
)
T0 = dt.datetime(2024, 1, 1)
GTIN = "04600000000001"


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode()


def decode_one(spark, code):
    df = spark.createDataFrame([(code,)], "code string")
    return df.select(decode_mark(F.col("code")).alias("d")).collect()[0]["d"]


@pytest.mark.parametrize(
    "code, reason",
    [
        (b64(f"01{GTIN}21AbC123\u001d93wxyz"), None),
        (b64(f"01{GTIN}21A\rC123\u001d93wxyz"), None),  # CR in serial
        (b64(f"01{GTIN}21ЖbC123\u001d93wxyz"), None),  # Cyrillic letter
        (b64(f"01{GTIN}21AbC12😀\u001d93wxyz"), None),  # emoji is one character
        (b64(f"01{GTIN}21AbC123|93wxyz"), None),  # any separator character
        (b64(f"01{GTIN}21AbC123\u001d93wxyz\n"), "bad_layout"),  # trailing newline
        (b64(f"01{GTIN}21AbC\n23\u001d93wxyz"), "bad_layout"),  # newline in serial
        (b64(f"01{GTIN}21AbC12\u001d93wxyz"), "bad_layout"),  # five-character serial
        (b64(f"01{GTIN}21AbC123\u001d93wxyz").rstrip("="), "bad_base64"),  # padding removed
        (" " + b64(f"01{GTIN}21AbC123\u001d93wxyz"), "bad_base64"),
        ("QR==", "bad_base64"),  # non-zero trailing bits do not re-encode
        ("!!!!", "bad_base64"),
        ("/w==", "bad_utf8"),
        (None, "missing_field"),
    ],
)
def test_decode_reasons(spark, code, reason):
    assert decode_one(spark, code)["reason"] == reason


def test_decode_parts(spark):
    d = decode_one(spark, "MDEwNDYwMDAwMDAwMDAwMTIxQWJDMTIzHTkzd3h5eg==")
    assert (d["gtin"], d["serial"], d["crypto"]) == (GTIN, "AbC123", "wxyz")


serial_chars = st.characters(blacklist_characters="\n", blacklist_categories=("Cs",))


@settings(max_examples=25, deadline=None)
@given(
    st.text(alphabet="0123456789", min_size=14, max_size=14),
    st.text(alphabet=serial_chars, min_size=6, max_size=6),
    st.text(alphabet=serial_chars, min_size=4, max_size=4),
)
def test_encode_then_decode_round_trip(spark, gtin, serial, crypto):
    df = spark.createDataFrame([(gtin, serial, crypto)], "g string, s string, c string")
    code = df.select(encode_mark(F.col("g"), F.col("s"), F.col("c")).alias("code"))
    assert code.collect()[0]["code"] == b64(f"01{gtin}21{serial}\u001d93{crypto}")
    d = code.select(decode_mark(F.col("code")).alias("d")).collect()[0]["d"]
    assert (d["reason"], d["gtin"], d["serial"], d["crypto"]) == (None, gtin, serial, crypto)


@pytest.mark.parametrize(
    "body, status, n",
    [
        ('{"marks":[{"code":"QUJD"}]}', "ok", 1),
        ('{"marks":[]}', "ok", 0),
        ('{"marks":[{"code":"a"}],"extra":1}', "ok", 1),
        ('{"marks":[{"code":"a","code":"b"}]}', "ok", 1),
        ("{}", "bad_json", None),
        ('{"marks":null}', "bad_json", None),
        ('{"marks":[null]}', "bad_json", None),
        ('{"marks":[{"code":null}]}', "bad_json", None),
        ('{"marks":[{"code":1}]}', "bad_json", None),
        ("{'marks':[]}", "bad_json", None),
        ('{"marks":[]} trailing', "bad_json", None),
        ('{"marks":[]}}', "bad_json", None),
        ('{"marks":[{"code":"QUJD"}', "bad_json", None),
        ("<html>", "bad_json", None),
        (None, "transport_error", None),
    ],
)
def test_body_validity(spark, body, status, n):
    row = spark.createDataFrame([(body,)], "body string").select(parse_body(F.col("body")).alias("p")).collect()[0]["p"]
    assert row["status"] == status
    assert (None if row["marks"] is None else len(row["marks"])) == n


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([('{"marks":[{"code":"a","code":"b"}]}',)], "body string")
    assert df.select(parse_body(F.col("body"))["marks"][0]["code"]).collect()[0][0] == "b"


def goods_rows(spark, rows):
    return spark.createDataFrame(rows, GOODS_SCHEMA)


def codes_rows(spark, rows):
    full = [(r + (None,) * (9 - len(r))) for r in rows]
    return spark.createDataFrame(full, CODES_SCHEMA)


def test_duplicate_gtin_fails_the_plan(spark):
    goods = goods_rows(spark, [(1, GTIN, "a", 5, True, True), (2, GTIN, "b", 5, True, True)])
    with pytest.raises(goods_ops.DuplicateGtinError):
        stock.replenishment_plan(goods, codes_rows(spark, []))


def test_free_stock_ignores_production_and_reporting(spark):
    goods = goods_rows(spark, [(1, GTIN, "a", 5, True, True), (2, "04600000000002", "b", 5, True, True)])
    codes = codes_rows(spark, [(10, 2, "s", "c", T0, None, None, None, T0)])  # reported, never printed
    got = {r["good_id"]: r["free_codes"] for r in stock.free_stock(goods, codes).collect()}
    assert got == {1: 0, 2: 1}


@pytest.mark.parametrize("target, free, qty", [(5, 5, None), (5, 6, None), (5, 4, 1), (10, 0, 10), (11, 0, 10), (0, 0, None), (-1, 0, None)])
def test_request_quantity(spark, target, free, qty):
    goods = goods_rows(spark, [(1, GTIN, "a", target, True, True)])
    codes = codes_rows(spark, [(i, 1, f"s{i}", "c", T0) for i in range(free)])
    plan = stock.replenishment_plan(goods, codes).collect()
    assert (plan[0]["request_qty"] if plan else None) == qty


def test_convergence_matches_repeated_plans(spark):
    goods = goods_rows(spark, [(1, GTIN, "a", 25, True, True), (2, "04600000000002", "b", 7, True, True), (3, "04600000000003", "c", 31, True, None)])
    codes = codes_rows(spark, [(1, 1, "s", "c", T0), (2, 2, "s", "c", T0)])
    want = {r["good_id"]: (r["shortfall"], r["cycles"], r["codes_received"]) for r in stock.replenishment_convergence(goods, codes).collect()}
    # Brute force: apply the plan, add the requested free codes, repeat until no product is short.
    received, cycles, next_id, shortfall = {}, {}, 100, None
    current = codes
    for _ in range(10):
        plan = stock.replenishment_plan(goods, current).collect()
        if shortfall is None:
            shortfall = {r["good_id"]: r["target"] - r["free_codes"] for r in plan}
        if not plan:
            break
        new = []
        for r in plan:
            cycles[r["good_id"]] = cycles.get(r["good_id"], 0) + 1
            received[r["good_id"]] = received.get(r["good_id"], 0) + r["request_qty"]
            for _ in range(r["request_qty"]):
                new.append((next_id, r["good_id"], "n", "c", T0))
                next_id += 1
        current = current.unionByName(codes_rows(spark, new))
    assert want == {g: (shortfall[g], cycles[g], received[g]) for g in shortfall}


def test_upload_limit_and_null_fields(spark):
    goods = goods_rows(spark, [(1, GTIN, None, 5, False, True), (2, "04600000000002", "b", 5, True, True), (3, None, "c", 1, True, True)])
    d = dt.date(2024, 2, 29)
    rows = [(i, 1, f"{i:06d}", "abcd", T0, T0, d, 1) for i in range(1, 302)]
    rows += [(1000 + i, 2, f"{i:06d}", "abcd", T0, None, d, 1) for i in range(300)]
    rows += [(2000, 2, "nulltp", "abcd", T0, None, d, None), (3000, 3, "nogtin", "abcd", T0, None, d, 1)]
    pending = upload.pending_codes(goods, codes_rows(spark, rows))
    rejects = {r["code_id"]: r["field"] for r in upload.null_field_rejects(pending).collect()}
    assert rejects == {2000: "codetype", 3000: "gtin"}
    batch = upload.upload_batch(upload.valid_pending(pending))
    per = {r["good_id"]: (r["n"], r["top"]) for r in batch.groupBy("good_id").agg(F.count("*").alias("n"), F.max("code_id").alias("top")).collect()}
    assert per == {1: (300, 300), 2: (300, 1299)}
    payloads = {r["good_id"]: r for r in upload.build_payloads(batch).collect()}
    doc = json.loads(payloads[1]["body"])
    assert payloads[1]["page_size"] == doc["page_size"] == 300
    assert list(doc) == ["marks", "page_size"]
    assert doc["marks"][0] == {"proddate": "20240229", "code": b64(f"01{GTIN}21000001\u001d93abcd"), "type": 1}
    assert " " not in payloads[1]["body"]


def test_single_payload_text(spark):
    goods = goods_rows(spark, [(1, GTIN, "a", 5, True, True)])
    codes = codes_rows(spark, [(7, 1, "AbC123", "wxyz", T0, T0, dt.date(2024, 2, 29), 1)])
    batch = upload.upload_batch(upload.valid_pending(upload.pending_codes(goods, codes)))
    body = upload.build_payloads(batch).collect()[0]["body"]
    assert body == '{"marks":[{"proddate":"20240229","code":"MDEwNDYwMDAwMDAwMDAwMTIxQWJDMTIzHTkzd3h5eg==","type":1}],"page_size":1}'


def test_reconcile_rules(spark):
    goods = goods_rows(spark, [(1, GTIN, "a", 5, True, True)])
    code = b64(f"01{GTIN}21AbC123\u001d93wxyz")
    other = b64(f"01{GTIN}21ZZZZZZ\u001d93wxyz")
    earlier = dt.datetime(2024, 1, 5)
    codes = codes_rows(spark, [
        (1, 1, "AbC123", "wxyz", T0, T0, dt.date(2024, 1, 2), 1, None),
        (2, 1, "AbC123", "wxyz", T0, T0, dt.date(2024, 1, 2), 1, earlier),  # same mark, already stamped
        (3, 1, "Other1", "wxyz", T0, T0, dt.date(2024, 1, 2), 1, None),
    ])
    acks = spark.createDataFrame(
        [(10, 1, GTIN, 1, code, "ok", T0), (10, 1, GTIN, 2, code, "ok", T0), (10, 1, GTIN, 3, code, "OK", T0),
         (10, 1, GTIN, 4, code, "ok ", T0), (10, 1, GTIN, 5, "!!!!", "error", T0), (10, 1, GTIN, 6, other, "ok", T0)],
        "reply_id bigint, cycle_id bigint, request_gtin string, pos int, code string, result string, received_at timestamp_ntz",
    )
    split = reconcile.split_acks(acks)
    assert [r["accepted"] for r in split.orderBy("pos").collect()] == [True, True, False, False, False, True]
    matched = reconcile.match_acks(split, goods, codes)
    assert sorted((r["pos"], r["code_id"]) for r in matched.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    unmatched = reconcile.unmatched_acks(split, goods, codes).collect()
    assert [(r["pos"], r["reason"]) for r in unmatched] == [(6, "unmatched_ack")]  # refusals never decode
    as_of = dt.datetime(2024, 7, 1)
    stamped = {r["code_id"]: r["sended_to_gate"] for r in reconcile.stamp_uploaded(codes, matched, as_of).collect()}
    assert stamped == {1: as_of, 2: as_of, 3: None}
    overwrites = reconcile.stamp_overwrites(matched, codes).collect()
    assert sorted((r["pos"], r["previous_stamp"]) for r in overwrites) == [(1, earlier), (2, earlier)]


def test_dense_ids_are_contiguous_and_repeatable(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    a = attach_dense_ids(df, "new_id", 501, ["k"])
    rows = sorted((r["k"], r["new_id"]) for r in a.collect())
    assert [r[1] for r in rows] == list(range(501, 1501))
    b = attach_dense_ids(df.repartition(3), "new_id", 501, ["k"])
    assert sorted((r["k"], r["new_id"]) for r in b.collect()) == rows
