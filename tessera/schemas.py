"""Declared schemas of the ledger, product settings and gateway traffic tables."""

from __future__ import annotations

from pyspark.sql import types as T

GOODS = T.StructType([
    T.StructField("good_id", T.LongType()),
    T.StructField("gtin", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("how_many_code_store", T.IntegerType()),
    T.StructField("get_codes", T.BooleanType()),
    T.StructField("upload_codes", T.BooleanType()),
])

CODES = T.StructType([
    T.StructField("code_id", T.LongType()),
    T.StructField("good_id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("crypto", T.StringType()),
    T.StructField("loaded_from_gate", T.TimestampNTZType()),
    T.StructField("sended_to_aw", T.TimestampNTZType()),
    T.StructField("prod_date", T.DateType()),
    T.StructField("codetype", T.IntegerType()),
    T.StructField("sended_to_gate", T.TimestampNTZType()),
])

ISSUE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("gtin", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# Issue replies and upload acknowledgements share one inbox shape.
REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("request_gtin", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Answers of a gateway that is reached through a table; ``phase`` is issue or upload.
GATE_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("phase", T.StringType()),
    *REPLIES.fields[1:],
])

MARK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TABLES = {
    "goods": GOODS,
    "codes": CODES,
    "issue_requests": ISSUE_REQUESTS,
    "issue_replies": REPLIES,
    "upload_replies": REPLIES,
    "gate_answers": GATE_ANSWERS,
    "mark_lines": MARK_LINES,
}

# Key of each table whose rows may be delivered more than once, identically.
COPY_KEYS = {
    "codes": "code_id",
    "issue_replies": "reply_id",
    "upload_replies": "reply_id",
    "gate_answers": "answer_id",
    "mark_lines": "line_id",
}

LEDGER_COLUMNS = [f.name for f in CODES.fields]
