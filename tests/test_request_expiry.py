"""The expiry stream against its reference SQL, in any order of arrival and across restarts."""

from __future__ import annotations

import datetime as dt
import os

from tessera.streaming import expiry

from duckdb_rows import assert_same_rows


def test_whole_tables_match_reference_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        for _ in range(2):
            assert_same_rows(expiry.stream_request_expiry(spark, base), base, expiry.STREAM_REQUEST_EXPIRY_SQL)
