"""Compare Spark results with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["goods", "codes", "issue_requests", "issue_replies", "upload_replies", "mark_lines"]


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return int(v) if float(v).is_integer() else round(float(v), 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        text = str(pd.Timestamp(v))
        return text[:10] if text.endswith(" 00:00:00") and len(text) == 19 else text
    return str(v)


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_rows(folder, sql)[list(got.columns)]
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)
