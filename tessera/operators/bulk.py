"""Bulk code-issue files: lines of ``issue/DATE/NNNN_GTIN.csv`` files -> ledger rows.

Each line holds one wire code, taken exactly as read (no trimming). A line
loads when its code decodes and names a known product; otherwise it goes to
quarantine with the first failing reason: missing_field (NULL code),
bad_base64, bad_utf8, bad_layout, unknown_gtin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import attach_dense_ids
from tessera.functions.marks import with_decoded
from tessera.operators.goods import ensure_unique_gtin, resolve_gtin
from tessera.operators.intake import next_code_id
from tessera.operators.sql_fragments import MARK_LINES

LOADED = "loaded"


def classify_lines(lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Every line (one per line_id) with ``outcome`` = loaded or its reject reason."""
    ensure_unique_gtin(goods)
    decoded = with_decoded(lines)
    resolved = resolve_gtin(decoded, goods, row_key=("line_id",))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("good_id").isNull(), "unknown_gtin")
        .otherwise(LOADED)
    )
    return resolved.withColumn("outcome", outcome)


def bulk_load_mark_files(classified: DataFrame) -> DataFrame:
    """Lines that decode and resolve; the same mark on several lines gives several rows."""
    return classified.where(F.col("outcome") == LOADED).select(
        "line_id", "file_name", "line_no", "good_id", "serial", "crypto"
    )


def mark_line_rejects(classified: DataFrame) -> DataFrame:
    """Lines that do not load, with the first failing reason."""
    return classified.where(F.col("outcome") != LOADED).select(
        "line_id", "file_name", "line_no", F.col("outcome").alias("reason")
    )


def mark_file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, loaded, rejected, and the first and last reading time."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("outcome") == LOADED, 1)).alias("n_loaded"),
        F.count(F.when(F.col("outcome") != LOADED, 1)).alias("n_rejected"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def bulk_ledger_rows(loaded: DataFrame, codes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger rows for loaded lines: dense new code_ids in line_id order, loaded at ``as_of``."""
    with_ids = attach_dense_ids(loaded, "code_id", next_code_id(codes), ["line_id"])
    return with_ids.select(
        "line_id",
        "line_no",
        "code_id",
        "good_id",
        "serial",
        "crypto",
        F.lit(as_of).cast("timestamp_ntz").alias("loaded_from_gate"),
    )


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

BULK_LOAD_MARK_FILES_SQL = MARK_LINES + """
select line_id, file_name, line_no, good_id, serial, crypto from cl where outcome = 'loaded'
"""
MARK_LINE_REJECTS_SQL = MARK_LINES + """
select line_id, file_name, line_no, outcome as reason from cl where outcome <> 'loaded'
"""
MARK_FILE_SUMMARY_SQL = MARK_LINES + """
select file_name, count(*) as n_lines, count(*) filter (where outcome = 'loaded') as n_loaded,
       count(*) filter (where outcome <> 'loaded') as n_rejected,
       min(received_at) as first_received_at, max(received_at) as last_received_at
from cl group by file_name
"""
