"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tessera.operators import audit, budget, bulk, exchange, forecast, goods, intake, ledger, near_miss, outages, reconcile, repair, retries, stock, upload
from tessera.plans import jobs, ledger_jobs, ledger_versions

from duckdb_rows import assert_same_rows

PAIRS = {
    "free_stock": stock.FREE_STOCK_SQL,
    "replenishment_plan": stock.REPLENISHMENT_PLAN_SQL,
    "stock_report": stock.STOCK_REPORT_SQL,
    "code_state_counts": stock.CODE_STATE_COUNTS_SQL,
    "replenishment_convergence": stock.REPLENISHMENT_CONVERGENCE_SQL,
    "load_ledger": ledger.LOAD_LEDGER_SQL,
    "duplicate_marks": ledger.DUPLICATE_MARKS_SQL,
    "orphan_codes": ledger.ORPHAN_CODES_SQL,
    "ledger_anomalies": ledger.LEDGER_ANOMALIES_SQL,
    "daily_code_flow": ledger.DAILY_CODE_FLOW_SQL,
    "codetype_mix": ledger.CODETYPE_MIX_SQL,
    "pending_codes": upload.PENDING_CODES_SQL,
    "null_field_rejects": upload.NULL_FIELD_REJECTS_SQL,
    "encode_marks": upload.ENCODE_MARKS_SQL,
    "heaviest_backlogs": upload.HEAVIEST_BACKLOGS_SQL,
    "backlog_drain_schedule": upload.BACKLOG_DRAIN_SCHEDULE_SQL,
    "stale_pending": upload.STALE_PENDING_SQL,
    "backlog_age_histogram": upload.BACKLOG_AGE_HISTOGRAM_SQL,
    "unexportable_codes": upload.UNEXPORTABLE_CODES_SQL,
    "unanswered_requests": exchange.UNANSWERED_REQUESTS_SQL,
    "late_replies": exchange.LATE_REPLIES_SQL,
    "parse_issue_replies": intake.PARSE_ISSUE_REPLIES_SQL,
    "issue_reply_rejects": intake.ISSUE_REPLY_REJECTS_SQL,
    "decode_marks": intake.DECODE_MARKS_SQL,
    "decode_mark_rejects": intake.DECODE_MARK_REJECTS_SQL,
    "resolve_products": intake.RESOLVE_PRODUCTS_SQL,
    "misrouted_marks": intake.MISROUTED_MARKS_SQL,
    "reissued_marks": intake.REISSUED_MARKS_SQL,
    "ingest_issue_replies": intake.INGEST_ISSUE_REPLIES_SQL,
    "parse_ack_replies": reconcile.PARSE_ACK_REPLIES_SQL,
    "ack_reply_rejects": reconcile.ACK_REPLY_REJECTS_SQL,
    "split_acks": reconcile.SPLIT_ACKS_SQL,
    "ack_result_summary": reconcile.ACK_RESULT_SUMMARY_SQL,
    "match_acks": reconcile.MATCH_ACKS_SQL,
    "unmatched_acks": reconcile.UNMATCHED_ACKS_SQL,
    "stamp_uploaded": reconcile.STAMP_UPLOADED_SQL,
    "bulk_load_mark_files": bulk.BULK_LOAD_MARK_FILES_SQL,
    "mark_line_rejects": bulk.MARK_LINE_REJECTS_SQL,
    "mark_file_summary": bulk.MARK_FILE_SUMMARY_SQL,
    "check_goods": goods.CHECK_GOODS_SQL,
    "goods_to_replenish": goods.GOODS_TO_REPLENISH_SQL,
    "goods_to_upload": goods.GOODS_TO_UPLOAD_SQL,
    "products_without_codes": goods.PRODUCTS_WITHOUT_CODES_SQL,
    "request_fulfilment": exchange.REQUEST_FULFILMENT_SQL,
    "daily_exchange_volume": exchange.DAILY_EXCHANGE_VOLUME_SQL,
    "exchange_log": exchange.EXCHANGE_LOG_SQL,
    "reconcile_acks": reconcile.RECONCILE_ACKS_SQL,
    "stamp_overwrites": reconcile.STAMP_OVERWRITES_SQL,
    "refused_codes": reconcile.REFUSED_CODES_SQL,
    "stuck_products": reconcile.STUCK_PRODUCTS_SQL,
    "upload_batch": upload.UPLOAD_BATCH_SQL,
    "build_payloads": upload.BUILD_PAYLOADS_SQL,
    "append_codes": intake.APPEND_CODES_SQL,
    "audit_exchange": audit.AUDIT_EXCHANGE_SQL,
    "stock_outs": audit.STOCK_OUTS_SQL,
    "print_demand_forecast": forecast.PRINT_DEMAND_FORECAST_SQL,
    "near_miss_acks": near_miss.NEAR_MISS_ACKS_SQL,
    "gateway_outages": outages.GATEWAY_OUTAGES_SQL,
}

# The odd folder repeats gtins on purpose only through NULLs, so every job runs there too.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, PAIRS[name])


WRITING_PAIRS = {
    "upload_cycle": (ledger_jobs.upload_cycle, ledger_jobs.UPLOAD_CYCLE_SQL),
    "resume_exchange": (ledger_jobs.resume_exchange, ledger_jobs.RESUME_EXCHANGE_SQL),
    "reload_unknown_marks": (ledger_jobs.reload_unknown_marks, repair.RELOAD_UNKNOWN_MARKS_SQL),
    "upload_retries": (ledger_jobs.upload_retries, retries.UPLOAD_RETRIES_SQL),
    "budgeted_requests": (ledger_jobs.budgeted_requests, budget.BUDGETED_REQUESTS_SQL),
    "ledger_changes": (ledger_versions.ledger_changes, ledger_versions.LEDGER_CHANGES_SQL),
    "plan_requests": (ledger_jobs.plan_requests, stock.REPLENISHMENT_PLAN_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(WRITING_PAIRS))
def test_writing_job_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    job, sql = WRITING_PAIRS[name]
    assert_same_rows(job(spark, base), base, sql)
