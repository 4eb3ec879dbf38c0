"""One job per report or ledger operation, each a function of (spark, data folder).

Each job reads the tables it needs from the folder, de-duplicating repeated
deliveries, and returns its result as a DataFrame. Jobs that change state
(ledger appends, stamps, quarantine, outbox) live in :mod:`tessera.plans.store`
and :mod:`tessera.plans.cycle`; the functions here are their read-only views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import alarms, audit, bulk, exchange, forecast, goods as goods_ops, intake, ledger, near_miss, outages, reconcile, stock, upload
from tessera.sources import Tables

# Cycle time used by jobs that stamp or age codes when none is given.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)


def _marks(t: Tables) -> DataFrame:
    """The ledger's marks, copies included; gateway traffic is matched on them, so no other column is shuffled."""
    return t.raw("codes").select("code_id", "good_id", "serial", "crypto")


# -- product settings and stock ------------------------------------------------

def check_goods(spark: SparkSession, base: str) -> DataFrame:
    return goods_ops.check_goods(Tables(spark, base).goods)


def goods_to_replenish(spark: SparkSession, base: str) -> DataFrame:
    return goods_ops.goods_to_replenish(Tables(spark, base).goods)


def goods_to_upload(spark: SparkSession, base: str) -> DataFrame:
    return goods_ops.goods_to_upload(Tables(spark, base).goods)


def products_without_codes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return goods_ops.products_without_codes(t.goods, t.raw("codes"))


def free_stock(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.free_stock(t.goods, t.codes_for("good_id", "sended_to_aw"))


def replenishment_plan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.replenishment_plan(t.goods, t.codes_for("good_id", "sended_to_aw"))


def stock_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.stock_report(t.goods, t.codes_for("good_id", "sended_to_aw"))


def code_state_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.code_state_counts(t.goods, t.codes_for("good_id", "sended_to_aw", "prod_date", "sended_to_gate"))


def replenishment_convergence(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock.replenishment_convergence(t.goods, t.codes_for("good_id", "sended_to_aw"))


# -- ledger health -------------------------------------------------------------

def load_ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger.load_ledger(Tables(spark, base).codes)


def duplicate_marks(spark: SparkSession, base: str) -> DataFrame:
    return ledger.duplicate_marks(Tables(spark, base).codes_for("good_id", "serial", "crypto", "sended_to_gate"))


def orphan_codes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ledger.orphan_codes(t.goods, t.codes_for("good_id", "serial", "crypto"))


def ledger_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return ledger.ledger_anomalies(
        Tables(spark, base).codes_for("good_id", "loaded_from_gate", "sended_to_aw", "prod_date", "sended_to_gate")
    )


def daily_code_flow(spark: SparkSession, base: str) -> DataFrame:
    return ledger.daily_code_flow(
        Tables(spark, base).codes_for("loaded_from_gate", "sended_to_aw", "prod_date", "sended_to_gate")
    )


def codetype_mix(spark: SparkSession, base: str) -> DataFrame:
    return ledger.codetype_mix(Tables(spark, base).codes_for("good_id", "codetype"))


def code_lifecycle_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ledger.code_lifecycle_quantiles(Tables(spark, base).codes_for("good_id", "loaded_from_gate", "sended_to_gate"))


def unexportable_codes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return upload.unexportable_codes(t.goods, t.codes_for("good_id", "serial", "crypto"))


# -- upload side ---------------------------------------------------------------

def _pending(t: Tables) -> DataFrame:
    return upload.pending_codes(t.goods, t.codes_for("good_id", "serial", "crypto", "prod_date", "codetype", "sended_to_gate"))


def _pending_by_day(t: Tables) -> DataFrame:
    return upload.pending_by_day(t.goods, t.codes_for("good_id", "prod_date", "codetype", "sended_to_gate"))


def _valid(t: Tables) -> DataFrame:
    return upload.valid_pending(_pending(t))


def pending_codes(spark: SparkSession, base: str) -> DataFrame:
    return _pending(Tables(spark, base))


def null_field_rejects(spark: SparkSession, base: str) -> DataFrame:
    return upload.null_field_rejects(_pending(Tables(spark, base)))


def _next_batch(t: Tables) -> DataFrame:
    return upload.next_batch(t.goods, t.codes_for("good_id", "serial", "crypto", "prod_date", "codetype", "sended_to_gate"))


def upload_batch(spark: SparkSession, base: str) -> DataFrame:
    return _next_batch(Tables(spark, base))


def encode_marks(spark: SparkSession, base: str) -> DataFrame:
    return upload.encode_marks(_valid(Tables(spark, base)))


def build_payloads(spark: SparkSession, base: str) -> DataFrame:
    return upload.build_payloads(_next_batch(Tables(spark, base)))


def heaviest_backlogs(spark: SparkSession, base: str) -> DataFrame:
    return upload.heaviest_backlogs(upload.valid_pending(_pending_by_day(Tables(spark, base))))


def backlog_drain_schedule(spark: SparkSession, base: str) -> DataFrame:
    return upload.backlog_drain_schedule(upload.valid_pending(_pending_by_day(Tables(spark, base))))


def stale_pending(spark: SparkSession, base: str) -> DataFrame:
    return upload.stale_pending(_pending_by_day(Tables(spark, base)), DEFAULT_AS_OF)


def backlog_age_histogram(spark: SparkSession, base: str) -> DataFrame:
    return upload.backlog_age_histogram(_pending_by_day(Tables(spark, base)), DEFAULT_AS_OF)


# -- intake of issued codes ----------------------------------------------------

def parse_issue_replies(spark: SparkSession, base: str) -> DataFrame:
    return intake.parse_issue_replies(Tables(spark, base).issue_replies)


def issue_reply_rejects(spark: SparkSession, base: str) -> DataFrame:
    return intake.issue_reply_rejects(Tables(spark, base).issue_replies)


def decode_marks(spark: SparkSession, base: str) -> DataFrame:
    return intake.decode_marks(intake.parse_issue_replies(Tables(spark, base).issue_replies))


def decode_mark_rejects(spark: SparkSession, base: str) -> DataFrame:
    return intake.decode_mark_rejects(intake.parse_issue_replies(Tables(spark, base).issue_replies))


def _resolved(t: Tables) -> DataFrame:
    decoded = intake.decode_marks(intake.parse_issue_replies(t.issue_replies))
    return intake.resolve_products(decoded, t.goods)


def resolve_products(spark: SparkSession, base: str) -> DataFrame:
    return _resolved(Tables(spark, base)).select("reply_id", "pos", "gtin", "good_id", "outcome")


def append_codes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return intake.append_codes(_resolved(t), t.codes, DEFAULT_AS_OF)


def ingest_issue_replies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return intake.ingest_summary(intake.issue_outcomes(t.issue_replies, t.goods, intake.REPLY_COLUMNS))


def misrouted_marks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return intake.misrouted_marks(t.issue_replies, t.goods)


def reissued_marks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return intake.reissued_marks(_resolved(t), t.codes_for("good_id", "serial", "crypto"))


# -- bulk issue files ----------------------------------------------------------

def _classified_lines(t: Tables) -> DataFrame:
    return bulk.classify_lines(t.mark_lines, t.goods)


def bulk_load_mark_files(spark: SparkSession, base: str) -> DataFrame:
    return bulk.bulk_load_mark_files(_classified_lines(Tables(spark, base)))


def mark_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return bulk.mark_line_rejects(_classified_lines(Tables(spark, base)))


def mark_file_summary(spark: SparkSession, base: str) -> DataFrame:
    return bulk.mark_file_summary(_classified_lines(Tables(spark, base)))


def unknown_marks(spark: SparkSession, base: str) -> DataFrame:
    """Decoded marks of replies and file lines whose product number no product has."""
    t = Tables(spark, base)
    marks = _resolved(t).where(F.col("outcome") == intake.UNKNOWN_GTIN)
    lines = _classified_lines(t).where(F.col("outcome") == intake.UNKNOWN_GTIN)
    mark = ["gtin", "serial", "crypto"]
    return marks.select(F.lit("reply").alias("source"), F.col("reply_id").alias("source_id"), "pos", *mark).unionByName(
        lines.select(F.lit("file").alias("source"), F.col("line_id").alias("source_id"), F.col("line_no").alias("pos"), *mark)
    )


# -- reconcile of upload acknowledgements --------------------------------------

def _split(t: Tables) -> DataFrame:
    return reconcile.split_acks(reconcile.parse_ack_replies(t.upload_replies))


def parse_ack_replies(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.parse_ack_replies(Tables(spark, base).upload_replies).drop("received_at")


def ack_reply_rejects(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.ack_reply_rejects(Tables(spark, base).upload_replies)


def split_acks(spark: SparkSession, base: str) -> DataFrame:
    return _split(Tables(spark, base)).select("reply_id", "pos", "result", "accepted")


def match_acks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.match_acks(_split(t), t.goods, _marks(t))


def unmatched_acks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.unmatched_acks(_split(t), t.goods, _marks(t))


def near_miss_acks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return near_miss.near_miss_acks(reconcile.unmatched_acks(_split(t), t.goods, _marks(t)), t.goods, _marks(t))


def stamp_uploaded(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.stamp_uploaded(t.codes, reconcile.match_acks(_split(t), t.goods, _marks(t)), DEFAULT_AS_OF)


def stamp_overwrites(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.stamp_overwrites(reconcile.match_acks(_split(t), t.goods, _marks(t)), t.codes_for("sended_to_gate"))


def ack_result_summary(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.ack_result_summary(reconcile.parse_ack_replies(Tables(spark, base).upload_replies))


def refused_codes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.refused_codes(_split(t), t.goods, _marks(t))


def stuck_products(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.stuck_products(_valid(t), reconcile.refused_codes(_split(t), t.goods, _marks(t)))


def reconcile_acks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    outcomes = reconcile.ack_outcomes(t.upload_replies, t.goods, t.codes_for("good_id", "serial", "crypto"))
    return reconcile.reconcile_summary(outcomes)


# -- exchange analytics --------------------------------------------------------

def late_replies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    timed = [t.raw(name).select("reply_id", "cycle_id", "request_gtin", "received_at").distinct() for name in ("issue_replies", "upload_replies")]
    return exchange.late_replies(*timed)


def unanswered_requests(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exchange.unanswered_requests(t.issue_requests, t.raw("issue_replies"))


def reply_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exchange.reply_latency_quantiles(t.issue_requests, t.issue_replies)


def request_fulfilment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    usable = _resolved(t).where(F.col("outcome") == intake.RESOLVED)
    return exchange.request_fulfilment(t.issue_requests, t.issue_replies, usable)


def daily_exchange_volume(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    outcomes = intake.issue_outcomes(t.issue_replies, t.goods, intake.REPLY_COLUMNS)
    resolved = outcomes.where(F.col("outcome") == intake.RESOLVED)
    acks = _split(t)
    return exchange.daily_exchange_volume(t.issue_requests, resolved, acks)


def audit_exchange(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    accepted = reconcile.accepted_marks(_split(t), t.goods)
    return audit.audit_exchange(_resolved(t), accepted, t.raw("codes"))


def refusal_alarms(spark: SparkSession, base: str) -> DataFrame:
    acks = reconcile.split_acks(reconcile.parse_ack_replies(Tables(spark, base).upload_replies))
    return alarms.refusal_alarms(acks)


def gateway_outages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return outages.gateway_outages(t.issue_replies, t.upload_replies)


def exchange_log(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    issue = intake.issue_outcomes(t.issue_replies, t.goods, intake.REPLY_COLUMNS)
    upload = reconcile.ack_outcomes(t.upload_replies, t.goods, t.codes_for("good_id", "serial", "crypto"))
    return exchange.exchange_log(issue, upload)


def windowed_reply_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the streaming hourly counts (same rules)."""
    t = Tables(spark, base)
    return exchange.hourly_reply_outcomes(exchange.reply_outcomes(t.issue_replies, t.upload_replies))


def stock_outs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit.stock_outs(t.goods, t.codes_for("good_id", "loaded_from_gate", "sended_to_aw"), DEFAULT_AS_OF)


def print_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return forecast.print_demand_forecast(t.goods, t.codes_for("good_id", "sended_to_aw"), DEFAULT_AS_OF)
