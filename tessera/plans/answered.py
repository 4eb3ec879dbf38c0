"""Exchange steps for a gateway that answers through a table.

``gate_answers`` holds what the gateway returned: the answer to a request or an
upload is the row with its phase, cycle and product number. A request may stay unanswered.
Each job runs the cycle that begins at ``as_of`` in a warehouse of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import exchange
from tessera.plans import cycle, ledger_jobs
from tessera.plans.jobs import DEFAULT_AS_OF
from tessera.plans.store import Warehouse
from tessera.sources import Tables, gateway


def _both(spark: SparkSession, base: str) -> tuple[cycle.Fetch, cycle.Fetch]:
    answers = Tables(spark, base).gate_answers
    return gateway.from_answers(answers, "issue"), gateway.from_answers(answers, "upload")


def fetch_marks(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ask for codes for every short product; returns each raw reply beside its request."""
    wh = Warehouse.for_source(spark, base, "fetch_marks")
    cycle_id = exchange.cycle_at(as_of)
    ledger_jobs.plan_requests(spark, base, cycle_id, wh)
    requests = wh.read_partition("cycle_id", cycle_id, "outbox", "requests").where(F.col("gtin").isNotNull())
    replies = cycle.record_inbox(wh, "issue", _both(spark, base)[0](requests), cycle_id)
    asked = requests.select("good_id", F.col("gtin").alias("request_gtin"), "request_qty")
    return asked.join(replies, "request_gtin").select("reply_id", "cycle_id", "good_id", "request_gtin", "request_qty", "body", "error", "received_at")


def send_payloads(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Send every product's upload document; returns each raw acknowledgement beside its upload."""
    wh = Warehouse.for_source(spark, base, "send_payloads")
    cycle_id = exchange.cycle_at(as_of)
    payloads = ledger_jobs.upload_cycle(spark, base, cycle_id, wh)
    replies = cycle.record_inbox(wh, "upload", _both(spark, base)[1](payloads), cycle_id)
    sent = payloads.select("good_id", F.col("gtin").alias("request_gtin"), "page_size")
    return sent.join(replies, "request_gtin").select("reply_id", "cycle_id", "good_id", "request_gtin", "page_size", "body", "error", "received_at")


def replenish_cycle(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Plan, request and load codes; returns the summary of each reply."""
    wh = Warehouse.for_source(spark, base, "replenish_cycle")
    return cycle.replenish_cycle(spark, base, exchange.cycle_at(as_of), as_of, _both(spark, base)[0], wh)


def run_cycle(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One whole cycle; returns its exchange log."""
    wh = Warehouse.for_source(spark, base, "run_cycle")
    return cycle.run_cycle(spark, base, exchange.cycle_at(as_of), as_of, *_both(spark, base), wh)
