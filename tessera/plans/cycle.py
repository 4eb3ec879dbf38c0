"""One exchange cycle over all products: replenish, upload and reconcile.

A cycle writes only what it changes: the codes it loaded to ``ledger/cycle_appends``
and the codes it found accepted to ``ledger/cycle_stamps``. The ledger before cycle n is the
input folder's ``codes`` with the changes of all cycles below n, so rerunning cycle n
replaces its changes instead of stacking them. Gateway traffic is data: the request and payload outboxes and both
inboxes are written per cycle and read back before use, so gateway calls are
made once even if later stages are recomputed.

The gateway is reached through two functions supplied by the caller:
``fetch_issue(requests) -> inbox`` and ``fetch_upload(payloads) -> inbox``
(see :func:`via_transport` for the per-call transport form).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ids import attach_dense_ids
from tessera.operators import exchange, intake, reconcile, stock, upload
from tessera.plans.ledger_jobs import STAMPS, changed_ledger
from tessera.plans.store import Warehouse
from tessera.sources import Tables, gateway

Fetch = Callable[[DataFrame], DataFrame]
APPENDS = "code_id bigint, good_id bigint, serial string, crypto string, loaded_from_gate timestamp_ntz"
STOCK = ["good_id", "sended_to_aw"]
PENDING = ["good_id", "serial", "crypto", "prod_date", "codetype", "sended_to_gate"]


def via_transport(transport: gateway.Transport, slices: int | None = None) -> tuple[Fetch, Fetch]:
    """The two gateway functions of a per-call transport."""
    return (
        lambda requests: gateway.fetch_marks(requests, transport, slices),
        lambda payloads: gateway.send_payloads(payloads, transport, slices),
    )


def _batch(cycle_id: int) -> str:
    return f"cycle-{cycle_id:012d}"


def _changes(wh: Warehouse, table: str, schema: str, cycle_id: int) -> DataFrame:
    """What the cycles before this one wrote to a table of changes; cycle ids may have gaps."""
    batches = [name.removeprefix("batch=") for name in wh.finished("ledger", table)]
    return wh.read_batches([batch for batch in batches if batch < _batch(cycle_id)], schema, "ledger", table)


def ledger_before(spark: SparkSession, base: str, cycle_id: int, wh: Warehouse, *columns: str) -> DataFrame:
    """The ledger as the cycles before this one left it, reduced to ``columns`` if any are named."""
    appended = _changes(wh, "cycle_appends", APPENDS, cycle_id)
    return changed_ledger(Tables(spark, base), appended, _changes(wh, "cycle_stamps", STAMPS, cycle_id), *columns)


def record_inbox(wh: Warehouse, kind: str, inbox: DataFrame, cycle_id: int) -> DataFrame:
    """Write the replies once per cycle, then give them ids (dense, above earlier cycles).

    Numbering reads its input several times, and reading an unwritten inbox calls the gateway.
    """
    path = ("inbox", kind)
    wh.write_partition(inbox, "cycle_id", cycle_id, "received", kind)
    inbox = wh.read_partition("cycle_id", cycle_id, "received", kind)
    start = 1
    if wh.exists(*path):
        earlier = wh.read(*path).where(F.col("cycle_id") != cycle_id)
        start = (earlier.agg(F.max("reply_id")).collect()[0][0] or 0) + 1
    with_ids = attach_dense_ids(inbox, "reply_id", start, ["request_gtin", "received_at"])
    wh.write_partition(with_ids, "cycle_id", cycle_id, *path)
    return wh.read_partition("cycle_id", cycle_id, *path)


def replenish(spark: SparkSession, base: str, cycle_id: int, as_of: dt.datetime, fetch_issue: Fetch, wh: Warehouse) -> DataFrame:
    """Plan, request, decode and load issued codes; returns the staged intake outcomes."""
    goods = Tables(spark, base).goods
    # The gateway knows products by their gtin, so one without is never asked for.
    plan = stock.replenishment_plan(goods, ledger_before(spark, base, cycle_id, wh, *STOCK))
    requests = wh.outbox("requests", plan.where(F.col("gtin").isNotNull()), cycle_id)
    unasked = plan.where(F.col("gtin").isNull()).select("good_id", F.lit("gtin").alias("field"), F.lit("null_field").alias("reason"))
    wh.quarantine("requests", unasked, f"cycle-{cycle_id}")
    inbox = record_inbox(wh, "issue", fetch_issue(requests), cycle_id)
    outcomes = wh.stage("cycle_issue_outcomes", intake.issue_outcomes(inbox, goods, intake.REPLY_COLUMNS), f"cycle-{cycle_id}")
    known = Tables(spark, base).raw("codes").select("code_id").unionByName(_changes(wh, "cycle_appends", APPENDS, cycle_id).select("code_id"))
    appended = intake.append_codes(outcomes.where(F.col("outcome") == intake.RESOLVED), known, as_of)
    wh.write_partition(appended.drop("reply_id", "pos"), "batch", _batch(cycle_id), "ledger", "cycle_appends")
    wh.quarantine("issue_replies", intake.outcome_rejects(outcomes), f"cycle-{cycle_id}")
    return outcomes


def run_cycle(
    spark: SparkSession,
    base: str,
    cycle_id: int,
    as_of: dt.datetime,
    fetch_issue: Fetch,
    fetch_upload: Fetch,
    wh: Warehouse | None = None,
) -> DataFrame:
    """Replenish short products, upload pending codes and reconcile the acknowledgements.

    Writes the outboxes, inboxes, quarantine and the cycle's changes of the ledger; returns
    the cycle's exchange log (per phase, product and outcome).
    """
    wh = wh or Warehouse.for_source(spark, base)
    goods = Tables(spark, base).goods
    run = f"cycle-{cycle_id}"
    issue_outcomes = replenish(spark, base, cycle_id, as_of, fetch_issue, wh)

    produced = ledger_before(spark, base, cycle_id, wh, *PENDING)
    sent = wh.outbox("payloads", upload.build_payloads(upload.next_batch(goods, produced)), cycle_id)
    wh.quarantine("null_field", upload.null_field_rejects(upload.pending_codes(goods, produced)), run)
    acks_inbox = record_inbox(wh, "upload", fetch_upload(sent), cycle_id)

    marks = ["code_id", *reconcile.MARK_KEY]
    grown = Tables(spark, base).raw("codes").select(marks).unionByName(_changes(wh, "cycle_appends", APPENDS, cycle_id + 1).select(marks))
    acks = wh.stage("cycle_acks", reconcile.decoded_acks(acks_inbox, goods), run)
    named = wh.stage("cycle_acknowledged_codes", reconcile.named_codes(acks, grown), run)
    ack_outcomes = wh.stage("cycle_ack_outcomes", reconcile.judged_acks(acks, reconcile.codes_per_mark(named)), run)
    stamps = named.select("code_id", F.lit(as_of).cast("timestamp_ntz").alias("stamped_at"))
    wh.write_partition(stamps, "batch", _batch(cycle_id), "ledger", "cycle_stamps")
    wh.quarantine("upload_replies", intake.outcome_rejects(ack_outcomes), run)
    return exchange.exchange_log(issue_outcomes, ack_outcomes)


def replenish_cycle(
    spark: SparkSession,
    base: str,
    cycle_id: int,
    as_of: dt.datetime,
    fetch_issue: Fetch,
    wh: Warehouse | None = None,
) -> DataFrame:
    """Replenish only: plan, request and load issued codes into the ledger.

    Returns the per-reply intake summary.
    """
    wh = wh or Warehouse.for_source(spark, base)
    return intake.ingest_summary(replenish(spark, base, cycle_id, as_of, fetch_issue, wh))
