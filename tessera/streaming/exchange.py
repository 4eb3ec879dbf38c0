"""The continuous exchange: apply arriving replies, then emit the next requests and payloads.

Gateway traffic is folders of Parquet files. A transport outside Spark sends
what the exchange writes to its outboxes and drops the gateway's answers into
the inbox folder as ``issue_replies*.parquet`` and ``upload_replies*.parquet``
files. Every cycle then:

1. drains the inbox with the intake and reconcile streams (``availableNow``
   triggers; their checkpoints apply each reply exactly once across cycles,
   stops and restarts);
2. rebuilds the current ledger from the input ledger (cleaned of copies once for each change of it), the codes the intake
   stream appended and the codes the reconcile stream stamped;
3. writes the cycle's outboxes: a request for every product still short of
   its target, and an upload payload of up to ``limit`` produced codes per
   product that no acknowledgement has stamped yet, so unacknowledged codes
   (refused, lost or unanswered) are offered again.

A product is not asked for again while its last request is open: neither answered
nor ``patience`` cycles old. Every pass is a cycle of its own, whether or not
replies arrived, so a silent gateway holds nothing up.
All state lives in shared folders (stream checkpoints and sinks, outboxes, a
cycle log), so a lost driver or executor resumes from the last finished cycle.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import exchange, stock, upload
from tessera.plans.jobs import DEFAULT_AS_OF
from tessera.plans.store import Warehouse
from tessera.session import location_tag, warehouse_root
from tessera.sources import Tables, gateway
from tessera.sources.tables import table_path
from tessera.streaming import jobs as streams

# Cycles after which an unanswered request counts as lost: an hour of 5-second cycles.
PATIENCE = 720


class ExchangeFolders:
    """Checkpoints, sinks and tables of one exchange (one inbox over one ledger)."""

    def __init__(self, spark: SparkSession, inbox_dir: str, base: str, root: str | None = None):
        if root is None:
            tag = location_tag(inbox_dir, base)
            root = os.path.join(warehouse_root(spark), "streams", streams.STREAM_LAYOUT, "exchange", tag)
        self.intake = streams.StreamPaths(os.path.join(root, "intake"))
        self.reconcile = streams.StreamPaths(os.path.join(root, "reconcile"))
        self.tables = Warehouse(spark, os.path.join(root, "tables"))


def _rows_read(queries) -> int:
    """Reply rows the queries read in their last run (one query per source is counted)."""
    progress = queries[0].recentProgress or []
    return sum(int(getattr(p, "numInputRows", None) or p["numInputRows"]) for p in progress)


def _last_cycle(wh: Warehouse) -> int | None:
    """The last cycle whose log was written to its end."""
    return max((int(name.removeprefix("cycle_id=")) for name in wh.finished("cycles")), default=None)


def _clean_ledger(t: Tables, wh: Warehouse) -> DataFrame:
    """The input ledger without copies, written once per change of the input."""
    version = f"version={wh.state_of(table_path(t.base, 'codes'))}"
    if version not in wh.finished("ledger"):
        wh.write_table(t.codes, "ledger", version)
    return wh.read("ledger", version)


def _open_requests(spark: SparkSession, wh: Warehouse, inbox_dir: str, since: int, before: int) -> DataFrame:
    """gtins whose last request, in the cycles from ``since`` to ``before``, has no reply in the inbox."""
    if not wh.exists("outbox", "requests"):
        return spark.createDataFrame([], "gtin string")
    sent = wh.read("outbox", "requests").where(F.col("cycle_id").between(since, before - 1))
    latest = sent.groupBy("gtin").agg(F.max("cycle_id").cast("long").alias("cycle_id"))
    replies = streams.read_replies(spark, inbox_dir, "issue_replies").where(F.col("cycle_id") >= since)
    answered = replies.select("cycle_id", F.col("request_gtin").alias("gtin"))
    return latest.join(answered, ["cycle_id", "gtin"], "left_anti").select("gtin")


def next_requests(goods: DataFrame, codes: DataFrame, appended: DataFrame, cap: int = stock.DEFAULT_CAP) -> DataFrame:
    """The replenishment plan over the input ledger plus the codes the intake appended.

    Appended codes are free (never sent to print), so only their product is read.
    """
    free_flag = F.lit(None).cast("timestamp_ntz").alias("sended_to_aw")
    ledger = codes.select("good_id", "sended_to_aw").unionByName(appended.select("good_id", free_flag))
    return stock.replenishment_plan(goods, ledger, cap)


def next_payloads(goods: DataFrame, codes: DataFrame, stamps: DataFrame, limit: int = upload.DEFAULT_LIMIT) -> DataFrame:
    """Upload payloads of produced codes that no acknowledgement has stamped yet.

    Codes the intake appended have no production date, so they are never
    pending; the anti-join on stamped code ids runs after the pending filter
    has reached the ledger scan.
    """
    unstamped = codes.join(stamps.select("code_id"), "code_id", "left_anti")
    return upload.build_payloads(upload.next_batch(goods, unstamped, limit))


def run_exchange(
    spark: SparkSession,
    inbox_dir: str,
    base: str,
    cycles: int | None = 1,
    interval_s: float = 1.0,
    folders: ExchangeFolders | None = None,
    cap: int = stock.DEFAULT_CAP,
    limit: int = upload.DEFAULT_LIMIT,
    first_cycle: int = 1,
    patience: int = PATIENCE,
    deliver: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> int:
    """Run ``cycles`` exchange cycles (forever when None), ``interval_s`` apart.

    ``deliver(requests, payloads, cycle_id)`` is called once a cycle's outboxes are
    written; without it, something else carries them to the gateway. Returns the id
    of the last cycle written; its rows are read with :func:`emitted`.
    """
    folders = folders or ExchangeFolders(spark, inbox_dir, base)
    wh = folders.tables
    t = Tables(spark, base)
    done = 0
    last = _last_cycle(wh)
    cycle_id = first_cycle - 1 if last is None else last
    while cycles is None or done < cycles:
        if done:
            time.sleep(interval_s)
        cycle_id += 1
        # Read before the inbox is drained: a reply that arrives meanwhile is applied in the next cycle.
        waiting = wh.stage("open_requests", _open_requests(spark, wh, inbox_dir, cycle_id - patience, cycle_id), f"cycle-{cycle_id}")
        ledger = _clean_ledger(t, wh)
        intake = streams.run_issue_ingest(spark, inbox_dir, base, folders.intake)
        acks = streams.run_ack_reconcile(spark, inbox_dir, base, folders.reconcile, codes=ledger)
        streams.await_all(intake + acks)
        applied = _rows_read(intake) + _rows_read(acks)
        appended = streams.appended_rows(spark, folders.intake)
        stamps = streams.stamp_rows(spark, folders.reconcile)
        short = next_requests(t.goods, ledger, appended, cap).where(F.col("gtin").isNotNull())
        requests = wh.outbox("requests", short.join(waiting, "gtin", "left_anti"), cycle_id)
        payloads = wh.outbox("payloads", next_payloads(t.goods, ledger, stamps, limit), cycle_id)
        if deliver:
            deliver(requests, payloads, cycle_id)
        log = spark.range(1).select(F.lit(applied).cast("long").alias("applied_rows"))
        wh.write_partition(log, "cycle_id", cycle_id, "cycles")
        done += 1
    return cycle_id


def emitted(folders: ExchangeFolders, *cycle_ids: int) -> DataFrame:
    """The requests and payloads that cycles wrote: (cycle_id, kind, good_id, gtin, quantity).

    ``quantity`` is the number of codes requested, or the page size of a payload.
    """

    def rows(table: str, kind: str, quantity: str) -> DataFrame:
        written = folders.tables.read("outbox", table).where(F.col("cycle_id").isin(*cycle_ids))
        return written.select(F.col("cycle_id").cast("long"), F.lit(kind).alias("kind"), "good_id", "gtin", F.col(quantity).alias("quantity"))

    return rows("requests", "request", "request_qty").unionByName(rows("payloads", "payload", "page_size"))


def stream_exchange(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, cycles: int = 4) -> DataFrame:
    """The first ``cycles`` cycles from ``as_of``, with a gateway that answers through the ``gate_answers`` table."""
    answers = Tables(spark, base).gate_answers.withColumnRenamed("answer_id", "reply_id")
    inbox = os.path.join(warehouse_root(spark), "streams", streams.STREAM_LAYOUT, "inbox", location_tag(base))
    folders = ExchangeFolders(spark, inbox, base)

    def deliver(requests: DataFrame, payloads: DataFrame, cycle_id: int) -> None:
        for sent, phase in ((requests, "issue"), (payloads, "upload")):
            replies = gateway.answers_to(sent, answers, phase)
            replies.write.mode("overwrite").parquet(os.path.join(inbox, f"{phase}_replies-{cycle_id}.parquet"))

    first = exchange.cycle_at(as_of)
    left = first + cycles - 1 - (_last_cycle(folders.tables) or first - 1)
    run_exchange(spark, inbox, base, cycles=left, interval_s=0, folders=folders, first_cycle=first, deliver=deliver)
    return emitted(folders, *range(first, first + cycles))
