"""Expire code requests that the gateway did not answer in time, as their time runs out.

Requests and replies are streams of events. Each event belongs to one of ``GROUPS`` groups by its cycle
and product, and keyed state holds what a group waits for: one call then follows many products. A request
expires once event time has passed its deadline by ``lateness`` without a reply in time;
until then, rows may arrive in any order. Quiet streams do not move event time, so a third
stream, the clock, holds times up to which all events have arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera import schemas
from tessera.plans.store import Warehouse
from tessera.sources import Tables
from tessera.streaming.jobs import StreamPaths, _read_sink, _run, await_all, default_paths, read_reply_stream

TIMEOUT_SECONDS = 60
LATENESS_SECONDS = 86_400
CLOCK = "known_until timestamp"
EXPIRED = "request_id bigint, cycle_id bigint, gtin string, expired_at timestamp_ntz"
#: Groups of cycles and products that share a state. A stream's checkpoint depends on it.
GROUPS = 1024
#: Of a group: requests without an answer in time so far, and each product's first reply, with how long to remember it (microseconds).
STATE = (
    "request_ids array<bigint>, cycles array<bigint>, gtins array<string>, deadlines array<bigint>, "
    "reply_cycles array<bigint>, reply_gtins array<string>, first_replies array<bigint>, remembered array<bigint>"
)

STREAM_REQUEST_EXPIRY_SQL = """
select request_id, cycle_id, gtin, requested_at + interval 60 second as expired_at
from issue_requests r
where not exists (select 1 from issue_replies p
                  where p.cycle_id = r.cycle_id and p.request_gtin = r.gtin and p.received_at <= r.requested_at + interval 60 second)
"""


def _events(requests: DataFrame, replies: DataFrame, clock: DataFrame) -> DataFrame:
    """All three streams as (cycle_id, gtin, request_id, at); request_id is null for replies, and cycle_id for the clock."""
    event = lambda df, cycle, gtin, request, at: df.select(cycle.alias("cycle_id"), gtin.alias("gtin"), request.alias("request_id"), F.col(at).cast("timestamp").alias("at"))
    none = F.lit(None).cast("long")
    return (
        event(requests, F.col("cycle_id"), F.col("gtin"), F.col("request_id"), "requested_at")
        .unionByName(event(replies, F.col("cycle_id"), F.col("request_gtin"), none, "received_at"))
        .unionByName(event(clock, none, F.lit(None).cast("string"), none, "known_until"))
    )


def _passed(micros: int) -> int:
    """The first millisecond after a time."""
    return micros // 1000 + 1


def expired_requests(events: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Requests without a reply up to ``timeout_seconds`` after them, each once.

    A reply that comes before its request is remembered for ``lateness_seconds``.
    """
    timeout, kept = timeout_seconds * 1_000_000, lateness_seconds * 1_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else [[]] * 8
        waiting = list(zip(*held[:4]))
        replies = {(cycle, gtin): (first, until) for cycle, gtin, first, until in zip(*held[4:])}
        for rows in () if state.hasTimedOut else batches:
            for kind, request, cycle, gtin, at in zip(*(rows[c].tolist() for c in ("kind", "request_id", "cycle_id", "gtin", "micros"))):
                if kind == "request":
                    waiting.append((request, cycle, gtin, at + timeout))
                elif kind == "reply":
                    first, until = replies.get((cycle, gtin), (at, at))
                    replies[cycle, gtin] = min(first, at), max(until, at + kept)

        now, unanswered, over = state.getCurrentWatermarkMs(), [], []
        for request in waiting:
            _, cycle, gtin, deadline = request
            if reply := replies.get((cycle, gtin)):
                replies[cycle, gtin] = reply[0], max(reply[1], deadline - timeout + kept)
            if reply is None or reply[0] > deadline:
                (over if _passed(deadline) < now else unanswered).append(request)
        replies = {product: reply for product, reply in replies.items() if _passed(reply[1]) >= now}

        if unanswered or replies:
            columns = lambda rows: [list(c) for c in zip(*rows)] or [[]] * 4
            state.update((*columns(unanswered), *columns((*product, *reply) for product, reply in replies.items())))
            wake = min(r[3] for r in unanswered) if unanswered else max(until for _, until in replies.values())
            state.setTimeoutTimestamp(max(_passed(wake), now + 1))
        elif state.exists:
            state.remove()
        if over:
            yield pd.DataFrame(over, columns=["request_id", "cycle_id", "gtin", "deadline"])

    # Ids are filled in where an event has none, as pandas would turn a column with nulls into floats.
    known = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    kind = F.when(F.col("cycle_id").isNull(), "clock").when(F.col("request_id").isNull(), "reply").otherwise("request")
    group = F.pmod(F.xxhash64("cycle_id", "gtin"), F.lit(GROUPS))
    keyed = events.withWatermark("at", f"{lateness_seconds} seconds").select(
        group.alias("group"), kind.alias("kind"), known("request_id"), known("cycle_id"), "gtin", F.unix_micros("at").alias("micros"), "at"
    ).groupBy("group")
    found = keyed.applyInPandasWithState(follow, "request_id bigint, cycle_id bigint, gtin string, deadline bigint", STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("request_id", "cycle_id", "gtin", F.timestamp_micros("deadline").cast("timestamp_ntz").alias("expired_at"))


def set_clock(spark: SparkSession, paths: StreamPaths, known_until) -> None:
    """Tell the stream that all events up to a time have arrived; requests whose deadline has passed by then can expire."""
    clock = spark.createDataFrame([(known_until,)], CLOCK)
    clock.write.mode("append").parquet(paths.sink("clock"))


def run_request_expiry(spark: SparkSession, source_dir: str, paths: StreamPaths | None = None, available_now: bool = True, max_files: int | None = None, **limits: int):
    """Start the stream over the requests and replies in ``source_dir``; returns its streaming query in a list."""
    paths = paths or default_paths(spark, source_dir, "request_expiry")
    if not Warehouse(spark, paths.sink("clock")).exists():
        spark.createDataFrame([], CLOCK).write.parquet(paths.sink("clock"))
    reader = lambda schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files or 1000)
    requests = reader(schemas.ISSUE_REQUESTS).parquet(f"{source_dir}/issue_requests*.parquet")
    events = _events(requests, read_reply_stream(spark, source_dir, "issue_replies", max_files), reader(CLOCK).parquet(paths.sink("clock")))
    return [_run(expired_requests(events, **limits), "expired", paths, available_now)]


def expired(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every request that the stream has expired."""
    return _read_sink(spark, paths, "expired", EXPIRED)


def stream_request_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Stream both tables to their end, then let the clock pass the last deadline."""
    paths = default_paths(spark, base, "request_expiry")
    await_all(run_request_expiry(spark, base, paths))
    t = Tables(spark, base)
    last = F.greatest(*(F.lit(df.agg(F.max(at)).first()[0]).cast("timestamp") for df, at in ((t.issue_requests, "requested_at"), (t.raw("issue_replies"), "received_at"))))
    over = spark.range(1).select(last + F.make_dt_interval(secs=F.lit(2 * (TIMEOUT_SECONDS + LATENESS_SECONDS)))).first()[0]
    done = Warehouse(spark, paths.sink("clock")).read().agg(F.max("known_until")).first()[0]
    if over is not None and (done is None or done < over):
        set_clock(spark, paths, over)
        await_all(run_request_expiry(spark, base, paths))
    return expired(spark, paths)
