"""Gateway fan-out: one call per planned request or upload payload, run in tasks.

The transport is supplied by the caller, so the jobs never build URLs or hold
credentials. It is a picklable object with two methods:

* ``issue(gtin, limit, cycle_id) -> str`` - ask for ``limit`` new codes for a
  product and return the raw reply body;
* ``upload(gtin, body, cycle_id) -> str`` - post one upload document and
  return the raw acknowledgement body.

A call that raises is recorded as a reply with a NULL body and the error text
(``transport_error``); the other products proceed. ``(cycle_id, gtin)`` is
passed along so a gateway can treat a repeated call as the same request.

Calls have side effects, so callers write the returned inbox once and read it
back rather than recomputing it (speculative execution is turned off by
:func:`tessera.session.build_session`). Requests are spread over ``slices``
tasks; each task makes its calls one after another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INBOX_SCHEMA = "cycle_id bigint, request_gtin string, body string, error string, received_at timestamp_ntz"


class Transport(Protocol):
    def issue(self, gtin: str, limit: int, cycle_id: int) -> str: ...

    def upload(self, gtin: str, body: str, cycle_id: int) -> str: ...


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _call_all(batches: Iterator[pd.DataFrame], call) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            try:
                body, error = call(row), None
            except Exception as exc:  # the transport's failure is data: one transport_error row
                body, error = None, f"{type(exc).__name__}: {exc}"
            out.append((int(row.cycle_id), row.gtin, body, error, _now()))
        yield pd.DataFrame(out, columns=["cycle_id", "request_gtin", "body", "error", "received_at"])


def fetch_marks(requests: DataFrame, transport: Transport, slices: int | None = None) -> DataFrame:
    """Call ``transport.issue`` once per row of (cycle_id, gtin, request_qty); return the inbox."""
    rows = requests.select(F.col("cycle_id").cast("long"), "gtin", F.col("request_qty").cast("long"))
    if slices:
        rows = rows.repartition(slices)

    def run(batches):
        return _call_all(batches, lambda r: transport.issue(r.gtin, int(r.request_qty), int(r.cycle_id)))

    return rows.mapInPandas(run, INBOX_SCHEMA)


def send_payloads(payloads: DataFrame, transport: Transport, slices: int | None = None) -> DataFrame:
    """Call ``transport.upload`` once per payload row (cycle_id, gtin, body); return the inbox."""
    rows = payloads.select(F.col("cycle_id").cast("long"), "gtin", "body")
    if slices:
        rows = rows.repartition(slices)

    def run(batches):
        return _call_all(batches, lambda r: transport.upload(r.gtin, r.body, int(r.cycle_id)))

    return rows.mapInPandas(run, INBOX_SCHEMA)


def answers_to(requests: DataFrame, answers: DataFrame, phase: str) -> DataFrame:
    """The answers that a table holds for requests or payloads, by phase, cycle and product number."""
    asked = requests.select(F.col("cycle_id").cast("long"), F.col("gtin").alias("request_gtin"))
    return answers.where(F.col("phase") == phase).drop("phase").join(asked, ["cycle_id", "request_gtin"], "left_semi")


def from_answers(answers: DataFrame, phase: str):
    """A gateway function over a table of answers: requests or payloads in, inbox rows out.

    Requests without an answer give no row.
    """
    return lambda requests: answers_to(requests, answers, phase).drop("answer_id")
