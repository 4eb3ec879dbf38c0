"""Warn as soon as the gateway refuses a product's codes much more often than usual.

Each product has a score that rises with refusals and falls with acceptances (a cumulative sum
test). It has so few values that a stretch of acknowledgements can be summed up by where it
leads from each of them. A busy product is therefore cut into stretches that are followed in
parallel: once to sum them up, and once more from the score they really start with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

RISE, FALL, ALARM = 4, 1, 20
#: Stands for a rise that began before the stretch.
EARLIER = -1
ALARMS = "reply_id bigint, pos int, request_gtin string, raised bigint, since bigint"


def _next(score: int, since: int, refused: bool, at: int) -> tuple[int, int, bool]:
    """The score after one acknowledgement, when it last rose from 0, and whether it raised the alarm."""
    if not refused:
        return max(score - FALL, 0), since, False
    since = at if score == 0 else since
    return (0, since, True) if score + RISE >= ALARM else (score + RISE, since, False)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last product of a stretch, and where its acknowledgements of the last lead from each score."""
    first = product = None
    states: dict[tuple[int, int], list[int]] = {}
    for batch in batches:
        for gtin, refused, at in zip(*(batch.column(name).to_pylist() for name in ("request_gtin", "refused", "micros"))):
            if product is None:
                first, states = gtin, {(score, EARLIER): [score] for score in range(ALARM)}
            elif gtin != product:
                states = {(0, EARLIER): list(range(ALARM))}
            product = gtin
            moved: dict[tuple[int, int], list[int]] = {}
            for (score, since), starts in states.items():
                score, since, _ = _next(score, since, refused, at)
                # A score of 0 forgets its past, so that different starts soon come to the same.
                moved.setdefault((score, since if score else EARLIER), []).extend(starts)
            states = moved
    if product is not None:
        ends = {start: state for state, starts in states.items() for start in starts}
        scores, since = zip(*(ends[start] for start in range(ALARM)))
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "last": product, "scores": scores, "since": since}])


def _starts(stretches: list) -> dict[int, tuple[str, int, int]]:
    """The product, score and time of the last rise with which each stretch begins, if not 0."""
    starts, product, score, since = {}, None, 0, EARLIER
    for row in stretches:
        if row["first"] != product:
            score, since = 0, EARLIER
        elif score:
            starts[row["part"]] = (product, score, since)
        begun = since
        if row["last"] != row["first"]:
            score, begun = 0, EARLIER
        score, since = row["scores"][score], row["since"][score]
        since = begun if since == EARLIER else since
        product = row["last"]
    return starts


def refusal_alarms(acks: DataFrame) -> DataFrame:
    """Alarms of acknowledgements (reply_id, pos, request_gtin, received_at, accepted), taken in that order of time.

    A refusal adds 4 to the product's score, an acceptance takes 1 away, but never below 0. At 20 the
    acknowledgement raises an alarm and the score returns to 0. ``rising_since`` is when
    the score last rose from 0.
    """
    ensure_checkpoint_dir(acks.sparkSession)
    order = ["request_gtin", "micros", "reply_id", "pos"]
    rows = acks.select("request_gtin", "reply_id", "pos", (~F.col("accepted")).alias("refused"), F.unix_micros(F.col("received_at").cast("timestamp")).alias("micros"))
    stretches = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    # One row per partition of the sorted table.
    summed = stretches.mapInArrow(_summaries, "part bigint, first string, last string, scores array<bigint>, since array<bigint>").orderBy("part").collect()
    starts = _starts(summed)

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, score, since = starts.get(TaskContext.get().partitionId(), (None, 0, EARLIER))
        for batch in batches:
            raised = []
            for place, (gtin, refused, at) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("request_gtin", "refused", "micros")))):
                if gtin != product:
                    product, score = gtin, 0
                score, since, alarm = _next(score, since, refused, at)
                if alarm:
                    raised.append((place, since))
            found = batch.take(pa.array([place for place, _ in raised], pa.int64()))
            columns = [found.column(name) for name in ("reply_id", "pos", "request_gtin", "micros")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([since for _, since in raised], pa.int64())], [field.split()[0] for field in ALARMS.split(", ")])

    time = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return stretches.mapInArrow(follow, ALARMS).select("reply_id", "pos", "request_gtin", time("raised").alias("raised_at"), time("since").alias("rising_since"))


def steady_alarm_rate(refusal_share: float) -> float:
    """Alarms per acknowledgement when this share is refused at random: how often alarms are false."""
    moves = np.zeros((ALARM, ALARM))
    alarm = np.zeros(ALARM)
    for score in range(ALARM):
        for refused, chance in ((True, refusal_share), (False, 1 - refusal_share)):
            after, _, raised = _next(score, EARLIER, refused, 0)
            moves[score, after] += chance
            alarm[score] += chance * raised
    # The long-run share of time at each score is the distribution that a move leaves as it is.
    balance = np.vstack([moves.T - np.eye(ALARM), np.ones(ALARM)])
    shares = np.linalg.lstsq(balance, np.append(np.zeros(ALARM), 1), rcond=None)[0]
    return float(shares @ alarm)
