"""Exchange analytics over requests, replies and acknowledgements.

A cycle is one exchange pass; cycle n starts at ``CYCLE_EPOCH + (n - 1) *
CYCLE_SECONDS``. A request's replies are those of the same cycle whose
``request_gtin`` equals the requested gtin exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.replies import OK, with_parsed_body
from tessera.operators.sql_fragments import ISSUE_DECODED, UPLOAD_DECODED

# Start of cycle 1 and the spacing of cycles.
CYCLE_EPOCH = dt.datetime(2023, 1, 1, 0, 0, 0)
CYCLE_SECONDS = 5
LATE_LIMIT_SECONDS = 60
QUANTILE_ACCURACY = 10000

UNANSWERED_REQUESTS_SQL = """
select r.request_id, r.cycle_id, r.gtin, r.qty, r.requested_at
from issue_requests r
where not exists (select 1 from issue_replies p where p.cycle_id = r.cycle_id and p.request_gtin = r.gtin)
"""

LATE_REPLIES_SQL = """
with r as (
  select distinct 'issue' as phase, reply_id, cycle_id, request_gtin, received_at from issue_replies
  union all
  select distinct 'upload', reply_id, cycle_id, request_gtin, received_at from upload_replies
), d as (
  select phase, reply_id, cycle_id, request_gtin,
    date_diff('microsecond', timestamp '2023-01-01 00:00:00' + (cycle_id - 1) * interval 5 second, received_at) / 1e6 as delay_seconds
  from r
)
select * from d where delay_seconds > 60
"""


def cycle_start(cycle_id: Column) -> Column:
    """Wall-clock start of a cycle."""
    return F.lit(CYCLE_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), ((cycle_id - 1) * CYCLE_SECONDS).cast("decimal(18,6)")
    )


def cycle_at(moment: dt.datetime) -> int:
    """The cycle that runs at a moment."""
    return (moment - CYCLE_EPOCH) // dt.timedelta(seconds=CYCLE_SECONDS) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def with_phase(issue_replies: DataFrame, upload_replies: DataFrame) -> DataFrame:
    return issue_replies.withColumn("phase", F.lit("issue")).unionByName(
        upload_replies.withColumn("phase", F.lit("upload"))
    )


def late_replies(issue_replies: DataFrame, upload_replies: DataFrame, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """Replies received more than ``limit_seconds`` after their cycle began."""
    both = with_phase(issue_replies, upload_replies)
    delay = seconds_between(cycle_start(F.col("cycle_id")), F.col("received_at"))
    return both.select("phase", "reply_id", "cycle_id", "request_gtin", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > limit_seconds
    )


def _first_reply(replies: DataFrame) -> DataFrame:
    """Earliest arrival per (cycle_id, request_gtin): pre-aggregated before any join."""
    return replies.groupBy("cycle_id", F.col("request_gtin").alias("gtin")).agg(
        F.min("received_at").alias("first_received_at"),
        F.countDistinct("reply_id").alias("n_replies"),
    )


def unanswered_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests with no reply of the same cycle and exactly the same gtin (errors count as replies)."""
    answered = replies.select("cycle_id", F.col("request_gtin").alias("gtin"))
    return requests.join(answered, ["cycle_id", "gtin"], "left_anti").select(
        "request_id", "cycle_id", "gtin", "qty", "requested_at"
    )


def open_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """gtins whose latest request has no reply yet; they must not be asked for again."""
    latest = requests.groupBy("gtin").agg(F.max_by("cycle_id", "request_id").alias("cycle_id"))
    answered = replies.select("cycle_id", F.col("request_gtin").alias("gtin"))
    return latest.join(answered, ["cycle_id", "gtin"], "left_anti").select("gtin")


def reply_latency_quantiles(requests: DataFrame, replies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per request day: answered requests and approximate p50 / p95 / p99 latency in seconds."""
    answered = requests.join(_first_reply(replies), ["cycle_id", "gtin"])
    latency = seconds_between(F.col("requested_at"), F.col("first_received_at"))
    q = F.percentile_approx(latency, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return answered.groupBy(F.to_date("requested_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def request_fulfilment(requests: DataFrame, replies: DataFrame, resolved_marks: DataFrame) -> DataFrame:
    """Per request: replies received, usable codes delivered and a status.

    status: unanswered (no reply), failed (no reply has a valid body), else
    short / full / over as the usable codes fall below, meet or exceed qty.
    """
    valid = with_parsed_body(replies.select("reply_id", "cycle_id", "request_gtin", "body")).select(
        "reply_id", "cycle_id", "request_gtin", (F.col("status") == OK).alias("_valid")
    )
    usable = resolved_marks.groupBy("reply_id").agg(F.count(F.lit(1)).alias("_n_valid"))
    per_key = (
        valid.join(usable, "reply_id", "left")
        .groupBy("cycle_id", F.col("request_gtin").alias("gtin"))
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.max(F.col("_valid").cast("int")).alias("_any_valid"),
            F.coalesce(F.sum("_n_valid"), F.lit(0)).alias("n_valid"),
        )
    )
    joined = requests.join(per_key, ["cycle_id", "gtin"], "left")
    n_replies = F.coalesce("n_replies", F.lit(0)).cast("long")
    n_valid = F.coalesce("n_valid", F.lit(0)).cast("long")
    status = (
        F.when(n_replies == 0, "unanswered")
        .when(F.col("_any_valid") == 0, "failed")
        .when(n_valid < F.col("qty"), "short")
        .when(n_valid == F.col("qty"), "full")
        .otherwise("over")
    )
    return joined.select(
        "request_id", "cycle_id", "gtin", "qty", n_replies.alias("n_replies"), n_valid.alias("n_valid"), status.alias("status")
    )


def daily_exchange_volume(requests: DataFrame, issued: DataFrame, acks: DataFrame) -> DataFrame:
    """Codes requested, issued, accepted and refused per UTC day.

    ``issued`` holds appended codes with their reply's ``received_at``;
    ``acks`` holds split acks with ``accepted`` and ``received_at``.
    """
    zero = F.lit(0).cast("long")
    parts = [
        requests.select(F.to_date("requested_at").alias("day"), F.col("qty").alias("r"), zero.alias("i"), zero.alias("a"), zero.alias("f")),
        issued.select(F.to_date("received_at").alias("day"), zero.alias("r"), F.lit(1).cast("long").alias("i"), zero.alias("a"), zero.alias("f")),
        acks.select(
            F.to_date("received_at").alias("day"),
            zero.alias("r"),
            zero.alias("i"),
            F.col("accepted").cast("long").alias("a"),
            (~F.col("accepted")).cast("long").alias("f"),
        ),
    ]
    events = parts[0].unionByName(parts[1]).unionByName(parts[2])
    daily = events.groupBy("day").agg(
        F.sum("r").alias("n_requested"), F.sum("i").alias("n_issued"), F.sum("a").alias("n_accepted"), F.sum("f").alias("n_refused")
    )
    return daily.where("n_requested > 0 or n_issued > 0 or n_accepted > 0 or n_refused > 0")


def exchange_log(issue_outcomes: DataFrame, upload_outcomes: DataFrame) -> DataFrame:
    """Per (cycle_id, phase, request_gtin, outcome): how many replies and marks ended there.

    Inputs are the one-pass outcome frames of the intake and the reconcile:
    failed replies carry transport_error or bad_json, elements their mark
    outcome; a resolved issued mark is logged as appended.
    """
    def rows(outcomes, phase):
        outcome = F.when(F.col("outcome") == "resolved", F.lit("appended")).otherwise(F.col("outcome"))
        return outcomes.where(F.col("outcome").isNotNull()).select(
            "cycle_id", F.lit(phase).alias("phase"), "request_gtin", outcome.alias("outcome")
        )

    both = rows(issue_outcomes, "issue").unionByName(rows(upload_outcomes, "upload"))
    return both.groupBy("cycle_id", "phase", "request_gtin", "outcome").agg(F.count(F.lit(1)).alias("n"))


def reply_outcomes(issue_replies: DataFrame, upload_replies: DataFrame) -> DataFrame:
    """Each reply with phase, outcome (transport_error / bad_json / ok) and arrival time."""
    both = with_phase(issue_replies, upload_replies).select("phase", "reply_id", "received_at", "body")
    return with_parsed_body(both).select("phase", "reply_id", "received_at", F.col("status").alias("outcome"))


def hourly_reply_outcomes(outcomes: DataFrame) -> DataFrame:
    """Replies per hour-aligned window, phase and outcome."""
    return (
        outcomes.groupBy(F.window("received_at", "1 hour").alias("w"), "phase", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "phase", "outcome", "n"
        )
    )


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

REQUEST_FULFILMENT_SQL = ISSUE_DECODED + """,
res as (select reply_id, count(*) as n from i_out where outcome = 'appended' group by reply_id),
per as (select st.cycle_id, st.request_gtin as gtin, count(*) as n_replies,
               max(case when st.status = 'ok' then 1 else 0 end) as any_valid, coalesce(sum(res.n), 0) as n_valid
        from i_st st left join res on res.reply_id = st.reply_id group by 1, 2)
select r.request_id, r.cycle_id, r.gtin, r.qty, coalesce(per.n_replies, 0) as n_replies,
       cast(coalesce(per.n_valid, 0) as bigint) as n_valid,
       case when per.n_replies is null then 'unanswered' when per.any_valid = 0 then 'failed'
            when coalesce(per.n_valid, 0) < r.qty then 'short' when per.n_valid = r.qty then 'full' else 'over' end as status
from issue_requests r left join per on per.cycle_id = r.cycle_id and per.gtin = r.gtin
"""
DAILY_EXCHANGE_VOLUME_SQL = ISSUE_DECODED + "," + UPLOAD_DECODED + """,
ev as (
  select cast(requested_at as date) as day, qty as rq, 0 as iss, 0 as acc, 0 as ref from issue_requests
  union all select cast(received_at as date), 0, 1, 0, 0 from i_out where outcome = 'appended'
  union all select cast(received_at as date), 0, 0, case when result = 'ok' then 1 else 0 end,
                   case when result = 'ok' then 0 else 1 end
            from u_el where has_code and has_result
)
select day, cast(sum(rq) as bigint) as n_requested, cast(sum(iss) as bigint) as n_issued,
       cast(sum(acc) as bigint) as n_accepted, cast(sum(ref) as bigint) as n_refused
from ev group by day
having sum(rq) > 0 or sum(iss) > 0 or sum(acc) > 0 or sum(ref) > 0
"""
EXCHANGE_LOG_SQL = ISSUE_DECODED + "," + UPLOAD_DECODED + """,
rows as (
  select cycle_id, 'issue' as phase, request_gtin, status as outcome from i_st where status <> 'ok'
  union all select cycle_id, 'issue', request_gtin, outcome from i_out
  union all select cycle_id, 'upload', request_gtin, status from u_st where status <> 'ok'
  union all select cycle_id, 'upload', request_gtin, outcome from u_out
)
select cycle_id, phase, request_gtin, outcome, count(*) as n from rows group by all
"""
