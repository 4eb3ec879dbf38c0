"""Reconcile: gateway acknowledgements of uploads -> stamps in the ledger.

An acknowledgement (ack) names a code and a result. Only the exact result text
``ok`` accepts; anything else ('OK', 'ok ', 'error', ...) is a refusal and is
never decoded. An accepted ack is decoded, routed to the product named in the
mark, and stamps *every* ledger row with that (good_id, serial, crypto),
whatever its state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.replies import OK
from tessera.operators.goods import ensure_unique_gtin, resolve_gtin
from tessera.functions.marks import MISSING_FIELD
from tessera.operators.intake import decode_codes, explode_marks, parse_replies, reply_elements, reply_rejects
from tessera.operators.sql_fragments import ACCEPTED_ACKS, ALL_ACK_MATCHES, UPLOAD_DECODED, VALID_PENDING, replies_cte

ACCEPTED_RESULT = "ok"
UNMATCHED_ACK = "unmatched_ack"
UNKNOWN_GTIN = "unknown_gtin"
# Element outcomes that count as rejected marks of a reply.
REJECT_OUTCOMES = (MISSING_FIELD, "bad_base64", "bad_utf8", "bad_layout", UNKNOWN_GTIN, UNMATCHED_ACK)


def parse_ack_replies(replies: DataFrame) -> DataFrame:
    """One row per ack element of a valid reply having both ``code`` and ``result``."""
    elements = explode_marks(parse_replies(replies), ["reply_id", "cycle_id", "request_gtin", "received_at"])
    both = F.map_contains_key("mark", "code") & F.map_contains_key("mark", "result")
    return elements.where(both).select(
        "reply_id",
        "cycle_id",
        "request_gtin",
        "pos",
        F.col("mark")["code"].alias("code"),
        F.col("mark")["result"].alias("result"),
        "received_at",
    )


def ack_reply_rejects(replies: DataFrame) -> DataFrame:
    """Acks that failed in transport, are not valid, or lack ``code`` or ``result``."""
    parsed = parse_replies(replies)
    return reply_rejects(parsed, explode_marks(parsed, ["reply_id"]), ["code", "result"])


def split_acks(acks: DataFrame) -> DataFrame:
    """Add ``accepted``: true only for the exact two-character result ``ok``."""
    return acks.withColumn("accepted", F.col("result") == F.lit(ACCEPTED_RESULT))


def _decoded_resolved(acks: DataFrame, goods: DataFrame) -> DataFrame:
    ensure_unique_gtin(goods)
    return resolve_gtin(decode_codes(acks), goods)


MARK_KEY = ["good_id", "serial", "crypto"]


def _ledger_keys(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("good_id").isNotNull()).select("code_id", *MARK_KEY)


def left_join_marks(acks: DataFrame, ledger: DataFrame, matchable) -> DataFrame:
    """Left join acks to ledger rows on the mark key; only ``matchable`` acks can match.

    The other acks (refused, incomplete or undecodable) mostly have NULL key
    parts, and NULL keys all hash to one shuffle partition. Each of them gets
    a salt of its own (a hash of reply_id and pos) as an extra key column, and
    every ledger row gets salt 0, so they spread over all partitions and still
    match nothing. The ledger's 0 is written as ``good_id - good_id`` (good_id
    is never NULL there): a literal would be folded into a filter after the
    join and drop out of the shuffle key.
    """
    salt = F.when(matchable, F.lit(0).cast("long")).otherwise(F.xxhash64("reply_id", "pos"))
    left = acks.withColumn("_salt", salt)
    right = ledger.withColumn("_salt", (F.col("good_id") - F.col("good_id")).cast("long"))
    return left.join(right, ["_salt", *MARK_KEY], "left").drop("_salt")


def match_to_ledger(acks: DataFrame, goods: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matches, all decoded acks): matches hold one row per (ack, ledger code_id).

    The join key is (good_id, serial, crypto), so a busy product spreads over
    many keys; a key repeated in the ledger matches each of its code_ids. ``codes`` may
    hold copies: they are dropped among the few rows that match, not from the whole ledger.
    """
    decoded = _decoded_resolved(acks, goods)
    matches = decoded.where(F.col("reason").isNull() & F.col("good_id").isNotNull()).join(
        _ledger_keys(codes), ["good_id", "serial", "crypto"]
    )
    return matches.distinct(), decoded


def accepted_marks(split: DataFrame, goods: DataFrame) -> DataFrame:
    """Marks of accepted acks that decode and name a known product, in the ledger or not."""
    decoded = _decoded_resolved(split.where("accepted"), goods)
    return decoded.where(F.col("reason").isNull() & F.col("good_id").isNotNull()).select("reply_id", "pos", *MARK_KEY)


def match_acks(split: DataFrame, goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Ledger rows each accepted ack refers to: one row per (reply_id, pos, code_id)."""
    matches, _ = match_to_ledger(split.where("accepted"), goods, codes)
    return matches.select("reply_id", "pos", "code_id", "good_id")


def unmatched_acks(split: DataFrame, goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Accepted acks that stamp nothing: decode reason, unknown_gtin or unmatched_ack."""
    decoded = _decoded_resolved(split.where("accepted"), goods)
    keys = _ledger_keys(codes).select(*MARK_KEY).distinct().withColumn("_hit", F.lit(True))
    joined = left_join_marks(decoded, keys, F.col("reason").isNull() & F.col("good_id").isNotNull())
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("good_id").isNull(), UNKNOWN_GTIN)
        .when(F.col("_hit").isNull(), UNMATCHED_ACK)
    )
    return joined.select("reply_id", "pos", "code", reason.alias("reason")).where(F.col("reason").isNotNull())


def stamp_uploaded(codes: DataFrame, matched: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The ledger with ``sended_to_gate = as_of`` on every matched code_id.

    Earlier stamps are overwritten; the matched ids are made distinct first, so
    repeated acks never add rows. Stamping twice with the same ``as_of`` gives
    the same ledger.
    """
    hits = matched.select("code_id").distinct().withColumn("_hit", F.lit(True))
    stamped = codes.join(hits, "code_id", "left")
    return stamped.select(
        "code_id",
        "good_id",
        "serial",
        "crypto",
        "loaded_from_gate",
        "sended_to_aw",
        "prod_date",
        "codetype",
        F.when(F.col("_hit"), F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("sended_to_gate")).alias(
            "sended_to_gate"
        ),
    )


def stamp_overwrites(matched: DataFrame, codes: DataFrame) -> DataFrame:
    """Matched acks whose ledger row is already reported; its stamp will be overwritten."""
    stamped = codes.where(F.col("sended_to_gate").isNotNull()).select(
        "code_id", F.col("sended_to_gate").alias("previous_stamp")
    )
    return matched.join(stamped, "code_id").select("reply_id", "pos", "code_id", "good_id", "previous_stamp")


def ack_result_summary(acks: DataFrame) -> DataFrame:
    """Acks per (request_gtin, exact result text), with whether that text accepts."""
    return acks.groupBy("request_gtin", "result").agg(F.count(F.lit(1)).alias("n")).select(
        "request_gtin", "result", (F.col("result") == ACCEPTED_RESULT).alias("accepted"), "n"
    )


def refused_codes(split: DataFrame, goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Ledger codes matched by at least one refusal and by no accepted ack.

    Refusals are decoded and matched like accepted acks (unmatched ones are
    ignored). ``last_result`` is the result of the latest refusal by
    received_at; among ties the smallest text.
    """
    matches, _ = match_to_ledger(split, goods, codes)
    refused = ~F.col("accepted")
    # Smallest (-received_at, result) = latest refusal, then smallest text.
    newest_first = F.expr("timestampdiff(MICROSECOND, received_at, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    per_code = matches.groupBy("code_id", "good_id").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("_n_accepted"),
        F.count(F.when(refused, 1)).alias("n_refusals"),
        F.min(F.when(refused, F.struct(newest_first.alias("t"), F.col("result").alias("r")))).alias("_last"),
    )
    return per_code.where((F.col("_n_accepted") == 0) & (F.col("n_refusals") > 0)).select(
        "code_id", "good_id", "n_refusals", F.col("_last.r").alias("last_result")
    )


def stuck_products(valid: DataFrame, refused: DataFrame) -> DataFrame:
    """Products whose every valid pending code is refused-only, so uploads cannot progress."""
    flagged = valid.join(refused.select("code_id", F.lit(True).alias("_refused")), "code_id", "left")
    per_product = flagged.groupBy("good_id", "gtin").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count(F.when(F.col("_refused").isNull(), 1)).alias("_open"),
    )
    return per_product.where("_open = 0").select("good_id", "gtin", "n_pending")


def matched_codes(outcomes: DataFrame, codes: DataFrame) -> DataFrame:
    """(reply_id, pos, code_id, good_id) for every accepted ack and each ledger row holding its mark."""
    accepted = outcomes.where(F.col("outcome") == "accepted").select("reply_id", "pos", "good_id", "serial", "crypto")
    return accepted.join(_ledger_keys(codes), ["good_id", "serial", "crypto"]).select("reply_id", "pos", "code_id", "good_id")


def reconcile_summary(outcomes: DataFrame) -> DataFrame:
    """One row per reply from :func:`ack_outcomes`, in one aggregation.

    n_stamped counts distinct ledger codes: each distinct mark key the reply
    accepted contributes the number of ledger rows holding it (keys never share
    a code), taken from a per-reply set bounded by the reply's marks.
    """
    matched_key = F.when(
        F.col("outcome") == "accepted", F.struct("good_id", "serial", "crypto", F.col("n_codes"))
    )
    per_reply = outcomes.groupBy("reply_id", "request_gtin", F.col("status").alias("outcome")).agg(
        F.count("pos").alias("n_acks"),
        F.count(F.when(F.col("complete") & F.col("accepted"), 1)).alias("n_accepted"),
        F.count(F.when(F.col("complete") & ~F.col("accepted"), 1)).alias("n_refused"),
        F.count(F.when(F.col("pos").isNotNull() & F.col("outcome").isin(*REJECT_OUTCOMES), 1)).alias("n_rejected"),
        F.collect_set(matched_key).alias("_keys"),
    )
    n_stamped = F.aggregate("_keys", F.lit(0).cast("long"), lambda acc, k: acc + k["n_codes"])
    return per_reply.select(
        "reply_id", "request_gtin", "outcome", "n_acks", "n_accepted", "n_refused",
        n_stamped.alias("n_stamped"), "n_rejected",
    )


def decoded_acks(replies: DataFrame, goods: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every ack reply as rows of one pass, decoded: one per element, or one with NULL ``pos``."""
    keep = keep or ["reply_id", "cycle_id", "request_gtin", "received_at", "error"]
    rows = reply_elements(replies, keep)
    complete = F.coalesce(F.map_contains_key("mark", "code") & F.map_contains_key("mark", "result"), F.lit(False))
    acks = rows.select(
        *keep, "status", "pos",
        complete.alias("complete"),
        F.col("mark")["result"].alias("result"),
        (complete & (F.col("mark")["result"] == ACCEPTED_RESULT)).alias("accepted"),
        F.when(complete & (F.col("mark")["result"] == ACCEPTED_RESULT), F.col("mark")["code"]).alias("code"),
        F.when(F.col("pos").isNotNull() & ~F.map_contains_key("mark", "code"), F.lit("code"))
        .when(F.col("pos").isNotNull() & ~F.map_contains_key("mark", "result"), F.lit("result"))
        .alias("missing_key"),
    )
    ensure_unique_gtin(goods)
    return resolve_gtin(decode_codes(acks), goods)


def _names_a_mark() -> Column:
    return F.col("accepted") & F.col("reason").isNull() & F.col("good_id").isNotNull()


def named_codes(acks: DataFrame, codes: DataFrame) -> DataFrame:
    """Ledger codes (code_id and mark) whose mark one of the :func:`decoded_acks` accepts.

    The marks of a few acks are broadcast to the ledger, which is then not shuffled. ``codes``
    may hold copies: they are dropped among the rows found.
    """
    marks = acks.where(_names_a_mark()).select(*MARK_KEY).distinct()
    return _ledger_keys(codes).join(marks, MARK_KEY, "left_semi").select("code_id", *MARK_KEY).distinct()


def codes_per_mark(codes: DataFrame) -> DataFrame:
    """How many ledger codes hold each mark."""
    return _ledger_keys(codes).groupBy(*MARK_KEY).agg(F.count(F.lit(1)).alias("n_codes"))


def judged_acks(acks: DataFrame, holders: DataFrame) -> DataFrame:
    """The :func:`decoded_acks` with an ``outcome``, given the ledger's rows by mark.

    ``outcome`` per element: missing_field, refused, a decode reason,
    unknown_gtin, unmatched_ack, or accepted (``holders`` has its mark); for a
    reply without elements it is its failure status (NULL when valid). An
    ack is repeated for each of the ``holders`` of its mark.
    """
    joined = left_join_marks(acks, holders.withColumn("_held", F.lit(True)), _names_a_mark())
    outcome = (
        F.when(F.col("pos").isNull(), F.when(F.col("status") != "ok", F.col("status")))
        .when(~F.col("complete"), F.lit(MISSING_FIELD))
        .when(~F.col("accepted"), F.lit("refused"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("good_id").isNull(), F.lit(UNKNOWN_GTIN))
        .when(F.col("_held").isNull(), F.lit(UNMATCHED_ACK))
        .otherwise(F.lit("accepted"))
    )
    return joined.withColumn("outcome", outcome).drop("_held")


def ack_outcomes(replies: DataFrame, goods: DataFrame, codes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every ack reply decoded and judged in one pass over replies and ledger, with ``n_codes`` for each mark.

    To apply a few replies to a large ledger, write their :func:`decoded_acks` and judge those by their :func:`named_codes`.
    """
    return judged_acks(decoded_acks(replies, goods, keep), codes_per_mark(codes))


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

PARSE_ACK_REPLIES_SQL = "with " + replies_cte("upload_replies") + """
select reply_id, cycle_id, request_gtin, pos, code, result from el where has_code and has_result
"""
ACK_REPLY_REJECTS_SQL = "with " + replies_cte("upload_replies") + """
select reply_id, 0 as pos, status as reason, case when status = 'transport_error' then error end as detail
from st where status <> 'ok'
union all
select reply_id, pos, 'missing_field', case when not has_code then 'code' else 'result' end
from el where not (has_code and has_result)
"""
SPLIT_ACKS_SQL = "with " + replies_cte("upload_replies") + """
select reply_id, pos, result, result = 'ok' as accepted from el where has_code and has_result
"""
ACK_RESULT_SUMMARY_SQL = "with " + replies_cte("upload_replies") + """
select request_gtin, result, result = 'ok' as accepted, count(*) as n
from el where has_code and has_result group by request_gtin, result
"""
MATCH_ACKS_SQL = ACCEPTED_ACKS + """
select rd.reply_id, rd.pos, l.code_id, l.good_id
from rd join ledger l on l.good_id = rd.good_id and l.serial = rd.serial and l.crypto = rd.crypto
where rd.reason is null
"""
UNMATCHED_ACKS_SQL = ACCEPTED_ACKS + """
select reply_id, pos, code,
  case when reason is not null then reason when good_id is null then 'unknown_gtin' else 'unmatched_ack' end as reason
from rd
where reason is not null or good_id is null
   or not exists (select 1 from ledger l where l.good_id = rd.good_id and l.serial = rd.serial and l.crypto = rd.crypto)
"""
STAMP_UPLOADED_SQL = MATCH_ACKS_SQL.replace(
    "\nselect rd.reply_id, rd.pos, l.code_id, l.good_id", ", m as (select distinct l.code_id", 1
).rstrip() + """)
select c.code_id, c.good_id, c.serial, c.crypto, c.loaded_from_gate, c.sended_to_aw, c.prod_date, c.codetype,
       case when m.code_id is not null then timestamp '2024-07-01 00:00:00' else c.sended_to_gate end as sended_to_gate
from (select distinct * from codes) c left join m on m.code_id = c.code_id
"""
RECONCILE_ACKS_SQL = "with " + UPLOAD_DECODED + """,
per as (select reply_id, count(*) as n_acks,
               count(*) filter (where has_code and has_result and result = 'ok') as n_accepted,
               count(*) filter (where has_code and has_result and result <> 'ok') as n_refused
        from u_el group by reply_id),
stamped as (select reply_id, count(distinct code_id) as n_stamped from u_match group by reply_id),
rej as (select reply_id, count(*) as n_rejected from u_out
        where outcome in ('missing_field', 'bad_base64', 'bad_utf8', 'bad_layout', 'unknown_gtin', 'unmatched_ack')
        group by reply_id)
select st.reply_id, st.request_gtin, st.status as outcome,
       coalesce(per.n_acks, 0) as n_acks, coalesce(per.n_accepted, 0) as n_accepted,
       coalesce(per.n_refused, 0) as n_refused, coalesce(stamped.n_stamped, 0) as n_stamped,
       coalesce(rej.n_rejected, 0) as n_rejected
from u_st st left join per on per.reply_id = st.reply_id left join stamped on stamped.reply_id = st.reply_id
left join rej on rej.reply_id = st.reply_id
"""
STAMP_OVERWRITES_SQL = "with " + UPLOAD_DECODED + """
select reply_id, pos, code_id, good_id, sended_to_gate as previous_stamp from u_match where sended_to_gate is not null
"""
REFUSED_CODES_SQL = "with " + ALL_ACK_MATCHES + """
select code_id, good_id, n_refusals, last_result from refused
"""
STUCK_PRODUCTS_SQL = "with " + ALL_ACK_MATCHES + "," + VALID_PENDING + """
select v.good_id, v.gtin, count(*) as n_pending
from valid v left join refused r on r.code_id = v.code_id
group by v.good_id, v.gtin having count(*) = count(r.code_id)
"""
