"""Intake of issued codes: gateway replies to code requests -> new ledger rows.

Each reply is validated as a whole (transport failure or invalid JSON rejects
the reply), then flattened to one row per mark with its 1-based position,
decoded, and routed to the product named *inside* the mark. Every step that
refuses a row sends it to a quarantine frame with a reason instead of failing
the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import attach_dense_ids
from tessera.functions.frames import where_flag
from tessera.functions.marks import MISSING_FIELD, with_decoded
from tessera.functions.replies import failed_replies, with_parsed_body
from tessera.operators.goods import ensure_unique_gtin, resolve_gtin
from tessera.operators.sql_fragments import ISSUE_DECODED, decode_cte, replies_cte

RESOLVED = "resolved"
UNKNOWN_GTIN = "unknown_gtin"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Reply-level view: ``status`` (transport_error / bad_json / ok) and ``marks``.

    ``replies`` must hold one row per reply_id. Each body is parsed once.
    """
    return with_parsed_body(replies)


def explode_marks(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per marks element of a valid reply, with 1-based ``pos`` and the element map.

    ``marks`` is NULL for invalid replies, so they yield no element. The
    outer explode plus a filter on its output keeps Spark from inferring a
    filter on ``marks`` that would re-run the parse below the explode.
    """
    exploded = parsed.select(*keep, F.posexplode_outer("marks").alias("_pos0", "mark"))
    return exploded.where(F.col("_pos0").isNotNull()).select(
        *keep, (F.col("_pos0") + 1).cast("int").alias("pos"), "mark"
    )


def reply_elements(replies: DataFrame, keep: list[str]) -> DataFrame:
    """Every reply as at least one row: one per marks element, or one with NULL ``pos``.

    Replies that failed, are invalid, or hold an empty array keep a single row
    with ``pos`` and ``mark`` NULL, so reply-level and mark-level outcomes come
    out of one pass over one parse.
    """
    parsed = parse_replies(replies)
    exploded = parsed.select(*keep, "status", F.posexplode_outer("marks").alias("_pos0", "mark"))
    return exploded.select(*keep, "status", (F.col("_pos0") + 1).cast("int").alias("pos"), "mark")


def issue_outcomes(replies: DataFrame, goods: DataFrame, keep: list[str]) -> DataFrame:
    """Per reply element: ``outcome`` (missing_field, a decode reason, unknown_gtin or
    resolved) with the decoded parts and good_id; rows without an element keep
    the reply status (NULL for a valid reply with no marks)."""
    rows = reply_elements(replies, keep)
    with_code = rows.select(
        *keep, "status", "pos",
        F.when(F.map_contains_key("mark", "code"), F.col("mark")["code"]).alias("code"),
        F.when(F.col("pos").isNotNull() & ~F.map_contains_key("mark", "code"), F.lit("code")).alias("missing_key"),
    )
    ensure_unique_gtin(goods)
    resolved = resolve_gtin(decode_codes(with_code), goods)
    outcome = (
        F.when(F.col("pos").isNull(), F.when(F.col("status") != "ok", F.col("status")))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("good_id").isNull(), UNKNOWN_GTIN)
        .otherwise(RESOLVED)
    )
    return resolved.withColumn("outcome", outcome)


def reply_rejects(parsed: DataFrame, elements: DataFrame, required: list[str]) -> DataFrame:
    """Quarantine rows of a reply table: whole replies (pos 0) and marks missing a key.

    ``detail`` is the transport error text, NULL for bad JSON, or the first
    missing key among ``required``.
    """
    whole = failed_replies(parsed, ["reply_id", "error"]).select(
        "reply_id",
        F.lit(0).alias("pos"),
        F.col("status").alias("reason"),
        F.when(F.col("status") == "transport_error", F.col("error")).alias("detail"),
    )
    missing = None
    for key in reversed(required):
        missing = F.when(~F.map_contains_key("mark", key), F.lit(key)) if missing is None else F.when(
            ~F.map_contains_key("mark", key), F.lit(key)
        ).otherwise(missing)
    per_mark = elements.select(
        "reply_id", "pos", F.lit(MISSING_FIELD).alias("reason"), missing.alias("detail")
    ).where(F.col("detail").isNotNull())
    return whole.unionByName(per_mark)


def parse_issue_replies(replies: DataFrame) -> DataFrame:
    """One row per issued mark of a valid reply that carries a ``code`` key."""
    elements = explode_marks(parse_replies(replies), ["reply_id", "cycle_id", "request_gtin"])
    return elements.where(F.map_contains_key("mark", "code")).select(
        "reply_id", "cycle_id", "request_gtin", "pos", F.col("mark")["code"].alias("code")
    )


def issue_reply_rejects(replies: DataFrame) -> DataFrame:
    """Replies that failed in transport or are not valid, and marks without ``code``."""
    parsed = parse_replies(replies)
    return reply_rejects(parsed, explode_marks(parsed, ["reply_id"]), ["code"])


def decode_codes(marks: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid), ``gtin``, ``serial`` and ``crypto`` from ``code``."""
    return with_decoded(marks)


def decode_marks(marks: DataFrame) -> DataFrame:
    """Valid marks split into gtin, serial and crypto, exactly as in the text."""
    decoded = decode_codes(marks).withColumn("_ok", F.col("reason").isNull())
    return where_flag(decoded, "_ok").select("reply_id", "pos", "gtin", "serial", "crypto")


def decode_mark_rejects(marks: DataFrame) -> DataFrame:
    """Marks that fail decoding, with the first reason (bad_base64, bad_utf8, bad_layout)."""
    decoded = decode_codes(marks).withColumn("_bad", F.col("reason").isNotNull())
    return where_flag(decoded, "_bad").select("reply_id", "pos", "code", "reason")


def resolve_products(decoded: DataFrame, goods: DataFrame) -> DataFrame:
    """Product of each decoded mark, by the gtin inside the mark.

    The requested product and product flags do not matter. Fails with
    :class:`DuplicateGtinError` when two products share a gtin.
    """
    ensure_unique_gtin(goods)
    resolved = resolve_gtin(decoded, goods)
    outcome = F.when(F.col("good_id").isNull(), UNKNOWN_GTIN).otherwise(RESOLVED)
    return resolved.withColumn("outcome", outcome)


def next_code_id(codes: DataFrame) -> int:
    """First free ledger id: one above the largest code_id (1 for an empty ledger)."""
    top = codes.agg(F.max("code_id").alias("m")).collect()[0]["m"]
    return (top or 0) + 1


def append_codes(resolved: DataFrame, codes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New ledger rows for resolved marks: fresh dense code_ids above the ledger, loaded at ``as_of``.

    Repeats of ledger codes and of each other are all kept (the ledger has no
    uniqueness constraint). ids follow (reply_id, pos), so a rerun over the
    same replies assigns the same ids.
    """
    rows = resolved.where(F.col("outcome") == RESOLVED).select("reply_id", "pos", "good_id", "serial", "crypto")
    with_ids = attach_dense_ids(rows, "code_id", next_code_id(codes), ["reply_id", "pos"])
    return with_ids.select(
        "reply_id",
        "pos",
        "code_id",
        "good_id",
        "serial",
        "crypto",
        F.lit(as_of).cast("timestamp_ntz").alias("loaded_from_gate"),
    )


def as_ledger_rows(appended: DataFrame) -> DataFrame:
    """Appended codes in ledger layout; columns the intake does not set are NULL."""
    return appended.select(
        "code_id",
        "good_id",
        "serial",
        "crypto",
        "loaded_from_gate",
        F.lit(None).cast("timestamp_ntz").alias("sended_to_aw"),
        F.lit(None).cast("date").alias("prod_date"),
        F.lit(None).cast("int").alias("codetype"),
        F.lit(None).cast("timestamp_ntz").alias("sended_to_gate"),
    )


REPLY_COLUMNS = ["reply_id", "cycle_id", "request_gtin", "received_at", "error"]
# Element outcomes that are not quarantined: loaded, accepted and refused marks.
NOT_REJECTED = (RESOLVED, "accepted", "refused")


def outcome_rejects(outcomes: DataFrame) -> DataFrame:
    """Quarantine rows from per-element outcomes: failed replies at pos 0, rejected marks by position.

    ``detail`` is the transport error text for transport failures, the first
    missing key for a missing field, else the code as sent.
    """
    return outcomes.where(is_rejected()).select(
        "reply_id", F.coalesce("pos", F.lit(0)).alias("pos"), F.col("outcome").alias("reason"), reject_detail().alias("detail")
    )


def is_rejected():
    """True for an outcome row that goes to quarantine."""
    return F.col("outcome").isNotNull() & ~F.col("outcome").isin(*NOT_REJECTED)


def reject_detail():
    """The quarantine ``detail`` of an outcome row (see :func:`outcome_rejects`)."""
    return (
        F.when(F.col("outcome") == "transport_error", F.col("error"))
        .when(F.col("outcome") == "bad_json", F.lit(None).cast("string"))
        .when(F.col("outcome") == MISSING_FIELD, F.col("missing_key"))
        .otherwise(F.col("code"))
    )


def ingest_summary(outcomes: DataFrame) -> DataFrame:
    """One row per reply from :func:`issue_outcomes`: outcome, marks, appended and rejected."""
    per_reply = outcomes.groupBy("reply_id", "cycle_id", "request_gtin", F.col("status").alias("outcome")).agg(
        F.count("pos").alias("n_marks"),
        F.count(F.when(F.col("outcome") == RESOLVED, 1)).alias("n_appended"),
    )
    return per_reply.select(
        "reply_id",
        "cycle_id",
        "request_gtin",
        "outcome",
        "n_marks",
        "n_appended",
        (F.col("n_marks") - F.col("n_appended")).alias("n_rejected"),
    )


def misrouted_marks(replies: DataFrame, goods: DataFrame) -> DataFrame:
    """Decoded marks whose gtin is not exactly the gtin they were requested for."""
    marks = parse_issue_replies(replies)
    decoded = decode_codes(marks).where(F.col("reason").isNull())
    misrouted = decoded.where(F.col("gtin") != F.col("request_gtin"))
    ensure_unique_gtin(goods)
    return resolve_gtin(misrouted, goods).select(
        "reply_id", "pos", "request_gtin", F.col("gtin").alias("mark_gtin"), "good_id"
    )


def reissued_marks(resolved: DataFrame, codes: DataFrame) -> DataFrame:
    """Resolved issued marks equal to at least one ledger code (good_id, serial, crypto).

    The ledger side is reduced to one row per mark key with its count before
    the join, so a mark repeated in the ledger never multiplies rows.
    """
    existing = (
        codes.where(F.col("good_id").isNotNull())
        .groupBy("good_id", "serial", "crypto")
        .agg(F.count(F.lit(1)).alias("n_existing"))
    )
    return resolved.where(F.col("outcome") == RESOLVED).join(existing, ["good_id", "serial", "crypto"]).select(
        "reply_id", "pos", "good_id", "serial", "crypto", "n_existing"
    )


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

PARSE_ISSUE_REPLIES_SQL = "with " + replies_cte("issue_replies") + """
select reply_id, cycle_id, request_gtin, pos, code from el where has_code
"""
ISSUE_REPLY_REJECTS_SQL = "with " + replies_cte("issue_replies") + """
select reply_id, 0 as pos, status as reason, case when status = 'transport_error' then error end as detail
from st where status <> 'ok'
union all
select reply_id, pos, 'missing_field', 'code' from el where not has_code
"""
DECODE_MARKS_SQL = "with " + replies_cte("issue_replies") + ", p as (select * from el where has_code)," + decode_cte("p") + """
select reply_id, pos, gtin, serial, crypto from dec where reason is null
"""
DECODE_MARK_REJECTS_SQL = "with " + replies_cte("issue_replies") + ", p as (select * from el where has_code)," + decode_cte("p") + """
select reply_id, pos, code, reason from dec where reason is not null
"""
RESOLVE_PRODUCTS_SQL = "with " + replies_cte("issue_replies") + ", p as (select * from el where has_code)," + decode_cte("p") + """
select d.reply_id, d.pos, d.gtin, g.good_id, case when g.good_id is null then 'unknown_gtin' else 'resolved' end as outcome
from dec d left join goods g on g.gtin = d.gtin where d.reason is null
"""
MISROUTED_MARKS_SQL = "with " + replies_cte("issue_replies") + ", p as (select * from el where has_code)," + decode_cte("p") + """
select d.reply_id, d.pos, d.request_gtin, d.gtin as mark_gtin, g.good_id
from dec d left join goods g on g.gtin = d.gtin where d.reason is null and d.gtin <> d.request_gtin
"""
REISSUED_MARKS_SQL = "with " + replies_cte("issue_replies") + ", p as (select * from el where has_code)," + decode_cte("p") + """,
ledger as (select distinct code_id, good_id, serial, crypto from codes where good_id is not null)
select d.reply_id, d.pos, g.good_id, d.serial, d.crypto, count(*) as n_existing
from dec d join goods g on g.gtin = d.gtin
join ledger l on l.good_id = g.good_id and l.serial = d.serial and l.crypto = d.crypto
where d.reason is null
group by all
"""
INGEST_ISSUE_REPLIES_SQL = "with " + replies_cte("issue_replies") + ", p as (select * from el)," + decode_cte("p") + """,
res as (select d.reply_id, count(*) as n_marks,
               count(*) filter (where d.reason is null and g.good_id is not null) as n_appended
        from dec d left join goods g on g.gtin = d.gtin group by d.reply_id)
select st.reply_id, st.cycle_id, st.request_gtin, st.status as outcome,
       coalesce(res.n_marks, 0) as n_marks, coalesce(res.n_appended, 0) as n_appended,
       coalesce(res.n_marks, 0) - coalesce(res.n_appended, 0) as n_rejected
from st left join res on res.reply_id = st.reply_id
"""
APPEND_CODES_SQL = "with " + ISSUE_DECODED.removeprefix("with ") + """
select reply_id, pos,
       (select max(code_id) from codes) + row_number() over (order by reply_id, pos) as code_id,
       good_id, serial, crypto, timestamp '2024-07-01 00:00:00' as loaded_from_gate
from i_out where outcome = 'appended'
"""
