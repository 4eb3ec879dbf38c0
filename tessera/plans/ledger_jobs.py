"""Jobs that change state: publish, append, stamp, quarantine and fill the outbox.

Each job reads its input folder, runs the same operators as the read-only
views in :mod:`tessera.plans.jobs`, writes its outputs to a
:class:`~tessera.plans.store.Warehouse` and returns its result read back
from what it wrote.

Input is applied in batches: a run takes the replies or lines that no finished
batch holds, so new input is added under any ``as_of`` and old input never counts
twice. Jobs given the same warehouse build on each other's ledger; a job
called without one keeps a warehouse of its own, so its result follows from its input alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import budget, bulk, distinct, exchange, intake, ledger, reconcile, repair, retries, stock, upload
from tessera.operators import goods as goods_ops
from tessera.operators.sql_fragments import ISSUE_DECODED, UPLOAD_DECODED, VALID_PENDING
from tessera.plans import jobs
from tessera.plans.jobs import DEFAULT_AS_OF
from tessera.plans.store import Warehouse
from tessera.schemas import LEDGER_COLUMNS, REPLIES
from tessera.sources import Tables
from tessera.sources.tables import table_path

# ``source`` is reply or file; source_id and pos are reply_id and position, or line_id and line number.
ORIGIN = ["source", "source_id", "pos"]
APPENDS = "source string, source_id bigint, pos int, code_id bigint, good_id bigint, serial string, crypto string, loaded_from_gate timestamp_ntz"
STAMPS = "code_id bigint, stamped_at timestamp_ntz"
REPLY_OUTCOMES = "reply_id bigint, cycle_id bigint, request_gtin string, status string, pos int, good_id bigint, serial string, crypto string, outcome string"
ACK_OUTCOMES = REPLY_OUTCOMES + ", complete boolean, accepted boolean, n_codes bigint"
LINE_OUTCOMES = "line_id bigint, file_name string, line_no int, good_id bigint, serial string, crypto string, outcome string"


# -- checks and views that are published as tables ------------------------------

def publish_ledger_snapshot(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Schema-checked, de-duplicated ledger with state flags, written as a table."""
    wh = wh or Warehouse.for_source(spark, base)
    return wh.publish(ledger.load_ledger(Tables(spark, base).codes), "ledger", "snapshot")


def publish_goods_findings(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """check_goods findings as a quarantine table for product settings."""
    wh = wh or Warehouse.for_source(spark, base)
    return wh.publish(goods_ops.check_goods(Tables(spark, base).goods), "quarantine", "goods")


def _quarantined(spark: SparkSession, base: str, view) -> DataFrame:
    """Write a view of rejected rows as a new version of the quarantine table of its name."""
    return Warehouse.for_source(spark, base).publish(view(spark, base), "quarantine", view.__name__)


def quarantine_issue_replies(spark: SparkSession, base: str) -> DataFrame:
    return _quarantined(spark, base, jobs.issue_reply_rejects)


def quarantine_issued_marks(spark: SparkSession, base: str) -> DataFrame:
    return _quarantined(spark, base, jobs.decode_mark_rejects)


def quarantine_ack_replies(spark: SparkSession, base: str) -> DataFrame:
    return _quarantined(spark, base, jobs.ack_reply_rejects)


def quarantine_unmatched_acks(spark: SparkSession, base: str) -> DataFrame:
    return _quarantined(spark, base, jobs.unmatched_acks)


def quarantine_incomplete_codes(spark: SparkSession, base: str) -> DataFrame:
    return _quarantined(spark, base, jobs.null_field_rejects)


def quarantine_mark_lines(spark: SparkSession, base: str) -> DataFrame:
    return _quarantined(spark, base, jobs.mark_line_rejects)


# -- the current ledger ----------------------------------------------------------

def _appended(wh: Warehouse, source: str = "") -> DataFrame:
    batches = [batch for batch in wh.batches(source) if not batch.startswith("acks")]
    return wh.read_batches(batches, APPENDS, "ledger", "appends")


def changed_ledger(t: Tables, appended: DataFrame, stamps: DataFrame | None, *columns: str) -> DataFrame:
    """The input ledger with ``appended`` rows, each code stamped by its latest batch in ``stamps``.

    Naming ``columns`` (code_id always included) keeps the others out of every shuffle.
    """
    wanted = ["code_id", *[c for c in columns or LEDGER_COLUMNS if c != "code_id"]]
    grown = t.codes_for(*wanted).unionByName(intake.as_ledger_rows(appended).select(*wanted))
    if stamps is None or "sended_to_gate" not in wanted:
        return grown
    latest = stamps.groupBy("code_id").agg(F.max_by("stamped_at", "batch").alias("_stamp"))
    stamped = grown.join(latest, "code_id", "left").withColumn("sended_to_gate", F.coalesce("_stamp", "sended_to_gate"))
    return stamped.select(*wanted)


def current_ledger(spark: SparkSession, base: str, wh: Warehouse, *columns: str) -> DataFrame:
    """The input ledger with every appended row, stamped by the latest batch that accepted a code."""
    acks = wh.batches("acks")
    stamps = wh.read_batches(acks, STAMPS, "ledger", "stamps") if acks else None
    return changed_ledger(Tables(spark, base), _appended(wh), stamps, *columns)


def _known_ids(t: Tables, wh: Warehouse) -> DataFrame:
    return t.raw("codes").select("code_id").unionByName(_appended(wh).select("code_id"))


def ledger_version(spark: SparkSession, base: str, wh: Warehouse) -> DataFrame:
    """The current ledger as a table; a version is written once per change of the ledger or its input."""
    version = f"version={len(wh.batches()):06d}-{wh.state_of(table_path(base, 'codes'))}"
    if version not in wh.finished("ledger", "versions"):
        wh.write_table(current_ledger(spark, base, wh), "ledger", "versions", version)
    return wh.read("ledger", "versions", version)


def _append(wh: Warehouse, batch: str, rows: DataFrame) -> None:
    wh.write_partition(rows.select(*[field.split()[0] for field in APPENDS.split(", ")]), "batch", batch, "ledger", "appends")


# -- intake ------------------------------------------------------------------------

def _not_applied(replies: DataFrame, wh: Warehouse, source: str) -> DataFrame:
    """The replies that no finished batch of this source holds."""
    return replies.join(wh.read_batches(wh.batches(source), "reply_id bigint", "intake", "applied").select("reply_id"), "reply_id", "left_anti")


def _note_applied(outcomes: DataFrame, wh: Warehouse, batch: str) -> None:
    """Keep one row per reply, so that later runs need not read the outcome of every mark."""
    wh.write_partition(outcomes.select("reply_id").distinct(), "batch", batch, "intake", "applied")


def _take_in_replies(spark: SparkSession, base: str, as_of: dt.datetime, wh: Warehouse) -> DataFrame:
    """Apply the issue replies that no finished batch holds; returns the outcomes of all applied so far."""
    t = Tables(spark, base)
    goods_ops.ensure_unique_gtin(t.goods)
    place = ("intake", "issue_outcomes")
    todo = _not_applied(t.issue_replies, wh, "issue")
    if not todo.isEmpty():
        batch = wh.next_batch("issue")
        wh.write_partition(intake.issue_outcomes(todo, t.goods, intake.REPLY_COLUMNS), "batch", batch, *place)
        outcomes = wh.read(*place, f"batch={batch}")
        new = intake.append_codes(outcomes, _known_ids(t, wh), as_of)
        _append(wh, batch, new.select(F.lit("reply").alias("source"), F.col("reply_id").alias("source_id"), "*"))
        wh.quarantine("issue_replies", intake.outcome_rejects(outcomes), batch)
        _note_applied(outcomes, wh, batch)
        wh.commit(batch, as_of=as_of.isoformat())
    return wh.read_batches(wh.batches("issue"), REPLY_OUTCOMES, *place)


def ingest_issue_replies(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Load valid issued codes into the ledger and quarantine the rest.

    A rerun skips the replies that earlier runs applied. Fails on a repeated gtin
    in goods. Returns the summary of every applied reply.
    """
    wh = wh or Warehouse.for_source(spark, base, "ingest_issue_replies")
    return intake.ingest_summary(_take_in_replies(spark, base, as_of, wh))


def append_codes(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Load valid issued codes like :func:`ingest_issue_replies`; returns the ledger rows they became."""
    wh = wh or Warehouse.for_source(spark, base, "append_codes")
    _take_in_replies(spark, base, as_of, wh)
    return _appended(wh, "issue").select(
        F.col("source_id").alias("reply_id"), "pos", "code_id", "good_id", "serial", "crypto", "loaded_from_gate"
    )


def bulk_load_mark_files(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Load bulk-file lines into the ledger; quarantine bad lines.

    A line read twice (same line_id) loads once, and a rerun skips the lines that
    earlier runs applied. Returns every loaded line.
    """
    wh = wh or Warehouse.for_source(spark, base, "bulk_load_mark_files")
    t = Tables(spark, base)
    place = ("intake", "line_outcomes")
    todo = t.mark_lines.join(wh.read_batches(wh.batches("lines"), LINE_OUTCOMES, *place).select("line_id"), "line_id", "left_anti")
    if not todo.isEmpty():
        batch = wh.next_batch("lines")
        wh.write_partition(bulk.classify_lines(todo, t.goods), "batch", batch, *place)
        classified = wh.read(*place, f"batch={batch}")
        new = bulk.bulk_ledger_rows(bulk.bulk_load_mark_files(classified), _known_ids(t, wh), as_of)
        _append(wh, batch, new.select(F.lit("file").alias("source"), F.col("line_id").alias("source_id"), F.col("line_no").alias("pos"), "*"))
        wh.quarantine("mark_lines", bulk.mark_line_rejects(classified), batch)
        wh.commit(batch, as_of=as_of.isoformat())
    return bulk.bulk_load_mark_files(wh.read_batches(wh.batches("lines"), LINE_OUTCOMES, *place))


def reload_unknown_marks(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Repair damaged product numbers, then load the marks that were rejected only because of them.

    Writes the repaired products as a new table version. A mark loads once,
    however often the job runs. Returns every mark loaded this way.
    """
    wh = wh or Warehouse.for_source(spark, base, "reload_unknown_marks")
    t = Tables(spark, base)
    goods_ops.ensure_unique_gtin(t.goods)
    repairs = wh.publish(repair.repaired_gtins(t.goods), "repairs")
    wh.publish(repair.repaired_goods(t.goods, repairs), "goods")
    marks = repair.reloadable_marks(jobs.unknown_marks(spark, base), repairs).join(_appended(wh).select(*ORIGIN), ORIGIN, "left_anti")
    batch = wh.next_batch("repair")
    new = repair.reloaded_rows(marks, _known_ids(t, wh), as_of)
    if not new.isEmpty():
        _append(wh, batch, new)
        wh.commit(batch, as_of=as_of.isoformat())
    return _appended(wh, "repair").select(*ORIGIN, "good_id", "serial", "crypto")


# -- reconcile -----------------------------------------------------------------------

def _apply_acks(spark: SparkSession, base: str, as_of: dt.datetime, wh: Warehouse) -> DataFrame:
    """Apply the acknowledgements that no finished batch holds; returns the outcomes of all applied so far.

    If the input ledger has changed since the last batch, codes that entered it after their mark
    was accepted are stamped too.
    """
    t = Tables(spark, base)
    goods_ops.ensure_unique_gtin(t.goods)
    place = ("intake", "ack_outcomes")
    applied, codes_state = wh.batches("acks"), wh.state_of(table_path(base, "codes"))
    earlier = wh.read_batches(applied, ACK_OUTCOMES, *place)
    changed = bool(applied) and wh.note_of(applied[-1], "codes") != codes_state
    todo = _not_applied(t.upload_replies, wh, "acks")
    if changed or not todo.isEmpty():
        batch = wh.next_batch("acks")
        marks = t.raw("codes").select("code_id", *reconcile.MARK_KEY).unionByName(_appended(wh).select("code_id", *reconcile.MARK_KEY))
        acks = wh.stage("acks", reconcile.decoded_acks(todo, t.goods), batch)
        named = wh.stage("acknowledged_codes", reconcile.named_codes(acks, marks), batch)
        wh.write_partition(reconcile.judged_acks(acks, reconcile.codes_per_mark(named)), "batch", batch, *place)
        outcomes = wh.read(*place, f"batch={batch}")
        accepted = named.select("code_id").distinct()
        if changed:
            stamped = wh.read_batches(applied, STAMPS, "ledger", "stamps").select("code_id")
            known = earlier.where(F.col("outcome").isin("accepted", reconcile.UNMATCHED_ACK)).withColumn("outcome", F.lit("accepted"))
            late = reconcile.matched_codes(known, marks).select("code_id").join(stamped, "code_id", "left_anti")
            accepted = accepted.union(late).distinct()
        wh.write_partition(accepted.withColumn("stamped_at", F.lit(as_of).cast("timestamp_ntz")), "batch", batch, "ledger", "stamps")
        wh.quarantine("upload_replies", intake.outcome_rejects(outcomes), batch)
        _note_applied(outcomes, wh, batch)
        wh.commit(batch, as_of=as_of.isoformat(), codes=codes_state)
    return wh.read_batches(wh.batches("acks"), ACK_OUTCOMES, *place)


def reconcile_acks(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Stamp accepted codes into a new ledger version, quarantine bad replies and marks.

    Only acknowledgements that no earlier run applied stamp codes, so older
    stamps keep their time. Returns the summary of every applied reply.
    """
    wh = wh or Warehouse.for_source(spark, base, "reconcile_acks")
    outcomes = _apply_acks(spark, base, as_of, wh)
    ledger_version(spark, base, wh)
    return reconcile.reconcile_summary(outcomes)


def stamp_uploaded(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Stamp accepted codes like :func:`reconcile_acks`; returns the ledger version they gave."""
    wh = wh or Warehouse.for_source(spark, base, "stamp_uploaded")
    _apply_acks(spark, base, as_of, wh)
    return ledger_version(spark, base, wh)


def distinct_marks(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Estimate for each day how many different marks were acknowledged in the 30 days up to it.

    Sums up the acknowledgements of files that no earlier run read, one summary per day, and
    answers from the summaries alone.
    """
    wh = wh or Warehouse.for_source(spark, base, "distinct_marks")
    files, _ = wh.unread_files(wh.batches("marks-seen"), table_path(base, "upload_replies"))
    if files:
        batch = wh.next_batch("marks-seen")
        replies = spark.read.schema(REPLIES).parquet(*[path for path, *_ in files])
        wh.write_partition(distinct.daily_summaries(reconcile.parse_ack_replies(replies)), "batch", batch, "exchange", "daily_marks")
        wh.note_files(files, batch)
        wh.commit(batch)
    return distinct.distinct_marks(wh.read_batches(wh.batches("marks-seen"), "day date, marks binary", "exchange", "daily_marks"))


# -- outboxes --------------------------------------------------------------------------

def plan_requests(spark: SparkSession, base: str, cycle_id: int | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Replenishment plan written as the cycle's request outbox (a rerun replaces it).

    Codes that earlier intakes appended count as free.
    """
    wh = wh or Warehouse.for_source(spark, base, "plan_requests")
    cycle_id = exchange.cycle_at(DEFAULT_AS_OF) if cycle_id is None else cycle_id
    plan = stock.replenishment_plan(Tables(spark, base).goods, current_ledger(spark, base, wh, "good_id", "sended_to_aw"))
    return wh.outbox("requests", plan, cycle_id).drop("cycle_id")


def next_cycle_id(t: Tables) -> int:
    """The cycle after the last one seen in the recorded gateway traffic."""
    seen = t.issue_requests.select("cycle_id").unionByName(t.raw("upload_replies").select("cycle_id"))
    top = seen.agg(F.max("cycle_id")).collect()[0][0]
    return (top or 0) + 1


def upload_cycle(spark: SparkSession, base: str, cycle_id: int | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Select, validate, encode and package pending codes into the cycle's payload outbox.

    Codes with a NULL required field go to quarantine and take no batch slot.
    Rerunning a cycle_id replaces its outbox and its quarantine rows. Without
    a cycle_id, the next cycle after the recorded traffic is used.
    """
    wh = wh or Warehouse.for_source(spark, base, "upload_cycle")
    t = Tables(spark, base)
    cycle_id = next_cycle_id(t) if cycle_id is None else cycle_id
    codes = current_ledger(spark, base, wh, "good_id", "serial", "crypto", "prod_date", "codetype", "sended_to_gate")
    wh.quarantine("null_field", upload.null_field_rejects(upload.pending_codes(t.goods, codes)), f"cycle-{cycle_id}")
    outbox = wh.outbox("payloads", upload.build_payloads(upload.next_batch(t.goods, codes)), cycle_id)
    return outbox.select("cycle_id", "good_id", "gtin", "page_size", "body")


def upload_retries(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Each product's next upload, chosen so that refused codes wait longer each time and block no others.

    Writes the payloads to the outbox of the cycle at ``as_of``. Fails on a repeated gtin in goods.
    Returns one row per code uploaded.
    """
    wh = wh or Warehouse.for_source(spark, base, "upload_retries")
    t = Tables(spark, base)
    goods_ops.ensure_unique_gtin(t.goods)
    codes = current_ledger(spark, base, wh, "good_id", "serial", "crypto", "prod_date", "codetype", "sended_to_gate")
    refused = retries.refusals(reconcile.split_acks(reconcile.parse_ack_replies(t.upload_replies)), t.goods, t.raw("codes"))
    cycle_id = exchange.cycle_at(as_of)
    valid = upload.valid_pending(upload.pending_codes(t.goods, codes))
    batch = wh.outbox("retries", retries.retry_batch(valid, refused, as_of), cycle_id)
    wh.outbox("payloads", upload.build_payloads(batch), cycle_id)
    return batch.select("code_id", "good_id", "n_refusals")


def budgeted_requests(spark: SparkSession, base: str, codes_available: int | None = None, cycle_id: int | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Share a limited number of codes among all short products, emptiest stocks first.

    Without ``codes_available``, half of all codes wanted can be had. Writes the granted requests as
    the cycle's request outbox. Returns every short product with what it is granted.
    """
    wh = wh or Warehouse.for_source(spark, base, "budgeted_requests")
    cycle_id = exchange.cycle_at(DEFAULT_AS_OF) if cycle_id is None else cycle_id
    plan = stock.replenishment_plan(Tables(spark, base).goods, current_ledger(spark, base, wh, "good_id", "sended_to_aw"))
    plan = wh.stage("wanted", plan, f"cycle-{cycle_id}")
    if codes_available is None:
        codes_available = (plan.agg(F.sum("request_qty")).first()[0] or 0) // 2
    shared = wh.stage("shared", budget.budgeted_requests(plan, codes_available), f"cycle-{cycle_id}")
    wh.outbox("requests", shared.where("granted > 0").withColumn("request_qty", F.col("granted")).drop("granted"), cycle_id)
    return shared.select("good_id", "gtin", "request_qty", "granted")


def resume_exchange(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, wh: Warehouse | None = None) -> DataFrame:
    """Catch up after a stop: apply every recorded reply, then write the next requests and payloads.

    Products whose last request is still unanswered, or that have no gtin, are
    not asked for. Returns one row per request and payload.
    """
    wh = wh or Warehouse.for_source(spark, base, "resume_exchange")
    t = Tables(spark, base)
    _take_in_replies(spark, base, as_of, wh)
    _apply_acks(spark, base, as_of, wh)
    codes = ledger_version(spark, base, wh)
    cycle_id = exchange.cycle_at(as_of)
    waiting = exchange.open_requests(t.issue_requests, t.raw("issue_replies"))
    plan = stock.replenishment_plan(t.goods, codes).where(F.col("gtin").isNotNull()).join(waiting, "gtin", "left_anti")
    requests = wh.outbox("requests", plan, cycle_id)
    wh.quarantine("null_field", upload.null_field_rejects(upload.pending_codes(t.goods, codes)), f"cycle-{cycle_id}")
    payloads = wh.outbox("payloads", upload.build_payloads(upload.next_batch(t.goods, codes)), cycle_id)
    return requests.select(F.lit("issue").alias("phase"), "good_id", "gtin", F.col("request_qty").alias("quantity")).unionByName(
        payloads.select(F.lit("upload").alias("phase"), "good_id", "gtin", F.col("page_size").alias("quantity"))
    )


# Reference SQL (DuckDB) over views named like the tables; tests compare the jobs with it.

UPLOAD_CYCLE_SQL = """
with cyc as (select max(cycle_id) + 1 as cycle_id
             from (select cycle_id from issue_requests union all select cycle_id from upload_replies)),
payloads as (""" + upload.BUILD_PAYLOADS_SQL + """)
select cyc.cycle_id, p.good_id, p.gtin, p.page_size, p.body from payloads p, cyc
"""

RESUME_EXCHANGE_SQL = ISSUE_DECODED + "," + UPLOAD_DECODED + "," + VALID_PENDING + """,
free as (select good_id, count(*) as n from (
           select good_id from (select distinct code_id, good_id, sended_to_aw from codes) where sended_to_aw is null
           union all select good_id from i_out where outcome = 'appended') group by good_id),
last_request as (select gtin, max(request_id) as request_id from issue_requests group by gtin),
waiting as (select r.gtin from issue_requests r join last_request using (gtin, request_id)
            where not exists (select 1 from issue_replies p where p.cycle_id = r.cycle_id and p.request_gtin = r.gtin))
select 'issue' as phase, g.good_id, g.gtin,
       cast(least(g.how_many_code_store - coalesce(free.n, 0), 10) as bigint) as quantity
from goods g left join free on free.good_id = g.good_id
where g.get_codes and g.gtin is not null and g.how_many_code_store > coalesce(free.n, 0)
  and not exists (select 1 from waiting where waiting.gtin = g.gtin)
union all
select 'upload', good_id, gtin, least(count(*), 300)
from valid where code_id not in (select code_id from u_match) group by good_id, gtin
"""
