"""A lasting index of the ledger by mark, so that a few acknowledgements find their codes quickly.

The index is a table of (good_id, serial, crypto, code_id), bucketed and sorted by mark. Looking up
marks therefore never shuffles the ledger: only the marks sought move, to the buckets.
Each refresh reads the ledger files that are not indexed yet and adds one part for them. If an
indexed file has changed or gone, the index is built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import goods as goods_ops
from tessera.operators import reconcile
from tessera.plans.store import Warehouse
from tessera.schemas import CODES
from tessera.session import location_tag
from tessera.sources import Tables
from tessera.sources.tables import table_path

MARK = ["good_id", "serial", "crypto"]
#: Ledger rows per bucket when the index is first built.
BUCKET_ROWS = 5_000_000
MATCHES = "reply_id bigint, pos int, code_id bigint, good_id bigint"


class MarkIndex:
    """The index of one warehouse. Its parts count once their batch is committed."""

    def __init__(self, wh: Warehouse, bucket_rows: int = BUCKET_ROWS):
        self.wh, self.spark, self.bucket_rows = wh, wh.spark, bucket_rows
        self.table = f"marks_{location_tag(wh.root)}"

    def _parts(self) -> list[str]:
        """The parts of the present index: those since it was last built anew."""
        parts = self.wh.batches("marks")
        since = self.wh.note_of(parts[-1], "since") if parts else None
        return [part for part in parts if part >= since] if parts else []

    def _register(self, buckets: int) -> None:
        """Make the written table known to this session."""
        if self.spark.catalog.tableExists(self.table):
            return
        self.spark.sql(
            f"create table {self.table} (good_id bigint, serial string, crypto string, code_id bigint, part string) using parquet "
            f"partitioned by (part) clustered by ({', '.join(MARK)}) sorted by ({', '.join(MARK)}) into {buckets} buckets "
            f"location '{self.wh.path('ledger', 'marks')}'"
        )
        if self.wh.exists("ledger", "marks"):
            self.spark.sql(f"msck repair table {self.table}")

    def refresh(self, *ledger: str) -> int:
        """Index what is new in the ledger tables at these locations; returns the number of files read."""
        parts = self._parts()
        new, unchanged = self.wh.unread_files(parts, *ledger)
        if not unchanged:
            parts = []
            new, _ = self.wh.unread_files(parts, *ledger)
        if not new:
            return 0
        codes = self.spark.read.schema(CODES).parquet(*[path for path, *_ in new]).where("good_id is not null").select(*MARK, "code_id")
        # The table keeps the buckets it was created with.
        earlier = self.wh.batches("marks")
        buckets = self.wh.note_of(earlier[-1], "buckets") if earlier else 1 + codes.count() // self.bucket_rows
        part = self.wh.next_batch("marks")
        self._register(buckets)
        # One writer per bucket gives one sorted file for each. A part that failed half-way is replaced.
        rows = codes.repartition(buckets, *MARK)
        self.spark.sql(f"insert overwrite table {self.table} partition (part = '{part}') select * from {{rows}}", rows=rows)
        self.wh.note_files(new, part)
        self.wh.commit(part, since=parts[0] if parts else part, buckets=buckets)
        return len(new)

    def codes_of(self, marks: DataFrame) -> DataFrame:
        """``marks`` (with good_id, serial, crypto) joined to the code_id of every ledger code that holds them.

        Ledger rows delivered twice give equal rows.
        """
        parts = self._parts()
        if not parts:
            return marks.withColumn("code_id", F.lit(None).cast("long")).where("false")
        self._register(self.wh.note_of(parts[-1], "buckets"))
        return marks.join(self.spark.table(self.table).where(F.col("part").isin(parts)).drop("part"), MARK)


def match_arriving_acks(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Find the ledger codes of accepted acknowledgements as they arrive.

    Only replies that no earlier run matched are read and looked up; the index is brought up to
    date first. An acknowledgement keeps the codes found when it arrived. Fails on a repeated gtin
    in goods. Returns every match so far.
    """
    wh = wh or Warehouse.for_source(spark, base, "match_arriving_acks")
    t = Tables(spark, base)
    goods_ops.ensure_unique_gtin(t.goods)
    done = wh.read_batches(wh.batches("matches"), "reply_id bigint", "exchange", "matched_replies")
    todo = t.upload_replies.join(done, "reply_id", "left_anti")
    if not todo.isEmpty():
        index = MarkIndex(wh)
        index.refresh(table_path(base, "codes"), *[wh.path("ledger", "appends", f"batch={b}") for b in wh.batches() if b.startswith(("issue", "lines", "repair"))])
        batch = wh.next_batch("matches")
        accepted = reconcile.accepted_marks(reconcile.split_acks(reconcile.parse_ack_replies(todo)), t.goods)
        found = index.codes_of(accepted).select("reply_id", "pos", "code_id", "good_id").distinct()
        wh.write_partition(found, "batch", batch, "exchange", "matches")
        wh.write_partition(todo.select("reply_id"), "batch", batch, "exchange", "matched_replies")
        wh.commit(batch)
    return wh.read_batches(wh.batches("matches"), MATCHES, "exchange", "matches").drop("batch")
