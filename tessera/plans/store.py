"""Tables the jobs write: quarantine, outbox, ledger appends, stamps and versions.

Layout under one warehouse folder (``spark.tessera.warehouse``, else a folder under
the session's ``spark.checkpoint.dir``; both must be shared storage on a
cluster):

* ``quarantine/<kind>/run=<run>/`` - rejected rows with a reason;
* ``outbox/<kind>/cycle_id=<n>/`` - requests and upload payloads per cycle;
* ``ledger/appends/batch=<b>/``, ``ledger/stamps/batch=<b>/`` - new ledger rows and
  accepted codes of each batch of input;
* ``ledger/cycle_appends/batch=<b>/``, ``ledger/cycle_stamps/batch=<b>/`` - the same for each
  exchange cycle;
* ``ledger/versions/version=<n>/`` - whole ledgers;
* ``intake/applied/batch=<b>/`` - the ids of the replies that a batch applied;
* ``files/batch=<b>/`` - the input files that a batch read, for jobs that take in new files only;
* ``commits/batch=<b>/`` - one row per finished batch, written last.

A batch counts once its commit is written: readers skip the tables of a batch
that stopped half-way, and the next run writes that batch anew. One job at a time
writes to a warehouse. Written tables are read back before use, which also cuts lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import location_tag, warehouse_root


FILES = "path string, length bigint, modificationTime timestamp"


class Warehouse:
    """Paths and repeatable writers for one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or warehouse_root(spark)

    @classmethod
    def for_source(cls, spark: SparkSession, base: str, job: str = "shared") -> "Warehouse":
        """The warehouse of one input folder, under the session's warehouse root.

        A ``job`` that names itself gets one of its own, which no other job's writes change.
        """
        return cls(spark, os.path.join(warehouse_root(spark), "sources", location_tag(base), job))

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _on_disk(self, *parts: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def exists(self, *parts: str) -> bool:
        files, place = self._on_disk(*parts)
        return files.exists(place)

    def finished(self, *parts: str) -> list[str]:
        """Names of the folders in a table that were written to their end, in order."""
        files, place = self._on_disk(*parts)
        names = [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []
        return sorted(name for name in names if "=" in name and self.exists(*parts, name, "_SUCCESS"))

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))

    def files_of(self, *inputs: str) -> DataFrame:
        """(path, length, modificationTime) of the data files of input tables."""
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(inputs))
        return found.select("path", "length", "modificationTime")

    def unread_files(self, batches: list[str], *inputs: str) -> tuple[list[tuple], bool]:
        """Files of input tables that none of these batches noted, and whether all noted ones are still there unchanged."""
        present = {tuple(row) for row in self.files_of(*inputs).collect()}
        noted = {tuple(row)[:3] for row in self.read_batches(batches, FILES, "files").collect()}
        return sorted(present - noted), noted <= present

    def note_files(self, files: list[tuple], batch: str) -> None:
        """Remember which input files a batch read."""
        self.write_partition(self.spark.createDataFrame(files, FILES), "batch", batch, "files")

    def state_of(self, *inputs: str) -> str:
        """A short name for the present files of input tables; it changes when any of them does."""
        state = self.files_of(*inputs).agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]
        return state or "empty"

    def write_partition(self, df: DataFrame, key: str, value, *parts: str) -> None:
        """Replace the single partition ``key=value`` of a table with ``df`` (even when empty)."""
        rows = df.drop(key) if key in df.columns else df
        rows.write.mode("overwrite").parquet(self.path(*parts, f"{key}={value}"))

    def read_partition(self, key: str, value, *parts: str) -> DataFrame:
        """One partition folder of a table, with its key column added back (bigint for ids)."""
        key_value = F.lit(value).cast("long") if isinstance(value, int) else F.lit(value)
        return self.read(*parts, f"{key}={value}").withColumn(key, key_value)

    def write_table(self, df: DataFrame, *parts: str) -> None:
        df.write.mode("overwrite").parquet(self.path(*parts))

    def publish(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write a new version of a table and read it back; earlier versions stay readable."""
        version = f"version={len(self.finished(*parts)) + 1:06d}"
        df.write.mode("overwrite").parquet(self.path(*parts, version))
        return self.read(*parts, version)

    # -- batches of input ----------------------------------------------------

    def batches(self, source: str = "") -> list[str]:
        """Finished batches, of one source of input or of all."""
        names = [name.removeprefix("batch=") for name in self.finished("commits")]
        return [name for name in names if name.startswith(source)]

    def note_of(self, batch: str, name: str):
        """What the commit of a batch noted under ``name``, or None."""
        row = self.read("commits", f"batch={batch}").first()
        return row[name] if name in row else None

    def next_batch(self, source: str) -> str:
        return f"{source}-{len(self.batches(source)) + 1:06d}"

    def commit(self, batch: str, **notes) -> None:
        """Make a batch count; everything else of it must be written by now."""
        row = self.spark.range(1).select(F.lit(batch).alias("name"), *[F.lit(value).alias(name) for name, value in notes.items()])
        self.write_partition(row, "batch", batch, "commits")

    def read_batches(self, batches: list[str], schema: str, *parts: str) -> DataFrame:
        """A table's rows of the given batches, with their ``batch``."""
        if not batches:
            return self.spark.createDataFrame([], f"{schema}, batch string")
        folders = [self.path(*parts, f"batch={batch}") for batch in batches]
        return self.spark.read.schema(f"{schema}, batch string").option("basePath", self.path(*parts)).parquet(*folders)

    # -- named tables ------------------------------------------------------

    def quarantine(self, kind: str, rejects: DataFrame, run: str) -> None:
        """Write rejected rows of one run; a rerun of the same run replaces them."""
        self.write_partition(rejects, "run", run, "quarantine", kind)

    def outbox(self, kind: str, rows: DataFrame, cycle_id: int) -> DataFrame:
        """Write one cycle's outbox rows (replacing that cycle's) and read them back."""
        self.write_partition(rows, "cycle_id", cycle_id, "outbox", kind)
        return self.read_partition("cycle_id", cycle_id, "outbox", kind)

    def stage(self, kind: str, df: DataFrame, run: str) -> DataFrame:
        """Write an intermediate result of one run and read it back.

        Later steps of the job (ledger append, quarantine, summary) then read
        the written rows instead of recomputing them, so reply bodies are
        parsed once per run and the lineage is cut.
        """
        self.write_partition(df, "run", run, "staging", kind)
        return self.read("staging", kind, f"run={run}")
