"""Typed scans of the ledger, product settings and gateway traffic tables.

Every table is read with its declared schema, so a file whose columns cannot be
read as those types fails the job at scan time instead of producing wrong rows.
Tables that may hold identical repeated rows (same key) are de-duplicated on
that key before use; the shuffle is keyed on a near-unique id, so it is never
skewed.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.session import apply_job_conf


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of ``base`` with its declared schema (copies kept)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def without_copies(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries, where rows sharing a key are identical copies.

    ``distinct()`` over the columns in use is a hash aggregate whose grouping
    keys are all the columns, so filters above it are pushed below the shuffle
    and into the scan, and only the projected columns are shuffled. (A
    ``dropDuplicates(key)`` keeps ``first()`` of each other column, which plans
    as a sort-based aggregate and blocks filter pushdown.)
    """
    return df.distinct()


class Tables:
    """The tables of one data folder, read lazily.

    ``codes``, ``issue_replies``, ``upload_replies``, ``gate_answers`` and ``mark_lines`` return
    one row per key; ``raw(name)`` keeps repeated deliveries. ``codes_for``
    de-duplicates only the ledger columns a job reads.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        apply_job_conf(spark)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def _distinct(self, name: str) -> DataFrame:
        return without_copies(self.raw(name))

    def codes_for(self, *columns: str) -> DataFrame:
        """The ledger reduced to ``columns`` (code_id always included), one row per code_id."""
        cols = ["code_id"] + [c for c in columns if c != "code_id"]
        return without_copies(self.raw("codes").select(*cols))

    @cached_property
    def goods(self) -> DataFrame:
        return self.raw("goods")

    @cached_property
    def codes(self) -> DataFrame:
        return self._distinct("codes")

    @cached_property
    def issue_requests(self) -> DataFrame:
        return self.raw("issue_requests")

    @cached_property
    def issue_replies(self) -> DataFrame:
        return self._distinct("issue_replies")

    @cached_property
    def upload_replies(self) -> DataFrame:
        return self._distinct("upload_replies")

    @cached_property
    def gate_answers(self) -> DataFrame:
        return self._distinct("gate_answers")

    @cached_property
    def mark_lines(self) -> DataFrame:
        return self._distinct("mark_lines")


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    partitions: int,
    codes_table: str = "codes",
    goods_table: str = "goods",
) -> tuple[DataFrame, DataFrame]:
    """Read (goods, codes) from a database, the ledger split into ranges of code_id.

    The id range is read first with one small query; each of ``partitions``
    tasks then reads one slice, and filters and column choices are pushed to
    the database. Columns are cast to the declared schemas.
    """
    # Quoted, so the lower-case column name is found on databases that fold case either way.
    bounds = spark.read.jdbc(
        url, f'(select min("code_id") as lo, max("code_id") as hi from {codes_table}) ledger_bounds', properties=properties
    ).collect()[0]
    lo, hi = int(bounds[0] or 0), int(bounds[1] or 0)
    codes = spark.read.jdbc(
        url, codes_table, column="code_id", lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=properties
    )
    goods = spark.read.jdbc(url, goods_table, properties=properties)

    def typed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])

    return typed(goods, "goods"), typed(codes, "codes")
