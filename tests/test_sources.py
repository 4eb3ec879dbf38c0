"""Typed reads: declared schemas are enforced, copies are dropped."""

from __future__ import annotations

import os

import pytest

from tessera.sources import Tables


def test_copies_are_dropped(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    raw = t.raw("codes")
    assert t.codes.count() == raw.select("code_id").distinct().count() < raw.count()
    assert t.codes_for("good_id").count() == t.codes.count()


def test_wrong_column_type_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    spark.createDataFrame([("x", 1)], "code_id string, good_id int").write.parquet(os.path.join(bad, "codes.parquet"))
    with pytest.raises(Exception):
        Tables(spark, bad).codes.collect()
