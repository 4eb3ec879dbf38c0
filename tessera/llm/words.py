"""Column expressions on the words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """All words in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES, -1), "")


def total(numbers: Column) -> Column:
    """The sum of an array of longs."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
