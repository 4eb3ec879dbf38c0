"""Frame-level helpers that keep costly expressions evaluated once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def where_flag(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true, without the column.

    A plain ``where`` on a computed column is pushed below the projection that
    computes it, and the whole expression (a JSON parse or a base64 decode) is
    then evaluated again inside the filter. Testing the flag on the output of
    a one-element outer explode keeps the filter above the projection.
    """
    marker = "_keep_row"
    flagged = df.withColumn(marker, F.explode_outer(F.array(F.when(F.col(flag), F.lit(True)))))
    return flagged.where(F.col(marker)).drop(marker, flag)


def left_join_spread(left: DataFrame, right: DataFrame, key: str, row_key: list[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on the numeric id ``key``, NULL keys spread over the shuffle.

    A NULL key matches nothing, but all NULL-key rows would hash to one
    shuffle partition. Each of them gets a salt of its own (a hash of
    ``row_key``) as a second join key; ``right`` rows get 0, written as
    ``key - key`` so Spark keeps it in the shuffle key instead of folding a
    literal into a filter after the join.
    """
    salt = F.when(F.col(key).isNotNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(*row_key))
    salted_left = left.withColumn("_salt", salt)
    salted_right = right.where(F.col(key).isNotNull()).withColumn("_salt", (F.col(key) - F.col(key)).cast("long"))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
