"""Ledger codes whose mark differs by one character from an acknowledged one.

A mark is cut into three parts: up to the product, the serial, and the rest. One edit touches one
part, so two of them stay as they are. Each ledger code is filed under its three pairs of
parts, and only codes filed alike are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.marks import mark_text
from tessera.operators import reconcile
from tessera.operators.sql_fragments import ACCEPTED_ACKS

#: Characters after the product number: serial, separator, tag and check; and those after the serial.
TAIL, END = 13, 7
DECODED = ["bad_layout", reconcile.UNKNOWN_GTIN, reconcile.UNMATCHED_ACK]

NEAR_MISS_ACKS_SQL = ACCEPTED_ACKS + """,
missed as (select reply_id, pos, txt from rd
           where reason = 'bad_layout' or (reason is null and (good_id is null or not exists (
             select 1 from ledger l where l.good_id = rd.good_id and l.serial = rd.serial and l.crypto = rd.crypto)))),
marks as (select l.code_id, '01' || g.gtin || '21' || l.serial || chr(29) || '93' || l.crypto as mark
          from ledger l join goods g on g.good_id = l.good_id where g.gtin is not null)
select reply_id, pos, code_id, cast(levenshtein(txt, mark) as int) as edits
from missed join marks on abs(length(txt) - length(mark)) <= 1 and levenshtein(txt, mark) <= 1
"""


def _filed(text: Column, length: Column) -> list[Column]:
    """What is left of a mark of ``length`` characters when one part of it is ignored."""
    start, product = F.greatest(length - END, F.lit(0)), F.greatest(length - TAIL, F.lit(0))
    tail, end = F.right(text, F.lit(TAIL)), F.right(text, F.lit(END))
    parts = [F.concat(F.lit("end"), F.left(text, start)), F.concat(F.lit("serial"), F.left(text, product), end), F.concat(F.lit("product"), tail)]
    return [F.xxhash64(length, part) for part in parts]


def near_miss_acks(unmatched: DataFrame, goods: DataFrame, codes: DataFrame) -> DataFrame:
    """Ledger codes at most one inserted, missing or replaced character away from unmatched acks.

    One row per ack and code_id; ``edits`` is 0 for equal texts, else 1. Acks whose code does not
    decode to a text are left out. ``codes`` may hold copies.
    """
    text = F.try_to_binary(F.col("code"), F.lit("base64")).cast("string")
    missed = unmatched.where(F.col("reason").isin(DECODED)).select("reply_id", "pos", text.alias("text"))
    # The ledger's mark may be one character shorter or longer.
    lengths = [F.length("text") + by for by in (-1, 0, 1)]
    sought = missed.withColumn("filed", F.explode(F.array_distinct(F.array(*(f for length in lengths for f in _filed(F.col("text"), length))))))
    known = codes.join(goods.where("gtin is not null").select("good_id", "gtin"), "good_id")
    marks = known.select("code_id", mark_text(F.col("gtin"), F.col("serial"), F.col("crypto")).alias("mark"))
    filed = marks.withColumn("filed", F.explode(F.array(*_filed(F.col("mark"), F.length("mark")))))
    edits = F.levenshtein("text", "mark", 1)
    return sought.join(filed, "filed").select("reply_id", "pos", "code_id", edits.alias("edits")).where("edits >= 0").distinct()
