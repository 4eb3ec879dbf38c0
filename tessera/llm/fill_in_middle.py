"""Reorder texts so that a language model learns to fill in their middle.

A text is cut into units (a word with the white space before it) at two drawn places. The
places become repeat counts of a pattern of its own for each row, so that a single
match captures prefix, middle and suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it, or the white space at the end of a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Where each part stands, by form: prefix, suffix, middle; or suffix, prefix, middle.
FORMS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
#: Percent of the texts that are reordered, and percent of those that begin with the suffix.
REORDERED, SUFFIX_FIRST = 50, 80


def _draws(key: Column, seed: int) -> list[Column]:
    """Four repeatable draws from 0 to 2**32 - 1 for each key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _pattern(prefix: Column, middle: Column) -> Column:
    # Possessive repeats neither retry nor recurse, so texts of any length take one pass.
    unit = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
    repeated = lambda count: F.concat(F.lit("(" + unit + "{"), count.cast("string"), F.lit("}+)"))
    return F.concat(F.lit(r"(?s)\A"), repeated(prefix), repeated(middle), F.lit(r"(.*+)\z"))


def fill_in_middle(documents: DataFrame, seed: int = 42, reordered: int = REORDERED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """The training text of each document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    ``form`` is ``plain`` for texts that stay as they are: ``reordered`` percent are not, and
    ``suffix_first`` percent of those have the form ``spm``, the others ``psm``. Null and empty texts
    and texts that hold a marker are plain; a null text gives an empty output. Lengths count code
    points and are null for plain texts. The draws depend on doc_id and seed only, so repeated rows
    give the same output. Rows without a doc_id share their draws.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    where, when, which, how = _draws(F.col("doc_id"), seed)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (which % 100 >= reordered)
    counted = documents.select(
        "doc_id", text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), where.alias("where"), when.alias("when"),
        F.when(plain, "plain").when(how % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
    )
    one, other = F.col("where") % (F.col("n") + 1), F.col("when") % (F.col("n") + 1)
    cut = counted.select("doc_id", "text", "n", "form", F.least(one, other).alias("cut"), F.abs(one - other).alias("size"))
    parts = F.when(F.col("form") == "psm", FORMS["psm"]).otherwise(FORMS["spm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", _pattern(F.col("cut"), F.col("size")), parts))
    written = cut.select("doc_id", "n", "form", output.alias("output"))
    at = lambda marker: F.locate(marker, F.col("output")).cast("long")
    after_prefix = F.when(F.col("form") == "psm", at(SUFFIX)).otherwise(at(MIDDLE))
    return written.select(
        "doc_id", "n", "form",
        F.when(F.col("form") != "plain", after_prefix - at(PREFIX) - len(PREFIX)).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.length("output") - at(MIDDLE) - len(MIDDLE) + 1).alias("middle_chars"),
        "output",
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` gave this output and form for."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
