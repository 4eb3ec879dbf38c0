"""The mark codec as Spark column expressions (JVM-side, no Python UDF).

A mark is the text ``'01' + gtin(14 digits) + '21' + serial(6) + separator(1)
+ '93' + crypto(4)``; the separator is written as U+001D (group separator).
On the wire a mark travels as the standard base64 of its UTF-8 bytes.

Decoding is strict and reports the first failure:

* ``bad_base64`` - the text is not canonical standard base64: it must decode,
  and encoding the bytes again must give exactly the same text (this refuses
  missing padding, spaces, line breaks and non-zero trailing bits);
* ``bad_utf8`` - the bytes are not valid UTF-8;
* ``bad_layout`` - the text is not exactly the layout above. Characters are
  Unicode code points; serial, crypto and separator take any character except
  a newline (U+000A), and the gtin takes Unicode decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Group separator written between serial and the '93' tag.
SEPARATOR = "\u001d"

# Layout of a decoded mark. \A and \z anchor the whole text (Java's $ would let
# a trailing newline through); [^\n] excludes only U+000A, so CR and tab pass.
MARK_LAYOUT = r"\A01(\p{Nd}{14})21([^\n]{6})([^\n])93([^\n]{4})\z"

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_LAYOUT = "bad_layout"
MISSING_FIELD = "missing_field"


def base64_text(binary: Column) -> Column:
    """Standard base64 with '=' padding and no line breaks."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def mark_text(gtin: Column, serial: Column, crypto: Column) -> Column:
    """Assemble the mark text. NULL in, NULL out (callers reject NULLs first)."""
    return F.concat(F.lit("01"), gtin, F.lit("21"), serial, F.lit(SEPARATOR), F.lit("93"), crypto)


def encode_mark(gtin: Column, serial: Column, crypto: Column) -> Column:
    """Wire code of a mark: base64 of the UTF-8 bytes of its text."""
    return base64_text(F.encode(mark_text(gtin, serial, crypto), "UTF-8"))


def decode_mark(code: Column) -> Column:
    """Decode a wire code into ``struct(reason, gtin, serial, crypto)``.

    ``reason`` is NULL for a valid mark, else the first failure
    (``missing_field`` for a NULL code). The parts are NULL unless valid.
    """
    raw = F.try_to_binary(code, F.lit("base64"))
    canonical = raw.isNotNull() & (base64_text(raw) == code)
    text = raw.cast("string")
    utf8 = F.is_valid_utf8(text)
    layout = text.rlike(MARK_LAYOUT)
    reason = (
        F.when(code.isNull(), F.lit(MISSING_FIELD))
        .when(~canonical, F.lit(BAD_BASE64))
        .when(~utf8, F.lit(BAD_UTF8))
        .when(~layout, F.lit(BAD_LAYOUT))
    )
    ok = reason.isNull()

    def part(group: int) -> Column:
        return F.when(ok, F.regexp_extract(text, MARK_LAYOUT, group))

    return F.struct(
        reason.alias("reason"),
        part(1).alias("gtin"),
        part(2).alias("serial"),
        part(4).alias("crypto"),
    )


def is_exportable_part(value: Column, length: int) -> Column:
    """True when a serial or crypto has exactly ``length`` code points and no newline."""
    return (F.length(value) == length) & ~F.instr(value, "\n").cast("boolean")


def is_plain_gtin(gtin: Column) -> Column:
    """True when a stored gtin is exactly 14 ASCII digits (no spaces, no other digits)."""
    return F.coalesce(gtin.rlike(r"\A[0-9]{14}\z"), F.lit(False))


def with_decoded(df: DataFrame, code: str = "code") -> DataFrame:
    """Add ``reason``, ``gtin``, ``serial`` and ``crypto`` decoded from column ``code``.

    Same rules as :func:`decode_mark`, staged so that the base64 decode, the
    UTF-8 check and the layout match run once per row: each stage is
    referenced several times by the next, and Spark does not merge projections
    when that would repeat a costly expression.
    """
    keep = list(df.columns)
    c = F.col(code)
    raw = df.select(*keep, F.try_to_binary(c, F.lit("base64")).alias("_raw"))
    text = raw.select(
        *keep,
        (F.col("_raw").isNotNull() & (base64_text(F.col("_raw")) == c)).alias("_canonical"),
        F.col("_raw").cast("string").alias("_text"),
    )
    checked = text.select(
        *keep,
        "_canonical",
        "_text",
        F.is_valid_utf8(F.col("_text")).alias("_utf8"),
        F.col("_text").rlike(MARK_LAYOUT).alias("_layout"),
    )
    reason = (
        F.when(c.isNull(), F.lit(MISSING_FIELD))
        .when(~F.col("_canonical"), F.lit(BAD_BASE64))
        .when(~F.col("_utf8"), F.lit(BAD_UTF8))
        .when(~F.col("_layout"), F.lit(BAD_LAYOUT))
    )
    staged = checked.select(*keep, "_text", reason.alias("_reason"))
    # A text that matches the layout has its parts at fixed code-point offsets.
    ok = F.col("_reason").isNull()
    text_col = F.col("_text")
    decoded = F.struct(
        F.col("_reason").alias("reason"),
        F.when(ok, F.substring(text_col, 3, 14)).alias("gtin"),
        F.when(ok, F.substring(text_col, 19, 6)).alias("serial"),
        F.when(ok, F.substring(text_col, 28, 4)).alias("crypto"),
    )
    # The parts come out of a one-row generator: filters on them (including
    # those Spark infers from join keys) stay above it instead of being pushed
    # down with copies of the decode.
    return staged.select(*keep, F.inline_outer(F.array(decoded)))
