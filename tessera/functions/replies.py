"""Validation and flattening of gateway reply bodies.

A reply body is valid when it is one JSON document whose top level is an
object with key ``marks`` holding an array whose every element is an object
whose every value is a JSON string. Other top-level keys are ignored, and a key
repeated inside an object keeps its last value (the session must allow
duplicate keys; see :mod:`tessera.session`). Single quotes, ``null``, numbers,
nested values, or a missing or non-array ``marks`` make the body invalid.

Everything runs on the JVM: the body is parsed once into a VARIANT, the shape
is checked with ``schema_of_variant``, and the marks come out as
``array<map<string,string>>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.frames import where_flag

TRANSPORT_ERROR = "transport_error"
BAD_JSON = "bad_json"
OK = "ok"

def _single_document(body: Column) -> Column:
    """The body holds exactly one JSON object and nothing after it.

    The variant parser stops after the first value, so trailing text is caught
    here: the text must end with '}' (plus white space), and wrapping it in
    brackets must give a one-element array.
    """
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    return body.rlike(r"\}\s*\z") & (F.json_array_length(wrapped) == 1)


def _variant_marks(body: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(body), "$.marks", "array<map<string,variant>>")


def _valid(vmarks: Column, whole: Column) -> Column:
    all_strings = F.forall(
        vmarks,
        lambda m: m.isNotNull()
        & F.forall(F.map_values(m), lambda v: F.schema_of_variant(v) == F.lit("STRING")),
    )
    return vmarks.isNotNull() & F.coalesce(all_strings, F.lit(False)) & F.coalesce(whole, F.lit(False))


def _status(body: Column, valid: Column) -> Column:
    return F.when(body.isNull(), F.lit(TRANSPORT_ERROR)).when(~valid, F.lit(BAD_JSON)).otherwise(F.lit(OK))


def _string_marks(vmarks: Column, valid: Column) -> Column:
    return F.when(
        valid,
        F.transform(vmarks, lambda m: F.transform_values(m, lambda _k, v: F.variant_get(v, "$", "string"))),
    )


def parse_body(body: Column) -> Column:
    """``struct(status, marks)``: status is transport_error / bad_json / ok; marks is
    ``array<map<string,string>>`` for valid bodies, else NULL.

    Single-expression form for small inputs; :func:`with_parsed_body` parses
    each body only once and is what the jobs use.
    """
    vmarks = _variant_marks(body)
    valid = _valid(vmarks, _single_document(body))
    return F.struct(_status(body, valid).alias("status"), _string_marks(vmarks, valid).alias("marks"))


def with_parsed_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Replace ``body`` with ``status`` and ``marks``, parsing each body once.

    The variant is computed in its own projection and then referenced several
    times; Spark does not merge a projection into the next one when that would
    repeat a costly expression, so the JSON is parsed once per row.
    """
    keep = [c for c in df.columns if c != body]
    staged = df.select(
        *keep,
        F.col(body).isNull().alias("_no_body"),
        _variant_marks(F.col(body)).alias("_vmarks"),
        _single_document(F.col(body)).alias("_whole"),
    )
    checked = staged.select(*keep, "_no_body", "_vmarks", _valid(F.col("_vmarks"), F.col("_whole")).alias("_valid"))
    status = F.when(F.col("_no_body"), F.lit(TRANSPORT_ERROR)).when(~F.col("_valid"), F.lit(BAD_JSON)).otherwise(F.lit(OK))
    return checked.select(*keep, status.alias("status"), _string_marks(F.col("_vmarks"), F.col("_valid")).alias("marks"))


def failed_replies(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rows of ``parsed`` whose status is not ok (the parse is not re-run in the filter)."""
    flagged = parsed.select(*keep, "status", (F.col("status") != OK).alias("_failed"))
    return where_flag(flagged, "_failed")
