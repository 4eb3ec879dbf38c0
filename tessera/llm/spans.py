"""Find patterns in texts with column expressions, with code point offsets.

Work grows with the length of a text and hardly with the number of its matches:
arrays are built up in blocks, and overlaps are sought in nearby blocks only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` values, the last one shorter."""
    numbers = F.when(F.size(values) > 0, F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")))
    return F.coalesce(F.transform(numbers, lambda b: F.slice(values, b * BLOCK + 1, BLOCK)), F.array(F.slice(values, 1, 0)))


def running_total(widths: Column) -> Column:
    """The sum up to and including each number of an array of ints."""
    last = lambda array: F.element_at(array, -1)
    inside = lambda block, base: F.aggregate(block, F.array(base), lambda sums, width: F.concat(sums, F.array(last(sums) + width)))
    blocks = F.aggregate(in_blocks(widths), F.array(F.array(F.lit(0))), lambda done, block: F.concat(done, F.array(inside(block, last(last(done))))))
    # Each block begins with the total before it.
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), lambda sums: F.slice(sums, 2, BLOCK)))


def _matches(text: Column, pattern: str, make: Callable[[Column, Column], Column]) -> Column:
    """``make`` of each match, given (gap, value) and its end; gap is the text since the match before."""
    between = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(values, lambda found: F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))))
    width = lambda m: F.length(m["gap"]) + F.length(m["value"])
    return let(pairs, lambda p: F.zip_with(p, let(F.transform(p, width), running_total), make))


def _span(kind: str, match: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), (end - F.length(match["value"])).alias("start"), end.alias("end"), match["value"].alias("value"))


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All non-overlapping matches, left to right: array of (kind, start, end, value).

    Java patterns may use ``\\G`` for the end of the match before. A pattern should
    never match the empty string. Offsets count code points; ``end`` is exclusive.
    """
    return F.when(text.rlike(pattern), _matches(text, pattern, lambda m, end: _span(kind, m, end))).otherwise(F.array()).cast(SPAN)


def spans_in_context(text: Column, kind: str, pattern: str, chars: int) -> Column:
    """The same spans with up to ``chars`` characters between the match before and each: array of (span, before)."""
    make = lambda m, end: F.struct(_span(kind, m, end).alias("span"), F.lower(F.right(m["gap"], F.lit(chars))).alias("before"))
    return F.when(text.rlike(pattern), _matches(text, pattern, make)).otherwise(F.array()).cast(f"array<struct<span:{SPAN[6:-1]},before:string>>")


def bounded(spans: Column) -> Column:
    """Spans in blocks that know their bounds, for :func:`touches`: array of (start, end, spans)."""
    bound = lambda pick, block, name: pick(F.transform(block, lambda s: s[name])).alias(name)
    return F.transform(in_blocks(spans), lambda block: F.struct(bound(F.array_min, block, "start"), bound(F.array_max, block, "end"), block.alias("spans")))


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def touches(span: Column, blocks: Column, which: Callable[[Column], Column] = lambda s: F.lit(True)) -> Column:
    """Whether ``span`` overlaps any span of :func:`bounded` blocks for which ``which`` holds."""
    return F.exists(blocks, lambda b: F.when(overlap(span, b), F.exists(b["spans"], lambda s: overlap(span, s) & which(s))).otherwise(False))


def written(found: Column) -> Column:
    """Each span as ``kind:start:end``."""
    return F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
