"""Reordered texts against a plain reading of the rules, and back to the exact text."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import UNIT, fill_in_middle, restored

# All texts are made up.
TEXTS = [
    "one two  three\nfour\t five", " leading and trailing \n ", "ünïcode 😀 words stay together", "$1 \\ costs {2}", "x", " ", "", None,
    "holds <P> itself", "ends with <", "<S", "a" * 50_000, "many short words " * 20_000, "\n\n\n", "same text", "same text",
]


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(UNIT, text)
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_follow_the_rules_and_restore_exactly(spark, documents):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)]
    texts = dict(rows)
    found = fill_in_middle(documents(rows)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: _expected(i, text) for i, text in rows}
    assert all(r.back == (texts[r.doc_id] or "") for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_odd_tables(spark, documents):
    assert fill_in_middle(documents([])).count() == 0
    clashing = documents([(None, "some words here"), (7, "some words here"), (7, "some words here")]).selectExpr("*", "1 as n", "'x' as form", "2 as cut", "3 as output")
    rows = fill_in_middle(clashing, reordered=100).collect()
    assert len(rows) == 3 and rows[1] == rows[2] and all(r.form != "plain" for r in rows)
