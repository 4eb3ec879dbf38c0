"""Lines kept in one document, against a plain reading of the rules."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm.perfect_hash import PerfectHash
from tessera.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\v\f\r"


def _key(line):
    key = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    return key if len(key) >= 10 else None


def _expected(rows):
    last = lambda i: (i is None, i or 0)
    holders = {}
    for i, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")} - {None}:
            holders.setdefault(key, []).append(i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stays = lambda key: key is None or len(holders[key]) < 2 or min(holders[key], key=last) == i
        kept = [line for line in lines if stays(_key(line))]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def _rows():
    """Made-up texts that share lines: one line is in most of them."""
    rng = random.Random(4)
    lines = [f"Line {i} of the made-up text" for i in range(40)] + ["short", "", "  ", "éééééééééé", "ééééééééé", "\tA common footer line \r", "a COMMON footer line"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9)))) for i in range(80, 0, -1)]
    rows += [(200 + i, "all rights reserved\n" + "x" * i) for i in range(60)]
    return rows + [(300, None), (301, ""), (302, "\n"), (303, "\n\n"), (304, "all rights reserved"), (305, "all rights reserved\n"), (306, "only here and long enough\n" * 5000)]


@pytest.mark.parametrize("shard_lines, frequent_share", [(2_000_000, 0.001), (2_000_000, 0.05), (40, 0.05), (40, 1.0)])
def test_matches_plain_rules_in_one_shard_and_in_several(spark, documents, shard_lines, frequent_share):
    rows = _rows()
    got = drop_repeated_lines(documents(rows), shard_lines=shard_lines, frequent_share=frequent_share).collect()
    assert sorted((tuple(r) for r in got), key=str) == _expected(rows)


@pytest.mark.parametrize("frequent_share", [0.001, 1.0])
def test_repeated_rows_missing_ids_and_odd_tables(spark, documents, frequent_share):
    rows = [(None, "a line that is repeated"), (None, "a line that is repeated"), (5, "a line that is repeated\nx"), (5, "a line that is repeated\nx"), (None, "a line without an id"), (None, "a line without an id")]
    table = documents(rows).selectExpr("*", "1 as line", "2 as shard", "3 as _dropped", "4 as n_lines")
    got = drop_repeated_lines(table, frequent_share=frequent_share).collect()
    assert sorted((tuple(r) for r in got), key=str) == _expected(rows)
    assert drop_repeated_lines(documents([])).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    for size in (0, 1, 3, len(keys)):
        known = np.unique(keys[:size])
        numbering = PerfectHash.build(known)
        assert sorted(numbering.numbers(known)) == list(range(len(known)))
        assert (numbering.numbers(keys) < max(1, len(known))).all()
    assert numbering.words.nbytes * 8 < 4 * len(keys)
