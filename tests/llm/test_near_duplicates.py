"""Near-duplicate groups against all pairs of a small, made-up table."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import near_duplicates as near


def _shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def _expected(rows, length):
    sets = {i: _shingles(text, length) for i, text in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def _rows():
    rng = random.Random(3)
    word = lambda: rng.choice("alpha Beta gamma delta épsilon zeta eta theta".split()) + str(rng.randint(0, 40))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    chain = [word() for _ in range(100)]
    for i in range(0, 60, 3):
        chain[i] = word()
        rows.append("\n".join(chain))
    rows += [None, "", " \t ", "one", "ONE", "one two", None, ""]
    rng.shuffle(rows)
    return [(i * 7 + 3, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 300])
def test_groups_match_all_pairs(spark, documents, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rows = _rows()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(documents(rows), 4).collect()}
    assert got == _expected(rows, 4)


def test_kept_documents_and_odd_tables(spark, documents):
    rows = _rows()
    table = documents(rows)
    kept = near.drop_near_duplicates(table)
    assert kept.columns and sorted(kept.columns) == sorted(table.columns)
    assert {r.doc_id for r in kept.collect()} == {i for i, v in _expected(rows, 5).items() if v[2]}
    assert near.near_duplicates(documents([])).count() == 0
    clashing = table.selectExpr("*", "1 as component", "2 as keys", "3 as kept", "4 as pivot", "5 as mark")
    assert near.drop_near_duplicates(clashing).count() == kept.count()
    assert near.near_duplicates(documents([(1, "a b c d e f"), (1, "a b c d e f")])).count() == 2


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id * 7 % 201 as a", "(id + 1) * 7 % 201 as b")
    labels = near.connected_components(chain)
    assert {r.component for r in labels.collect()} == {0} and labels.count() == 201
