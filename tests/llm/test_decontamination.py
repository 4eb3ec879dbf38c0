"""Benchmark passages against a brute-force search."""

from __future__ import annotations

import random
import re

from tessera.llm.decontamination import contamination, remove_contaminated


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for p in range(len(words) - size + 1):
                if words[p : p + size] == own[i : i + size]:
                    hit.update(range(p, p + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)


def _cases():
    rng = random.Random(5)
    vocabulary = ["a", "be", "Cé", "d1", "é", "foo", "Bar", "ça"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, text(40)), (2, text(13)), (3, "Only five words in here"), (4, "unique"), (5, None), (6, ""), (7, "..."), (10, text(30))]
    items += [(8, items[0][1][20:]), (1, items[1][1]), (9, "x y")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(30)]
    docs += [(100, text(50) + ", " + items[0][1] + "\n" + text(30)), (101, items[1][1].upper()), (102, "only FIVE words, in here"), (103, None), (104, ""), (105, "?!"), (106, "so unique!")]
    docs += [(107, text(600) + " " + items[1][1]), (108, "only five words in"), (109, "here"), (110, " ".join([items[0][1]] * 3)), (111, "x"), (112, "y x y")]
    return items, docs


def test_matches_brute_force_in_one_block_and_in_several(spark, documents):
    items, docs = _cases()
    table, benchmark = documents(docs), spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (1_000_000, 150):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(table, benchmark, block_chars=block_chars).collect()}
        assert got == {i: _expected(text, items) for i, text in docs}


def test_locations_are_the_longest_verbatim_matches(spark, documents):
    item = " ".join(f"w{i}" for i in range(30))
    text = "before " + " ".join(f"w{i}" for i in range(5, 25)) + " after"
    row = contamination(documents([(1, text)]), spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert [tuple(m) for m in row.matches] == [(1, 20, "7", 5)]


def test_matches_are_whole_where_items_share_words(spark, documents):
    w = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    items = [("A", w(0, 13) + " other words"), ("B", w(0, 30)), ("C", "w20"), ("D", w(0, 30))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    text = f"before {w(0, 30)} after w20 {w(3, 18)}"
    for block_chars in (1_000_000, 100):
        row = contamination(documents([(1, text)]), benchmark, block_chars=block_chars).first()
        assert [tuple(m) for m in row.matches] == [(1, 30, "B", 0), (32, 1, "C", 0), (33, 15, "B", 3)]
        assert row["items"] == ["A", "B", "C", "D"] and row.n_hit == 46


def test_rows_are_judged_one_by_one_in_any_number_of_blocks(spark, documents):
    items, docs = _cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = documents([(None if i % 3 else 7, text) for i, text in docs] * 2).selectExpr("*", "1 as row", "2 as number", "3 as n_words")
    one, many = (sorted(contamination(table, benchmark, block_chars=size).collect(), key=str) for size in (1_000_000, 150))
    assert one == many and len(one) == 2 * len(docs)
    clean = sorted(str(text) for _, text in docs * 2 if not _expected(text, items)[3])
    for size in (1_000_000, 150):
        kept = remove_contaminated(table, benchmark, block_chars=size)
        assert sorted(str(r.text) for r in kept.collect()) == clean and kept.columns == table.columns


def test_empty_tables_repeated_rows_and_removal(spark, documents):
    items, docs = _cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert contamination(documents([]), benchmark).count() == 0
    assert [r.n_hit for r in contamination(documents(docs[-3:]), benchmark.limit(0)).collect()] == [0, 0, 0]
    twice = documents([docs[-9], docs[-9], (1, "clean words")])
    assert contamination(twice, benchmark).count() == 3
    kept = remove_contaminated(documents(docs), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, text in docs if not _expected(text, items)[3]}
    assert sorted(kept.columns) == sorted(documents(docs).columns)
