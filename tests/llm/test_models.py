"""Language identification, URL words, token files and the language model on made-up tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np

from tessera.llm import language_model
from tessera.llm.language import identify_languages
from tessera.llm.language_model import score_texts
from tessera.llm.ngram_trie import EliasFano, PairTrie
from tessera.llm.token_files import document_lengths
from tessera.llm.url_words import judge_urls


def test_languages_of_held_out_texts(spark, documents):
    rng = random.Random(4)
    words = {"en": "the and of with that house water".split(), "de": "der und nicht mit schön wasser haus".split(), "fr": "les où maison avec était eau une".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang, "s") for i, lang in enumerate(list(words) * 40)]
    rows += [(900, None, "en", "s"), (901, "12 — !", "en", "s"), (902, "LES MAISON ÉTAIT OÙ", None, None), (903, "", "de", "s")]
    got = {r.doc_id: r for r in identify_languages(documents(rows), "doc_id % 4 != 2").collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, _ in rows[:120])
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "fr", "und"]
    assert identify_languages(documents([(1, "text", None, None)])).first().lang_pred == "und"


def test_url_rules_and_words(spark):
    urls = ["http://a.example.org/es/1", "https://Example.ORG/en/12?x", "http://b.org/x", "http://x.com/fr/1#t", "http://notexample.net/a", "http://cheappills.example.net/en/1", None, "no scheme", "http://", "http://h.example.com?/de/"]
    titles = ["cheap and good", "pills for all"] + ["good news"] * 8
    pages = spark.createDataFrame([(i, u, f"<title>{t}</title>") for i, (u, t) in enumerate(zip(urls, titles))], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3][2:] == ("com/fr/", "allow")
    assert got[4][2:] == (None, "allow") and got[5][2:] == (None, "block")
    assert got[6] == got[7] == got[8] == ("", "", None, "allow") and got[9] == ("h.example.com", "", None, "allow")
    assert judge_urls(pages.limit(0)).count() == 0


def test_words_of_example_pages_block_other_urls(spark):
    rows = [(i, f"http://gambling-slots{i}.example.net/x", "<title>Casino bets</title>") for i in range(10)]
    rows += [(i, f"http://garden-news{i}.example.net/x", "<title>Roses</title><script>track('free win ads bet')</script>") for i in range(10, 60)]
    rows += [(100, "http://gambling.slots.example.net/", None), (101, "http://garden.example.net/", "<title>Tulips</title>")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i for i, verdict in got.items() if verdict == "block"} == {*range(10), 100}


def test_documents_of_flat_token_files(spark, scratch_dir):
    rng = random.Random(6)
    want = []
    for name in range(3):
        lengths = [rng.choice([0, 1, 5, 40]) for _ in range(30)]
        tokens = [t for n in lengths for t in [7] * n + [9]] + [7] * name
        np.array(tokens, "<u2").tofile(os.path.join(scratch_dir, f"{name}.bin"))
        want += [(f"{name}.bin", i, n) for i, n in enumerate(lengths + [name] * bool(name))]
    open(os.path.join(scratch_dir, "empty.bin"), "w").close()
    for block in (2, 14, 1 << 20):
        got = [(os.path.basename(r.path), r.document, r.n_tokens) for r in document_lengths(spark, scratch_dir, 9, block_bytes=block).collect()]
        assert sorted(got) == sorted(want)


def test_trie_round_trip():
    rng = np.random.default_rng(3)
    for values in ([], [0], [5, 5, 5], np.sort(rng.integers(0, 1 << 63, 500))):
        assert (EliasFano(np.array(values, np.uint64)).at(np.arange(len(values))) == np.array(values, np.uint64)).all()
    pairs = np.unique(rng.integers(0, 60, (400, 2)), axis=0).astype(np.uint64)
    chances = rng.uniform(1e-6, 1, len(pairs))
    trie = PairTrie(pairs[:, 0], pairs[:, 1], chances)
    assert np.allclose(np.log10(trie.find(pairs[:, 0], pairs[:, 1])), np.log10(chances), atol=0.03)
    stored = set(map(tuple, pairs.tolist()))
    absent = np.array([(a, b) for a in range(70) for b in range(70) if (a, b) not in stored], np.uint64)
    assert not trie.find(absent[:, 0], absent[:, 1]).any()


def test_token_counts_and_better_scores_for_seen_order(spark, documents):
    rows = [(i, "The cat sat on the mat\n" * (1 + i % 3)) for i in range(40)] + [(100, None), (101, ""), (102, "mat the on sat cat the"), (103, "the cat sat on the mat"), (104, "zyx É"), (105, "w" * 5000)]
    got = {r.doc_id: r for r in score_texts(documents(rows), "doc_id < 40").collect()}
    tokens = {i: (t or "").replace("T", "t").split() + ["\0"] for i, t in rows}
    counts = Counter(t for i in range(40) for t in tokens[i])
    total = sum(counts.values())
    for i, own in tokens.items():
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert abs(got[i].base_score - want) < 1e-6 and math.isfinite(got[i].score)
    assert got[103].score > got[102].score > got[104].score * 10
    assert score_texts(documents([])).count() == 0


def test_word_pairs_predict_held_out_texts_better_than_single_words(spark, documents):
    rng = random.Random(5)
    follows = {a: rng.sample("abcdefghijklmnopqrst", 2) for a in "abcdefghijklmnopqrst"}

    def text() -> str:
        words = [rng.choice("abcdefghijklmnopqrst")]
        while len(words) < 50:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join([*words, f"new{rng.random()}"])

    scored = score_texts(documents([(i, text(), "en", "s") for i in range(100)]), "doc_id % 7 != 2")
    held_out = [r for r in scored.collect() if r.doc_id % 7 == 2]
    assert held_out and all(r.score > r.base_score for r in held_out)


def test_held_out_texts_do_not_change_other_scores(spark, documents):
    rows = [(i, f"alpha beta {i % 7} gamma") for i in range(30)] + [(100, "alpha gamma new")]
    more = rows + [(200 + i, f"beta gamma held out text {i} " * 20) for i in range(50)]
    alone, among = ({r.doc_id: r.score for r in score_texts(documents(x), "doc_id < 30").collect()} for x in (rows, more))
    assert all(abs(among[i] - alone[i]) < 1e-4 for i, _ in rows)


def test_words_that_are_not_common_keep_their_own_chance(spark, documents, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60) for _ in range(1 + i % 12)]
    rows = [(i, " ".join(rng.choices(words, k=40))) for i in range(60)] + [(100, "new w11"), (101, "new w0"), (102, "new unseen")]
    scores = lambda: {r.doc_id: r.score for r in score_texts(documents(rows), "doc_id < 60").collect()}
    all_common = scores()
    monkeypatch.setattr(language_model, "COMMON_SHARE", 0.02)
    monkeypatch.setattr(language_model, "SHARD_PAIRS", 500)
    some_common = scores()
    assert all(abs(some_common[i] - score) < 1e-3 for i, score in all_common.items())
    assert some_common[100] > some_common[101] > some_common[102]
