"""Quality outliers and source mixing on small, made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm.quality_outliers import judge_quality, keep_good
from tessera.llm.source_mix import mix_sources, take_mix


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def _prose(rng, n):
    return " ".join("x" * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(n))


def test_statistics_match_brute_force_and_junk_is_rejected(spark, documents):
    rng = random.Random(1)
    rows = [(i, _prose(rng, rng.randint(20, 300)), "en", "a") for i in range(120)]
    line = _prose(rng, 12)
    rows += [(200, f"{line}\n{_prose(rng, 200)}\n{line}", "en", "a"), (201, "%%% ### " * 5 + _prose(rng, 60).replace(" ", "%%% "), "en", "a"), (202, " ".join([line] * 9), "en", "a")]
    rows += [(203, None, None, None), (204, "", "en", None), (205, " \n\x0b\n", "en", "a"), (206, "é ü\n" * 30, None, "a"), (207, rows[0][1], "en", "a"), (207, rows[0][1], "en", "a")]
    got = judge_quality(documents(rows)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _statistics(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    rejected = {r.doc_id for r in got if not r.kept}
    assert rejected == {201, 202, 203, 204, 205, 206}
    clashing = documents(rows).selectExpr("*", "1 as kept", "2 as distance", "3 as n_words")
    assert keep_good(clashing).count() == len(rows) - len(rejected) and keep_good(clashing).columns[-1] == "n_words"
    assert judge_quality(documents([])).count() == 0


def test_mix_meets_targets_and_repeats(spark, documents):
    rng = random.Random(2)
    sources = ["a", "b", "c", "d", None, "é"]
    rows = [(i, _prose(rng, rng.randint(0, 400)), "en", sources[min(rng.randrange(12), 5)]) for i in range(400)] + [(900, None, "en", "a"), (901, "one two", "en", "tiny")]
    got = mix_sources(documents(rows)).collect()
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in mix_sources(documents(rows[::-1])).collect()}
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted((s for s in size if s), key=lambda s: s) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, left = set(), 1.5 * sum(size.values())
    while True:  # excess goes back to the others by weight
        level = (left - sum(2 * size[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * level > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert abs(target[s] - (2 * size[s] if s in full else weight[s] * level)) < 1e-6
        assert abs(taken[s] - target[s]) <= 130
    assert take_mix(documents([])).count() == 0 and mix_sources(documents([(1, None), (2, "")])).count() == 2


def test_junk_of_one_kind_is_rejected_up_to_two_fifths_of_a_group(spark, documents):
    rng = random.Random(3)
    rows = [(i, _prose(rng, 150), "en", "a") for i in range(180)]
    rows += [(1000 + i, _prose(rng, 150).replace(" ", " %% ", rng.randint(60, 90)), "en", "a") for i in range(120)]
    assert {r.doc_id for r in judge_quality(documents(rows)).collect() if r.kept} == set(range(180))


def test_mixed_texts_hold_the_words_that_sources_owe(spark, documents):
    rng = random.Random(9)
    rows = [(i if i % 5 else None, "\n" + _prose(rng, rng.randint(1, 300)), "en", "abc"[i % 3]) for i in range(150)]
    rows += [rows[1]] * 3
    got, want, words = take_mix(documents(rows)).collect(), Counter(), Counter()
    for r in mix_sources(documents(rows)).collect():
        want[r.source] += r.taken
    texts = {text for _, text, *_ in rows}
    for r in got:
        assert len(r.text.split()) == r.taken_words > 0 and any(r.text in text for text in texts)
        words[r.source] += r.taken_words
    assert words == want and len(got) > len(rows)
