"""Personal data and secrets against plain regular expressions. All data here is made up for the tests."""

from __future__ import annotations

import random
import re
import time

from tessera.llm.personal_data import PersonalDataFinder, find_personal_data, redact
from tessera.llm.secrets import find_secrets, randomness

STRICT = PersonalDataFinder([], [], {})
TEXTS = [
    "é mail a.b@c.example.org_x@y.example.com, foo@bar baz @x.y and me@site.example",
    "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 0010.0.0.255 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 " + "7" * 6000 + " 4242424242424242",
    "+1 (755) 555-3798. +12 +1.2.3.4.5.6.7.8.9 ++49 30 1234567 )",
    "ü" * 3000 + " me@site.example", "", None, "@" * 50 + "+" * 50 + "a." * 3000,
]


def _digits(v):
    return re.sub("[^0-9]", "", v)


def _luhn(v):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(_digits(v)[::-1])) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(_digits(v)) <= 19 and _luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(_digits(v)) <= 15),
}


def _plain(spans):
    return [(s.kind, s.start, s.end) for s in spans]


def test_strict_personal_data_and_redaction(spark, documents):
    rows = list(enumerate(TEXTS))
    got = {r.doc_id: _plain(r.strict) for r in find_personal_data(documents(rows), STRICT).collect()}
    assert got == {i: [(k, m.start(), m.end()) for k, (p, ok) in BASE.items() for m in re.finditer(p, t or "") if ok(m[0])] for i, t in rows}
    clean = {r.doc_id: r.text for r in redact(documents(rows), STRICT).collect()}
    assert clean[4] == "ü" * 3000 + " [EMAIL]" and clean[6] is None and clean[5] == ""
    assert redact(documents([])).count() == 0  # nothing to learn from either


def test_texts_with_very_many_matches(spark, documents):
    """Work grows with the length of the text, not with the square of its matches."""
    text = " ".join(f"10.0.{i % 256}.{i // 256 % 256} é" for i in range(100_000))
    begun = time.monotonic()
    row = find_personal_data(documents([(1, text)]), STRICT).first()
    assert _plain(row.strict) == [("ip", m.start(), m.end()) for m in re.finditer(BASE["ip"][0], text)]
    assert redact(documents([(1, text)]), STRICT).first().text == re.sub(BASE["ip"][0], "[IP]", text)
    keys = " ".join(f"token={i:040x}" for i in range(20_000))
    found = find_secrets(documents([(1, keys)])).first()
    assert len(found.strict) == 40_000
    assert time.monotonic() - begun < 60


def test_secrets(spark, documents):
    token, mixed = "9f" + "0a1b2c3d4e5f6789" * 2, "wJalrXUtnFEMIK7MDENGbPxRfiCYzG9aQ"
    texts = [f'é Token = "{token}" end', "AKIA" + "Q7" * 8 + " AKIAQ", "password: short", "password=abc", f"see {mixed} here", "an-ordinary-hyphenated-compound-word", None, ""]
    got = {r.doc_id: (_plain(r.strict), _plain(r.found)) for r in find_secrets(documents(list(enumerate(texts)))).collect()}
    assert got[0][0] == [("assign", 2, 11 + len(token)), ("hex", 11, 11 + len(token))]
    assert got[1][0] == [("access", 0, 20)] and got[2][0] == [] and got[3][0] == []
    assert got[4] == ([], [("random", 4, 4 + len(mixed))])
    assert got[5] == got[6] == got[7] == ([], [])
    assert randomness("thisisquiteanordinarylongword") < 1e-6 < randomness(mixed)
    assert find_secrets(documents([])).count() == 0


def test_few_ordinary_tokens_pass_as_secrets(spark, documents):
    """Made-up names, paths and numbers against made-up random keys, in equal numbers."""
    rng = random.Random(12)
    parts = "user String builder Factory UTF8 Impl v2 Http request Handler index Table order Payment async Stream node Config Default Test 2024 Parser".split()
    names = ["".join(rng.choice(parts).capitalize() for _ in range(rng.randint(4, 7))) for _ in range(500)]
    names += [rng.choice("-_/").join(rng.choice(parts) for _ in range(rng.randint(4, 8))) for _ in range(500)]
    names += ["".join(rng.choices("0123456789", k=rng.randint(20, 40))) for _ in range(100)]
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for alphabet in ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "0123456789ABCDEF") for _ in range(550)]
    rows = list(enumerate([f"see {token} here" for token in names + keys]))
    found = {r.doc_id for r in find_secrets(documents(rows)).collect() if any(s.kind == "random" for s in r.found)}
    false, right = len([i for i in found if i < len(names)]), len([i for i in found if i >= len(names)])
    assert right > 0.9 * len(keys) and false < 0.03 * right
    assert randomness("UTF8StringBuilderFactoryV2Impl") < 0.01 and randomness("1234567890123456789012") == 0


def test_fitted_finder_adds_loosely_written_data(spark, documents):
    rng = random.Random(8)
    number = lambda n: "".join(rng.choices("123456789", k=n))

    def card(separator):
        digits = next(d for d in iter(lambda: "4" + number(15), None) if _luhn(d))
        return separator.join(digits[i : i + 4] for i in range(0, 16, 4))

    rows, loose = [], {}
    for i in range(0, 1200, 4):
        loose |= {i: f"{number(3)} {number(3)} {number(4)}", i + 1: f"ann{number(2)} [at] site.example", i + 2: card(".")}
        rows += [(i, f"please call {loose[i]} today or +1 ({number(3)}) 555-{number(4)}"), (i + 1, f"see {loose[i + 1]} or bob@site.example"), (i + 2, f"paid {loose[i + 2]} and {card(' ')}")]
        rows += [(i + 3, f"order {number(12)} of 2024-05-{10 + i % 20} 10:30, item {number(5)} @ {number(2)}")]
    found = {r.doc_id: {s.value for s in r.found} for r in find_personal_data(documents(rows)).collect()}
    assert all(value in found[i] for i, value in loose.items())
    assert not any(found[i] for i in range(3, 1200, 4))
