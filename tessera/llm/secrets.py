"""Find credentials in texts: known formats, plus strings that pass tests of randomness.

Each long token is tested in its likeliest encoding: letter counts (chi-squared), classes of
letters and how often they change, runs, and serial correlation. Tokens that pass are reported
as secrets. For each range of lengths, the level of the tests is set so that at most a
small share of the secrets found over all texts is expected to be ordinary.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.spans import SPAN, bounded, let, spans, touches
from tessera.llm.staging import staged

KINDS = ["assign", "access", "hex", "random"]
_KEY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
PATTERNS = {
    "assign": _KEY + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
ALPHABETS = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": string.ascii_uppercase + "234567", "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"}
#: Lower length of each band that false discoveries are controlled in.
BANDS = [20, 24, 32, 48, 96]
#: Ordinary tokens among the secrets found, at most, and the least level of the tests.
FALSE_DISCOVERIES, LEAST_LEVEL = 0.01, 0.01
TESTS = 5
#: The commonest letters of names and words; random strings have no more of them than of others.
COMMON_LETTERS = "etaoinsrETAOINSR"
#: Random tokens drawn for each band of lengths to see how the tests judge them.
DRAWN = 2000


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _unlike_names(token: str, classes: list[str], alphabet: str) -> float:
    """The chance that a random string is as much like a name: few changes between classes of letters, and common letters."""
    n = len(token)
    shares = [len(group) / len(alphabet) for group in classes]
    change = 1 - sum(x * x for x in shares)
    twice = sum(x * (1 - x) ** 2 for x in shares)
    variance = (n - 1) * change * (1 - change) + 2 * (n - 2) * (twice - change**2)
    kinds = [next(i for i, group in enumerate(classes) if c in group) for c in token]
    steady = ((n - 1) * change - sum(a != b for a, b in zip(kinds, kinds[1:]))) / math.sqrt(variance)
    share = sum(c in COMMON_LETTERS for c in alphabet) / len(alphabet)
    common = (sum(c in COMMON_LETTERS for c in token) - n * share) / math.sqrt(n * share * (1 - share))
    return _tail((steady + common) / math.sqrt(2))


def randomness(token: str) -> float:
    """The chance that a random string of the token's encoding and length looks less random (0: ordinary text or a number)."""
    if token.isdigit():
        return 0.0
    token = token.replace("-", "+").replace("_", "/")
    fits = [a for name, a in ALPHABETS.items() if set(token) <= set(a) and (name == "base64" or any(c.isdigit() for c in token))]
    alphabet = fits[0]
    values = np.array([alphabet.index(c) for c in token], float)
    n, size = len(values), len(alphabet)
    counts = np.bincount(values.astype(int), minlength=size)
    freedom = size - 1
    chi2 = size / n * float((counts**2).sum()) - n
    uniform = _tail(((max(chi2, 0) / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom)))
    high = values >= size / 2
    above, below = int(high.sum()), int((~high).sum())
    expected = 2 * above * below / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    runs_fit = 2 * _tail(abs(runs - expected) / spread) if above and below else 2.0**-n
    moved = values - values.mean()
    serial = 2 * _tail(abs(float((moved[1:] * moved[:-1]).sum()) / max(float((moved**2).sum()), 1e-9)) * math.sqrt(n))
    # Counts per letter say little about short tokens; whole classes of letters that are missing say more.
    classes = [group for group in (string.ascii_uppercase, string.ascii_lowercase, string.digits + "+/") if set(group) & set(alphabet)]
    classes = ["".join(c for c in group if c in alphabet) for group in classes]
    present = sum(len(group) for group in classes if set(group) & set(token))
    return min(1.0, TESTS * min(uniform, runs_fit, serial, (present / size) ** n, _unlike_names(token, classes, alphabet)))


def _random_chances(band: int) -> np.ndarray:
    """How the tests judge random tokens of a band of lengths, in rising order."""
    rng = np.random.default_rng(band)
    longest = (BANDS + [2 * BANDS[-1]])[band + 1]
    alphabets = [np.array(list(ALPHABETS[name])) for name in ("hex", "base64")]
    tokens = ("".join(rng.choice(alphabets[i % 2], rng.integers(BANDS[band], longest))) for i in range(DRAWN))
    return np.sort([randomness(token) for token in tokens])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _chances(tokens: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in tokens:
        yield batch.map(lambda found: [randomness(token) for token in found])


def strict_spans(text: Column) -> Column:
    """Credentials in a known format: array of (kind, start, end, value)."""
    long_enough = {
        "assign": lambda s: F.length(F.regexp_replace(s["value"], "^" + _KEY, "")) >= 6,
        "access": lambda s: s["end"] - s["start"] >= 20,
        "hex": lambda s: F.lit(True),
    }
    return F.concat(*(F.filter(spans(text, kind, PATTERNS[kind]), test) for kind, test in long_enough.items()))


def _band(length: Column) -> Column:
    band = F.lit(0)
    for i, least in enumerate(BANDS):
        band = F.when(length >= least, i).otherwise(band)
    return band


def _ordinary_below(tested: DataFrame) -> list[float]:
    """Per band of lengths, the chance up to which tokens count as ordinary.

    Ordinary tokens hardly reach high chances, so those above a half show how many random ones there
    are, and how many of these to expect above any level. What exceeds them must be ordinary.
    Chances are counted in narrow logarithmic steps, so the driver gets a bounded table.
    """
    token = F.col("token")
    step = F.ceil(F.log10(F.greatest(token["chance"], F.lit(1e-30))) * 20).alias("step")
    rows = tested.select(F.explode("tokens").alias("token")).groupBy(_band(token["span"]["end"] - token["span"]["start"]).alias("band"), step).count().collect()
    limits = []
    for band in range(len(BANDS)):
        steps = sorted(((r["step"], r["count"]) for r in rows if r["band"] == band), reverse=True)
        judged = _random_chances(band)
        above = lambda level: 1 - np.searchsorted(judged, level) / DRAWN
        random = sum(n for at, n in steps if 10 ** ((at - 1) / 20) >= 0.5) / above(0.5)
        found, limit = 0, LEAST_LEVEL
        for at, n in steps:
            level = 10 ** ((at - 1) / 20)
            found += n
            # Some standard deviations of leeway keep few tokens from deciding.
            if LEAST_LEVEL < level < 0.5 and found - random * above(level) > FALSE_DISCOVERIES * found + 1.5 * math.sqrt(found):
                limit = 10 ** (at / 20)
                break
        limits.append(limit)
    return limits


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each whole text: doc_id, strict (known formats), found (all spans).

    Spans are (kind, start, end, value) with offsets in code points, by start, then
    kind. Random-looking tokens that overlap a known format are not repeated. Null
    and empty texts have none. Each row is searched, repeated or not.
    """
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("no"), s.alias("span"))
    ordered = lambda found: F.transform(F.sort_array(F.transform(found, order)), lambda s: s["span"])
    found = text.select("doc_id", ordered(strict_spans(F.col("text"))).alias("strict"), spans(F.col("text"), "random", PATTERNS["random"]).alias("tokens"))
    chances = _chances(F.transform("tokens", lambda s: s["value"]))
    tested = staged(found.withColumn("chances", chances).withColumn("tokens", F.zip_with("tokens", "chances", lambda s, c: F.struct(s.alias("span"), c.alias("chance")))).drop("chances"))
    limits = F.array(*map(F.lit, _ordinary_below(tested)))
    random = lambda t: t["chance"] > F.get(limits, _band(t["span"]["end"] - t["span"]["start"]))
    free = let(bounded(F.col("strict")), lambda known: F.filter("tokens", lambda t: F.when(random(t), ~touches(t["span"], known)).otherwise(False)))
    extra = F.transform(free, lambda t: t["span"])
    return tested.select("doc_id", "strict", ordered(F.concat("strict", extra)).cast(SPAN).alias("found"))
