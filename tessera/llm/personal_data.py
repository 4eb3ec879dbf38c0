"""Find and redact personal data: strict patterns, plus look-alikes that boosted trees accept.

Wide generators propose overlapping candidate spans. Checks that do not need the
strict form tell for most of them whether they are personal data. Gradient-boosted
trees learn from these how such data look in format and context, and accept others like
them above a threshold calibrated on held-out candidates. The
trees become column expressions, so texts are redacted in one pass without a join.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import SPAN, bounded, in_blocks, let, spans, spans_in_context, touches
from tessera.llm.staging import drawn_early, staged

KINDS = ["email", "ip", "card", "phone"]
#: Leftmost matches of each kind. Lookbehinds stop a search from restarting inside a run that
#: has failed, and possessive repeats keep long runs from using the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The same kinds, written loosely.
CANDIDATES = {
    "email": r"(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]++(?:\x20?[(\[{]at[)\]}]\x20?|@)[^\x20\x09-\x0D@]++",
    "ip": r"(?<![0-9])[0-9]++(?:[.,:][0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){11,}+",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+",
}
CONTEXT = {"email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|pay|account", "phone": "phone|tel|call|fax|mobile"}
#: Before numbers that are no phone numbers.
OTHER_NUMBERS = r"order|invoice|isbn|serial|version|date|\bid\b|\bno\b|[#=]"
CONTEXT_CHARS = 24
#: Candidates that the trees are fitted on, drawn in a seeded order from all documents.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 8, 3
PRECISION = 0.98


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = lambda i: F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    count = F.length(_digits(value))
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(value)).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """Valid personal data of every kind: array of (kind, start, end, value), by kind, then start."""
    possible = {"email": text.contains("@"), "phone": text.contains("+")}

    def of(kind: str) -> Column:
        valid = F.filter(spans(text, kind, PATTERNS[kind]), lambda s: _valid(kind, s))
        return F.when(possible.get(kind, text.rlike("[0-9]")), valid).otherwise(F.array().cast(SPAN))

    return F.concat(*map(of, KINDS))


def _candidates(text: Column) -> Column:
    """Loose spans with the text before each: array of (span, before)."""
    possible = text.rlike("[0-9@]|at[)\\]}]")
    found = F.concat(*(spans_in_context(text, kind, CANDIDATES[kind], CONTEXT_CHARS) for kind in KINDS))
    return F.when(possible, found).otherwise(F.slice(found, 1, 0))


def _check(candidate: Column) -> Column:
    """Whether a candidate is personal data, however it is written; null if that cannot be told."""
    kind, value, before = candidate["span"]["kind"], candidate["span"]["value"], candidate["before"]
    address = F.regexp_replace(F.regexp_replace(value, r"\x20?[(\[{]at[)\]}]\x20?", "@"), r"^[^A-Za-z0-9]++|[^A-Za-z0-9]{1,9}$", "")
    name = r"^[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
    email = F.when(address.rlike(name + r"(?:\.[A-Za-z0-9-]++)++$"), True).when(~address.rlike(name + "$"), False)
    ip = F.when(~_valid("ip", F.struct(F.translate(value, ",:", "..").alias("value"))), False).when(~value.rlike("[,:]"), True)
    phone = (
        F.when(~F.length(_digits(value)).between(9, 15) | value.rlike(r"^(?:19|20)[0-9]{2}[.-][01]?[0-9][.-][0-3]?[0-9]"), False)
        .when(before.rlike(CONTEXT["phone"]), True).when(before.rlike("|".join([OTHER_NUMBERS, CONTEXT["ip"], CONTEXT["card"]])), False)
    )
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", _valid("card", candidate["span"])).otherwise(phone)


def _features(candidate: Column) -> dict[str, Column]:
    """Format and context of a candidate. Exact checks, such as check digits, are left out."""
    value, before = candidate["span"]["value"], candidate["before"]
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    return {
        "kind": reduce(lambda rest, k: F.when(candidate["span"]["kind"] == KINDS[k], k).otherwise(rest), range(1, 4), F.lit(0)),
        "length": F.length(value), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "dots": count(r"\."), "spaces": count(" "),
        "hyphens": count("-"), "brackets": count(r"[()\[\]{}]"), "at_signs": count("@"), "groups": F.size(F.split(value, "[^A-Za-z0-9]+", -1)),
        "inside_word": before.rlike("[^ \t\n]$").cast("int"),
        **{f"near_{kind}": before.rlike(words).cast("int") for kind, words in CONTEXT.items()},
    }


def _tree(lines: list[str], features: list[Column]) -> Column:
    """Read one printed tree, line by line, as nested conditions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, features)
    lines.pop(0)  # the matching Else
    return F.when(features[int(feature)] <= float(threshold), low).otherwise(_tree(lines, features))


class PersonalDataFinder:
    """Strict spans, plus candidates that the fitted trees accept and no check refutes."""

    def __init__(self, trees: list[str], weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, candidate: Column) -> Column:
        """The margin of a candidate: higher is likelier personal data."""
        features = list(_features(candidate).values())
        return sum((weight * _tree(tree.splitlines()[1:], features) for tree, weight in zip(self.trees, self.weights)), F.lit(0.0))

    def spans(self, text: Column, strict: Column) -> Column:
        """``strict`` and the accepted candidates that do not touch it; of overlapping ones, the likeliest."""
        if not self.thresholds:
            return strict
        enough = lambda s: reduce(lambda rest, kind: F.when(s["span"]["kind"] == kind, s["score"] >= self.thresholds[kind]).otherwise(rest), self.thresholds, F.lit(False))
        # Digits alone, without a word that tells what they are, could be anything.
        possible = lambda c: F.coalesce(_check(c), c["span"]["value"].rlike("[^0-9]"))
        free = let(bounded(strict), lambda known: F.filter(_candidates(text), lambda c: F.when(possible(c), ~touches(c["span"], known)).otherwise(False)))
        scored = F.filter(F.transform(free, lambda c: F.struct(c["span"]["start"].alias("start"), c["span"]["end"].alias("end"), self.score(c).alias("score"), c["span"].alias("span"))), enough)
        better = lambda c: lambda other: F.struct(other["score"], other["span"]) > F.struct(c["score"], c["span"])
        best = let(scored, lambda all_: let(bounded(all_), lambda rivals: F.filter(all_, lambda c: ~touches(c, rivals, better(c)))))
        return F.concat(strict, F.transform(best, lambda c: c["span"]))


def fit(documents: DataFrame) -> PersonalDataFinder:
    """Learn from the candidates of all texts that overlap a strict span or can be checked."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).select("text", strict_spans(F.col("text")).alias("strict"))

    def labelled(known: Column) -> Column:
        same = lambda c: touches(c["span"], known, lambda s: s["kind"] == c["span"]["kind"])
        label = lambda c: F.when(same(c), True).when(touches(c["span"], known), False).otherwise(_check(c)).cast("double")
        return F.transform(_candidates(F.col("text")), lambda c: F.struct(c.alias("c"), label(c).alias("label")))

    rows = texts.select(F.inline(let(bounded(F.col("strict")), labelled)))
    features = _features(F.col("c"))
    draw = F.xxhash64("c.span", "c.before")
    rows = staged(rows.select("c", "label", draw.alias("draw"), *(x.cast("double").alias(name) for name, x in features.items())).where("label is not null"))
    fitted = rows.where("draw % 5 != 0")
    sample = staged(fitted.where(drawn_early(F.col("draw"), SAMPLE_ROWS, fitted.count())).orderBy("draw", "label").limit(SAMPLE_ROWS))
    if sample.select("label").distinct().count() < 2:
        return PersonalDataFinder([], [], {})
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(sample)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(assembled)
    finder = PersonalDataFinder([tree.toDebugString for tree in model.trees], list(model.treeWeights), {})
    # Precision above each score, on candidates that the trees have not seen.
    scores = rows.where("draw % 5 = 0").groupBy(F.col("c.span.kind").alias("kind"), F.round(finder.score(F.col("c")), 2).alias("score")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
    right, n = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0)
    for row in sorted(scores.collect(), key=lambda r: -r["score"]):
        right[row["kind"]] += row["right"]
        n[row["kind"]] += row["n"]
        if right[row["kind"]] >= PRECISION * n[row["kind"]]:
            finder.thresholds[row["kind"]] = row["score"] - 0.005
    return finder


def find_personal_data(documents: DataFrame, finder: PersonalDataFinder | None = None) -> DataFrame:
    """Personal data in each whole text: doc_id, strict (valid by pattern), found (all spans).

    Spans are (kind, start, end, value) with offsets in code points, by kind and
    start. Null and empty texts have none. Each row is searched, repeated or not.
    """
    finder = finder or fit(documents)
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("no"), s["start"].alias("start"), s.alias("span"))
    found = F.transform(F.sort_array(F.transform(finder.spans(F.col("text"), F.col("strict")), order)), lambda s: s["span"])
    return text.withColumn("strict", strict_spans(F.col("text"))).select("doc_id", "strict", found.alias("found"))


def redact(documents: DataFrame, finder: PersonalDataFinder | None = None) -> DataFrame:
    """The documents with personal data replaced by its kind, like ``[EMAIL]``.

    Overlapping spans become one replacement. Other columns stay as they are; null texts stay null.
    """
    finder = finder or fit(documents)
    strict, found = "_strict_spans", "_found_spans"
    marked = documents.withColumn(strict, strict_spans(F.col("text"))).withColumn(found, F.sort_array(F.transform(finder.spans(F.col("text"), F.col(strict)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    cut = lambda whole, start, end: F.substr(whole, start + 1, end - start)

    def clean_block(block: Column, start: Column) -> Column:
        """The clean text from ``start`` to the last end in a block of spans: (text, end)."""
        def step(part: Column):
            return lambda acc, s: F.struct(
                F.when(s["start"] < acc["end"], acc["text"]).otherwise(F.concat(acc["text"], cut(part, acc["end"] - start, s["start"] - start), F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("text"),
                F.greatest(acc["end"], s["end"]).alias("end"),
            )

        part = cut(F.col("text"), start, F.array_max(F.transform(block, lambda s: s["end"])))
        return let(part, lambda p: F.aggregate(block, F.struct(F.lit("").alias("text"), start.alias("end")), step(p)))

    first = F.array(F.struct(F.lit("").alias("text"), F.lit(0).alias("end")))
    last = lambda done: F.element_at(done, -1)["end"]
    blocks = F.aggregate(in_blocks(F.col(found)), first, lambda done, block: F.concat(done, F.array(clean_block(block, last(done)))))
    clean = let(blocks, lambda done: F.concat(F.array_join(F.transform(done, lambda d: d["text"]), ""), cut(F.col("text"), last(done), F.length("text"))))
    return marked.withColumn("text", F.when(F.size(found) > 0, clean).otherwise(F.col("text"))).drop(strict, found)
