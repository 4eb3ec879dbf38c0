"""Reject documents whose text statistics are multivariate outliers for their language and source.

Each (lang, source) group gets a robust centre and covariance by the minimum
covariance determinant: from several starts, concentration steps re-estimate both from the half
of the group that lies nearest, and the start that ends with the smallest determinant counts. So
junk of one kind does not shape the estimate while it is the smaller part. Distances
are counted in narrow bins, so a step is one aggregation, however large a group is.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import drop_rejected, join_few, staged
from tessera.llm.words import SPACES, total, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
GROUP = ["lang", "source"]
#: Words of typical text that are added to each document, so that short texts do not scatter more.
PRIOR_WORDS = 100
#: Transformed statistics, with the deviation that always passes. It matters where nearly all
#: documents of a group have none of something: one repeated line is not an outlier.
FEATURES = {"word_length": 0.02, "symbols": 0.03, "repeated_lines": 0.03, "repeated_words": 0.08}
#: A group starts with the spread of this many made-up rows, so that small groups reject little.
PRIOR_ROWS, PRIOR_DEVIATION = 20, 0.1
NEAREST = 0.5
STEPS = 6
#: Quantiles of the statistics that the estimates start around.
STARTS = [0.5, 0.25]
#: Chi-squared quantiles for four statistics: at NEAREST, and at 1 in 1,000,000.
CHI2_NEAREST, CHI2_CUTOFF = 3.357, 33.38
BINS_PER_DOUBLING = 16


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, beside doc_id, lang and source.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that repeat an earlier line) and n_repeat_words (words inside an 8-word
    window that occurs twice or more). A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    after = lambda name, step: F.transform(F.col(name), lambda x, i: F.xxhash64(x, F.get(F.col(name), i + step)))
    same = lambda x, other: x["hash"] == other["hash"]
    gap = lambda place, i: F.coalesce(F.least(F.lit(WINDOW), F.get(F.col("places"), i + 1) - place), F.lit(WINDOW)).cast("long")
    return (
        documents.select("doc_id", *GROUP, text.alias("text"), words(F.col("text")).alias("words"))
        .select("*", F.size("words").cast("long").alias("n_words"), after("words", 1).alias("two"), lines.alias("lines"))
        .select("*", after("two", 2).alias("four"))
        .select("*", F.slice(after("four", 4), 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))).alias("windows"))
        .withColumn("marked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))))
        .withColumn("places", F.sort_array(F.transform(F.filter("marked", lambda x, i: same(x, F.get("marked", i - 1)) | same(x, F.get("marked", i + 1))), lambda x: x["place"])))
        .select(
            "doc_id", *GROUP, "n_words",
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(total(F.transform("places", gap)), F.lit(0)).alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    )


def _features() -> dict[str, Column]:
    n = F.col("n_words") + PRIOR_WORDS
    return {
        "word_length": F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / n),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / n),
    }


def _pairs() -> list[tuple[str, str]]:
    names = list(FEATURES)
    return [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]


def _root(shape: DataFrame) -> DataFrame:
    """Replace the covariances ``cov_a_b`` by their Cholesky factor ``root_a_b``."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for c in names[:j]:
                rest -= F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}")
            shape = shape.withColumn(f"root_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"root_{b}_{b}"))
    return shape.drop(*(f"cov_{a}_{b}" for a, b in _pairs()))


def _with_distance(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """Join each row to its group's shape and add ``distance``, the squared Mahalanobis distance."""
    shape = shape.withColumnsRenamed({name: f"its_{name}" for name in GROUP})
    same = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    rows = join_few(rows, shape, same, shape.count(), "left").drop("its_lang", "its_source")
    names = list(FEATURES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mid_{a}")
        for b in names[:i]:
            rest -= F.col(f"root_{a}_{b}") * F.col(f"off_{b}")
        rows = rows.withColumn(f"off_{a}", rest / F.col(f"root_{a}_{a}"))
    return rows.withColumn("distance", sum((F.col(f"off_{a}") ** 2 for a in names), F.lit(0.0)))


def _concentrate(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """Estimate each group's centre and covariance from its nearest rows under ``shape``, for each start."""
    near = _with_distance(rows, shape)
    # Sums are taken around the old centre, which keeps them exact for tight groups.
    moved = {a: F.col(a) - F.col(f"mid_{a}") for a in FEATURES}
    binned = near.groupBy(*GROUP, "start", F.ceil(F.log2(F.greatest("distance", F.lit(1e-6))) * BINS_PER_DOUBLING).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.first(f"mid_{a}").alias(f"mid_{a}") for a in FEATURES),
        *(F.sum(moved[a]).alias(f"sum_{a}") for a in FEATURES),
        *(F.sum(moved[a] * moved[b]).alias(f"sum_{a}_{b}") for a, b in _pairs()),
    )
    outward = Window.partitionBy(*GROUP, "start").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*GROUP, "start")
    sums = ["n", *(f"sum_{a}" for a in FEATURES), *(f"sum_{a}_{b}" for a, b in _pairs())]
    filled = binned.select(*GROUP, "start", "bin", *(f"mid_{a}" for a in FEATURES), F.sum("n").over(whole).alias("all"), *(F.sum(x).over(outward).alias(x) for x in sums))
    edge = filled.where(F.col("n") >= NEAREST * F.col("all")).withColumn("place", F.row_number().over(whole.orderBy("bin"))).where("place = 1")
    mean = {a: F.col(f"sum_{a}") / F.col("n") for a in FEATURES}
    prior = lambda a, b: PRIOR_ROWS * PRIOR_DEVIATION**2 if a == b else 0.0
    floor = lambda a, b: FEATURES[a] ** 2 if a == b else 0.0
    # The nearest rows spread less than the whole group; stretch them as a normal distribution would need.
    stretch = F.greatest(F.pow(F.lit(2.0), F.col("bin") / BINS_PER_DOUBLING) / CHI2_NEAREST, F.lit(1.0))
    return _root(edge.select(
        *GROUP, "start", stretch.alias("stretch"),
        *((F.col(f"mid_{a}") + mean[a]).alias(f"mid_{a}") for a in FEATURES),
        *(((F.col(f"sum_{a}_{b}") - F.col("n") * mean[a] * mean[b] + prior(a, b)) / (F.col("n") + PRIOR_ROWS) + floor(a, b)).alias(f"cov_{a}_{b}") for a, b in _pairs()),
    ))


def group_shapes(rows: DataFrame) -> DataFrame:
    """The robust centre and covariance factor of each group of feature rows."""
    quantiles = rows.groupBy(*GROUP).agg(*(F.percentile_approx(a, STARTS).alias(a) for a in FEATURES))
    middle = staged(quantiles.select(*GROUP, F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias("start"), *FEATURES).select(*GROUP, "start", *(F.get(a, "start").alias(f"mid_{a}") for a in FEATURES)))
    its = middle.withColumnsRenamed({name: f"its_{name}" for name in GROUP})
    same = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    deviations = join_few(rows, its, same, middle.count()).groupBy(*GROUP, "start").agg(
        *(F.first(f"mid_{a}").alias(f"mid_{a}") for a in FEATURES), *(F.percentile_approx(F.abs(F.col(a) - F.col(f"mid_{a}")), 0.5).alias(a) for a in FEATURES)
    )
    spread = lambda a: F.greatest(F.col(a) * 1.4826, F.lit(FEATURES[a]))
    shape = staged(_root(deviations.select(*GROUP, "start", F.lit(1.0).alias("stretch"), *(f"mid_{a}" for a in FEATURES), *((spread(a) ** 2 if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}") for a, b in _pairs()))))
    for _ in range(STEPS):
        shape = staged(_concentrate(rows, shape))
    names = [name for name in shape.columns if name not in (*GROUP, "start")]
    determinant = reduce(mul, (F.col(f"root_{a}_{a}") for a in FEATURES))
    best = shape.groupBy(*GROUP).agg(F.min_by(F.struct(*names), F.struct(determinant, "start")).alias("best"))
    return staged(best.select(*GROUP, "best.*"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """``text_statistics`` with the verdict ``kept`` and the squared robust ``distance``.

    Texts that fail the base rules are rejected and take no part in the estimates.
    Others are rejected if their distance is over the cutoff. Null languages and
    sources form groups of their own. Each row is judged, repeated or not.
    """
    counted = staged(text_statistics(documents))
    rows = counted.withColumns(_features())
    judged = _with_distance(rows, group_shapes(rows.where("not base_failed")))
    distance = F.col("distance") / F.col("stretch")
    return judged.select(*counted.columns, F.when(~F.col("base_failed"), distance).alias("distance"), (~F.col("base_failed") & F.coalesce(distance <= CHI2_CUTOFF, F.lit(True))).alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns. Equal rows stay or go together."""
    return drop_rejected(documents, ["text", *GROUP], lambda rows: judge_quality(rows).where("not kept"))
