"""Filter URLs by rules and, where no rule fits, by the words in them.

Hosts often run words together. A unigram model splits each host part into its
likeliest words (Viterbi); multinomial naive Bayes then scores the words of host
and path. Its examples to block are pages with unwanted words in URL, title or text;
all words in their URLs are counted, so that others than the unwanted ones can block.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.staging import join_few, staged

#: Host (with all its subdomains), start of the path, verdict. The longest rule that fits wins.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Words that mark a page as an example to block: one in its URL or title, or UNWANTED_IN_TEXT different ones in its text.
UNWANTED = "adult ads bet bets betting casino cheap drugs farm free loans pills poker porn spam track viagra win xxx".split()
UNWANTED_IN_TEXT = 4
LONGEST_WORD = 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule for columns host and path: struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _letters(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _likeliest_words(part: pd.Series, known: pd.Series) -> pd.Series:
    """Split each part into words. known: (start, length, log probability) of the words found in it."""

    def split(text: str, spans) -> list[str]:
        ending: dict[int, list] = {}
        for start, length, chance in spans if spans is not None else ():
            ending.setdefault(start + length, []).append((start, chance))
        best, back = [0.0], [0]
        for end in range(1, len(text) + 1):
            # A character that no word covers costs more than any word.
            options = [(best[end - 1] - 25.0, end - 1), *((best[start] + chance, start) for start, chance in ending.get(end, ()))]
            score, start = max(options)
            best.append(score)
            back.append(start)
        cuts = [len(text)]
        while cuts[-1]:
            cuts.append(back[cuts[-1]])
        pieces, loose = [], ""
        for start, end in zip(cuts[:0:-1], cuts[-2::-1]):
            if end - start == 1:
                loose += text[start:end]
            else:
                pieces += [loose] * bool(loose) + [text[start:end]]
                loose = ""
        return pieces + [loose] * bool(loose)

    return pd.Series([split(text, [(s["start"], s["length"], s["chance"]) for s in spans] if spans is not None else None) for text, spans in zip(part, known)])


def segment(parts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Split each distinct ``part`` (letters only) into words: part, words.

    ``lexicon`` has word and count. Characters that no known word covers stay
    together as one piece.
    """
    size = lexicon.agg(F.sum("count")).first()[0] or 1
    lengths = F.explode(F.sequence(F.lit(2), F.lit(LONGEST_WORD))).alias("length")
    spans = (
        parts.select("part", F.posexplode(F.split("part", "")).alias("start", "letter")).select("part", "start", lengths)
        .where("start + length <= length(part)").withColumn("word", F.expr("substring(part, start + 1, length)"))
    )
    chance = F.log(F.col("count") / F.lit(float(size))).alias("chance")
    known = spans.join(lexicon, "word").groupBy("part").agg(F.collect_list(F.struct("start", "length", chance)).alias("known"))
    return parts.join(known, "part", "left").select("part", _likeliest_words("part", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, unwanted: list[str] = UNWANTED) -> DataFrame:
    """Judge every page's URL: page_id, host, path, rule, verdict, block_score.

    ``verdict`` is the rule's or, where none fits, ``block`` if the words' log odds
    ``block_score`` are above 0. Words are counted over all URLs. ``unwanted`` words
    mark the examples to block; all other pages, and those that a rule allows, are examples to keep.
    The lexicon for splitting hosts comes from page titles, paths and hyphenated
    hosts. Null and malformed URLs have no words and are allowed. Repeated rows are
    judged one by one.
    """
    host, path = split_url(F.col("url"))
    html, listed_words = F.coalesce("html", F.lit("")), F.array(*map(F.lit, unwanted)).cast("array<string>")
    title = F.regexp_extract(html, r"<title>([^<]*)", 1)
    shown = F.regexp_replace(html, r"(?i)<(?:script|style)\b[^>]*+>[^<]*+(?:<(?!/(?:script|style)\b)[^<]*+)*+|<[^>]*+>", " ")
    unwanted_in = lambda text: F.size(F.array_intersect(_letters(text), listed_words))
    marked = (unwanted_in(title) > 0) | (unwanted_in(path) > 0) | (unwanted_in(shown) >= UNWANTED_IN_TEXT)
    read = staged(pages.select(F.col("page_id"), host.alias("host"), path.alias("path"), title.alias("title"), marked.alias("marked")).withColumn("found", matching_rule(rules)))
    # The last label of a host is its registry, which says nothing about the site.
    own_host = F.regexp_replace("host", r"(^|\.)[^.]*$", "")
    sites = read.groupBy(own_host.alias("site")).agg(F.count(F.lit(1)).alias("n"))
    parts = F.explode(_letters(F.col("site"))).alias("part")
    apart = sites.where("site like '%-%'").select(F.explode(_letters(F.col("site"))).alias("word"), "n")
    worded = read.select(F.explode(F.concat(_letters(F.col("title")), _letters(F.col("path")))).alias("word"), F.lit(1).alias("n"))
    listed = pages.sparkSession.createDataFrame([(word, 1) for word in unwanted], "word string, n int")
    lexicon = staged(worded.unionByName(apart).unionByName(listed).where(f"length(word) between 2 and {LONGEST_WORD}").groupBy("word").agg(F.sum("n").alias("count")))
    split = staged(segment(sites.select(parts).distinct(), lexicon))

    site_words = staged(sites.select("site", F.explode(_letters(F.col("site"))).alias("part")).join(split, "part").select("site", F.explode("words").alias("word")))
    unwanted_sites = staged(site_words.where(F.array_contains(listed_words, F.col("word"))).select("site", F.lit(True).alias("unwanted_site")).distinct())
    kept = F.coalesce(F.col("found.verdict") == "allow", F.lit(False))
    # Counted before the join, so that the pages of a large site do not meet in one task.
    urls = read.groupBy(own_host.alias("site"), "path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~kept).alias("open"), F.count_if(~kept & F.col("marked")).alias("marked")
    )
    bad = F.when(F.col("unwanted_site"), F.col("open")).otherwise(F.col("marked")).alias("bad")
    examples = staged(join_few(urls, unwanted_sites, "site", unwanted_sites.count(), "left").select("site", "path", "n", bad))
    by_class = examples.groupBy("site").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    path_words = examples.select(F.explode(_letters(F.col("path"))).alias("word"), "n", "bad")
    counts = staged(
        site_words.join(by_class, "site").select("word", "n", "bad").unionByName(path_words).where("length(word) > 2")
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    )
    shares = [(row["bad"] or 0, row["n"] or 0) for row in (x.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first() for x in (counts, by_class))]
    word_share, page_share = ((bad + 1) / (n + 2) for bad, n in shares)
    # Each word starts with one occurrence, divided like all words, so that rare words say little.
    odds = F.log((F.col("bad") + word_share) / (F.col("n") - F.col("bad") + 1 - word_share)) - math.log(word_share / (1 - word_share))
    weights = staged(counts.select("word", odds.alias("odds")))
    by_site = site_words.join(weights, "word").groupBy("site").agg(F.sum("odds").alias("host_odds"))
    by_path = (
        read.select("path").distinct().select("path", F.explode(_letters(F.col("path"))).alias("word"))
        .join(weights, "word").groupBy("path").agg(F.sum("odds").alias("path_odds"))
    )
    # URLs without words are allowed, however many pages are examples to block.
    score = F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0)) + min(0.0, math.log(page_share / (1 - page_share)))
    return (
        read.withColumn("site", own_host).join(by_site, "site", "left").join(by_path, "path", "left")
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"),
        )
    )
