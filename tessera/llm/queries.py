"""Each text operator over the tables of a data folder: (spark, folder) -> DataFrame.

The operators return spans, texts and matches; these queries add counts and
digests that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, fill_in_middle, language, language_model, near_duplicates, personal_data, quality_outliers, repeated_lines, secrets, source_mix, url_words, whitening
from tessera.llm.spans import written
from tessera.llm.staging import prepare


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(F.col("items")).alias("items_sha256"), "contaminated", "matches")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return quality_outliers.judge_quality(_table(spark, folder, "documents")).drop("lang", "source")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of each document."""
    return source_mix.mix_sources(_table(spark, folder, "documents")).drop("source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its words."""
    return url_words.judge_urls(_table(spark, folder, "pages"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from training."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    documents = _table(spark, folder, "documents")
    found = language.identify_languages(documents, learns_from=f"not ({held_out})")
    return found.withColumn("held_out", F.expr(held_out))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), _digest(written(F.col("strict"))).alias("base_sha256"), F.array_join(written(F.col("found")), ",").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return _span_report(personal_data.find_personal_data(_table(spark, folder, "documents")), personal_data.KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return _span_report(secrets.find_secrets(_table(spark, folder, "documents")), ["assign", "access", "hex"])


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document; a seventh of the documents is held out from training."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    scored = language_model.score_texts(_table(spark, folder, "documents"), learns_from=f"not ({held_out})")
    return scored.withColumn("held_out", F.expr(held_out))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is reordered to train the filling in of its middle."""
    found = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text, name: F.sha2(text.cast("binary"), 256).alias(name)
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output"), "output_sha256"), digest(back, "restored_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and what is left of it."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of each usable embedding, on a scale of 1/64."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(embeddings, scale=64, components=32)
