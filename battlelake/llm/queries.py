"""The operators applied to whole tables under a root folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.llm import (
    bpe,
    byte_repeats,
    decontaminate,
    fuzzy_lines,
    html_text,
    phrases,
    repeats,
    resampling,
    simhash,
    surrogates,
    toxicity,
    url_rules,
    vector_dedup,
)
from battlelake.llm.batches import for_long_texts
from battlelake.sources.tables import table_path

#: Verdicts by host and path; a longer rule overrides a shorter one.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: Surrogates of another key are unrelated, so a release sets its own.
SURROGATE_KEY = "corpus"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    for_long_texts(spark)
    return spark.read.parquet(table_path(root, name))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return _table(spark, root, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has in nearly the same form."""
    return fuzzy_lines.dedup_lines(_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings that nearly coincide."""
    return vector_dedup.vector_groups(_table(spark, root, "embeddings"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes that they decode to."""
    ids = _table(spark, root, "documents").select("doc_id", bpe.encode(spark, F.col("text")).alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(spark, F.col("ids")), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, with the sentence that adds most to it."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what each document keeps once earlier documents' passages are gone."""
    kept = repeats.remove_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return surrogates.replace_personal_data(_table(spark, root, "documents"), SURROGATE_KEY)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold benchmark passages."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def documents_like_the_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts, with everyone's weight and score."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language."""
    return phrases.mine_phrases(_table(spark, root, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Byte counts and a digest of what each document keeps once stretches that earlier documents have are gone."""
    kept = byte_repeats.remove_repeated_bytes(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
