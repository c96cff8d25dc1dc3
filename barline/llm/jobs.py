"""Jobs over a folder of tables, one for each operator; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm import (
    chats, exact_copies, jaccard_join, language, licenses, markov, mixing, neighbours, pieces, quality, urls)

SOURCE_WEIGHTS = (3, 1, 2)
SHARE_OF_WORDS = 1.5
MOST_REPEATS = 2.0
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold_of(folds: int) -> Column:
    """Fold of a document: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, with sources weighing 3, 1, 2 in turn."""
    plan = mixing.mixing_plan(_read(spark, data_dir, "documents"), SOURCE_WEIGHTS, SHARE_OF_WORDS, MOST_REPEATS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, piece_file(), decoded_column="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of those with equal texts stays."""
    return exact_copies.equal_texts(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold_of(4) == 2
    samples = language.language_samples(docs.where(~F.coalesce(held_out, F.lit(False))))
    return (language.identify_languages(docs.select("doc_id", "text"), samples)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    "language.score"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles."""
    return jaccard_join.similar_texts(_read(spark, data_dir, "documents"), shingle_words=4,
                                      similarity="0.85").drop("fingerprint")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address."""
    return urls.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, as training text."""
    return chats.format_chats(_read(spark, data_dir, "conversations"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it keeps to the quality rules.

    Stop words are the usual ones and those that the labelled languages use most.
    """
    docs = _read(spark, data_dir, "documents")
    stop_words = [*quality.STOP_WORDS, *quality.frequent_words(docs)]
    counted = quality.text_counts(docs.select("doc_id", "text"), stop_words=stop_words)
    failed = F.expr("counts.n_words < 50 or 100 * counts.n_repeat_words > 50 * counts.n_words")
    return counted.select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size(quality.broken_rules()) == 0)).alias("kept"), quality.broken_rules().alias("broken_rules"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their differences from the usual wording."""
    return licenses.find_licenses(_read(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learnt from six sevenths of them."""
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(fold_of(7) == 2, F.lit(False)).alias("held_out"), "text")
    model = markov.fit_language_model(docs.where("not held_out"))
    return markov.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
