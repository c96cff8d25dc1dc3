"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and gets what the stage before it kept; ``run``
writes every stage as Parquet in the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm import exact_copies, jaccard_join, jobs, language, mixing, pieces
from barline.session import run_path, write_table

#: Share of the phrases that random letters would need from which a text counts as no language.
NO_LANGUAGE = 0.75
#: Phrases beyond that share that a text may need by chance; they only matter in short texts.
BY_CHANCE = 2


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose letters are nearly random in every labelled language."""
    samples = language.language_samples(docs)
    judged = language.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), samples)
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    surplus = F.col("language.phrase_rate") * letters * (1 - NO_LANGUAGE / F.col("language.randomness"))
    return (judged.where((F.col("language.lang") != "und") & (surplus <= BY_CHANCE))
            .select([F.col("doc").getField(c).alias(c) for c in docs.columns]))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_equal_texts(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.SHARE_OF_WORDS, jobs.MOST_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids, and put the text that they decode to in the text's place."""
    return pieces.encode_texts(docs, jobs.piece_file(), decoded_column="text")


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_equal_texts),
    ("n-gram Jaccard join", drop_similar_texts),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), run_path(spark, name.replace(" ", "_")))
    return docs
