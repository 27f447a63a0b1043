"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import language, line_dedup, packing, quality_rules, simhash
from freightlens.llm.sizes import store

# A document is kept if its language is recognised with at least this probability.
MIN_LANGUAGE_SCORE = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    return quality_rules.keep_good(docs)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(
        docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came before; those that had no other line go."""
    left = line_dedup.remove_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return (left.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.group_near(docs).where("first").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", unlike_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
