"""From raw documents to training tokens, in five stages.

Each stage works on what the one before it kept, written as Parquet in the
shared folder in between.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import decontamination, language_id, line_dedup, near_duplicates, sentencepiece_codec
from marketflow.llm.common import read_table, stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is rejected."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any known language."""
    pages = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return without(docs, language_id.identify(pages).filter("NOT accepted").withColumnRenamed("id", "doc_id"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(docs).filter("n_removed = 0 OR trim(text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return without(docs, near_duplicates.near_duplicates(docs).filter("NOT kept"))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, found.filter("contaminated"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents for training."""
    return sentencepiece_codec.encode(docs)


STAGES = [
    ("language identification", known_languages),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("sentencepiece encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: the tokens of every document that is kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
