"""Corpus jobs of ``(spark, data_folder)``: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import decontamination, hidden_markov, language_id, licences, line_dedup, near_duplicates, personal_data, quality, sentencepiece_codec, suffix_dedup, web_pages
from marketflow.llm.common import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found, and the items that have edited passages."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "near_ids",
    )


def lines_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines of passages that an earlier place already has."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def sentencepiece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    tokens = sentencepiece_codec.encode(read_table(spark, root, "documents"))
    return sentencepiece_codec.decode(tokens).withColumn("n_tokens", F.size("tokens"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"),
        web_pages.visible_text("html").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")).alias("host"),
    )
    return language_id.identify(pages).withColumnRenamed("id", "page_id")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_matches(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a model of the others; one in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = hidden_markov.scores(read_table(spark, root, "documents"), ~F.coalesce(held_out, F.lit(False)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality.quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one byte for byte, with a digest of the rest."""
    cleaned = suffix_dedup.remove_repeats(read_table(spark, root, "documents"))
    return cleaned.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = read_table(spark, root, "documents")
    found = personal_data.personal_data(docs, personal_data.trained(docs)).withColumn("known", F.filter("spans", lambda s: s["by_pattern"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
