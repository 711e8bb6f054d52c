"""Every operator returns one result per input row, whatever the rows hold."""

import pytest

from marketflow.llm import (
    decontamination, fingerprints, hidden_markov, language_id, licences, line_dedup,
    near_duplicates, quality, sentencepiece_codec, suffix_dedup,
)
from pyspark.sql import functions as F

LONG = "one two three four five six seven eight nine ten\n" * 3_000
ROWS = [
    (1, "a b c d\ne f g h\ni j k l\nm", "en", "s"), (1, "a b c d\ne f g h\ni j k l\nm", "en", "s"),  # repeated row
    (2, "a b c d\ne f g h\ni j k l\nm", None, None), (3, None, "en", "s"), (4, "", None, "s"), (5, " \n\n\n ", "fr", None),
    (None, "a b c d e f g", "de", "s"), (6, LONG, "en", "s"), (7, "É▁\U0001F600 x", "xx", "s"),
]
# Columns that a caller's table may have, named as operators name their own.
CLASHES = ["row", "words", "lines", "kept", "starts", "pos", "term", "band", "first", "own", "score", "item_id", "n_lines", "place", "word"]


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("x") for name in CLASHES})


def labels(spark, docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))


OPERATORS = {
    "decontamination": lambda spark, docs: decontamination.contamination(docs, docs.withColumn("item_id", F.col("doc_id"))),
    "line dedup": lambda spark, docs: line_dedup.remove_repeated_lines(docs),
    "near duplicates": lambda spark, docs: near_duplicates.near_duplicates(docs),
    "tokens": lambda spark, docs: sentencepiece_codec.decode(sentencepiece_codec.encode(docs)),
    "fingerprints": lambda spark, docs: fingerprints.with_fingerprints(docs, "text"),
    "licences": lambda spark, docs: licences.licence_matches(docs),
    "suffix dedup": lambda spark, docs: suffix_dedup.remove_repeats(docs),
    "language": lambda spark, docs: language_id.identify(docs.select("*", F.col("doc_id").alias("id"), F.col("lang").alias("declared"), F.col("source").alias("host"))),
    "language model": lambda spark, docs: hidden_markov.scores(docs, F.col("doc_id") != 2, passes=1),
    "quality": lambda spark, docs: quality.quality(docs, labels(spark, docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_one_result_per_row(spark, name, rows):
    result = OPERATORS[name](spark, documents(spark, rows))
    assert len(result.collect()) == len(rows)
