"""Document quality by co-training two views of a page.

One classifier reads the words of a text, the other only what is known about
the page: where it comes from, its declared language and its layout.  In each
round either view labels unlabelled documents that it is sure of, and the other
view learns from them.  Both are then calibrated on labels that no round has
seen, and their evidence is added up for every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import stored

# About as many labelled documents, and documents that the other view is sure of, does a classifier learn from at most.
LABELLED, TAUGHT = 20_000, 20_000
WORDS, MARKS = 1 << 16, 64
PLACES, NUMBERS = 64, 7
TEXT_SIZE, PAGE_SIZE = WORDS + MARKS, PLACES + NUMBERS
# Probability from which a view counts as sure, and rounds of exchange.
SURE, ROUNDS = 0.97, 2


class Tokens(dict):
    """A token's word and its marks (what follows the letters, and upper case), as one number."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        word = token.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
        marks = token[len(word) :] + "A" * (len(word) > 1 and word.isupper()) if token.startswith(word) else token[:3]
        value = self[token] = crc32(word.lower().encode()) % WORDS * MARKS + crc32(marks.encode()) % MARKS
        return value


TOKENS = Tokens()


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values: which words occur, and the share of tokens with each kind of mark."""
    tokens = text.split()
    codes = np.fromiter(map(TOKENS.__getitem__, tokens), np.int64, len(tokens))
    words = np.unique(codes // MARKS)
    share = np.bincount(codes % MARKS, minlength=MARKS) * (10 / max(1, len(tokens)))
    marks = np.flatnonzero(share)
    return np.append(words, WORDS + marks), np.append(np.ones(len(words)), share[marks])


def page_features(text: str, source: str | None, lang: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values: origin, declared language, size and layout."""
    places = sorted({crc32(f"source {source}".encode()) % PLACES, crc32(f"lang {lang}".encode()) % PLACES})
    raw = np.frombuffer(text.encode(), np.uint8)
    size, lines = len(raw) + 1, np.count_nonzero(raw == 10) + 1
    share = lambda low, high: 5 * np.count_nonzero((raw >= low) & (raw <= high)) / size
    numbers = [math.log(size) / 5, math.log(lines) / 3, math.log(size / lines) / 3, share(65, 90), share(48, 57), share(32, 32), share(33, 47) + share(123, 126)]
    return np.array([*places, *range(PLACES, PAGE_SIZE)]), np.array([*np.ones(len(places)), *numbers])


def vector(name: str, size: int) -> Column:
    return F.udf(lambda x: SparseVector(size, x.at, x.value), VectorUDT())(F.col(name)).alias(name)


def about(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """``rows``, or about ``most`` of them drawn by a hash of their ids, without bringing them together."""
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 32)) < int(share * (1 << 32)))


def known_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, good)`` of the labelled documents: 1.0 or 0.0."""
    good = F.when((F.min("quality") == 1) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0), 1.0).otherwise(0.0)
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(good.alias("good"))
    return known.join(docs.select("doc_id"), "doc_id", "left_semi")


def examples(docs: DataFrame, chosen: DataFrame, label: str) -> DataFrame:
    """Features of both views for the ``chosen`` documents ``(doc_id, good)``, a bounded number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pack = lambda x: {"at": x[0], "value": x[1]}
            texts = [pack(text_features(t)) for t in batch["text"]]
            pages = [pack(page_features(*x)) for x in zip(batch["text"], batch["source"], batch["lang"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "text": texts, "page": pages})

    features = "struct<at: array<int>, value: array<double>>"
    rows = readable(docs).join(F.broadcast(chosen), "doc_id").mapInPandas(run, f"doc_id long, good double, text {features}, page {features}")
    split = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(5)) == 0
    return stored(rows.select("doc_id", "good", vector("text", TEXT_SIZE), vector("page", PAGE_SIZE), split.alias("held_out")), label)


def readable(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), "source", "lang")


def fit(rows: DataFrame, view: str, penalty: float = 0.002):
    classifier = LogisticRegression(featuresCol=view, labelCol="good", regParam=penalty, standardization=False, maxIter=40, probabilityCol=f"p_{view}", rawPredictionCol=f"raw_{view}", predictionCol=f"guess_{view}")
    return classifier.fit(rows)


def evidence(docs: DataFrame, views: dict[str, tuple[np.ndarray, float]], blank: float = 0.0) -> DataFrame:
    """``(doc_id, text, page)``: what each view says of every document, in log odds; ``blank`` stands for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(views)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (words, word_base), (places, place_base) = (shared.value[k] for k in ("text", "page"))
        odds = lambda weights, base, x: base + float(weights[x[0]] @ x[1])
        for batch in batches:
            page = [odds(places, place_base, page_features(*x)) for x in zip(batch["text"], batch["source"], batch["lang"])]
            text = [odds(words, word_base, text_features(t)) if t.strip() else blank for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": text, "page": page})

    return readable(docs).mapInPandas(run, "doc_id long, text double, page double")


def co_train(docs: DataFrame, known: DataFrame, rows: DataFrame) -> tuple[dict[str, tuple[np.ndarray, float]], float]:
    """Weights and intercept of each view, calibrated, and the log odds of a good document.

    In every round both views judge all documents without a label.
    """
    labelled, unseen = rows.filter("NOT held_out"), rows.filter("held_out")
    other, taught = {"text": "page", "page": "text"}, {"text": labelled, "page": labelled}
    sure = math.log(SURE / (1 - SURE))
    for _ in range(ROUNDS):
        models = {view: fit(taught[view], view) for view in other}
        judged = evidence(docs, {view: (m.coefficients.toArray(), m.intercept) for view, m in models.items()})
        pool = stored(judged.filter(F.greatest(F.abs("text"), F.abs("page")) >= sure).join(known, "doc_id", "left_anti"), "judged")
        for view in other:
            chosen = pool.filter(F.abs(view) >= sure).select("doc_id", (F.col(view) > 0).cast("double").alias("good")).distinct()
            taught[other[view]] = labelled.union(examples(docs, about(chosen, TAUGHT, 7), "taught"))
    rate = min(0.999, max(0.001, rows.agg(F.avg("good")).first()[0]))
    # Labels of one kind can't calibrate anything: the views then speak for themselves.
    both_kinds = unseen.select("good").distinct().count() == 2
    views = {}
    for view in other:
        model, a, b = fit(taught[view], view), 1.0, 0.0
        if both_kinds:
            margin = array_to_vector(F.slice(vector_to_array(f"raw_{view}"), 2, 1)).alias("margin")
            scale = fit(model.transform(unseen).select("good", margin), "margin", 0.0)
            a, b = scale.coefficients[0], scale.intercept
        views[view] = a * model.coefficients.toArray(), a * model.intercept + b
    return views, math.log(rate / (1 - rate))


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The probability that each document is good: of quality, and not toxic.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic`` (0 or 1).  The views judge all
    unlabelled documents in every round; each is fitted on about ``LABELLED``
    labelled documents and ``TAUGHT`` of those that the other one is sure of,
    at most, drawn by a hash of their ids.  Returns for every input row ``doc_id``,
    ``text_score``, ``page_score`` (the probability by one view), ``score`` and
    ``kept``.  Null and empty texts are judged by the page alone.  A document
    with several labels is good only if all of them say so.  Without labels of
    both kinds every score is the same constant.
    """
    known = stored(known_labels(docs, labels), "known")
    rows = examples(docs, about(known, LABELLED, 3), "labelled")
    views, prior = {"text": (np.zeros(TEXT_SIZE), 0.0), "page": (np.zeros(PAGE_SIZE), 0.0)}, 0.0
    if rows.filter("NOT held_out").select("good").distinct().count() == 2:
        views, prior = co_train(docs, known, rows)

    def chance(odds: Column) -> Column:
        return 1 / (1 + F.exp(-odds))

    judged = evidence(docs, views, prior)
    score = chance(F.col("text") + F.col("page") - prior)
    return judged.select("doc_id", chance(F.col("text")).alias("text_score"), chance(F.col("page")).alias("page_score"), score.alias("score"), (score >= threshold).alias("kept"))
