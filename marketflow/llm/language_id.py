"""Language identification by Bayesian fusion of four kinds of evidence.

Text likelihoods come from letter trigrams, counted over all texts by their
declared language.  The declaration itself is weighed by how often it agrees
with the texts.  The prior of a page's host is smoothed towards its domain, its
address suffix and the whole corpus, from grouped counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import stored

# Languages that fewer of the declaring pages name than this are too rare to learn.
LEAST_SHARE = 0.001
BUCKETS = 1 << 18
# Neighbouring trigrams share letters, so a text's evidence counts a third.
TEXT_WEIGHT = 1 / 3
# Strength of the broader level in a smoothed prior, in documents.
SMOOTHING = 20.0

# Broader levels of a host name; a name without dots has none.
LEVELS = {"domain": r"([^.]+\.[^.]+)$", "suffix": r"\.([^.]+)$"}

# Letters a-z become 1-26, bytes beyond ASCII 27-63, everything else a space.
CODES = np.array([0 if not (97 <= b <= 122 or b > 127) else b - 96 if b < 128 else 27 + b % 37 for b in range(256)], np.uint8)
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def trigrams(text: str | None) -> np.ndarray:
    """Numbers of the letter trigrams of a text, word by word."""
    letters = b" ".join((text or "").lower().encode().translate(LETTERS).split())
    code = CODES[np.frombuffer(b" " + letters + b" ", np.uint8)].astype(np.int32)
    return (code[:-2] << 12) | (code[1:-1] << 6) | code[2:] if letters else np.empty(0, np.int32)


def declared_languages(pages: DataFrame) -> tuple[str, ...]:
    """The language codes that pages declare, by name; at most ``1 / LEAST_SHARE``."""
    codes = pages.filter(F.col("declared").rlike("^[a-z]{2,3}$")).groupBy("declared").agg(F.count(F.lit(1)).alias("n"))
    total = codes.agg(F.sum("n")).first()[0] or 0
    return tuple(r["declared"] for r in codes.filter(F.col("n") >= LEAST_SHARE * total).orderBy("declared").collect())


def trigram_counts(pages: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """``(language, bucket, n)`` over all texts that declare one of the languages."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for language, text in zip(batch["declared"], batch["text"]):
                counts[languages.index(language)] += np.bincount(trigrams(text), minlength=BUCKETS)
        language, bucket = counts.nonzero()
        yield pd.DataFrame({"language": language, "bucket": bucket, "n": counts[language, bucket]})

    known = pages.filter(F.col("declared").isin(*languages)).select("declared", "text")
    return known.mapInPandas(run, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def trigram_model(pages: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log probabilities (bucket, language); the last column is an even spread, for text in no known language."""
    counts = trigram_counts(pages, languages).toPandas()  # at most one row per language and bucket
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], counts["language"]] += counts["n"]
    even = np.full((BUCKETS, 1), -np.log(BUCKETS))
    known = np.log(table / table.sum(axis=0))
    known[:, np.setdiff1d(np.arange(len(languages)), counts["language"].astype(int))] = even - 1  # no text to learn from
    return np.hstack([known, even]).astype(np.float32)


def text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """The pages with ``text`` replaced by its log likelihoods and number of trigrams."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [trigrams(text) for text in batch.pop("text")]
            batch["n_trigrams"] = [len(x) for x in found]
            batch["likelihoods"] = [TEXT_WEIGHT * np.add.reduce(shared.value[x], axis=0, dtype=np.float64) for x in found]
            yield batch

    kept = pages.select("id", "text", "declared", "host", "domain", "suffix")
    return kept.mapInPandas(run, "id long, declared string, host string, domain string, suffix string, n_trigrams long, likelihoods array<double>")


def identify(pages: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """The language of every page or document, among those that the pages declare or ``languages``.

    ``pages`` has ``id``, ``text``, ``declared`` (a language code, or null) and
    ``host`` (where it comes from, or null).  Returns for every input row
    ``id``, ``language``, ``probability``, ``text_language`` (by the text
    alone), ``declared`` and ``accepted``.  ``und`` stands for text that fits
    none of the languages better than an even spread of letters; such rows,
    and rows without any letter, are not accepted.  With no text at all the
    other evidence still names a most probable language.  Ties go to the
    language that comes first.  Repeated rows all count.
    """
    host = F.lower("host")
    placed = pages.select(
        F.col("id").cast("long"), "text", F.lower("declared").alias("declared"), host.alias("host"),
        *(F.nullif(F.regexp_extract(host, pattern, 1), F.lit("")).alias(level) for level, pattern in LEVELS.items()),
    )
    if languages is None:
        languages = declared_languages(placed)
    names = [*languages, "und"]
    rows = stored(text_evidence(placed, trigram_model(placed, languages)), "evidence")
    own = F.when(F.col("n_trigrams") > 0, F.array_position("likelihoods", F.array_max("likelihoods")).cast("int") - 1)
    rows = rows.withColumn("own", own)

    def counted(*keys: str) -> DataFrame:
        sums = [F.count(F.when(F.col("own") == i, 1)).cast("double") for i in range(len(names))]
        return rows.filter(" AND ".join(f"{k} IS NOT NULL" for k in keys) or "true").groupBy(*keys).agg(F.array(*sums).alias(f"in_{keys[0] if keys else 'all'}"))

    total = [x + 1.0 for x in counted().first()[0]]
    prior = F.array(*[F.lit(x / sum(total)) for x in total])
    said = counted("declared").filter(F.col("declared").isin(*languages)).collect()  # one row per language
    agreement = {r["declared"]: [(n + 1.0) / (t + len(languages)) for n, t in zip(r["in_declared"], total)] for r in said}
    for level in ("suffix", "domain", "host"):
        rows = rows.join(counted(level), level, "left")
        # A page's own text must not speak twice, so it is left out of the counts.
        others = F.transform(f"in_{level}", lambda n, i: n - F.when(F.col("own") == i, 1.0).otherwise(0.0))
        size = F.aggregate(others, F.lit(0.0), lambda a, x: a + x)
        smoothed = F.zip_with(others, prior, lambda n, p: (n + SMOOTHING * p) / (size + SMOOTHING))
        prior = F.coalesce(smoothed, prior)
        rows = rows.withColumn(f"prior_{level}", prior).drop(f"in_{level}")
        prior = F.col(f"prior_{level}")
    declared = F.lit(None).cast("array<double>")
    for language, rates in agreement.items():
        declared = F.when(F.col("declared") == language, F.array(*map(F.lit, rates))).otherwise(declared)
    no_word = F.array(*[F.lit(1.0)] * len(names))
    evidence = F.zip_with("likelihoods", F.zip_with(prior, F.coalesce(declared, no_word), lambda p, d: F.ln(p * d)), lambda a, b: a + b)
    rows = rows.withColumn("evidence", evidence).withColumn("best", F.array_max("evidence"))
    weight = F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    name = lambda i: F.get(F.array(*map(F.lit, names)), i)
    language = name(F.array_position("evidence", F.col("best")).cast("int") - 1)
    return rows.select(
        "id", language.alias("language"), (1 / weight).alias("probability"), name(F.col("own")).alias("text_language"), "declared",
        ((F.col("n_trigrams") > 0) & (language != "und")).alias("accepted"),
    )
