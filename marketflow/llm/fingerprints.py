"""Document fingerprints by consistent weighted sampling.

The terms of a text are its pairs of consecutive words, weighted by how often
they occur.  For each of the fingerprint's samples, every term draws two gamma
values and one uniform value that depend on the term alone; the term with the
smallest resulting value, and the level of its weight, make the sample.  Two
texts agree in a sample with the probability of their generalised Jaccard
similarity (the sum of smaller weights over the sum of larger ones).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.near_duplicates import HASHES, mix

SAMPLES = 128
ROWS = 1 << 14  # drawn values; a term picks its rows by different parts of its hash
TERMS_AT_ONCE = 4_096


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, ...]:
    """Gamma(2, 1) values r, uniform values below 1, logarithms of gamma(2, 1) values c, and what r and the uniform value take off for a term that occurs once."""
    u = 1.0 - np.random.default_rng(20).random((5, ROWS, SAMPLES))
    r, uniform = (-np.log(u[0] * u[1])).astype(np.float32), np.minimum(u[2].astype(np.float32), np.nextafter(np.float32(1), np.float32(0)))
    return r, uniform, np.log(-np.log(u[3] * u[4])).astype(np.float32), r * (1 - uniform)


@lru_cache(maxsize=4)
def fingerprint(text: str) -> np.ndarray:
    """The samples of a text as 16-bit numbers; a text without words gives zeros.

    The last few are remembered, for rows that share a text with the one before.
    """
    words = text.lower().encode().split()
    if not words:
        return np.zeros(SAMPLES, np.uint16)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(words) > 1 else hashes
    terms, counts = np.unique(pairs, return_counts=True)
    r, uniform, log_c, off_once = draws()
    columns = np.arange(SAMPLES)
    lowest, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    # Most terms occur once; their weight is at level 0, which needs no computing.
    for once in (True, False):
        some = (counts == 1) == once
        alike, weights = terms[some], np.log(counts[some]).astype(np.float32)[:, None]
        for at in range(0, len(alike), TERMS_AT_ONCE):
            part = alike[at : at + TERMS_AT_ONCE]
            row, row_c = (((part >> np.uint64(shift)) % np.uint64(ROWS)).astype(np.intp) for shift in (0, 20))
            value = log_c.take(row_c, axis=0)
            if once:
                value -= off_once.take(row, axis=0)
            else:
                level = np.floor(weights[at : at + TERMS_AT_ONCE] / r[row] + uniform[row])
                value -= r[row] * (level - uniform[row] + 1)
            best = value.argmin(axis=0)
            sample = part[best] if once else part[best] + level[best, columns].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            better = value[best, columns] < lowest
            lowest, chosen = np.where(better, value[best, columns], lowest), np.where(better, mix(sample), chosen)
    return (chosen & np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal samples, which estimates generalised Jaccard similarity."""
    return float((a == b).mean())


def with_fingerprints(docs: DataFrame, text: str, *others: str) -> DataFrame:
    """``docs`` with fingerprints in place of its text columns.

    Adds ``<column>_fingerprint``, as hexadecimal digits, for ``text`` and each of
    ``others``, and ``near_<column>`` for each of ``others``: how alike it is to
    ``text``, from 0 to 1.  Null and blank texts are alike, and unlike any other
    text.  All other columns and the number of rows stay as they are.
    """
    texts = [text, *others]
    kept = [name for name in docs.columns if name not in texts]
    added = [*(f"{name}_fingerprint" for name in texts), *(f"near_{name}" for name in others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in texts))
            prints = [[fingerprint(t or "") for t in row] for row in rows]
            digits = [pa.array([row[i].tobytes().hex() for row in prints], pa.string()) for i in range(len(texts))]
            near = [pa.array([likeness(row[0], row[i]) for row in prints], pa.float64()) for i in range(1, len(texts))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *digits, *near], [*kept, *added])

    schema = docs.select(kept).schema
    for i, name in enumerate(added):
        schema = schema.add(name, "string" if i < len(texts) else "double")
    return docs.mapInArrow(run, schema)
