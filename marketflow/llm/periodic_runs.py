"""Stretches of a text that repeat themselves with a fixed period, and texts without them.

A run is a stretch of words that is at least two periods long and cannot be
extended.  If it starts at word ``s`` with period ``p``, the suffixes at ``s``
and ``s + p`` share everything up to its end, and no suffix between them shares
as much.  So suffixes are united into classes by decreasing length of their
common beginning, as in Kruskal's algorithm, and each class keeps its positions
in order.  Two positions that become neighbours in a class at a distance of at
most that length mark a run.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted suffixes, the rank of each, and a number of words within which all of them differ."""
    rank, width, n = ids.astype(np.int64), 1, len(ids)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        width *= 2
        if rank[order[-1]] == n - 1:
            return order, rank, width


def common_beginnings(ids: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each sorted suffix shares with the one before it."""
    n, same = len(ids), 0
    shared = [0] * n
    for i, r in enumerate(rank):
        if r == 0:
            same = 0
            continue
        j = order[r - 1]
        end = n - max(i, j)
        while same < end and ids[i + same] == ids[j + same]:
            same += 1
        shared[r] = same
        same = max(same - 1, 0)
    return shared


def unite(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Merge ordered positions into ``large`` and return the pairs that become neighbours."""
    gaps = [bisect(large, x) for x in small]
    last = len(small) - 1
    pairs = []
    for k, (x, gap) in enumerate(zip(small, gaps)):
        if gap > 0 and (k == 0 or gaps[k - 1] != gap):
            pairs.append((large[gap - 1], x))
        if gap < len(large) and (k == last or gaps[k + 1] != gap):
            pairs.append((x, large[gap]))
    if len(small) < 50:
        for x in small:
            insort(large, x)
    else:
        large += small
        large.sort()
    return pairs


def find_runs(words: list, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``shortest`` words, in order."""
    if len(words) < max(shortest, 2):
        return []
    known: dict = {}
    ids = [known.setdefault(word, len(known)) for word in words]
    order, rank, width = suffix_order(np.array(ids))
    # The two suffixes of a run share at least half of it.
    least = max((shortest + 1) // 2, 1)
    if width <= least:
        return []
    order = order.tolist()
    shared = common_beginnings(ids, order, rank.tolist())
    classes = list(range(len(ids)))
    positions = {}

    def find(k: int) -> int:
        while classes[k] != k:
            classes[k] = k = classes[classes[k]]
        return k

    runs = []
    joins = [k for k, length in enumerate(shared) if length >= least]
    for k in sorted(joins, key=shared.__getitem__, reverse=True):
        a, b = find(k - 1), find(k)
        large, small = positions.pop(a, None) or [order[a]], positions.pop(b, None) or [order[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        classes[b] = a
        for i, j in unite(large, small):
            period, length = j - i, j - i + shared[k]
            if period <= shared[k] and length >= shortest and (i == 0 or ids[i - 1] != ids[j - 1]):
                runs.append((i, length, period))
        positions[a] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    change = [0] * (len(words) + 1)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, covered in zip(words, accumulate(change)) if not covered]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The runs of every document, and its text with one period left of each.

    Words are separated by ASCII white space and compared exactly.  Returns
    ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start and then period; runs of fewer than ``shortest`` words don't count)
    and ``text`` (the words that are kept, joined by one space) for every input
    row, repeated ones included.  Null, empty and blank texts have no runs and
    an empty text.  Other columns are not used.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts = [], []
            for text in batch["text"]:
                words = (text or "").encode().split()
                found.append(find_runs(words, shortest))
                texts.append(b" ".join(without_repeats(words, found[-1])).decode())
            columns = {name: [[r[i] for r in runs] for runs in found] for i, name in enumerate(("start", "length", "period"))}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **columns, "text": texts})

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, start array<long>, length array<long>, period array<long>, text string"
    )
    return found.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.arrays_zip("start", "length", "period").alias("runs"), "text")
