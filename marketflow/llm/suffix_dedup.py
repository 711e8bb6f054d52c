"""Removal of long byte strings that an earlier document already has.

A sorted list of all suffixes would show every repeated string, but there are as
many suffixes as bytes.  So every string of the wanted length is looked up
under one suffix only: the one among its first positions whose leading bytes
hash lowest.  That choice depends on the string alone, so equal strings meet,
and about one suffix in sixteen is enough.

Splitters sampled from the corpus cut the suffixes into ranges of leading
bytes.  Every range is sorted on its own.  A suffix that an earlier document
has with everything around it is settled there.  Where the same leading bytes
stand in different surroundings, mostly at the edges of a repeated passage, the
first holder of each is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.llm.common import stored
from marketflow.llm.near_duplicates import mix

LENGTH, LEADING = 50, 20
# Share of documents from which splitters are drawn.
SAMPLE = 0.01
# Places that a task holds before it passes them on.
GATHERED = 400_000
# Longest run of settled places, as a power of two; ``more`` has 16 bits.
RUN_BITS = 14
# Bytes of text that are hashed at a time.
TOGETHER = 1 << 18
BLOCKS = "range int, lead array<long>, around array<long>, doc_id array<long>, first array<int>, more array<short>"
ODD = np.uint64(0x9E3779B97F4A7C15)


def hashes(raw: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length the hashes of all strings of that length, joined from those of powers of two."""
    power, size, found, covered = raw.astype(np.uint64) + np.uint64(1), 1, [None] * len(lengths), [0] * len(lengths)
    while size <= max(lengths):
        for i, length in enumerate(lengths):
            if length & size:
                n = len(raw) - covered[i] - size + 1
                tail = power[covered[i] : covered[i] + n]
                found[i] = tail if found[i] is None else mix(found[i][:n] * ODD + tail)
                covered[i] += size
        power = mix(power[:-size] * ODD + power[size:]) if len(power) > size else power[:0]
        size *= 2
    return found


def blocks(parts: list[tuple[np.ndarray, ...]], splitters: np.ndarray) -> pd.DataFrame:
    """Gathered ``(lead, around, doc_id, first, more)`` arrays as one row of arrays per range of leading bytes.

    Where a document that was gathered too has the same surroundings and a
    smaller id, the outcome is known.  Such places are joined into runs and need
    no ``lead``, so that copies of one text do not meet in one range.
    """
    lead, around, doc_id, first, more = map(np.concatenate, zip(*parts))
    order = np.lexsort((doc_id, around, lead))
    new = np.append(True, (np.diff(lead[order]) != 0) | (np.diff(around[order]) != 0))
    holder = np.empty_like(doc_id)
    holder[order] = doc_id[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    place = np.where(doc_id > holder, -1, np.searchsorted(splitters, lead, side="right"))
    order = np.lexsort((first, doc_id, place))
    out = []
    for at in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        part = int(place[at[0]])
        if part >= 0:
            out.append((part, lead[at], around[at], doc_id[at], first[at], more[at].astype(np.int16)))
            continue
        end = first[at] + more[at]
        run = np.flatnonzero(np.append(True, (np.diff(doc_id[at]) != 0) | (first[at][1:] != end[:-1] + 1) | (np.diff(first[at] >> RUN_BITS) != 0)))
        start, end = first[at][run], end[np.append(run[1:], len(at)) - 1]
        out.append((-1 - int(doc_id[at[0]] % 100_003), lead[:0], around[:0], doc_id[at][run], start, (end - start).astype(np.int16)))
    return pd.DataFrame(out, columns=["range", "lead", "around", "doc_id", "first", "more"])


def in_blocks(parts: Iterator[tuple[np.ndarray, ...]], splitters: np.ndarray) -> Iterator[pd.DataFrame]:
    """Blocks of about ``GATHERED`` places each."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= GATHERED:
            yield blocks(held, splitters)
            held, n = [], 0
    if n:
        yield blocks(held, splitters)


def joined(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and sizes of texts that are long enough, about ``TOGETHER`` bytes at a time."""
    for batch in batches:
        ids, texts, n = [], [], 0
        for i, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
            raw = (text or "").encode()
            if len(raw) >= LENGTH:
                ids.append(doc_id)
                texts.append(raw)
                n += len(raw)
            if ids and (n >= TOGETHER or i == len(batch)):
                yield np.array(ids, np.int64), np.frombuffer(b"".join(texts), np.uint8), np.array([len(x) for x in texts])
                ids, texts, n = [], [], 0


def suffix_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """``(lead, around, doc_id, first, more)`` of the chosen suffixes of every text.

    ``lead`` is the first four bytes and then a hash of the leading ones, so that
    it sorts by leading bytes; ``around`` is a hash of all strings looked up
    there: the one that starts at ``first`` and ``more`` after it.
    """
    for ids, raw, size in joined(batches):
        leading, strings = hashes(raw, LEADING, LENGTH)
        lowest, place, width, window = leading, np.arange(len(leading), dtype=np.int32), 1, LENGTH - LEADING + 1
        while width < window:
            step = min(width, window - width)
            later = lowest[step:] < lowest[:-step]
            lowest, place = np.where(later, lowest[step:], lowest[:-step]), np.where(later, place[step:], place[:-step])
            width += step
        end = np.cumsum(size)
        text = np.repeat(np.arange(len(ids)), size)[: len(strings)]
        inside = np.flatnonzero(np.arange(LENGTH, LENGTH + len(strings)) <= end[text])
        new = np.flatnonzero(np.append(True, (np.diff(place[inside]) != 0) | (np.diff(inside) != 1)))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        place, text = place[first], text[first]
        lead = leading[place] >> np.uint64(32)
        for i in range(4):
            lead |= raw[place + i].astype(np.uint64) << np.uint64(56 - 8 * i)
        around = mix(strings[first] * ODD + strings[last] + (last - first).astype(np.uint64))
        yield lead.view(np.int64), around.view(np.int64), ids[text], (first - (end - size)[text]).astype(np.int32), (last - first).astype(np.int32)


def shared_suffixes(docs: DataFrame) -> DataFrame:
    """Places that an earlier document has with all that is around them (``settled``), and one holder of each of several surroundings of the same leading bytes."""
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pd.DataFrame({"lead": part[0]}) for part in suffix_parts(batches))

    sample = docs.sample(SAMPLE, seed=5).mapInPandas(leads, "lead long")
    splitters = np.array(sorted({int(x) for x in sample.approxQuantile("lead", [i / ranges for i in range(1, ranges)], 0.1 / ranges)}), np.int64)
    table = docs.mapInPandas(lambda batches: in_blocks(suffix_parts(batches), splitters), BLOCKS).repartition("range")
    rows = table.select("range", F.inline(F.arrays_zip("lead", "around", "doc_id", "first", "more")))
    placed = rows.withColumn("holder", F.min("doc_id").over(Window.partitionBy("range", "lead", "around")))
    same = Window.partitionBy("range", "lead")
    settled = F.col("lead").isNull() | (F.col("doc_id") > F.col("holder"))
    compared = placed.select(
        "lead", "doc_id", "first", "more", settled.alias("settled"),
        ((F.min("doc_id").over(same) < F.max("doc_id").over(same)) & (F.min("around").over(same) < F.max("around").over(same))).alias("open"),
    )
    return compared.filter("settled OR open").select("doc_id", "first", "more", F.when(~F.col("settled"), F.col("lead")).alias("lead"))


def repeated_strings(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """``(doc_id, first, more)`` of single strings, looked up at the suspected suffixes, that an earlier document has.

    The bytes around a suffix travel as one row and are cut into strings where
    all rows with the same leading bytes have met.  The left join shuffles the
    texts just as the last join of ``remove_repeats`` does, so Spark does it once.
    """
    wanted = suspects.groupBy("doc_id").agg(*(F.collect_list(name).alias(name) for name in ("lead", "first", "more")))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, lead, first, more in batch[["doc_id", "text", "lead", "first", "more"]].itertuples(index=False):
                if lead is None:
                    continue
                raw = (text or "").encode()
                yield pd.DataFrame({"lead": lead, "doc_id": doc_id, "first": first, "bytes": [raw[i : i + n + LENGTH] for i, n in zip(first, more)]})

    around = docs.join(wanted, "doc_id", "left").mapInPandas(surroundings, "lead long, doc_id long, first int, bytes binary").repartition("lead")
    # Too short only where rows with different texts share a doc_id.
    each = around.filter(F.length("bytes") >= LENGTH).select("*", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("i"))
    strings = each.select("lead", "doc_id", (F.col("first") + F.col("i")).alias("first"), F.xxhash64(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH))).alias("string"))
    holder = F.min("doc_id").over(Window.partitionBy("lead", "string"))
    return strings.withColumn("holder", holder).filter("doc_id > holder").select("doc_id", "first", F.lit(0).alias("more"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller ``doc_id``.

    Strings are judged on the input, may overlap, and never cross documents.
    Returns for every input row ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining bytes,
    which may cut a character in two).  A null text counts as empty.  Shorter
    texts, and rows without ``doc_id``, stay whole.  Rows that share a
    ``doc_id`` count as one document and do not remove each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shared = stored(shared_suffixes(texts.filter("doc_id IS NOT NULL")), "suffixes")
    settled = shared.filter("lead IS NULL").drop("lead")
    single = repeated_strings(texts, shared.filter("lead IS NOT NULL"))
    spans = settled.union(single).groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("more").alias("more"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, first, more in zip(batch["doc_id"], batch["text"], batch["first"], batch["more"]):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                cover = np.zeros(len(raw) + 1, np.int64)
                if first is not None:
                    end = first + more + LENGTH
                    inside = end <= len(raw)
                    np.add.at(cover, first[inside], 1)
                    np.add.at(cover, end[inside], -1)
                gone = np.cumsum(cover[:-1]) > 0
                out.append((doc_id, len(raw), gone.sum(), np.count_nonzero(gone & ~np.append(False, gone[:-1])), raw[~gone].tobytes()))
            result = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            result["doc_id"] = result["doc_id"].astype("Int64")
            yield result

    return texts.join(spans, "doc_id", "left").mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
