"""Near-duplicate documents by fast similarity sketches of word shingles.

A sketch throws the shingles of a document into its bins in rounds of hashing.
Round 0 fills most bins; later rounds only fill bins that are still empty, and
the last ones aim at one bin each, so every coordinate is filled whatever the
size of the set.  Documents that agree in a band of the sketch are candidates.
Candidate groups are then compared on their full shingle sets, in blocks of
bounded size, and the confirmed links give the final groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import stored
from marketflow.llm.graph import components

BANDS, ROWS = 42, 6
BINS = BANDS * ROWS
# Shingles of one block of a candidate group; at most two blocks meet in one task.
BLOCK_SHINGLES = 250_000
# Bitmaps of document ids, 4 KB each: at most 4 MB are broadcast, whatever the number of ids.
ID_BITMAPS = 1_024
EMPTY = np.uint64(2**64 - 1)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words`` consecutive words; a shorter text is one shingle."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    total = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(total)])
    return np.unique(total)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The fast similarity sketch of a non-empty set: equal coordinates estimate Jaccard similarity."""
    filled, begin = np.full(bins, EMPTY), 0
    while begin < 2 * bins and (filled == EMPTY).any():
        rounds = np.arange(begin, min(2 * bins, begin + 1 + 2048 // len(items)), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        thrown = ((hashed >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        slot = np.where(rounds < bins, thrown, rounds - np.uint64(bins) * (rounds >= bins))
        value = (rounds << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(filled, slot.ravel().astype(np.intp), value.ravel())
        begin += len(rounds)
    return filled


def band_keys(items: np.ndarray) -> np.ndarray:
    """One key per band of the sketch."""
    bands = sketch(items).reshape(BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return total.view(np.int64)


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)``; documents without words have null keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                items = shingles(text, words)
                known = len(items) > 0
                rows.append((doc_id, len(items), blake2b(items.tobytes(), digest_size=16).digest() if known else None, band_keys(items) if known else None))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def with_any_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents of ``docs`` that may be among ``ids``.

    Drops nearly all others before their texts are shuffled.  Ids share the bits
    of a fixed number of bitmaps, so some others pass; none of ``ids`` is lost.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITMAPS * 32_768))
    bit = F.pmod("place", F.lit(32_768))
    marked = ids.select(place.alias("place")).groupBy(F.floor(F.col("place") / 32_768).alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    placed = docs.withColumn("place", place).withColumn("bitmap", F.floor(F.col("place") / 32_768))
    return placed.join(F.broadcast(marked), "bitmap").filter(F.getbit(byte, F.pmod("place", F.lit(8)).cast("int")) == 1).select(docs.columns)


def linked(sets: list[np.ndarray], percent: int, joined: np.ndarray) -> np.ndarray:
    """The group number of each set, when sets of at least ``percent`` similarity are linked.

    ``joined`` marks sets that are known to be in one group.  Every pair of
    groups is compared through an index of the shingles.  Members that are
    already in the largest group need no look-up of their own: whatever they
    could link to looks them up itself.
    """
    sizes = np.array([len(s) for s in sets])
    flat, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
    ends = np.cumsum(np.bincount(code, minlength=len(flat)))
    starts, offsets = np.append(0, ends[:-1]), np.append(0, np.cumsum(sizes))

    def partners(x: int) -> np.ndarray:
        mine = code[offsets[x] : offsets[x + 1]]
        begin, count = starts[mine], ends[mine] - starts[mine]
        at = np.repeat(begin - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[x] - shared))

    group = np.arange(len(sets))
    first = {} if joined.any() else {x: partners(x) for x in range(min(16, len(sets)))}
    hub = max(first, key=lambda x: len(first[x])) if first else int(joined.argmax())
    group[joined] = hub
    for x in [hub, *range(len(sets))]:
        if x == hub or group[x] != group[hub]:
            group[np.isin(group, group[first[x] if x in first else partners(x)])] = group[x]
    return group


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that hold on the full shingle sets of candidate groups.

    ``groups`` has ``(doc_id, cluster, n_shingles, ties)``.  A large cluster is
    split into blocks.  First every block is compared within itself and with
    the member that has the most ties, the hub.  Two members that are both
    joined with the hub need no link of their own, so only the others are then
    compared with all blocks.
    """

    def blocks(size):
        return F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")

    clusters = groups.groupBy("cluster").agg(blocks("n_shingles").alias("blocks"), F.max(F.struct("ties", "doc_id"))["doc_id"].alias("hub"))
    members = groups.join(clusters, "cluster").select(
        "doc_id", "cluster", "blocks", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"), (F.col("doc_id") == F.col("hub")).alias("hub")
    )

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["items"] = [shingles(text, words).tobytes() for text in batch.pop("text")]
            yield batch

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("doc_id")
        sets = [np.frombuffer(x, np.uint64) for x in part["items"]]
        group = linked(sets, percent, part["joined"].to_numpy(bool))
        lowest = part.groupby(group)["doc_id"].transform("min")
        joined = np.isin(group, group[part["hub"].to_numpy(bool)])
        return pd.DataFrame({"a": part["doc_id"], "b": lowest, "cluster": part["cluster"], "blocks": part["blocks"], "size": [len(x) for x in sets], "joined": joined})

    found = "a long, b long, cluster long, blocks int, size long, joined boolean"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(
        with_any_of(texts, groups)
        .join(members, "doc_id")
        .mapInPandas(full_sets, "doc_id long, cluster long, blocks int, block int, hub boolean, items binary"),
        "sets",
    )
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    with_hub = sets.withColumn("joined", F.lit(False)).withColumn("block", F.explode(F.when(F.col("hub"), every_block).otherwise(F.array("block"))))
    near_hub = stored(with_hub.groupBy("cluster", "block").applyInPandas(lambda part: compare(part), found), "near-hub")

    others = near_hub.filter("blocks > 1 AND NOT joined")
    rests = others.groupBy("cluster").agg(blocks("size").alias("rests"))
    left = sets.join(rests, "cluster").join(others.select(F.col("a").alias("doc_id"), F.lit(False).alias("joined")).distinct(), "doc_id", "left")
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rests")).cast("int")
    to_rests = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: F.struct(r.alias("rest"), F.col("block").alias("block")))
    to_blocks = F.transform(every_block, lambda b: F.struct(own.alias("rest"), b.alias("block")))
    pairs = left.withColumn("to", F.explode(F.when(F.col("joined").isNull(), to_rests).otherwise(F.array_union(to_rests, to_blocks))))
    far = (
        pairs.select("doc_id", "cluster", "blocks", "hub", "items", F.coalesce("joined", F.lit(True)).alias("joined"), "to.rest", "to.block")
        .groupBy("cluster", "rest", "block")
        .applyInPandas(lambda part: compare(part), found)
    )
    return near_hub.union(far).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are alike.

    Two documents are linked when their sets of ``words`` consecutive words
    share at least ``percent`` per cent of their union.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest linked id, over any number
    of links) and ``kept`` (the document is that one) for every input row.
    Words are split at ASCII white space and compared with A-Z in lower case.
    Null, empty and blank texts have no shingles and link with nothing; a row
    without ``doc_id`` has no component and is kept.  Repeated rows share an
    id, so they are all kept or all dropped.
    """
    every = stored(sketched(docs, words), "sketches")
    # Equal sets first fall together under one document, so copies are never paired.
    one = every.filter("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    single = stored(
        every.join(one, ["set_key", "doc_id"]).select("doc_id", "set_key", "n_shingles", "bands").dropDuplicates(["doc_id"]), "single"
    )
    keys = single.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("doc_id").alias("n")).filter("n > 1")
    matches = stored(keys.join(shared, "band").select("doc_id", "low", "n"), "matches")
    clusters = components(matches.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    ties = matches.groupBy("doc_id").agg(F.sum("n").alias("ties"))
    groups = stored(
        single.select("doc_id", "n_shingles").join(clusters.toDF("doc_id", "cluster"), "doc_id").join(ties, "doc_id"), "clusters"
    )
    found = components(confirmed_links(docs, groups, words, percent))
    named = one.withColumnRenamed("doc_id", "node").join(found, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return (
        every.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
