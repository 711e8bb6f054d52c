"""Benchmark decontamination through a distributed positional inverted index.

The corpus is tokenised once into postings (document, term, position) of the
terms that benchmark items use.  Every window of consecutive item words is
looked up from its rarest terms: their postings, shifted by the term's offset
in the item, must meet on one alignment of item and document.  Surviving
alignments are then compared word by word, so a hit is an exact phrase match.

Edited passages are found by proximity in the same postings: most of the rarest
terms of an item window stand close together in the document, in any order.

The benchmark is a query set: it is cut into segments and handled in blocks of
a bounded number of words, and only such a block is ever broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.llm.common import lower_ascii, stored

# Runs of digits, ASCII letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Not a word; its posting tells where a document ends.
END = " "
SEGMENT_WORDS = 4_000
BLOCK_WORDS = 200_000
# A proximity match has NEAR_MET of the NEAR_TERMS rarest terms of a window, so one changed word never hides it.
NEAR_TERMS, NEAR_MET = 4, 3


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def item_segments(benchmark: DataFrame, window: int) -> DataFrame:
    """Benchmark items as (segment, item_id, n, i, word), long items in overlapping segments.

    Segments overlap by ``window - 1`` words, so each window lies in one of them.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)), F.lit(SEGMENT_WORDS))
    return (
        items.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), SEGMENT_WORDS + window - 1).alias("words"))
        .withColumn("segment", F.monotonically_increasing_id())
        .select("segment", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
        .withColumn("word", lower_ascii(F.col("word")))
    )


def index_corpus(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings (row, term, pos) of the vocabulary's terms in every document.

    ``docs`` has ``row``, ``doc_id`` and ``text``.  The posting of ``END`` holds
    the document's length as its position, and alone carries ``doc_id``.
    """
    tokens = docs.select(
        "doc_id", "row", F.posexplode(F.concat(words_of(F.col("text")), F.array(F.lit(END)))).alias("pos", "word")
    ).withColumn("word", lower_ascii(F.col("word")))
    return stored(
        tokens.join(F.broadcast(vocabulary), "word").select(
            "row", "term", "pos", F.when(F.col("word") == END, F.col("doc_id")).alias("doc_id")
        ),
        "postings",
    )


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """The words of every window of an item: (segment, start, i, term, size, in_corpus).

    Of equal windows in one item only the first is kept, since each occurs
    wherever the others do.
    """
    size = F.least(F.col("n"), F.lit(window))
    first = F.greatest(F.col("i") - (size - 1), F.lit(0))
    last = F.least(F.col("i"), F.col("n") - size)
    words = items.select("item_id", "segment", "i", "term", size.alias("size"), "in_corpus", F.explode(F.sequence(first, last)).alias("start"))
    phrase = F.transform(F.array_sort(F.collect_list(F.struct("i", "term"))), lambda word: word["term"])
    phrases = words.groupBy("item_id", "segment", "start").agg(phrase.alias("phrase"))
    firsts = phrases.groupBy("item_id", "phrase").agg(F.min(F.struct("segment", "start")).alias("place")).select("place.*")
    return words.drop("item_id").join(firsts, ["segment", "start"], "left_semi")


def rare_terms(windows: DataFrame) -> DataFrame:
    """For each window of an item its two rarest terms: (segment, start, i, term, need)."""
    order = Window.partitionBy("segment", "start").orderBy("in_corpus", "i")
    return (
        windows
        .withColumn("rank", F.row_number().over(order))
        .filter("rank <= 2")
        .select("segment", "start", "i", "term", F.least("size", F.lit(2)).alias("need"))
    )


def proximity_matches(items: DataFrame, windows: DataFrame, postings: DataFrame, distance: int) -> DataFrame:
    """Documents with rare terms of an item window within ``distance`` words: (row, item_id)."""
    line = Window.partitionBy("segment", "start")
    rare = (
        windows.groupBy("segment", "start", "term")
        .agg(F.min("i").alias("i"), F.first("in_corpus").alias("in_corpus"))
        .withColumn("need", F.least(F.count(F.lit(1)).over(line), F.lit(NEAR_MET)))
        .withColumn("rank", F.row_number().over(line.orderBy("in_corpus", "i")))
        .filter(F.col("rank") <= NEAR_TERMS)
        .select("segment", "start", "term", "need")
    )
    # Places with too few others around them are in no match of any window.
    around = Window.partitionBy("row", "segment").orderBy("pos").rangeBetween(1 - distance, distance - 1)
    close = (
        postings.select("row", "term", "pos")
        .join(F.broadcast(rare.groupBy("segment", "term").agg(F.min("need").alias("least"))), "term")
        .withColumn("around", F.count(F.lit(1)).over(around))
        .filter("around >= least")
    )
    ahead = Window.partitionBy("row", "segment", "start").orderBy("pos").rangeBetween(0, distance - 1)
    return (
        close.join(F.broadcast(rare), ["segment", "term"])
        .withColumn("met", F.size(F.collect_set("term").over(ahead)))
        .filter("met >= need")
        .select("row", "segment")
        .distinct()
        .join(F.broadcast(items.select("segment", "item_id").distinct()), "segment")
        .select("row", "item_id")
    )


def phrase_hits(items: DataFrame, windows: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """Document words inside an occurrence of an item window: (row, pos, item_id)."""
    alignments = (
        postings.join(F.broadcast(rare_terms(windows)), "term")
        .groupBy("row", "segment", "start", (F.col("pos") - F.col("i")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("met"), F.first("need").alias("need"))
        .filter("met = need")
        .select("row", "segment", "shift", F.explode(F.sequence("start", F.col("start") + window - 1)).alias("i"))
        .distinct()
    )
    wanted = alignments.join(F.broadcast(items), ["segment", "i"]).select(
        "row", "term", (F.col("shift") + F.col("i")).alias("pos"), "segment", "shift", "i", "n", "item_id"
    )
    met = wanted.join(postings.select("row", "term", "pos"), ["row", "term", "pos"])
    line = Window.partitionBy("row", "segment", "shift")
    runs = met.withColumn("run", F.col("i") - F.row_number().over(line.orderBy("i")))
    length = F.count(F.lit(1)).over(Window.partitionBy("row", "segment", "shift", "run"))
    return (
        runs.withColumn("length", length)
        .filter(F.col("length") >= F.least("n", F.lit(window)))
        .select("row", "pos", "item_id")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05, distance: int = 20) -> DataFrame:
    """Benchmark words found in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Words are compared with A-Z in lower
    case.  A document word is hit when it lies inside an occurrence of
    ``window`` consecutive item words; a shorter item counts as one window.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``,
    ``item_ids`` (the items found, as sorted strings), ``contaminated`` (hit
    words make up at least ``share`` of the text) and ``near_ids`` (the items
    with a proximity match: three of the four rarest terms of a window within
    ``distance`` words, or all of fewer; they do not count as hits).  A null or empty text
    has no words and is never contaminated; an item without words is never
    found; an item without an id marks words but is not listed.  Repeated rows
    each get the same result.
    """
    segments = stored(item_segments(benchmark, window), "items")
    blocks = segments.count() // BLOCK_WORDS + 1
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if blocks > 1:
        docs = stored(docs, "numbered")  # another read could number the rows differently
    found, near, lengths = [], [], None
    for block in range(blocks):
        part = segments.filter(F.pmod(F.xxhash64("segment"), F.lit(blocks)) == block)
        ends = docs.sparkSession.range(1).select(F.lit(END).alias("word"))
        vocabulary = stored(
            part.select("word").union(ends).distinct().select("word", F.monotonically_increasing_id().alias("term")),
            "vocabulary",
        )
        postings = index_corpus(docs, vocabulary)
        counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("in_corpus"))
        items = stored(
            part.join(F.broadcast(vocabulary), "word").join(counts, "term", "left").drop("word").fillna(0, ["in_corpus"]),
            "counted-items",
        )
        windows = stored(item_windows(items, window), "item-windows")
        found.append(phrase_hits(items, windows, postings, window))
        near.append(proximity_matches(items, windows, postings, distance))
        if lengths is None:
            lengths = postings.join(F.broadcast(vocabulary.filter(F.col("word") == END)), "term").select(
                "row", "doc_id", F.col("pos").cast("long").alias("n_words")
            )
    hits = stored(reduce(DataFrame.union, found).distinct(), "hits")
    n_hit = hits.select("row", "pos").distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    listed = hits.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    nearby = reduce(DataFrame.union, near).groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("near_ids"))
    none = F.array().cast("array<string>")
    return (
        lengths.join(n_hit, "row", "left")
        .join(listed, "row", "left")
        .join(nearby, "row", "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", none), "near_ids": F.coalesce("near_ids", none)})
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words")))
        .select("doc_id", "n_words", "n_hit", "item_ids", "contaminated", "near_ids")
    )
