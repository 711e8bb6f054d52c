"""Tone of the words in post titles, learnt from how prices moved afterwards.

A word begins with its weight in the lexicon, 0 for most words.  Every post that
uses it then counts as one observation: did the mentioned stock do better or
worse than the market on its first bar after the post's day?  The tone on a day
knows only bars of earlier days, so no score looks ahead.

Posts are counted per word, stock and day before anything is joined, so a common
word or a much discussed stock makes one row a day, however many posts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.analytics import next_bar_after

# The lexicon's weight counts as much as this many posts.
PRIOR_POSTS = 20


def word_uses(mention_days: DataFrame, posts: DataFrame) -> DataFrame:
    """``(stock_id, day, word, n_posts)``: posts that mention a stock and use a word, the symbol itself left out."""
    words = F.array_distinct(F.split(F.lower("title"), r"[^\p{L}]+"))
    used = mention_days.join(posts.select("id", F.explode(words).alias("word")), "id")
    return used.where((F.col("word") != "") & (F.col("word") != F.lower("stock_id"))).groupBy("stock_id", "day", "word").agg(F.count(F.lit(1)).alias("n_posts"))


def word_tones(uses: DataFrame, excess: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, day, tone)`` for every day on which a word is used; tones lie between -1 and 1.

    ``excess`` has each bar's return above the market, ``lexicon`` has
    ``(word, weight)``.  Posts without a later bar teach nothing.
    """
    later = next_bar_after(uses.select("stock_id", "day").distinct(), excess.withColumnRenamed("excess", "daily_return"))
    learnt = uses.join(later.where("next_return IS NOT NULL"), ["stock_id", "day"]).select(
        "word", F.col("next_date").alias("day"), "n_posts", (F.signum("next_return") * F.col("n_posts")).alias("moved"), F.lit(0).alias("used")
    )
    wanted = uses.select("word", "day", F.lit(0).alias("n_posts"), F.lit(0.0).alias("moved"), F.lit(1).alias("used"))
    by_day = learnt.unionByName(wanted).groupBy("word", "day").agg(*(F.sum(c).alias(c) for c in ("n_posts", "moved", "used")))
    before = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moved, seen = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("moved", "n_posts"))
    known = by_day.select("word", "day", "used", moved.alias("moved"), seen.alias("seen")).where("used > 0")
    weight = F.coalesce("weight", F.lit(0))
    return known.join(F.broadcast(lexicon), "word", "left").select(
        "word", "day", ((PRIOR_POSTS * weight + F.col("moved")) / (PRIOR_POSTS + F.col("seen"))).alias("tone")
    )


def mention_tones(uses: DataFrame, tones: DataFrame) -> DataFrame:
    """``(stock_id, day, avg_tone)``: the mean tone of the words in posts that mention a stock."""
    weighted = F.sum(F.col("tone") * F.col("n_posts")) / F.sum("n_posts")
    return uses.join(tones, ["word", "day"]).groupBy("stock_id", "day").agg(weighted.alias("avg_tone"))
