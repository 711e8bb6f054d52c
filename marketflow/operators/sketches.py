"""Approximate summaries: quantile sketches and frequent mentions.

Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``, which
keeps a bounded summary per group and merges summaries map-side, and always
returns a value that occurs in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile summary is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """q25, q50 and q75 of the non-null daily returns of each symbol."""
    r = returns.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.25, 0.5, 0.75], accuracy)
    return r.groupBy("stock_id").agg(q.alias("_q")).select(
        "stock_id", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def top_mentioned(latest_posts: DataFrame, post_mentions: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols mentioned by at least ``share`` of a month's posts, with their post counts.

    Counts per (month, symbol) are combined map-side before the exchange, so
    the cost is one small partial aggregate per task however hot a symbol is;
    the estimate is exact.
    """
    per_month = latest_posts.groupBy("month").agg(F.count(F.lit(1)).alias("_posts"))
    counts = post_mentions.groupBy("month", "stock_id").agg(F.count(F.lit(1)).alias("est_posts"))
    j = counts.join(per_month, "month")
    return j.where(F.col("est_posts") >= F.col("_posts") * share).select("month", "stock_id", "est_posts")
