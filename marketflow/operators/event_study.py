"""How prices move around the days of given events, compared with the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.bars import with_returns
from marketflow.operators.indicators import with_price

SPIKE_POSTS, SPIKE_SHARE, QUIET_DAYS = 2, 10, 30


def excess_returns(bars: DataFrame) -> DataFrame:
    """Each priced bar's return less the mean return of all symbols on that date; null for a symbol's first bar."""
    returns = with_returns(with_price(bars).select("stock_id", "date", "close"))
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("market"))
    return returns.join(market, "date").select("stock_id", "date", (F.col("daily_return") - F.col("market")).alias("excess"))


def mention_spikes(per_day: DataFrame) -> DataFrame:
    """Of the rows ``(stock_id, day, n_posts)``, the days on which a stock is suddenly discussed.

    Such a day has more posts than two and a tenth of those of the 30 days before.
    """
    before = Window.partitionBy("stock_id").orderBy(F.unix_date("day")).rangeBetween(-QUIET_DAYS, -1)
    counted = per_day.withColumn("before", F.coalesce(F.sum("n_posts").over(before), F.lit(0)))
    return counted.where(SPIKE_SHARE * (F.col("n_posts") - SPIKE_POSTS) > F.col("before")).select("stock_id", "day")


def around_events(events: DataFrame, excess: DataFrame, reach: int = 5) -> DataFrame:
    """Mean excess return from ``reach`` bars before to ``reach`` bars after the events ``(stock_id, day)``.

    An event belongs to its symbol's first bar on or after its day; without
    such a bar it isn't counted.  Events are counted along the bars, so neither
    side is joined with the other, and every offset has a row even without events.
    """
    happened = events.select("stock_id", F.col("day").alias("date"), F.lit(None).cast("double").alias("excess"), F.lit(1).alias("event"))
    by_date = Window.partitionBy("stock_id").orderBy("date")
    # On the same date an event comes before the bar that it belongs to.
    so_far = Window.partitionBy("stock_id").orderBy("date", F.desc("event")).rowsBetween(Window.unboundedPreceding, 0)
    both = excess.withColumn("event", F.lit(0)).unionByName(happened).withColumn("so_far", F.sum("event").over(so_far))
    offsets = range(-reach, reach + 1)
    bars = both.where("event = 0").select(
        (F.col("so_far") - F.lag("so_far", 1, 0).over(by_date)).alias("events"),
        *(F.lead("excess", k).over(by_date).alias(f"at_{k}") for k in offsets),
    )

    def at(k: int) -> F.Column:
        moved = F.col(f"at_{k}")
        known = F.sum(F.when(moved.isNotNull(), F.col("events")))
        return F.struct(
            F.lit(k).cast("bigint").alias("bar_offset"),
            F.coalesce(known, F.lit(0)).alias("n_spikes"),
            (F.sum(moved * F.col("events")) / known).alias("avg_excess"),
        )

    return bars.where("events > 0").agg(F.array(*map(at, offsets)).alias("rows")).select(F.inline("rows"))
