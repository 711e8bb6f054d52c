"""Per-symbol time-series analytics on the current bars.

All windows are partitioned by ``stock_id`` and ordered by ``date``: one
exchange serves the whole chain, and a group never exceeds the days a symbol
has traded.  Cross-symbol steps (per-day rankings, sector means) aggregate or
rank with map-side partial steps so a crowded trading day is thinned before it
moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.bars import with_returns
from marketflow.operators.indicators import with_price
from marketflow.operators.ordinals import with_global_index


def _by_symbol():
    return Window.partitionBy("stock_id").orderBy("date")


def daily_returns(bars: DataFrame) -> DataFrame:
    return with_returns(bars).select("stock_id", "date", "close", "daily_return")


def _trailing(n: int):
    return _by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def moving_averages(bars: DataFrame, sizes: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Simple moving averages of close over the last N bars (not calendar days).

    Null while the window holds fewer than N bars or any null close.
    """
    cols = []
    for n in sizes:
        w = _trailing(n)
        full = (F.count(F.lit(1)).over(w) == n) & (F.count("close").over(w) == n)
        cols.append(F.when(full, F.avg("close").over(w)).alias(f"sma_{n}"))
    return bars.select("stock_id", "date", *cols)


def rolling_volatility(bars: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last N daily returns (null unless all N exist)."""
    r = with_returns(bars)
    w = _trailing(n)
    full = (F.count(F.lit(1)).over(w) == n) & (F.count("daily_return").over(w) == n)
    return r.select(
        "stock_id", "date", F.when(full, F.stddev_samp("daily_return").over(w)).alias(f"vol_{n}")
    )


def fifty_two_week_range(bars: DataFrame, days: int = 364) -> DataFrame:
    """High and low over (last_date - 364 days, last_date] per symbol."""
    last = F.max("date").over(Window.partitionBy("stock_id"))
    tagged = bars.withColumn("last_date", last)
    inside = F.col("date") > F.date_sub("last_date", days)
    return tagged.groupBy("stock_id", "last_date").agg(
        F.max(F.when(inside, F.col("high"))).alias("high_52w"),
        F.min(F.when(inside, F.col("low"))).alias("low_52w"),
    )


def market_days(bars: DataFrame) -> DataFrame:
    """Distinct dates of all current bars (bounded by the calendar, not the data)."""
    return bars.select(F.col("date").alias("market_day")).distinct()


def _gap_days(bars: DataFrame) -> DataFrame:
    """Calendar days strictly between consecutive bars of each symbol.

    Only gaps are exploded, never a full calendar per symbol, and the
    result is then restricted to market days by an equi-join that Spark
    broadcasts once the small market-day set has been measured.
    """
    nxt = F.lead("date").over(_by_symbol())
    gaps = bars.select("stock_id", "date", "close", nxt.alias("_next")).where(
        F.datediff("_next", "date") > 1
    )
    days = gaps.select(
        "stock_id",
        "date",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("gap_day"),
    )
    return days.join(market_days(bars), F.col("gap_day") == F.col("market_day")).drop("market_day")


def symbol_gap_audit(bars: DataFrame) -> DataFrame:
    """Market days inside each symbol's span on which it has no bar."""
    return _gap_days(bars).select("stock_id", F.col("gap_day").alias("date"))


def forward_filled_closes(bars: DataFrame) -> DataFrame:
    """Close on every market day of each symbol's span, carrying the last known close.

    One window pass per symbol: each bar yields its own day plus the calendar
    days up to its next bar, and a single equi-join with the (small,
    run-time broadcast) market-day set keeps the market days.  ``filled`` is
    true where the day has no own non-null close and an earlier one was
    carried over.
    """
    w = _by_symbol()
    carry = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead("date").over(w)
    r = bars.select("stock_id", "date", F.col("close").alias("own"), carry.alias("carry"), nxt.alias("_next"))
    gap_days = F.when(
        F.datediff("_next", "date") > 1, F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
    ).otherwise(F.array().cast("array<date>"))
    days = F.concat(
        F.array(F.struct(F.col("date").alias("day"), F.lit(False).alias("gap"))),
        F.transform(gap_days, lambda d: F.struct(d.alias("day"), F.lit(True).alias("gap"))),
    )
    rows = r.select("stock_id", "own", "carry", F.explode(days).alias("_d")).select(
        "stock_id", F.col("_d.day").alias("date"), F.col("_d.gap").alias("gap"), "own", "carry"
    )
    kept = rows.join(market_days(bars), F.col("date") == F.col("market_day"))
    return kept.select(
        "stock_id",
        "date",
        F.when(F.col("gap"), F.col("carry")).otherwise(F.coalesce("own", "carry")).alias("close"),
        F.when(F.col("gap"), F.col("carry").isNotNull())
        .otherwise(F.col("own").isNull() & F.col("carry").isNotNull())
        .alias("filled"),
    )


def stale_symbols(bars: DataFrame, min_days_behind: int = 5) -> DataFrame:
    """Symbols whose last bar is at least ``min_days_behind`` market days old."""
    # Market days numbered newest first: the number is the count of later
    # market days.  Distributed row numbers keep even the day list spread out.
    days = market_days(bars).withColumn("_newest_first", -F.datediff("market_day", F.lit("1970-01-01")))
    ordinal = with_global_index(days, ["_newest_first"], "days_after")
    last = bars.groupBy("stock_id").agg(F.max("date").alias("last_date"))
    out = last.join(ordinal, F.col("last_date") == F.col("market_day")).select(
        "stock_id", "last_date", F.col("days_after").cast("bigint").alias("days_behind")
    )
    return out.where(F.col("days_behind") >= min_days_behind)


def top_movers_daily(bars: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest gainers and losers by daily return on each date.

    ``rank <= k`` over a per-date window is planned with a partial group
    limit before the exchange, so at most k rows per date leave each task.
    """
    r = with_returns(bars).where(F.col("daily_return").isNotNull())
    out = []
    for direction, order in (
        ("up", F.col("daily_return").desc()),
        ("down", F.col("daily_return").asc()),
    ):
        w = Window.partitionBy("date").orderBy(order, F.col("stock_id").asc())
        ranked = r.select("date", "stock_id", "daily_return", F.row_number().over(w).alias("rank"))
        out.append(
            ranked.where(F.col("rank") <= k).select(
                "date", F.lit(direction).alias("direction"), F.col("rank").cast("bigint"), "stock_id", "daily_return"
            )
        )
    return out[0].unionByName(out[1])


def sector_daily_returns(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean daily return per (date, sector); a missing sector is its own group."""
    r = with_returns(bars).where(F.col("daily_return").isNotNull())
    dim = dimension.select(F.col("symbol").alias("stock_id"), "sector")
    joined = r.join(dim, "stock_id", "left")
    return joined.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.avg("daily_return").alias("avg_return")
    )


def monthly_rollup(bars: DataFrame) -> DataFrame:
    """Monthly OHLCV per symbol from daily bars."""
    month = F.trunc("date", "month")
    b = bars.withColumn("month", month)
    return b.groupBy("stock_id", "month").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


QUALITY_RULES = [
    "all_null",
    "high_below_low",
    "range",
    "nonpositive_price",
    "volume_null",
    "volume_zero",
]


def quality_issues(bars: DataFrame) -> DataFrame:
    """Bars breaking a price sanity rule, with the broken rules in fixed order."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    prices = [o, h, lo, c]
    all_null = o.isNull() & h.isNull() & lo.isNull() & c.isNull() & v.isNull()
    below = F.coalesce(h < lo, F.lit(False))
    rng = F.lit(False)
    for a, b in ((h, o), (h, c)):
        rng = rng | F.coalesce(a < b, F.lit(False))
    for a, b in ((lo, o), (lo, c)):
        rng = rng | F.coalesce(a > b, F.lit(False))
    nonpos = F.lit(False)
    for p in prices:
        nonpos = nonpos | F.coalesce(p <= 0, F.lit(False))
    any_price = o.isNotNull() | h.isNotNull() | lo.isNotNull() | c.isNotNull()
    vol_null = v.isNull() & any_price
    vol_zero = F.coalesce(v == 0, F.lit(False))
    flags = [all_null, below, rng, nonpos, vol_null, vol_zero]
    issues = F.concat_ws(",", *[F.when(f, F.lit(name)) for f, name in zip(flags, QUALITY_RULES)])
    return bars.select("stock_id", "date", issues.alias("issues")).where(F.col("issues") != "")


def revision_log(typed_feed: DataFrame) -> DataFrame:
    """Symbol-days landed more than once: first and final close, and whether values changed."""
    rows = typed_feed.where(F.col("date").isNotNull())
    vals = F.struct("open", "high", "low", "close", "volume")
    agg = rows.groupBy("stock_id", "date").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min_by("close", "seq").alias("first_close"),
        F.max_by("close", "seq").alias("last_close"),
        (~F.min(vals).eqNullSafe(F.max(vals))).alias("changed"),
    )
    return agg.where(F.col("landings") > 1)


def landing_lag(typed_feed: DataFrame, late_days: int = 2) -> DataFrame:
    """How many days after the trading day each source's rows landed."""
    rows = typed_feed.where(F.col("date").isNotNull())
    lag = F.datediff(F.to_date("landed_at"), F.col("date"))
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > late_days).alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_days"),
    )


def next_bar_after(per_day: DataFrame, returns: DataFrame) -> DataFrame:
    """For each (stock_id, day) row, the symbol's first bar strictly after ``day``.

    An as-of join without a range join: day rows and bar rows of a symbol
    are interleaved in one window ordered newest first (a day row sorts
    before a bar of the same date), and a running ``last(ignorenulls)``
    carries the nearest later bar down to each day row.  Adds ``next_date``
    and ``next_return`` (that bar's daily return).
    """
    keep = [c for c in per_day.columns if c not in ("stock_id", "day")]
    days = per_day.select(
        "stock_id",
        F.col("day").alias("_d"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<d:date,r:double>").alias("_bar"),
        *keep,
    )
    bars_ = returns.select(
        "stock_id",
        F.col("date").alias("_d"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("date").alias("d"), F.col("daily_return").alias("r")).alias("_bar"),
        *[F.lit(None).cast(per_day.schema[c].dataType).alias(c) for c in keep],
    )
    w = (
        Window.partitionBy("stock_id")
        .orderBy(F.col("_d").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.last("_bar", ignorenulls=True).over(w)
    both = days.unionByName(bars_).withColumn("_next", nearest)
    return both.where(F.col("_kind") == 1).select(
        "stock_id",
        F.col("_d").alias("day"),
        *keep,
        F.col("_next.d").alias("next_date"),
        F.col("_next.r").alias("next_return"),
    )


def sector_periods(updates: DataFrame) -> DataFrame:
    """``(symbol, sector, since, until)``: which sector each symbol was in, from day to day.

    On every day the newest record (highest seq) of those dated so far holds.
    """
    by_day = Window.partitionBy("symbol").orderBy("since")
    days = updates.groupBy(F.trim("symbol").alias("symbol"), F.to_date("updated_at").alias("since")).agg(F.max(F.struct("seq", "sector")).alias("newest"))
    known = days.withColumn("newest", F.max("newest").over(by_day)).withColumn("until", F.lead("since").over(by_day))
    return known.select("symbol", "newest.sector", "since", "until")


def sector_index(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Daily index per sector: the mean return of its members, chained up from 1.

    Each bar counts in the sector that its symbol was in on that day, so later
    changes of sector leave the past alone; no sector is a sector of its own.
    """
    by_date = Window.partitionBy("stock_id").orderBy("date")
    returns = with_price(bars).select("stock_id", "date", (F.col("close") / F.lag("close").over(by_date) - 1).alias("moved")).where("moved IS NOT NULL")
    in_period = (F.col("stock_id") == F.col("symbol")) & (F.col("date") >= F.col("since")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    days = returns.join(sector_periods(updates), in_period, "left").groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.avg("moved").alias("avg_return")
    )
    level = F.product(1 + F.col("avg_return")).over(Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("index_level", level)
