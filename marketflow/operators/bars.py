"""Daily bar table: from landed feed rows to the current typed bars, and the
plain reads on top of it (scans, lookups, counts, sorts and top-k).

Layout notes for scale
----------------------
The current row per (symbol, day) is chosen by a grouped aggregate whose
partial step runs map-side, so repeated landings never pile up in one task.
Every per-symbol window after that partitions by ``stock_id`` only; a
symbol's group then holds one row per trading day, bounded by the calendar
(about 2,800 days over eleven years), not by the table, which grows by
adding symbols.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import bar_date, nan_to_null, plain_decimal_text, truncate_to_long
from marketflow.schemas import MEASURES, PRICE_COLUMNS


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Typed landed rows: parsed day, canonical symbol, NaN as null.

    Keeps every input row; ``date`` is null where the text names no real day.
    Carries ``seq``, ``adj_close``, ``source`` and ``landed_at`` along.
    """
    return feed.select(
        "seq",
        F.upper(F.trim("stock_id")).alias("stock_id"),
        bar_date("date").alias("date"),
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        nan_to_null("close").alias("close"),
        truncate_to_long("volume").alias("volume"),
        nan_to_null("adj_close").alias("adj_close"),
        "source",
        "landed_at",
    )


def newest_per_key(df: DataFrame, keys: list[str], rank: list[Column | str]) -> DataFrame:
    """One row per key: the row whose ``rank`` columns are greatest (compared in order).

    A grouped ``max_by`` aggregate rather than a window: its partial step
    runs map-side, so repeated landings of a key are collapsed inside each
    task before anything is shuffled, however many copies one key has.
    """
    other = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in rank])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*other), order).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in other])


def current_bars(feed: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """The current bar of every (stock_id, date): the landed row with the highest seq.

    Rows whose date text names no real day are left out.  All-missing bars
    (every measure null) are kept.  Re-sent copies of a bar are collapsed
    map-side before the shuffle; per-symbol windows downstream then see at
    most one row per trading day.
    """
    typed = normalize_feed(feed).where(F.col("date").isNotNull()).select("seq", *PRICE_COLUMNS, *extra)
    # ``seq`` is unique, so every column comes from the same row; one plain
    # aggregate per column can be hashed, where a struct would have to be sorted.
    measures = [c for c in (*PRICE_COLUMNS, *extra) if c not in ("stock_id", "date")]
    newest = typed.groupBy("stock_id", "date").agg(*[F.max_by(c, "seq").alias(c) for c in measures])
    return newest.select(*PRICE_COLUMNS, *extra)


def range_scan(bars: DataFrame, symbols: Iterable[str] | DataFrame, start, end) -> DataFrame:
    """Bars of the listed symbols with ``start <= date < end``.

    ``symbols`` is either a list of text or a one-column DataFrame of symbols;
    both are compared after trimming and upper-casing, repeats ignored, by a
    left-semi join, which never repeats bars.
    """
    in_range = bars.where(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    )
    if not isinstance(symbols, DataFrame):
        symbols = bars.sparkSession.createDataFrame([(s,) for s in symbols], "stock_id string")
    wanted = symbols.select(F.upper(F.trim(symbols.columns[0])).alias("stock_id"))
    return in_range.join(wanted, "stock_id", "left_semi")


def by_symbol(bars: DataFrame, ticker: str) -> DataFrame:
    """All bars of one ticker, matched after trimming and upper-casing."""
    return bars.where(F.col("stock_id") == F.lit(ticker.strip().upper()))


def candlestick(bars: DataFrame, ticker: str) -> DataFrame:
    """Date-ordered open/high/low/close series of one ticker."""
    return by_symbol(bars, ticker).select("date", "open", "high", "low", "close").orderBy("date")


def stored_symbols(bars: DataFrame) -> DataFrame:
    return bars.select("stock_id").distinct()


def count_bars(bars: DataFrame) -> DataFrame:
    return bars.agg(F.count(F.lit(1)).alias("n"))


def distinct_dates(bars: DataFrame) -> DataFrame:
    return bars.select("date").distinct()


def top_ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based ``rank``.

    The limit is planned as a single take-ordered step (each task keeps its own
    top k), so only k rows per task ever move; the rank window runs over those
    k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def latest_top20(bars: DataFrame, k: int = 20) -> DataFrame:
    """Twenty bars by date, high and volume, all descending with nulls last."""
    order = [
        F.col("date").desc_nulls_last(),
        F.col("high").desc_nulls_last(),
        F.col("volume").desc_nulls_last(),
        F.col("stock_id").asc(),
    ]
    return top_ranked(bars, order, k).select("rank", *PRICE_COLUMNS)


def preview(bars: DataFrame, k: int = 5) -> DataFrame:
    """The first rows of the long table by date, then symbol."""
    order = [F.col("date").asc(), F.col("stock_id").asc()]
    return top_ranked(bars, order, k).select("rank", *PRICE_COLUMNS)


def sorted_by_date(bars: DataFrame) -> DataFrame:
    """Every bar by ascending date, then symbol (a range-partitioned global sort)."""
    return bars.orderBy(F.col("date").asc(), F.col("stock_id").asc())


def as_text(bars: DataFrame) -> DataFrame:
    """Bars rendered as text for a text-typed store; null measures as 'nan'.

    Doubles print as plain decimal text of their shortest round-trip form,
    so reading the text back as numbers restores the exact values.
    """
    cols = [F.col("stock_id"), F.date_format("date", "yyyy-MM-dd").alias("date")]
    for m in MEASURES:
        cols.append(F.coalesce(plain_decimal_text(m), F.lit("nan")).alias(m))
    return bars.select(*cols)


def parse_dates(feed: DataFrame) -> DataFrame:
    """Every landed row's date text parsed, with ``ok`` marking real days."""
    day = bar_date("date")
    return feed.select("seq", day.alias("day"), day.isNotNull().alias("ok"))


def with_returns(bars: DataFrame) -> DataFrame:
    """Adds ``prev_close`` and ``daily_return`` (close / previous bar's close - 1).

    The previous bar is the same symbol's bar with the next smaller date;
    the return is null when either close is null or zero.
    """
    w = Window.partitionBy("stock_id").orderBy("date")
    prev = F.lag("close").over(w)
    return bars.withColumn("prev_close", prev).withColumn(
        "daily_return",
        F.when(
            (F.col("close") != 0) & (F.col("prev_close") != 0),
            F.col("close") / F.col("prev_close") - 1,
        ),
    )
