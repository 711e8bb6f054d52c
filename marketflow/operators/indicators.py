"""Technical indicators, and what trading on them would have earned.

Everything here runs along the bars of one symbol, so one exchange by symbol
serves each job and a group never exceeds the days that a symbol has traded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAST, SLOW, SIGNAL = 12, 26, 9  # averages of the MACD, in bars
RSI_BARS, BAND_BARS = 14, 20


def with_finite_close(bars: DataFrame) -> DataFrame:
    """Bars whose close is a finite number."""
    return bars.where(F.abs("close") < float("inf"))


def with_price(bars: DataFrame) -> DataFrame:
    """Bars whose close is a finite number above 0."""
    return with_finite_close(bars).where(F.col("close") > 0)


def running_average(values: np.ndarray, n: int, weight: float) -> np.ndarray:
    """From the ``n``-th value on: first the mean of ``n`` values, then each value moves it by ``weight``."""
    out = np.full(len(values), np.nan)
    if len(values) >= n:
        seeded = pd.Series(np.append(values[:n].mean(), values[n:]))
        out[n - 1 :] = seeded.ewm(alpha=weight, adjust=False).mean()
    return out


def exponential_average(values: np.ndarray, n: int) -> np.ndarray:
    return running_average(values, n, 2 / (n + 1))


def indicators_of(close: np.ndarray) -> dict[str, np.ndarray]:
    """RSI, MACD and Bollinger bands of one series of closes; NaN while there are too few."""
    macd = exponential_average(close, FAST) - exponential_average(close, SLOW)
    signal = np.full(len(close), np.nan)
    signal[SLOW - 1 :] = exponential_average(macd[SLOW - 1 :], SIGNAL)
    change = np.diff(close)
    rises, falls = (running_average(np.maximum(c, 0), RSI_BARS, 1 / RSI_BARS) for c in (change, -change))
    moved = rises + falls
    rsi = np.full(len(close), np.nan)
    rsi[1:] = 100 * np.divide(rises, moved, out=np.full(len(moved), np.nan), where=moved > 0)
    upper, lower = np.full((2, len(close)), np.nan)
    if len(close) >= BAND_BARS:
        last = np.lib.stride_tricks.sliding_window_view(close, BAND_BARS)
        middle, width = last.mean(1), 2 * last.std(1)
        upper[BAND_BARS - 1 :], lower[BAND_BARS - 1 :] = middle + width, middle - width
    return {"rsi_14": rsi, "macd": macd, "macd_signal": signal, "bb_upper": upper, "bb_lower": lower}


def technical_indicators(bars: DataFrame) -> DataFrame:
    """RSI, MACD with its signal line, and Bollinger bands of every bar with a finite close.

    The averages are recurrences: each value needs the one before it, which
    window frames can't express, so a symbol's closes are taken as one array.
    Null while a symbol has too few bars, and for the RSI while it hasn't moved.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("date", ignore_index=True)
        found = indicators_of(part["close"].to_numpy(float))
        return pd.concat([part[["stock_id", "date"]], pd.DataFrame(found)], axis=1)

    names = ["rsi_14", "macd", "macd_signal", "bb_upper", "bb_lower"]
    closes = with_finite_close(bars).select("stock_id", "date", "close")
    found = closes.groupBy("stock_id").applyInPandas(run, "stock_id string, date date, " + ", ".join(f"{name} double" for name in names))
    return found.select("stock_id", "date", *(F.nanvl(name, F.lit(None).cast("double")).alias(name) for name in names))


def crossover_backtest(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """What holding each symbol only while its fast average is above the slow one would have earned.

    A position is taken or left at the close that decides it, without costs.
    ``max_drawdown`` is the largest loss from an earlier peak of the strategy's
    value.  Averages that differ by rounding only count as equal, so the result
    doesn't depend on the currency.
    """
    by_date = Window.partitionBy("stock_id").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)

    def mean(n: int) -> F.Column:
        last = by_date.rowsBetween(1 - n, 0)
        return F.when(F.count("close").over(last) == n, F.avg("close").over(last))

    held = with_price(bars).select("stock_id", "date", "close", F.coalesce(mean(fast) > mean(slow) * (1 + 1e-9), F.lit(False)).alias("long"))
    before = held.withColumns({"was_long": F.lag("long", 1, False).over(by_date), "growth": F.col("close") / F.lag("close").over(by_date)})
    valued = before.withColumn("value", F.product(F.when(F.col("was_long"), F.col("growth")).otherwise(1.0)).over(so_far))
    peaks = valued.withColumn("peak", F.max("value").over(so_far))
    return peaks.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("long") & ~F.col("was_long")).alias("n_entries"),
        (F.max_by("value", "date") - 1).alias("strategy_return"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("buy_hold_return"),
        F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"),
    )
