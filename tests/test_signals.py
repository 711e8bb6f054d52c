"""Indicators, backtests and forecasts against plain loops over made-up prices."""

import datetime as dt
import math
import random
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql import functions as F

from marketflow.operators.forecasts import return_sequences, walk_forward
from marketflow.operators.indicators import crossover_backtest, technical_indicators

START = dt.date(2020, 1, 1)


def prices(seed, n, symbol="AAA"):
    draw, price, rows = random.Random(seed), 50.0, []
    for i in range(n):
        price *= math.exp(draw.gauss(0.0005, 0.02))
        rows.append((symbol, START + dt.timedelta(days=i), round(price, 2)))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "stock_id string, date date, close double").repartition(3)


def ema(values, n, weight):
    out, value = [None] * len(values), None
    for i in range(n - 1, len(values)):
        value = fmean(values[:n]) if value is None else value + (values[i] - value) * weight
        out[i] = value
    return out


def test_indicators(spark):
    series = {"AAA": prices(1, 120), "BBB": prices(2, 15, "BBB"), "CCC": prices(3, 14, "CCC"), "DDD": [("DDD", START + dt.timedelta(days=i), 7.0) for i in range(30)]}
    odd = [("AAA", START - dt.timedelta(days=i), c) for i, c in ((1, None), (2, float("nan")), (3, float("inf")))]
    rows = {(r.stock_id, r.date): r for r in technical_indicators(table(spark, sum(series.values(), odd))).collect()}
    assert len(rows) == 179
    for bars in series.values():
        close = [c for *_, c in bars]
        macd = [a - b if b is not None else None for a, b in zip(ema(close, 12, 2 / 13), ema(close, 26, 2 / 27))]
        signal = [None] * 25 + ema(macd[25:], 9, 0.2)
        changes = [b - a for a, b in zip(close, close[1:])]
        rises, falls = ([None, *ema([max(sign * c, 0) for c in changes], 14, 1 / 14)] for sign in (1, -1))
        for i, (symbol, day, _) in enumerate(bars):
            last = close[i - 19 : i + 1] if i >= 19 else None
            expected = [
                100 * rises[i] / (rises[i] + falls[i]) if rises[i] is not None and rises[i] + falls[i] else None,
                macd[i],
                signal[i] if i < len(signal) else None,
                fmean(last) + 2 * pstdev(last) if last else None,
                fmean(last) - 2 * pstdev(last) if last else None,
            ]
            for got, want in zip(rows[symbol, day][2:], expected):
                assert got == (None if want is None else pytest.approx(want, abs=1e-9))


def backtest(close):
    value = peak = 1.0
    drawdown, entries, held = 0.0, 0, False
    for i, price in enumerate(close):
        if held:
            value *= price / close[i - 1]
        peak = max(peak, value)
        drawdown = max(drawdown, 1 - value / peak)
        now = i >= 49 and fmean(close[i - 19 : i + 1]) > fmean(close[i - 49 : i + 1]) * (1 + 1e-9)
        entries += now and not held
        held = now
    return len(close), entries, value - 1, close[-1] / close[0] - 1, drawdown


def test_crossover(spark):
    series = {s: prices(i, n, s) for i, (s, n) in enumerate([("AAA", 400), ("BBB", 50), ("CCC", 1), ("DDD", 300)])}
    bars = table(spark, sum(series.values(), [("AAA", START - dt.timedelta(days=1), 0.0), ("EEE", START, None)]))
    for scale in (1.0, 0.037):
        found = crossover_backtest(bars.withColumn("close", F.col("close") * scale)).collect()
        assert len(found) == 4
        for r in found:
            assert tuple(r[1:]) == pytest.approx(backtest([c for *_, c in series[r.stock_id]]))
    assert crossover_backtest(bars.limit(0)).count() == 0


def test_forecasts_only_know_earlier_days(spark):
    rows = sum((prices(i, 200, f"S{i}") for i in range(8)), [])
    forecasts = {(r.stock_id, r.date): r for r in walk_forward(table(spark, rows)).collect()}
    assert len(forecasts) == len(rows) - 8
    change = START + dt.timedelta(days=120)
    draw = random.Random(1)
    other = [(s, day, c if day < change else c * draw.uniform(0.2, 5)) for s, day, c in rows if day < change or draw.random() < 0.8]
    again = {(r.stock_id, r.date): r for r in walk_forward(table(spark, other)).collect()}
    same = [key for key in again if key[1] <= change]
    assert len(same) > 8 * 115
    for key in same:
        assert again[key].forecast_close == pytest.approx(forecasts[key].forecast_close, rel=1e-9)


def test_forecasts_learn(spark):
    draw, rows = random.Random(3), []
    for symbol in "ABCDEF":
        price, move = 100.0, 0.0
        for i in range(250):  # half of each move is taken back on the next day
            move = -0.5 * move + draw.gauss(0, 0.01)
            price *= math.exp(move)
            rows.append((symbol, START + dt.timedelta(days=i), price))
    late = [r for r in walk_forward(table(spark, rows)).collect() if (r.date - START).days > 100]
    error = median(abs(r.forecast_close / r.close - 1) for r in late)
    assert error < 0.93 * median(abs(r.previous_close / r.close - 1) for r in late)


def test_sequences_don_t_see_later_bars(spark):
    rows = prices(1, 30) + prices(2, 12, "BBB") + prices(3, 5, "CCC")
    ends = [START + dt.timedelta(days=d) for d in (15, 20)]
    found = {(r.stock_id, r.date): r for r in return_sequences(table(spark, rows), 5, *ends).collect()}
    assert len(found) == 30 - 6 + 12 - 6
    close = {(s, day): c for s, day, c in rows}
    moved = {(s, day): c / close[s, day - dt.timedelta(days=1)] - 1 for (s, day), c in close.items() if day > START}
    known = [m for (_, day), m in moved.items() if day <= ends[0]]
    for (symbol, day), r in found.items():
        own = [moved[symbol, day - dt.timedelta(days=d)] for d in (4, 3, 2, 1, 0)]
        assert r.sequence == pytest.approx([(m - fmean(known)) / pstdev(known) for m in own])
        assert (r.target_date, r.target) == (day + dt.timedelta(days=1), pytest.approx(moved[symbol, r.target_date]))
        assert r.split == ("train" if r.target_date <= ends[0] else "validation" if r.target_date <= ends[1] else "test")
