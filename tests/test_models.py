"""Sentiment, forecast and direction classifier (all inputs made up for the tests)."""

import datetime as dt
import math

import numpy as np

from marketflow.operators import models
from marketflow.plans import jobs
from tests.landing import bar, land, ts
from tests.test_posts_and_mentions import poll_row


def test_post_sentiment_brute_force(spark):
    titles = ["To the MOON, buy calls!", "Crash incoming, buy puts", "weekly thread", "Bull vs bear: up or down?"]
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, title string")
    got = {r.id: (r.bullish, r.bearish) for r in models.post_sentiment(posts).collect()}
    import re

    for i, t in enumerate(titles):
        words = re.findall(r"[^\W\d_]+", t.lower())
        b = sum(w in models.BULLISH_WORDS for w in words)
        s = sum(w in models.BEARISH_WORDS for w in words)
        assert got.get(str(i), (0, 0)) == (b, s)


def test_forecast_matches_brute_force(spark, scratch):
    closes = [100 * (1.01 ** i) * (1 + 0.02 * math.sin(i)) for i in range(30)]
    rows = [bar(i, "AAA", (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), close=c, open=c * 0.99,
                high=c * 1.02, low=c * 0.97) for i, c in enumerate(closes)]
    land(scratch, "bar_feed", rows)
    got = {r.as_of_date: r for r in jobs.next_day_close_forecast(spark, scratch).collect()}
    last = dt.date(2024, 1, 1) + dt.timedelta(days=29)
    logs = [math.log(closes[i] / closes[i - 1]) for i in range(10, 30)]
    expect = closes[-1] * math.exp(sum(logs) / 20)
    assert math.isclose(got[last].predicted_close, expect, rel_tol=1e-12)
    assert math.isclose(got[last].predicted_high, expect * 1.02 / 1.0, rel_tol=1e-9)
    assert got[last].prediction_date == dt.date(2024, 1, 31)
    assert min(got) == dt.date(2024, 1, 1) and got[min(got)].predicted_close == closes[0]  # nothing to go by yet
    assert got[min(got)].confidence_level == 1 / 20
    assert 0 < got[last].confidence_level <= 1


def test_forecast_continues_from_the_last_close(spark, scratch):
    land(scratch, "bar_feed", [bar(1, "AAA", "2024-01-02", close=10.0), bar(2, "AAA", "2024-01-03", close=None)])
    got = {r.as_of_date.day: r.predicted_close for r in jobs.next_day_close_forecast(spark, scratch).collect()}
    assert got == {2: 10.0, 3: 10.0}


def test_weekend_mentions_count_for_the_next_bar(spark):
    day = [dt.date(2024, 1, d) for d in range(5, 10)]  # Friday to Tuesday
    bars = spark.createDataFrame([("AAA", d, 1.0, 2.0, 1.0, c) for d, c in ((day[0], 1.0), (day[3], 1.5), (day[4], None))],
                                 "stock_id string, date date, open double, high double, low double, close double")
    counts = spark.createDataFrame([("AAA", day[0], 1), ("AAA", day[1], 2), ("AAA", day[2], 3), ("AAA", day[3], 4)],
                                   "stock_id string, day date, n_posts long")
    got = {r.date: r.mentions_1 for r in models.direction_features(bars, counts).collect()}
    assert got == {day[0]: 1, day[3]: 9, day[4]: 0}


def test_classifier_held_out_accuracy(spark, scratch):
    rng = np.random.default_rng(5)
    rows, polls, seq, price = [], [], 0, {}
    day0 = dt.date(2024, 1, 1)
    for d in range(360):
        day = day0 + dt.timedelta(days=d)
        for s in ("AAA", "BBB", "CCC", "DDD"):
            seq += 1
            hot = rng.random() < 0.5
            p = price.get(s, 50.0)
            rows.append(bar(seq, s, day.isoformat(), close=p, high=p * 1.01, low=p * 0.99))
            # Made-up signal: a day with mentions is followed by an up day, else a down day.
            price[s] = p * (1.02 if hot else 0.98)
            if hot:
                created = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc).timestamp()
                polls.append(poll_row(d, len(polls) % 100 + 1, f"p{seq}", title=f"{s} news", created=created,
                                      polled=ts(2024, 1, 1) + dt.timedelta(days=d, hours=13)))
    land(scratch, "bar_feed", rows)
    land(scratch, "post_polls", polls)
    out = jobs.price_direction_classifier(spark, scratch, split=dt.date(2024, 10, 1))
    test = [r for r in out.collect() if r.split == "test" and r.actual_up is not None]
    acc = sum(r.predicted_up == r.actual_up for r in test) / len(test)
    assert len(test) > 200 and acc > 0.9


def test_return_quantiles_within_bounds(spark, scratch):
    rng = np.random.default_rng(11)
    rows, seq = [], 0
    for s, n in (("AAA", 40), ("BBB", 400)):
        p = 100.0
        for d in range(n):
            seq += 1
            p *= 1 + rng.normal(0, 0.02)
            rows.append(bar(seq, s, (dt.date(2020, 1, 1) + dt.timedelta(days=d)).isoformat(), close=p))
    land(scratch, "bar_feed", rows)
    rets = {}
    for r in jobs.daily_returns(spark, scratch).collect():
        if r.daily_return is not None:
            rets.setdefault(r.stock_id, []).append(r.daily_return)
    for r in jobs.approx_return_quantiles(spark, scratch).collect():
        xs = sorted(rets[r.stock_id])
        tol = 0.01 if len(xs) >= 100 else 1 / len(xs)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in xs
            share = sum(x <= v for x in xs) / len(xs)
            assert abs(share - q) <= tol + 1e-12


def test_top_mentioned_lists_frequent_symbols_exactly(spark, scratch):
    polls = [poll_row(1, i + 1, f"p{i}", title=("AAA and BBB" if i % 3 == 0 else "AAA only") if i < 150 else "nothing",
                      polled=ts(2024, 3, 5)) for i in range(200)]
    land(scratch, "post_polls", polls)
    land(scratch, "bar_feed", [bar(1, "AAA", "2024-01-02"), bar(2, "BBB", "2024-01-02"), bar(3, "CCC", "2024-01-02")])
    got = {(r.month, r.stock_id): r.est_posts for r in jobs.approx_top_mentioned(spark, scratch).collect()}
    assert got == {("2024-03", "AAA"): 150, ("2024-03", "BBB"): 50}
