"""Tones of words learnt from later prices, against a plain loop (all posts and prices made up for the tests)."""

import datetime as dt
import random
import re

import pytest

from marketflow.operators import models, tones

START = dt.date(2024, 3, 1)


def made_up(seed: int):
    rng = random.Random(seed)
    day = lambda n: START + dt.timedelta(n)
    titles = {str(i): " ".join(rng.choices(["Moon", "crash", "AAA", "earnings", "the", "über", "loss!"], k=rng.randint(0, 5))) for i in range(60)}
    titles["0"], titles["1"] = None, "?!"
    mentions = [(i, stock, day(rng.randint(0, 20))) for i in titles for stock in rng.sample(["AAA", "BBB", "CCC"], rng.randint(1, 2))]
    excess = [(stock, day(n), rng.choice([None, 0.0, 0.01, -0.02, 0.03])) for stock in ("AAA", "BBB") for n in range(24) if rng.random() < 0.7]
    return titles, mentions, excess


def expected_tones(titles, mentions, excess):
    weights = dict.fromkeys(models.BULLISH_WORDS, 1) | dict.fromkeys(models.BEARISH_WORDS, -1)
    uses = [(stock, day, word) for i, stock, day in mentions for word in set(re.findall(r"[^\W\d_]+", (titles[i] or "").lower())) - {stock.lower()}]
    learnt = []
    for stock, day, word in uses:
        later = min(((d, r) for s, d, r in excess if s == stock and d > day), default=(None, None), key=lambda x: x[0])
        if later[1] is not None:
            learnt.append((word, later[0], (later[1] > 0) - (later[1] < 0)))
    scores = {}
    for stock, day, word in uses:
        known = [move for w, d, move in learnt if w == word and d < day]
        tone = (tones.PRIOR_POSTS * weights.get(word, 0) + sum(known)) / (tones.PRIOR_POSTS + len(known))
        scores.setdefault((stock, day), []).append(tone)
    return {key: sum(x) / len(x) for key, x in scores.items()}


def computed_tones(spark, titles, mentions, excess):
    posts = spark.createDataFrame(list(titles.items()), "id string, title string")
    days = spark.createDataFrame(mentions, "id string, stock_id string, day date")
    uses = tones.word_uses(days, posts)
    learnt = tones.word_tones(uses, spark.createDataFrame(excess, "stock_id string, date date, excess double"), models.lexicon(spark))
    return {(r.stock_id, r.day): r.avg_tone for r in tones.mention_tones(uses, learnt).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_tones_equal_a_plain_loop(spark, seed):
    rows = made_up(seed)
    assert computed_tones(spark, *rows) == pytest.approx(expected_tones(*rows))


def test_later_prices_leave_earlier_tones_alone(spark):
    titles, mentions, excess = made_up(3)
    split = START + dt.timedelta(10)
    turned = [(s, d, -r if r and d >= split else r) for s, d, r in excess]
    before, after = computed_tones(spark, titles, mentions, excess), computed_tones(spark, titles, mentions, turned)
    assert before != after
    assert {k: v for k, v in before.items() if k[1] <= split} == pytest.approx({k: v for k, v in after.items() if k[1] <= split})
