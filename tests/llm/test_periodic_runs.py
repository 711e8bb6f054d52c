"""Runs of repeated words against a search over every period."""

import random

import pytest

from marketflow.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def every_run(words, shortest):
    """All runs by trying each period at each place."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # A shorter period of the same stretch has been found before.
            if length >= max(shortest, 2 * period) and not any(s <= start and start + length <= s + l for s, l, p in found.values() if period % p == 0):
                found[start, length] = (start, length, period)
            start = max(end, start + 1)
    return sorted(found.values(), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_of_made_up_texts(shortest):
    draw = random.Random(shortest)
    for _ in range(1500):
        words = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 50))]
        if words and draw.random() < 0.4:
            at, period = draw.randrange(len(words)), draw.randint(1, 9)
            words[at:] = [words[at:][i % min(period, len(words) - at)] for i in range(len(words) - at)]
        assert find_runs(words, shortest) == every_run(words, shortest), words


def test_long_texts_finish():
    assert find_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs(list(range(70)) * 1_000) == [(0, 70_000, 70)]


def test_one_period_stays():
    words = "x a b c a b c a b c a b c a b y".split()
    assert find_runs(words) == [(1, 14, 3)]
    assert without_repeats(words, [(1, 14, 3)]) == "x a b c y".split()


def test_odd_documents(spark):
    line = "to be or not "
    rows = [(1, None), (2, ""), (3, " \n\t"), (None, line * 4), (4, line * 4), (4, line * 4), (5, "é " * 13 + "\xa0x\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS runs", "'x' AS start", "'x' AS period")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs).collect()))
    kept = "to be or not"
    assert found == [
        (0, [(0, 16, 4)], kept), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 16, 4)], kept), (4, [(0, 16, 4)], kept),
        (5, [(0, 13, 1)], "é \xa0x"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
