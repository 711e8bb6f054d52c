"""Personal data against plain patterns, and the tagger on values it has not seen.  All values are made up for the test."""

import random
import re

import numpy as np
import pytest

from marketflow.llm.personal_data import KINDS, added_spans, digits, luhn, pattern_spans, personal_data, reconciled, trained
from marketflow.llm.sequence_tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def card(draw):
    number = "".join(draw.choices("0123456789", k=15))
    return next(number + d for d in "0123456789" if luhn(number + d))


def value(kind, draw):
    if kind == "email":
        return f"{draw.choice(['ann', 'bo.li', 'x-y'])}{draw.randrange(99)}@{draw.choice(['mail', 'post'])}.example.{draw.choice(['com', 'org'])}"
    if kind == "ip":
        return ".".join(str(draw.randrange(256)) for _ in range(4))
    return card(draw) if kind == "card" else f"+1 ({draw.randint(200, 999)}) 555-{draw.randrange(10_000):04}"


def sentence(draw):
    return " ".join(draw.choices(["the", "river", "Été", "runs", "on", "2024-05-17", "for", "$3.50", "v2.0", "stone,"], k=draw.randint(3, 20)))


@pytest.fixture(scope="module")
def tagger(spark):
    draw = random.Random(5)
    rows = [(i, f"{sentence(draw)} {value(KINDS[i % 4], draw)} {sentence(draw)}") for i in range(400)]
    return trained(spark.createDataFrame(rows, "doc_id long, text string"))


def test_patterns():
    draw = random.Random(2)
    parts = ["a", "b.c", "@", ".", "1", "255", "256", " ", "-", "+", "(", "4111111111111111", "x@y.z", "+1 ", "1.2.3.4", "\n"]
    for _ in range(5_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        found = []
        for kind, pattern in PLAIN.items():
            for m in re.finditer(pattern, text):
                number = digits(m[0])
                good = {"email": True, "ip": all(int(part) <= 255 for part in re.findall("[0-9]+", m[0])), "card": 14 <= len(number) <= 19 and luhn(number), "phone": 10 <= len(number) <= 15}
                found += [(*m.span(), kind)] if good[kind] else []
        assert pattern_spans(text) == sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))), text


def test_patterns_take_long_texts():
    for text in ("a" * 1_000_000 + "1", "1" * 1_000_000, "1." * 500_000, "+1" + " " * 1_000_000, "a@" * 500_000):
        pattern_spans(text)


def test_gradient():
    draw = np.random.default_rng(1)
    tagger = Tagger({name: w.astype(float) for name, w in Tagger.fresh(2, 4, seed=3).weights.items()})
    codes, tags = draw.integers(60, 70, (3, 9)), draw.integers(0, 5, (3, 9))
    for name, gradient in tagger.gradient(codes, tags)[1].items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values = []
        for step in (1e-4, -2e-4):
            tagger.weights[name][at] += step
            values.append(tagger.gradient(codes, tags)[0])
        tagger.weights[name][at] += 1e-4
        assert gradient[at] == pytest.approx((values[0] - values[1]) / 2e-4, rel=1e-4)


def test_touching_and_unusual_values_are_found(tagger):
    draw = random.Random(9)
    wanted = found = wrong = 0
    for _ in range(300):
        number = digits(value("phone", draw))
        hidden = draw.choice([[value("phone", draw), card(draw)], [card(draw), card(draw)], [f"({number[1:4]}) {number[4:7]}-{number[7:]}"], [f"{number[1:4]}.{number[4:7]}.{number[7:]}"]])
        text = f"{sentence(draw)} {' '.join(hidden)} {sentence(draw)}"
        spans = {text[a:b] for a, b, _ in added_spans([text], [pattern_spans(text)], tagger)[0]}
        wanted += len(hidden)
        found += len(spans & set(hidden))
        wrong += len(spans - set(hidden))
    assert found >= 0.9 * wanted
    assert wrong <= 0.02 * wanted


def test_ordinary_texts_have_none(tagger):
    draw = random.Random(4)
    texts = [sentence(draw) for _ in range(500)]
    assert not any(added_spans(texts, [[] for _ in texts], tagger))


def test_windows_are_put_together():
    assert reconciled([(5, 9, 1, 2), (5, 12, 1, 40), (20, 64, 0, 0), (60, 90, 0, 0), (70, 95, 2, 9)]) == [(5, 12, 1, 40), (70, 95, 2, 9)]
    assert reconciled([(20, 64, 0, 0), (60, 90, 0, 0)]) == [(20, 90, 0, 0)]


def test_odd_documents(spark, tagger):
    long = "x " * 200_000 + "1.2.3.4"
    rows = [(1, None), (2, ""), (None, "a@b.c"), (3, "\U0001F600 a@b.c"), (3, "\U0001F600 a@b.c"), (4, long), (5, "@1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS spans")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in personal_data(docs, tagger).collect())
    assert found == [(0, [(0, 5, "email", True)]), (1, []), (2, []), (3, [(2, 7, "email", True)]), (3, [(2, 7, "email", True)]), (4, [(400_000, 400_007, "ip", True)]), (5, [])]
    assert personal_data(docs.limit(0), None).count() == 0
    assert trained(docs.filter("doc_id = 1")) is None
