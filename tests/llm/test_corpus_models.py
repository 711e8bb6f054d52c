"""Quality, languages, word counts and line windows against brute force or held-out answers, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm import hidden_markov, language_id, line_dedup, quality

WORDS = {
    "en": "the river runs over stone and under the old bridge with seven boats",
    "it": "il fiume corre sopra la pietra e sotto il vecchio ponte con sette barche",
    "nl": "de rivier stroomt over steen en onder de oude brug met zeven boten",
}


def test_only_lines_beyond_the_first_window_go(spark):
    draw = random.Random(4)
    texts = ["x\n" * 4 + "x", "a\nb\na\nb\na\nb\na", *("\n".join(draw.choices(["a", "b", "c", "", " "], k=draw.randint(0, 14))) for _ in range(80))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found[0] == "x\nx\nx" and found[1] == "a\nb\na"
    first = {}
    for key, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if "".join(window).strip(" "):
                doc, line = first.setdefault(window, (key, start))
                if (doc, line) != (key, start):
                    gone.update(range(max(start, line + 3) if doc == key else start, start + 3))
        assert found[key] == "\n".join(line for i, line in enumerate(lines) if i not in gone)


def test_languages_come_from_the_declarations(spark):
    draw, rows = random.Random(1), []
    for i in range(300):
        language = draw.choice(list(WORDS))
        text = " ".join(draw.choices(WORDS[language].split(), k=30))
        # Every fifth page declares nothing, every eleventh another language than its own.
        declared = None if i % 5 == 0 else draw.choice(list(WORDS)) if i % 11 == 0 else language
        rows.append((i, text, declared, f"www.example.{language}", language))
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string, truth string")
    found = {r.id: r for r in language_id.identify(table).collect()}
    assert all(found[i].language == truth and found[i].accepted for i, *_, truth in rows)


def test_expected_counts_of_whole_texts():
    random_values = np.random.default_rng(2).random
    normal = lambda x, axis: (x / x.sum(axis=axis, keepdims=True)).astype(np.float32)
    model = hidden_markov.Model(normal(random_values(2), 0), normal(random_values((2, 2)), 1), normal(random_values((4, 2)), 0))
    texts = [np.array(x, np.int16) for x in ([0, 3, 2, 1, 1], [2], [1, 0, 3])]
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 4))
    for text in texts:
        paths = list(np.ndindex(*[2] * len(text)))
        chance = [model.start[p[0]] * math.prod(model.emit[s, k] for s, k in zip(text, p)) * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) for p in paths]
        for path, weight in zip(paths, np.array(chance) / sum(chance)):
            start[path[0]] += weight
            for a, b in zip(path, path[1:]):
                move[a, b] += weight
            for symbol, state in zip(text, path):
                emit[state, symbol] += weight
    assert hidden_markov.expectations(texts, model) == pytest.approx(np.concatenate([start, move.ravel(), emit.ravel()]), rel=1e-4)


@pytest.mark.parametrize("frequent", [hidden_markov.FREQUENT_WORDS, 5])
def test_scores_of_single_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", frequent)
    draw = random.Random(5)
    texts = [" ".join(draw.choices("the The of river r1 stone\tblue é É".split(" "), [9, 5, 5, 2, 1, 1, 1, 1], k=draw.randint(0, 90))) for _ in range(60)]
    rows = hidden_markov.scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 3 != 0, passes=1).collect()
    split = lambda text: [*("".join(c.lower() if c.isascii() else c for c in text).split()), None]
    counts = Counter(token for i, text in enumerate(texts) if i % 3 for token in split(text))
    floor = counts.total() + len(counts) + 1
    for r in rows:
        own = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / floor) for t in own))


def pages(n, seed=1):
    """Good pages have full sentences, bad ones shout; some sources are better than others."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        good = draw.random() < 0.6
        words = draw.choices(WORDS["en" if good else "nl"].split() + WORDS["it"].split(), k=60)
        rows.append((i, " ".join(words) if good else " ".join(words).upper() + "!!", "en", ("books" if good else "forum") if draw.random() < 0.9 else "web", int(good)))
    return rows


def test_quality_of_unlabelled_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "TAUGHT", 100)  # fewer than there are unlabelled documents
    rows = pages(1_500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    labels = docs.filter("doc_id % 5 = 0").select("doc_id", "quality", F.lit(0).alias("toxic"))
    found = {r.doc_id: r for r in quality.quality(docs, labels).collect()}
    right = [found[i].kept == bool(good) for i, *_, good in rows if i % 5]
    assert np.mean(right) > 0.97


def test_few_labels_of_one_kind_do_not_calibrate(spark):
    rows = pages(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(5)) == 0
    labels = docs.filter(F.when(held_out, F.col("quality") == 1).otherwise(F.col("doc_id") < 150)).select("doc_id", "quality", F.lit(0).alias("toxic"))
    kept = {r.doc_id: r.kept for r in quality.quality(docs, labels).collect()}
    assert np.mean([kept[i] == bool(good) for i, *_, good in rows]) > 0.9
