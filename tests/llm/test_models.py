"""Tokenizer round trips, fingerprints, licences and models on small or held-out data."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from marketflow.llm import fingerprints, hidden_markov, language_id, licences, queries, sentencepiece_codec


def test_chunked_encoding_equals_the_library(spark):
    draw = random.Random(3)
    parts = ["a", "b", "th", "e ", "in", "  ", "00", "==", "\n", "é", "日", "\U0001F600", "   ", "the "]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 150))) for _ in range(150)] + ["a" * 500, " " * 333, "ab" * 200, "x▁y"]
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = sentencepiece_codec.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), chunk=40)
    for row in sentencepiece_codec.decode(tokens).collect():
        text = texts[row.doc_id]
        assert row.text == text
        assert "▁" in text or row.tokens == library.encode(text)


def test_fingerprints_estimate_weighted_similarity():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    a, b = draw.choices(words, k=600), draw.choices(words, k=600)
    mixed = a[:300] + b[:300]
    count = lambda t: {p: list(zip(t, t[1:])).count(p) for p in set(zip(t, t[1:]))}
    x, y = count(a), count(mixed)
    exact = sum(min(x.get(p, 0), y.get(p, 0)) for p in x | y) / sum(max(x.get(p, 0), y.get(p, 0)) for p in x | y)
    of = lambda t: fingerprints.fingerprint(" ".join(t))
    assert abs(fingerprints.likeness(of(a), of(mixed)) - exact) < 0.15
    assert fingerprints.likeness(of(a), of(a)) == 1.0


def test_fingerprints_of_several_columns(spark):
    rows = [(1, "a b c d", "a b c d", "e f g", 7), (2, None, " ", "a b", None), (None, "x", None, "x", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string, other string, near_text int")
    found = fingerprints.with_fingerprints(docs, "text", "copy", "other").collect()
    assert [(r.doc_id, r.near_text) for r in found] == [(1, 7), (2, None), (None, 8)]
    assert [r.near_copy for r in found] == [1.0, 1.0, 0.0] and [r.near_other for r in found] == [0.0, 0.0, 1.0]
    assert all((r.text_fingerprint == r.copy_fingerprint) == (r.near_copy == 1.0) for r in found)


def test_licence_inside_a_text():
    scanner = licences.Scanner(licences.TEMPLATES, 0.8)
    found = scanner.scan("Some words before.\n" + licences.TEMPLATES["ISC"].upper().replace("fee", "any fee") + " and after.")
    assert found[0][0] == "ISC" and found[0][1] > 0.9 and found[0][2] == 3
    assert scanner.scan("free software is mentioned here, not licensed") == []


@pytest.mark.parametrize("line, name", [
    ("All rights reserved.", "All rights reserved"),
    ("Released under the MIT License.", "MIT notice"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0 notice"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0 notice"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0 notice"),
])
def test_short_notices_are_found(line, name):
    scanner = licences.Scanner(licences.TEMPLATES, 0.8)
    assert scanner.scan(f"The text ends here.\n{line}\nMore text.")[0][:2] == (name, 1.0)


def test_a_licence_decides_over_reserved_rights():
    found = licences.Scanner(licences.TEMPLATES, 0.8).scan("All rights reserved. " + licences.TEMPLATES["BSD"].replace("following", "next", 1))
    assert [name for name, *_ in found] == ["BSD", "All rights reserved"]


def best_by_brute_force(text, template):
    """(Dice coefficient, first word, number of words) over all stretches; of equals the first, then the longest."""
    words, wanted = licences.words(text), licences.words(template)
    wanted, best = Counter(zip(wanted, wanted[1:])), (0.0, 0, 0)
    for first in range(len(words) - 1):
        inside, common = Counter(), 0
        for end in range(first + 1, len(words)):
            pair = (words[end - 1], words[end])
            inside[pair] += 1
            common += inside[pair] <= wanted[pair]
            best = max(best, (2 * common / (end - first + wanted.total()), -first, end - first + 1))
    return best[0], -best[1], best[2]


def test_edited_notices_are_scored_over_all_stretches():
    # Notices with words inserted, left out and repeated, made up for the test.
    draw = random.Random(6)
    gpl = licences.TEMPLATES["GPL-3.0"].split()
    texts = [" ".join([*gpl[:22], *["foreign"] * 14, *gpl[22:], "and", "so", "much", "more", "of", "the", "rest"])]
    for template in [*licences.TEMPLATES.values()] * 6:
        notice = template.split()
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(notice))
            notice[at : at + draw.randint(0, 2)] = draw.choice([["foreign"] * draw.randint(1, 8), notice[at : at + 5] * 2, []])
        texts.append(" ".join(["of", "the", "one", *notice, "two", "of", "the", "software", "and", "the", "license"]))
    scanner = licences.Scanner(licences.TEMPLATES, 0.8)
    assert "GPL-3.0" in [name for name, *_ in scanner.scan(texts[0])]
    for text in texts:
        best = {name: best_by_brute_force(text, template) for name, template in licences.TEMPLATES.items()}
        assert {name: tuple(rest) for name, *rest in scanner.scan(text)} == {n: b for n, b in best.items() if b[0] >= 0.8}


def test_forward_recursion_is_exact():
    random_values = np.random.default_rng(1).random
    normal = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hidden_markov.Model(normal(random_values(3), 0), normal(random_values((3, 3)), 1), normal(random_values((5, 3)), 0))
    texts = [np.array([0, 3, 4, 1]), np.array([2])]
    for text, found in zip(texts, hidden_markov.log_likelihoods(texts, model)):
        total = 0.0
        for path in np.ndindex(*[3] * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
            total += p
        assert found == pytest.approx(np.log10(total))


def test_language_model_beats_single_words_on_held_out_texts(spark, sf001):
    rows = [r for r in queries.language_model_scores(spark, sf001).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_page_languages_agree_with_markup(spark, sf001):
    rows = queries.page_languages(spark, sf001).collect()
    assert np.mean([r.accepted and r.language == r.declared for r in rows]) > 0.95


def test_text_in_no_known_language_is_rejected(spark):
    plain = "the river runs to the sea and the stone is in the river "
    texts = [(i, plain * 20, "en", "a.example.com") for i in range(30)] + [(99, "日本語の文章です" * 20, None, None)]
    rows = {r.id: r for r in language_id.identify(spark.createDataFrame(texts, "id long, text string, declared string, host string")).collect()}
    assert rows[0].language == "en" and rows[0].accepted and not rows[99].accepted
