"""E-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find what is written as usual.  A character tagger, trained on what the
patterns find in a bounded sample of documents, adds what they miss: values that
touch each other, numbers without their prefix, or unusual separators.  It reads
overlapping windows of the text around digits and at signs that no pattern has
explained, because every kind of personal data has one.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.sequence_tagger import PAD, Tagger, encoded

KINDS = ["email", "ip", "card", "phone"]
SIGNS = re.compile("[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Windows of the tagger: each shares half its characters with the next one.
WINDOW, HOP = 128, 64
CONTEXT = 60  # characters beside a value that are kept as an example
WINDOWS = 512  # tagged at a time


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The check digit that card numbers have."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a value of this kind can be real."""
    number = digits(text)
    if kind == "email":
        name, _, domain = text.partition("@")
        return bool(name.strip()) and "." in domain.strip(" .") and "@" not in domain
    if kind == "ip":
        parts = re.split("[^0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p or 256) <= 255 for p in parts)
    if re.search(r"[^0-9 +()./-]", text):
        return False
    return 14 <= len(number) <= 19 and luhn(number) if kind == "card" else 10 <= len(number) <= 15


def matches(text: str) -> Iterator[tuple[int, int, str]]:
    """What the patterns match, valid or not, leftmost first and without overlap within each kind."""
    end = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end, "email"
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            yield *match.span(), kind


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all valid matches, by start and kind."""
    if not SIGNS.search(text):
        return []
    found = [m for m in matches(text) if valid(m[2], text[m[0] : m[1]])]
    return sorted(found, key=lambda m: (m[0], KINDS.index(m[2])))


def outside(spans: list[tuple], end: int) -> Iterator[tuple[int, int]]:
    """The stretches between spans."""
    at = 0
    for start, stop, *_ in sorted(spans):
        if start > at:
            yield at, start
        at = max(at, stop)
    if at < end:
        yield at, end


def examples(docs: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` different values with the text on both sides; other words with digits have no kind."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if not text or not SIGNS.search(text):
                    continue
                # Long numbers that no pattern accepts may be anything, so they teach nothing.
                every = [m for m in matches(text) if valid(m[2], text[m[0] : m[1]]) or len(digits(text[m[0] : m[1]])) >= 10]
                known = [m for m in every if valid(m[2], text[m[0] : m[1]])]
                free = list(outside(every, len(text)))
                begins, ends = {b: a for a, b in free}, dict(free)
                words = [(a + w.start(), a + w.end(), None) for a, b in free for w in re.finditer(r"(?<!\S)\S*?[0-9@]\S*", text[a:b])]
                for start, end, kind in known + words:
                    left, right = (begins.get(start, start), ends.get(end, end)) if kind else (start, end)
                    rows.append((kind, text[start:end][:CONTEXT], text[max(left, start - CONTEXT) : start], text[end : min(right, end + CONTEXT)]))
            yield pd.DataFrame(rows, columns=["kind", "value", "before", "after"])

    found = docs.select("text").mapInPandas(run, "kind string, value string, before string, after string")
    one = found.groupBy("kind", "value").agg(F.min(F.struct("before", "after")).alias("beside"))
    return one.select("kind", "value", "beside.*").orderBy(F.xxhash64("value"), "value", "kind").limit(limit)


def rewritten(kind: str | None, value: str, draw: random.Random) -> str:
    """The value as other people write it."""
    number = digits(value)
    if kind == "phone" and draw.random() < 0.6:
        mark = draw.choice(" -./")
        national = f"({number[-10:-7]}) {number[-7:-4]}{mark}{number[-4:]}" if draw.random() < 0.5 else mark.join([number[-10:-7], number[-7:-4], number[-4:]])
        return draw.choice(["", "", "+1 ", "1-", "001 "]) + national
    if kind == "card" and draw.random() < 0.5:
        return draw.choice(" -./").join(re.findall(".{1,4}", number))
    if kind == "email" and draw.random() < 0.3:
        return value.replace("@", draw.choice([" @ ", "@ ", " @"]))
    return value


def plain_number(draw: random.Random) -> str:
    """Dates, times, amounts and other numbers that are nobody's data."""
    shape = draw.choice(["20##-0#-1#", "1#.0#.20##", "1#:##", "20##-1#-0# 0#:##:##", "$#,###.##", "##%", "v#.#.#", "####", "########", "#.####", "10.####/####-####", "978-#-##-######-#"])
    return re.sub("#", lambda _: str(draw.randrange(10)), shape)


def practice(found: list[tuple], rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of training text: values in their own surroundings, some rewritten, some right beside others."""
    draw = random.Random(seed)
    kinds = {kind: [e for e in found if e[0] == kind] for kind in [*KINDS, None]}
    present = [kind for kind in KINDS if kinds[kind]]
    codes, tags = np.full((rows, WINDOW), PAD), np.zeros((rows, WINDOW), np.int64)
    for row in range(rows):
        pieces: list[tuple] = [(None, draw.choice(found)[2][-draw.randint(1, CONTEXT) :])]
        while sum(len(text) for _, text in pieces) < WINDOW:
            kind = draw.choice([*present, *present, None])
            if kind is None and (not kinds[None] or draw.random() < 0.5):
                pieces.append((None, plain_number(draw)))
                beside = draw.choice(found)
            else:
                beside = draw.choice(kinds[kind])
                pieces.append((kind, rewritten(kind, beside[1], draw)))
            near = draw.random() < 0.4
            pieces.append((None, draw.choice([" ", " ", ", ", "; ", "\n", "/", " | "]) if near else beside[3] or " "))
            if not near:
                pieces.append((None, " " + draw.choice(found)[2]))
        text, labels = "", []
        for kind, piece in pieces:
            text += piece
            tag = 2 * KINDS.index(kind) + 1 if kind else 0
            labels += [tag, *[tag + 1 if kind else 0] * (len(piece) - 1)][: len(piece)]
        cut = draw.randint(0, min(40, len(text) - 1))
        part = encoded(text[cut : cut + WINDOW])
        codes[row, : len(part)], tags[row, : len(part)] = part, labels[cut : cut + WINDOW]
    return codes, tags


def trained(docs: DataFrame, limit: int = 4_000, rounds: int = 300, hidden: int = 24) -> Tagger | None:
    """A tagger that has learnt, in one task, from at most ``limit`` values in ``docs``; None if there are none."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [row for batch in batches for row in batch.itertuples(index=False, name=None)]
        if any(kind for kind, *_ in found):
            tagger = Tagger.fresh(len(KINDS), hidden, seed=1)
            tagger.train(*practice(found, 16 * rounds), rounds)
            yield pd.DataFrame({"weights": [pickle.dumps(tagger.weights)]})

    learnt = examples(docs, limit).coalesce(1).mapInPandas(fit, "weights binary").first()
    return Tagger(pickle.loads(learnt["weights"])) if learnt else None


def window_spans(start: int, length: int, tags: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, kind, margin)`` of the spans in one window; the margin is the way to its nearest edge inside the text."""
    at = 0
    while at < len(tags):
        end = at + 1
        if tags[at]:
            kind = (tags[at] - 1) // 2
            while end < len(tags) and tags[end] == 2 * kind + 2:
                end += 1
            a, b = max(start + at, 0), min(start + end, length)
            margin = min(at if start > 0 else WINDOW, WINDOW - end if start + WINDOW < length else WINDOW)
            if a < b:
                yield a, b, kind, margin
        at = end


def reconciled(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """One reading of the text from those of its windows.

    Of overlapping spans the one further from its window's edges wins.  Parts
    of one span that every window cuts are put together.
    """
    kept: list[tuple[int, int, int, int]] = []
    for span in sorted(found):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
        elif span[2] == kept[-1][2] and span[3] == kept[-1][3] == 0:
            kept[-1] = (kept[-1][0], max(span[1], kept[-1][1]), span[2], 0)
        elif span[3] > kept[-1][3]:
            kept[-1] = span
    return kept


def added_spans(texts: list[str], known: list[list[tuple]], tagger: Tagger) -> list[list[tuple[int, int, str]]]:
    """What the tagger finds in each text beside the known spans."""
    places = []
    for i, (text, spans) in enumerate(zip(texts, known)):
        if not SIGNS.search(text):
            continue
        open_signs = (a + sign.start() for a, b in outside(spans, len(text)) for sign in SIGNS.finditer(text[a:b]))
        windows = {k for at in open_signs for k in (at // HOP - 1, at // HOP)}
        places += [(i, k * HOP) for k in sorted(windows)]
    found: list[list[tuple]] = [[] for _ in texts]
    for begin in range(0, len(places), WINDOWS):
        part = places[begin : begin + WINDOWS]
        codes = np.full((len(part), WINDOW), PAD)
        for row, (i, start) in enumerate(part):
            piece = encoded(texts[i][max(start, 0) : start + WINDOW])
            codes[row, max(-start, 0) : max(-start, 0) + len(piece)] = piece
        for (i, start), tags in zip(part, tagger.tags(codes).tolist()):
            found[i] += window_spans(start, len(texts[i]), tags)
    return [list(new_spans(text, spans, reconciled(f))) for text, spans, f in zip(texts, known, found)]


def new_spans(text: str, known: list[tuple], found: list[tuple]) -> Iterator[tuple[int, int, str]]:
    """The found spans that are valid, are no part of a longer word and touch no known one."""
    free = outside(known, len(text))
    gap = next(free, None)
    for start, end, kind, _ in found:
        while gap and gap[1] < end:
            gap = next(free, None)
        whole = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        if gap and gap[0] <= start and whole and valid(KINDS[kind], text[start:end]):
            yield start, end, KINDS[kind]


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Where personal data stands in every document.

    Returns ``doc_id`` and ``spans`` for every input row, repeated ones
    included: ``start`` and ``end`` in code points, ``kind`` (email, ip, card or
    phone) and ``by_pattern``, ordered by start and kind.  Values found by the
    tagger are checked like those of the patterns: a card number needs its check
    digit, a phone number 10 to 15 digits.  Without a tagger only patterns are
    used.  Null and empty texts have no spans.  Other columns are not used.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            known = [pattern_spans(text) for text in texts]
            more = added_spans(texts, known, tagger) if tagger else [[] for _ in texts]
            spans = [
                sorted([(*s, True) for s in old] + [(*s, False) for s in new], key=lambda s: (s[0], KINDS.index(s[2])))
                for old, new in zip(known, more)
            ]
            columns = {name: [[s[i] for s in row] for row in spans] for i, name in enumerate(("start", "end", "kind", "by_pattern"))}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **columns})

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, start array<long>, end array<long>, kind array<string>, by_pattern array<boolean>"
    )
    return found.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.arrays_zip("start", "end", "kind", "by_pattern").alias("spans"))
