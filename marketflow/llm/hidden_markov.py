"""A hidden Markov language model over words.

Hidden states emit word classes, and a class emits its words by their corpus
counts.  The most frequent words are classes of their own; the others share
classes by their last letters.  Word counts and Baum-Welch expectations are
summed over all training documents by grouped aggregation.  A text's exact
probability comes from the scaled forward recursion over the whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.common import stored

OWN_CLASSES, SHARED_CLASSES = 4_000, 1_024
# Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 100_000
# Tokens of the training texts that a task learns from at a time; a longer text is taken alone.
BATCH_TOKENS = 1_000_000
# The end of a text, which is counted as a token; words hold no white space.
END = b" "


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Vocabulary:
    """What every task knows of the words: a code and a count for frequent ones, a class for all."""

    codes: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int

    def shared_class(self, word: bytes) -> int:
        return OWN_CLASSES + crc32(word[-3:]) % SHARED_CLASSES

    def classes(self) -> np.ndarray:
        """The class of each frequent word, by code; the most frequent have their own."""
        return np.array([i if i < OWN_CLASSES else self.shared_class(w) for w, i in self.codes.items()], np.int32)


class Encoder(dict):
    """Classes of words, remembered up to a bounded number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, dict(zip(vocabulary.codes, vocabulary.classes().tolist()))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = self.known.get(word) if word in self.known else self.vocabulary.shared_class(word)
        return value

    def __call__(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class Model:
    start: np.ndarray  # (state,)
    move: np.ndarray  # (state, state)
    emit: np.ndarray  # (class, state)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) > 300_000:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return texts.mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_sizes(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens plus distinct words plus one for each class: the denominator of a word within it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, total = Encoder(vocabulary), np.zeros(OWN_CLASSES + SHARED_CLASSES)
        for batch in batches:
            np.add.at(total, encode(batch["word"].tolist()), batch["n"].to_numpy() + 1.0)
        yield pd.DataFrame({"class": np.flatnonzero(total), "n": total[total > 0]})

    sizes = words.mapInPandas(run, "class int, n double").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    total = np.ones(OWN_CLASSES + SHARED_CLASSES)
    total[sizes["class"]] += sizes["n"]
    return total


class Aligned:
    """Texts side by side, longest first, so that step ``t`` concerns the first ``active[t]`` of them.

    Values of all tokens lie in one array, step after step.
    """

    def __init__(self, texts: list[np.ndarray]):
        self.order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in self.order])
        steps = np.arange(lengths[0])
        self.active = len(texts) - np.searchsorted(lengths[::-1], steps, side="right")
        self.begin = np.append(0, np.cumsum(self.active))
        row, first = np.repeat(np.arange(len(texts)), lengths), np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.symbols = np.empty(len(row), texts[0].dtype)
        self.symbols[self.begin[np.arange(len(row)) - first] + row] = np.concatenate([texts[i] for i in self.order])

    def step(self, t: int) -> slice:
        return slice(self.begin[t], self.begin[t + 1])


def expectations(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Expected counts of Baum-Welch over whole texts: starts, moves and emissions in one vector."""
    places = Aligned(texts)
    seen = np.empty((len(places.symbols), len(model.start)), np.float32)
    scale = np.empty((len(seen), 1), np.float32)
    for t, n in enumerate(places.active):
        now = (seen[places.step(t - 1)][:n] @ model.move if t else model.start) * model.emit[places.symbols[places.step(t)]]
        scale[places.step(t)] = total = now.sum(axis=1, keepdims=True)
        seen[places.step(t)] = now / total
    moves = np.zeros_like(model.move)
    back = np.ones((places.active[-1], len(model.start)), np.float32)
    for t in range(len(places.active) - 1, 0, -1):
        here, before = places.step(t), seen[places.step(t - 1)]
        ahead = back * model.emit[places.symbols[here]] / scale[here]
        moves += before[: len(ahead)].T @ ahead
        seen[here] *= back
        back = np.ones_like(before)  # texts that end here have nothing behind them
        back[: len(ahead)] = ahead @ model.move.T
    seen[places.step(0)] *= back
    emitted = [np.bincount(places.symbols, seen[:, k], len(model.emit)) for k in range(len(model.start))]
    return np.concatenate([seen[places.step(0)].sum(axis=0), (moves * model.move).ravel(), *emitted])


def encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text as the classes of its tokens, two bytes each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"classes": [encode(tokens(t)).astype(np.int16).tobytes() for t in batch["text"]]})

    return texts.mapInPandas(run, "classes binary")


def baum_welch(sequences: DataFrame, model: Model) -> Model:
    """One pass over all encoded texts; expected counts are summed across partitions."""
    states, classes = len(model.start), len(model.emit)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(states + states**2 + states * classes)
        for batch in batches:
            texts = [np.frombuffer(x, np.int16) for x in batch["classes"]]
            part = np.cumsum([len(x) for x in texts]) // BATCH_TOKENS
            for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                total += expectations([texts[i] for i in some], model) if len(some) else 0
        yield pd.DataFrame({"at": np.flatnonzero(total), "n": total[total > 0]})

    sums = sequences.mapInPandas(run, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(states + states**2 + states * classes)
    total[sums["at"]] = sums["n"]
    start, move, emit = np.split(total, [states, states + states**2])
    normal = lambda x, axis: (x / x.sum(axis=axis, keepdims=True)).astype(np.float32)
    return Model(normal(start + 1, 0), normal(move.reshape(states, states) + 1, 1), normal(emit.reshape(states, classes).T + 0.01, 0))


def log_likelihoods(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Log10 probability of each sequence of classes, by the scaled forward recursion over its whole length."""
    places, total, now = Aligned(texts), np.zeros(len(texts)), None
    for t, n in enumerate(places.active):
        now = (now[:n] @ model.move if t else model.start) * model.emit[places.symbols[places.step(t)]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        now = now / scale[:, None]
    result = np.empty(len(texts))
    result[places.order] = total
    return result


def frequent_words(words: DataFrame) -> pd.DataFrame:
    """The most frequent words with their counts, ``FREQUENT_WORDS`` at most, the most frequent first.

    A histogram of the counts tells from which count on there are few enough,
    so that no partition sends more than it has of them.
    """
    level = F.floor(F.log2("n") * 64).alias("level")  # steps of about one per cent
    least, many = 0, 0
    for row in words.groupBy(level).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        many += row["words"]
        if many > FREQUENT_WORDS:
            least = row["level"] + 1
            break
    return words.filter(level >= least).orderBy(F.desc("n"), "word").toPandas()


def learn(texts: DataFrame, words: DataFrame, states: int, passes: int) -> tuple[Vocabulary, Model, np.ndarray]:
    """Vocabulary, model and class sizes from all training texts."""
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = frequent_words(words)
    codes = {bytes(w): i for i, w in enumerate(frequent["word"])}
    vocabulary = Vocabulary(codes, frequent["n"].to_numpy(np.int64), total, distinct)
    sizes = class_sizes(words, vocabulary)
    random = np.random.default_rng(1)
    emit = (sizes[:, None] * np.exp(random.normal(0, 1, (len(sizes), states)))).astype(np.float32)
    move = np.full((states, states), 0.1 / states, np.float32) + 0.9 * np.eye(states, dtype=np.float32)
    model = Model(np.full(states, 1 / states, np.float32), move, emit / emit.sum(axis=0))
    sequences = stored(encoded(texts, vocabulary), "sequences")
    for _ in range(passes if total else 0):
        model = baum_welch(sequences, model)
    return vocabulary, model, sizes


def scores(docs: DataFrame, training: Column, states: int = 8, passes: int = 5) -> DataFrame:
    """Log10 probabilities of whole texts under a model learnt from the rows where ``training`` holds.

    Returns for every input row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words with one added to every count) and ``score`` (the hidden
    Markov model).  A null text counts as empty: it has only its end.  Without
    any training row all tokens are unknown.  Repeated rows all count.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    texts = rows.filter("training").select("text")
    words = stored(count_words(texts), "words")
    vocabulary, model, sizes = learn(texts, words, states, passes)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, sizes))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model, sizes = shared.value
        own = vocabulary.classes()
        logs = np.append(np.log10(vocabulary.counts + 1), 0.0)
        # Within a shared class a word has its count; a class of one word adds nothing.
        inside = np.append(np.where(own < OWN_CLASSES, 0.0, logs[:-1]), 0.0)
        below = np.where(np.arange(len(sizes)) < OWN_CLASSES, 0.0, np.log10(sizes))
        code, unknown = vocabulary.codes.get, repeat(-1)
        for batch in batches:
            for at in range(0, len(batch), 5_000):
                part, sequences, out = batch.iloc[at : at + 5_000], [], []
                for row, doc_id, text in zip(part["row"], part["doc_id"], part["text"]):
                    own_tokens = tokens(text)
                    found = np.fromiter(map(code, own_tokens, unknown), np.int32, len(own_tokens))
                    others = np.flatnonzero(found < 0)
                    rare = Counter([own_tokens[i] for i in others])
                    classes = own[found] if len(own) else np.zeros(len(found), np.int32)
                    classes[others] = [vocabulary.shared_class(own_tokens[i]) for i in others]
                    sequences.append(classes)
                    out.append((row, doc_id, len(found), int((found >= 0).sum()), logs[found].sum(), inside[found].sum() - below[sequences[-1]].sum(), list(rare), list(rare.values())))
                result = pd.DataFrame(out, columns=["row", "doc_id", "n_tokens", "n_known", "logs", "score", "rare", "times"])
                result["doc_id"] = result["doc_id"].astype("Int64")
                result["score"] += log_likelihoods(sequences, model)
                yield result

    schema = "row long, doc_id long, n_tokens long, n_known long, logs double, score double, rare array<binary>, times array<long>"
    numbered = rows.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    scored = stored(numbered.mapInPandas(run, schema), "scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    joined = rare.join(words, "word").groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"), F.sum("times").alias("rare_known"))
    none, more = F.lit(0), F.coalesce("rare_logs", F.lit(0.0))
    floor = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored.drop("rare", "times").join(joined, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
