"""SentencePiece encoding and decoding of whole texts, giant ones in parallel chunks.

A segmentation by merges is the only one in which every two neighbouring
pieces would also come out of encoding their joined text alone.  So a text can
be cut anywhere: the piece across a cut is the boundary state, and a chunk's
transfer matrix says for every pair of boundary states whether pieces that fit
together lead from one to the other (0) or not (minus infinity).  Matrices are
combined in the max-plus algebra along a document; then every chunk is encoded
between its two known states on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketflow.llm.common import stored

CHUNK_CHARS = 65_536
BAR = "▁"  # stands for a space inside pieces


class Codec:
    """One loaded model; ``pieces`` encodes any stretch of a text, not only its beginning."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.bar = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in BAR.encode()]
        self.reach = max(len(self.processor.id_to_piece(i)) for i in range(self.processor.vocab_size()) if not self.processor.is_byte(i))

    def pieces(self, text: str) -> list[int]:
        # No piece holds a line feed, so what follows one is encoded as if it stood alone.
        # A literal bar is kept as its bytes; as a piece it would decode to a space.
        out: list[int] = []
        for i, part in enumerate(text.split(BAR)):
            out += self.bar if i else []
            out += self.processor.encode("\n" + part)[2:] if part else []
        return out

    def fit(self, *texts: str) -> bool:
        """Whether the texts' encodings stay as they are when the texts are joined."""
        return self.pieces("".join(texts)) == [x for text in texts for x in self.pieces(text)]

    def states(self, before: str, after: str) -> list[tuple[int, int]]:
        """Pieces that may lie across a cut, as characters taken from each side of it."""
        found = [(1, 0)]
        for left in range(1, min(self.reach, len(before)) + 1):
            for right in range(min(self.reach - left, len(after)) + 1):
                piece = before[len(before) - left :] + after[:right]
                if left + right > 1 and BAR not in piece and len(self.pieces(piece)) == 1:
                    found.append((left, right))
        return found


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def transfer(c: Codec, before: str, text: str, after: str) -> np.ndarray:
    """Max-plus matrix from the boundary states before ``text`` to those after it.

    An empty ``before`` or ``after`` is an end of the document, with one state.
    """
    into = c.states(before, text) if before else [(0, 0)]
    out_of = c.states(text, after) if after else [(0, 0)]
    # Pieces never reach over the beginning of a word, so one such place in the
    # chunk makes its two ends independent.
    word = text.find(" ", c.reach)
    while word > 0 and text[word - 1] == " ":
        word = text.find(" ", word + 1)
    last = text.rfind(" ", 0, max(0, len(text) - c.reach))
    while last > 0 and text[last - 1] == " ":
        last -= 1
    split = 0 < word <= last
    head = lambda s: before[len(before) - s[0] :] + text[: s[1]] if before else ""
    tail = lambda s: text[len(text) - s[0] :] + after[: s[1]] if after else ""
    matrix = np.full((len(into), len(out_of)), -np.inf)
    if split:
        left = [not before or c.fit(head(s), text[s[1] : word]) for s in into]
        right = [not after or c.fit(text[last : len(text) - s[0]], tail(s)) for s in out_of]
        matrix[np.ix_(left, right)] = 0
    else:
        for i, s in enumerate(into):
            for j, e in enumerate(out_of):
                if s[1] + e[0] <= len(text) and c.fit(*(x for x in (head(s), text[s[1] : len(text) - e[0]], tail(e)) if x)):
                    matrix[i, j] = 0
    return matrix


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(x) for x in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def split_giants(docs: DataFrame, chunk: int, reach: int) -> DataFrame:
    """Texts in chunks, each with the few characters around it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                full = " " + text  # the first word begins like any other
                for k, at in enumerate(range(0, len(full), chunk)):
                    end = at + chunk
                    yield pd.DataFrame([(row, k, full[max(0, at - reach) : at], full[at:end], full[end : end + reach])])

    return docs.mapInPandas(run, "row long, k int, before string, part string, after string")


def encode_giants(docs: DataFrame, model: bytes, chunk: int) -> DataFrame:
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "giants")
    chunks = stored(split_giants(numbered.select("row", "text"), chunk, codec(model).reach).repartition("row", "k"), "chunks")

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer(codec(model), *x) for x in zip(batch["before"], batch["part"], batch["after"])]
            yield pd.DataFrame({"row": batch["row"], "k": batch["k"], "height": [len(m) for m in found], "weights": [m.ravel() for m in found]})

    def best_states(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("k")
        steps = [np.asarray(w).reshape(h, -1) for h, w in zip(part["height"], part["weights"])]
        scores = [np.zeros(1)]
        for m in steps:
            scores.append((scores[-1][:, None] + m).max(axis=0))
        state, into, out_of = 0, [], []
        for m, score in zip(reversed(steps), reversed(scores[:-1])):
            out_of.append(state)
            state = int((score + m[:, state]).argmax())
            into.append(state)
        return pd.DataFrame({"row": part["row"], "k": part["k"], "into": into[::-1], "out_of": out_of[::-1]})

    def encode_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(model)
        for batch in batches:
            tokens = []
            for before, text, after, i, j in zip(batch["before"], batch["part"], batch["after"], batch["into"], batch["out_of"]):
                begin = c.states(before, text)[i][1] if before else 0
                left, right = c.states(text, after)[j] if after else (0, 0)
                across = text[len(text) - left :] + after[:right] if after else ""
                tokens.append(np.array(c.pieces(text[begin : len(text) - left]) + c.pieces(across), np.int32))
            yield pd.DataFrame({"row": batch["row"], "k": batch["k"], "tokens": tokens})

    states = (
        chunks.mapInPandas(matrices, "row long, k int, height int, weights array<double>")
        .groupBy("row")
        .applyInPandas(lambda part: best_states(part), "row long, k int, into int, out_of int")
    )
    encoded = chunks.join(states, ["row", "k"]).mapInPandas(encode_parts, "row long, k int, tokens array<int>")
    whole = encoded.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("k", "tokens"))), lambda x: x.tokens)).alias("tokens"))
    return numbered.drop("text").join(whole, "row").select("doc_id", "tokens")


def encode(docs: DataFrame, model_file: str | None = None, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, tokens)``: the piece ids of every whole text, as the model's own library gives them.

    ``model_file`` is a merge-based (BPE) SentencePiece model that keeps texts
    as they are.  Texts longer than ``chunk`` characters are encoded in
    parallel chunks, with the same result.  A null or empty text has no
    tokens.  The one difference to the library: a literal U+2581 is kept as
    bytes, so that decoding gives back every text exactly.
    """
    model = Path(model_file or default_model()).read_bytes()
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            texts = batch.column(1)
            tokens = [np.array(c.pieces(" " + t) if (t := x.as_py()) else [], np.int32) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), token_lists(tokens)], ["doc_id", "tokens"])

    usual = texts.filter(F.length("text") <= chunk).mapInArrow(run, "doc_id long, tokens array<int>")
    return usual.union(encode_giants(texts.filter(F.length("text") > chunk), model, chunk))


def decode(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """``tokens`` (doc_id, tokens) with the decoded ``text``; null tokens give an empty text."""
    model = Path(model_file or default_model()).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            texts = [c.processor.decode(x.values.to_pylist()) if x.is_valid else "" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])

    return tokens.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, text string")
