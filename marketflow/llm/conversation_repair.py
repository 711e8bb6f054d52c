"""Cheapest repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is an optional system message followed by pairs of user and
assistant messages.  Rows are dealt to tasks by conversation and stream through
in order of their turns.  For each of the four places that a sound conversation
can be at, a task only knows the cost of the best edits so far and how these rank
in the alphabet; each message adds one byte per place that says which edits led
there.  At the end of a conversation these bytes are followed back, and the
messages are read again with their edits.  Bytes and messages wait in a buffer
that moves to disk when it grows, so a conversation can be longer than memory.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
# Which role may come next at each place, and the place that it leads to.
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What can happen at one message: it is kept, gets another role, or is deleted, with or without a new message before it.
EDITS = ["D", "ID", "IK", "IR", "K", "R"]
COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATED = 1  # for a message that is kept though it breaks off
UNREACHED = 255
# Bytes of one conversation that a task holds in memory.
BUFFER = 8 << 20
ROWS, CHARS = 5_000, 4 << 20  # of one batch of results


def insertion(place: int) -> int:
    """The place after the message that can be inserted at ``place``."""
    return ASSISTANT if place == USER else USER


@cache
def step(places: tuple, initial: str, faulty: bool, truncated: bool) -> tuple[tuple, bytes]:
    """Best edits up to and with one more message.

    ``places`` has ``(cost, rank)`` of each place, or None.  Returns the new
    places, with costs above the least one, and for each place
    the earlier place and edits that led to it.
    """
    best: dict[int, tuple] = {}
    for before, known in enumerate(places):
        if known is None:
            continue
        cost, rank = known
        for code, edits in enumerate(EDITS):
            place, price = before, cost
            if edits[0] == "I":
                place, price = insertion(place), price + COSTS["I"]
            if edits[-1] == "D":
                price += COSTS["D"]
            elif faulty:
                continue
            else:
                price += TRUNCATED * truncated + COSTS[edits[-1]]
                place = insertion(place) if edits[-1] == "R" else NEXT[place].get(initial)
            if place is not None:
                best[place] = min(best.get(place, (price, rank, code, before)), (price, rank, code, before))
    least = min(found[0] for found in best.values())
    order = sorted(best, key=lambda place: best[place][1:3])
    new = tuple((best[p][0] - least, order.index(p)) if p in best else None for p in range(4))
    return new, bytes(best[p][3] * len(EDITS) + best[p][2] if p in best else UNREACHED for p in range(4))


def fault(text: str, repeated: bool) -> str | None:
    """What is wrong with a message, the gravest first."""
    written = text.rstrip(BLANKS)
    if not written:
        return "blank"
    if repeated:
        return "duplicate"
    return None if written[-1] in ".!?" else "truncated"


class Conversation:
    """The messages of one conversation, read once forwards, and once more with their edits."""

    def __init__(self, key: object) -> None:
        self.key, self.count = key, 0
        self.places: tuple = ((0, 0), None, None, None)
        self.messages, self.steps = SpooledTemporaryFile(BUFFER), SpooledTemporaryFile(BUFFER)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        wrong = fault(text, repeated)
        self.places, back = step(self.places, role[:1] if role[:1] in ("s", "u", "a") else "", wrong in ("blank", "duplicate"), wrong == "truncated")
        self.steps.write(back)
        pickle.dump((turn, role, text, wrong), self.messages)
        self.count += 1

    def follow_back(self) -> int:
        """Put the chosen edits in the first byte of each step; returns the last place."""
        ends = [(known[0] + COSTS["I"] * (p == USER), known[1], p) for p, known in enumerate(self.places) if known and p != SYSTEM]
        last = place = min(ends)[2]
        for end in range(self.count, 0, -BUFFER):
            begin = max(end - BUFFER, 0)
            self.steps.seek(4 * begin)
            block = bytearray(self.steps.read(4 * (end - begin)))
            for at in range(len(block) - 4, -1, -4):
                place, code = divmod(block[at + place], len(EDITS))
                block[at] = code
            self.steps.seek(4 * begin)
            self.steps.write(block)
        return last

    def edits(self) -> Iterator[tuple]:
        """``(key, position, edit, turn, given role, fault, role, text)`` in order."""
        last, place, position = self.follow_back(), START, 0
        self.messages.seek(0)
        self.steps.seek(0)
        for _ in range(self.count):
            turn, role, text, wrong = pickle.load(self.messages)
            for edit in EDITS[self.steps.read(4)[0]]:
                if edit == "D":
                    yield self.key, position, edit, turn, role, wrong, None, None
                elif edit == "K":
                    place = NEXT[place][role[0]]
                    yield self.key, position, edit, turn, role, wrong, role, text
                else:
                    place = insertion(place)
                    given = (turn, role, wrong) if edit == "R" else (None, None, None)
                    yield self.key, position, edit, *given, ROLES[place], text if edit == "R" else ""
                position += 1
        if last == USER:
            yield self.key, position, "I", None, None, None, ROLES[ASSISTANT], ""

    def __enter__(self) -> Conversation:
        return self

    def __exit__(self, *_: object) -> None:
        self.messages.close()
        self.steps.close()


EDIT_COLUMNS = "conv_id string, position long, edit string, turn long, given_role string, fault string, role string, text string"
REPORT_COLUMNS = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    types = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])
    held: list[tuple] = []
    chars = 0
    for row in rows:
        if len(held) >= ROWS or chars >= CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
        held.append(row)
        chars += len(row[-1] or "")
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit.

    A message is kept (``K``, free), gets the role user or assistant (``R``, 2)
    or is deleted (``D``, 3); an empty user or assistant message can be inserted
    anywhere (``I``, 2).  Blank messages and those whose role and text occur
    earlier in the conversation are always deleted; a kept message that doesn't
    end in ``.``, ``!`` or ``?`` costs 1.  Of equally cheap repairs the
    alphabetically first sequence of edits is taken.

    Returns ``conv_id``, ``position`` (of the edit), ``edit``, the ``turn``,
    ``given_role`` and ``fault`` of the given message (null for insertions; the
    fault is ``blank``, ``duplicate``, ``truncated`` or null), and the ``role``
    and ``text`` of the repaired message (null for deletions).  The rows of a
    conversation are in order and in one partition.

    Messages are taken by turn, null first, and within a turn by role and text.
    A null role or text counts as one space.  Rows without ``conv_id`` form one
    conversation.  Other columns are not used.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    given = conversations.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), *texts).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = given.withColumn("repeated", F.row_number().over(earlier) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, messages in groupby(rows_of(batches), itemgetter(0)):
            with Conversation(key) as conversation:
                for _, *message in messages:
                    conversation.add(*message)
                yield from conversation.edits()

    found = ordered.mapInArrow(lambda batches: batches_of(edits(batches), EDIT_COLUMNS), EDIT_COLUMNS)
    return found.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation that :func:`repair` has edited, with a digest of the repaired messages.

    ``gaps`` counts turns that are missing between the first and the last one,
    ``blank``, ``duplicate`` and ``truncated`` the faults, ``illegal`` the given
    messages whose role can't follow the one before, ``cost`` the edits' cost;
    ``audit`` has the edits in order, and ``repaired_sha256`` is the hash of
    the repaired messages as lines of ``role:text``.  ``edits`` must come as
    ``repair`` returns them: in order, each conversation in one partition.
    """

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(rows_of(batches), itemgetter(0)):
            digest, audit, faults = sha256(), [], Counter()
            turns = first = turn = before = None
            illegal = cost = kept = 0
            for _, _, edit, at, given, fault_, role, text in rows:
                audit.append(edit)
                cost += COSTS[edit] + TRUNCATED * (fault_ == "truncated" and edit != "D")
                if edit != "D":
                    digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                    kept += 1
                if edit == "I":
                    continue
                faults[fault_] += 1
                illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
                if at is not None and at != turn:
                    first, turn, turns = at if first is None else first, at, (turns or 0) + 1
            gaps = turn - first + 1 - turns if turns else 0
            yield key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()

    columns = [F.col("conv_id").cast("string"), *edits.columns[1:]]
    found = edits.select(columns).mapInArrow(lambda batches: batches_of(reports(batches), REPORT_COLUMNS), REPORT_COLUMNS)
    return found.withColumn("conv_id", F.col("conv_id").cast(edits.schema["conv_id"].dataType))
