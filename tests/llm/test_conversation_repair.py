"""Conversation repair against a search through all edits.  All chat turns here are made up for the test."""

import heapq
import itertools
import random
import re
from hashlib import sha256

import pytest

from marketflow.llm import conversation_repair
from marketflow.llm.conversation_repair import repair, report

SOUND = re.compile("(s?(ua)+)?")


def cheapest(messages):
    """``(cost, edits, repaired messages)`` by trying edits in order of cost and then alphabet."""
    seen, wrong = set(), []
    for role, text in messages:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        wrong.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, kept = heapq.heappop(waiting)
        initials = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(messages) and SOUND.fullmatch(initials):
            return cost, edits, kept, wrong
        # Only the number of messages read and the last roles matter for what follows.
        if (at, initials[-1:], len(initials) > 1) in done:
            continue
        done.add((at, initials[-1:], len(initials) > 1))
        choices = [(2, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(messages):
            choices.append((3, "D", at + 1, None))
            if wrong[at] not in ("blank", "duplicate"):
                extra = wrong[at] == "truncated"
                choices.append((extra, "K", at + 1, messages[at]))
                choices += [(2 + extra, "R", at + 1, (role, messages[at][1])) for role in ("user", "assistant")]
        for price, edit, then, message in choices:
            now = (*kept, message) if message else kept
            so_far = "".join(role[:1] or "-" for role, _ in now)
            if SOUND.fullmatch(so_far) or SOUND.fullmatch(so_far + "a") or SOUND.fullmatch(so_far + "ua"):
                heapq.heappush(waiting, (cost + price, edits + edit, then, now))


def made_up(n):
    draw = random.Random(n)
    talks = [list(t) for k in range(4) for t in itertools.product([("system", "Be kind."), ("user", "Why?"), ("assistant", "So"), ("tool", "x.")], repeat=k)]
    for _ in range(n):
        roles = draw.choices(["system", "user", "assistant", "", "tool"], [1, 5, 5, 0.3, 0.3], k=draw.randint(4, 12))
        talks.append([(role, draw.choice(["One.", "Two!", "Three?", "four", "five", " \n", "", f"{i}.", f"{i}"])) for i, role in enumerate(roles)])
    return talks


@pytest.mark.parametrize("buffer", [conversation_repair.BUFFER, 3])
def test_cheapest_edits(spark, monkeypatch, buffer):
    monkeypatch.setattr(conversation_repair, "BUFFER", buffer)
    talks = made_up(600)
    for key, talk in enumerate(talks):
        with conversation_repair.Conversation(key) as conversation:
            for i, message in enumerate(talk):
                conversation.add(i, *message, message in talk[:i])
            edits = list(conversation.edits())
        cost, audit, kept, _ = cheapest(talk)
        assert "".join(e[2] for e in edits) == audit, talk
        assert tuple(e[-2:] for e in edits if e[2] != "D") == kept


def test_reports(spark):
    talks = made_up(150)
    rows = [(key, 3 * i, *message, "x") for key, talk in enumerate(talks) for i, message in enumerate(talk)]
    random.Random(1).shuffle(rows)
    found = report(repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(5))).collect()
    assert len(found) == len(talks) - 1  # the first one has no messages
    for r in found:
        talk = talks[r.conv_id]
        cost, audit, kept, wrong = cheapest(talk)
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(talk, talk[1:])]
        assert (r.cost, r.audit, r.gaps) == (cost, audit, 2 * (len(talk) - 1))
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(wrong.count, ["blank", "duplicate", "truncated"]))
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.repaired_sha256 == sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, None, None), (1, 7, "assistant", "Yes."), (1, 7, "assistant", "Yes."),
        (None, 1, "assistant", "Alone."), (2, None, None, None), (3, 1, "user", "long. " * 100_000),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in report(repair(table)).collect()}
    assert found == {1: (1, 1, 2, 4, 9, "KDDKD"), None: (0, 0, 0, 0, 2, "IK"), 2: (0, 1, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 2, "KI")}
    assert repair(table.limit(0)).count() == 0
