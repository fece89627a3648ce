"""Conversation repair against a search through all edits, on short made-up chats."""

import hashlib
import itertools
import random

import pandas as pd
import pytest

from basketry.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit of every turn; rows are (role, text, fault)."""
    found = []

    def well_formed(initials):
        rest = initials[1:] if initials[:1] == "s" and len(initials) > 1 else initials
        return len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2)

    def walk(place, cost, audit, lines, inserts):
        if cost > 3 * len(rows):  # deleting everything is never dearer
            return
        if place == len(rows) and well_formed("".join(line[:1] for line in lines)):
            found.append((cost, audit, lines))
        if inserts < 2:
            for role in "user", "assistant":
                walk(place, cost + 2, audit + "I", [*lines, f"{role}:"], inserts + 1)
        if place < len(rows):
            role, text, fault = rows[place]
            walk(place + 1, cost + 3, audit + "D", lines, 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                walk(place + 1, cost + extra, audit + "K", [*lines, f"{role}:{text}"], 0)
                for new in "user", "assistant":
                    walk(place + 1, cost + extra + 2, audit + "R", [*lines, f"{new}:{text}"], 0)

    walk(0, 0, "", [], 0)
    return min(found)


def plain_summary(turns):
    """The expected summary of one conversation, given (turn, role, text) in order."""
    rows, seen, counts = [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in turns:
        role, text = role if role is not None else " ", text if text is not None else " "
        ended = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not ended else "duplicate" if (role, text) in seen
                 else "truncated" if ended[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        rows.append((role, text, fault))
    cost, audit, lines = cheapest(rows)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    """Made-up chats with every fault, unknown and null roles, missing and repeated turn numbers."""
    dice = random.Random(5)
    chats = {}
    for conv_id in range(300):
        turns = [(dice.choice([None, *range(6), 2**60]),
                  dice.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]),
                  dice.choice(["Hi.", "Well?", "So!\n", "and", " \t", "", None, "Yes. ", " "]))
                 for _ in range(dice.randrange(1, 5))]
        chats[conv_id] = sorted(turns, key=lambda t: (-1 if t[0] is None else t[0], t[1] or (" " if t[1] is None else ""),
                                                      t[2] if t[2] is not None else " "))
    return chats


def summaries(spark, chats):
    rows = [(conv_id, *turn, "clash") for conv_id, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    return {row.conv_id: tuple(row)[1:] for row in conversations.summarise_repairs(repaired).collect()}


def test_edits_are_the_cheapest_and_first(spark, chats):
    assert summaries(spark, chats) == {conv_id: plain_summary(turns) for conv_id, turns in chats.items()}


def test_long_conversation_spills_and_crosses_batches(monkeypatch):
    """Beyond one batch and the memory limit, the repair is that of its repeating part."""
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    turns = pd.DataFrame({"conv_id": "7", "turn": range(30_000), "no_turn": False,
                          "role": ["user", "assistant", "assistant"] * 10_000, "text": "Line.", "fault": None})
    frames = [turns[i:i + 7_000].astype({"fault": object}) for i in range(0, 30_000, 7_000)]
    edits = pd.concat(conversations._repair(iter(frames)))
    # The cheapest repair puts an empty user turn before every third turn.
    assert "".join(edit[0].upper() for edit in edits["edit"]) == "KKIK" * 10_000
    assert list(edits["role"]) == ["user", "assistant"] * 20_000
    assert list(edits["place"]) == list(range(40_000))


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert summaries(spark, {}) == {} and conversations.repair_conversations(turns).count() == 0
