"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Rows are partitioned by conversation and sorted by turn, so a task streams through one conversation after another.
It carries the state of a dynamic programme from one Arrow batch to the next: for each role that the repaired turns
may end with, the cost of the cheapest edits.  What leads back along those edits takes four bytes a turn.  These
bytes and the turns themselves go to a temporary file of the task once a conversation outgrows SPILL_BYTES.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPILL_BYTES = 1 << 24  # text or pointers of one conversation that stay in memory
BATCH_ROWS = 4096
BATCH_CHARS = 1 << 22
SPACES = " \t\n\x0b\x0c\r"

ENDS = ("", "s", "u", "a")  # what the repaired turns end with so far: nothing, a system, user or assistant turn
NEXT = (2, 2, 3, 2)  # the end after an inserted or renamed turn
ROLES = {2: "user", 3: "assistant"}
DELETE, KEEP, RENAME = range(3)
LETTERS = "DKR"
EDITS = ("delete", "keep", "rerole")
REPAIRED = ("conv_id string, place long, turn long, role string, text string, edit string, fault string,"
            " role_before string")


@lru_cache(maxsize=100_000)
def _advance(costs: tuple, order: tuple, initial: str, fault: str | None) -> tuple:
    """One turn of the dynamic programme.

    costs has the extra cost of each end over the cheapest (None: can't be reached), order the ranks of their edit
    strings.  Returns the new costs and order, the cost that all share, and per end the source, inserts and edit.
    Edit strings of one turn count never start each other, because inserts are put before the turn that they serve.
    """
    best: list[tuple | None] = [None] * 4
    for source in range(4):
        if costs[source] is None:
            continue
        choices = [(source, 3, 0, DELETE)]
        if fault not in ("blank", "duplicate"):
            extra, end = int(fault == "truncated"), source
            for inserts in range(3):
                kept = ENDS.index(initial) if initial in ENDS[1:] else None
                if kept == 1 and end == 0 or kept in (2, 3) and NEXT[end] == kept:
                    choices.append((kept, extra + 2 * inserts, inserts, KEEP))
                choices.append((NEXT[end], extra + 2 * inserts + 2, inserts, RENAME))
                end = NEXT[end]
        for end, cost, inserts, edit in choices:
            found = costs[source] + cost, order[source], "I" * inserts + LETTERS[edit], source, inserts, edit
            if best[end] is None or found < best[end]:
                best[end] = found
    least = min(x[0] for x in best if x)
    ranks = {key: i for i, key in enumerate(sorted({x[1:3] for x in best if x}))}
    return (tuple(x and x[0] - least for x in best), tuple(ranks[x[1:3]] if x else 0 for x in best), least,
            bytes(x[3] | x[4] << 2 | x[5] << 4 if x else 0 for x in best))


class _Conversation:
    """The turns of one conversation so far, and the way back along the cheapest edits."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.turns = conv_id, 0
        self.costs, self.order = (0, None, None, None), (0, 0, 0, 0)
        self.rows = tempfile.SpooledTemporaryFile(SPILL_BYTES)
        self.back = tempfile.SpooledTemporaryFile(SPILL_BYTES)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.costs, self.order, _, back = _advance(self.costs, self.order, role[:1], fault)
        self.back.write(back)
        pickle.dump((turn, role, text, fault), self.rows)
        self.turns += 1

    def _path(self) -> tuple[bytearray, int]:
        """The source, inserts and edit of every turn on the cheapest way, and the inserts after the last turn."""
        last = [(self.costs[end] + 2 * inserts, self.order[end], "I" * inserts, end, inserts)
                for end, inserts in ((0, 0), (1, 2), (2, 1), (3, 0)) if self.costs[end] is not None]
        *_, end, inserts = min(last)
        path = bytearray(self.turns)
        upto = self.turns
        while upto:
            first = max(0, upto - (1 << 16))
            self.back.seek(4 * first)
            block = self.back.read(4 * (upto - first))
            for place in range(upto - first - 1, -1, -1):
                path[first + place] = block[4 * place + end]
                end = block[4 * place + end] & 3
            upto = first
        return path, inserts

    def repaired(self) -> Iterator[tuple]:
        """All turns in order with their edits, inserted ones included."""
        path, inserts = self._path()
        self.rows.seek(0)
        place = end = 0

        def insert():
            nonlocal end, place
            end, place = NEXT[end], place + 1
            return self.conv_id, place - 1, None, ROLES[end], "", "insert", None, None

        for step in path:
            turn, role, text, fault = pickle.load(self.rows)
            for _ in range(step >> 2 & 3):
                yield insert()
            edit, now = step >> 4, role
            if edit == RENAME:
                end = NEXT[end]
                now = ROLES[end]
            elif edit == KEEP:
                end = ENDS.index(role[:1])
            yield self.conv_id, place, turn, now, text, EDITS[edit], fault, role
            place += 1
        for _ in range(inserts):
            yield insert()
        self.rows.close()
        self.back.close()


def _frames(rows: Iterator[tuple], columns: list[str], text_at: int | None = None) -> Iterator[pd.DataFrame]:
    """Rows in data frames of bounded size; whole numbers stay exact beside nulls."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at]) if text_at is not None else 0
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns, dtype=object)


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        now = None
        for frame in frames:
            for conv_id, turn, no_turn, role, text, fault in zip(*(frame[c].tolist() for c in frame.columns)):
                if now is None or now.conv_id != conv_id:
                    if now:
                        yield from now.repaired()
                    now = _Conversation(conv_id)
                now.add(None if no_turn else turn, role, text, fault)
        if now:
            yield from now.repaired()

    return _frames(rows(), [c.split()[0] for c in REPAIRED.split(", ")], text_at=4)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that makes its conversation well-formed at the least total cost.

    Reads conv_id, turn, role and text.  A turn's fault is the first that holds: `blank` (nothing but white space),
    `duplicate` (role and text occurred earlier in the conversation) or `truncated` (the text doesn't end in . ! or ?).
    Blank and duplicate turns are deleted (cost 3).  Others may be kept (0), get the role user or assistant (2) or be
    deleted (3); a truncated turn that stays costs 1 more.  Empty turns may be inserted (2).  Of equally cheap edits,
    the string of their initials that comes first is chosen.  A role counts by its first letter.

    Returns conv_id, place (from 0), turn, role, text, edit, fault and role_before.  Rows of a conversation follow each
    other in order, those to delete included; inserted ones have no turn and no role_before.  A null turn comes first,
    and equal turns are ordered by role and text.  Null roles and texts count as one space, and a null conv_id as a
    conversation of its own.  Other columns are left out.  An empty table gives an empty result.
    """
    kind = turns.schema["conv_id"].dataType
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    # All steps below need a conversation's rows together, so this is the only shuffle.
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(earlier) > 1).withColumn("fault", F.when(
        ending == "", "blank").when(F.col("seen"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated"))
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    return rows.select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.isnull("turn").alias("no_turn"), "role",
                       "text", "fault").mapInPandas(_repair, REPAIRED).withColumn("conv_id", F.col("conv_id").cast(kind))


def _summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def rows():
        conv_id = counts = None
        for frame in frames:
            for row in zip(*(frame[c].tolist() for c in frame.columns)):
                if counts is None or row[0] != conv_id:
                    if counts is not None:
                        yield conv_id, *result()
                    conv_id, counts = row[0], dict.fromkeys(columns[1:7], 0)
                    audit, digest, kept = bytearray(), hashlib.sha256(), False
                    low = high = before = None
                    distinct = 0

                    def result():
                        gaps = high - low + 1 - distinct if distinct else 0
                        return gaps, *(counts[c] for c in columns[2:7]), audit.decode(), digest.hexdigest()

                _, turn, role, text, edit, fault, role_before = row
                audit += edit[:1].upper().encode()
                counts["cost"] += {"keep": 0, "delete": 3}.get(edit, 2) + (fault == "truncated" and edit != "delete")
                if edit != "delete":
                    digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                    kept = True
                if edit == "insert":
                    continue
                if fault:
                    counts[fault] += 1
                if before is not None and before[:1] + role_before[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                before = role_before
                if turn is not None:
                    turn = int(turn)
                    distinct += turn != high
                    low, high = turn if low is None else low, turn
        if counts is not None:
            yield conv_id, *result()

    return _frames(rows(), columns)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what repair_conversations returned; its order of rows must be unchanged.

    gaps is the number of turn numbers missing between the first and the last.  blank, duplicate and truncated count
    turns by fault, illegal the neighbours before the repair whose roles can't follow each other.  cost is that of all
    edits, audit their initials, and repaired_sha256 the hash of the repaired `role:text` lines.
    """
    kind = repaired.schema["conv_id"].dataType
    rows = repaired.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("string").alias("turn"),
                           "role", "text", "edit", "fault", "role_before")
    return rows.mapInPandas(_summarise, "conv_id string, gaps long, blank long, duplicate long, truncated long,"
                            " illegal long, cost long, audit string, repaired_sha256 string").withColumn(
        "conv_id", F.col("conv_id").cast(kind))
