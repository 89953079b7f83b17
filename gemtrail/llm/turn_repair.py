"""Repair of conversations whose turns are lost, repeated, blank, cut off or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits are found by depth-first branch
and bound. Bounds on the cost of the remaining rows are computed from the end.
They are exact, so the search goes straight to a repair that proves to be optimal,
in time and memory that grow with the conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

KEEP, RENAME, DELETE, INSERT = "KRDI"  # the letters of an audit
COST = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1  # what a row that stops in mid-sentence costs if it stays

ROLES = {"s": "system", "u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)  # the speaker before the next turn
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DUE = ["u", "u", "a", "u"]  # whose turn it is after each speaker
ENDS = (START, ASSISTANT)
ORDERLY = {"su", "ua", "au"}

SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROWS_AT_ONCE = 1_000

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string, repaired array<struct<role:string,text:string>>"
)


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, said before, or stopping in mid-sentence."""
    found, seen = [], set()
    for row in rows:
        text = row[1].rstrip(SPACE)
        fault = BLANK if not text else DUPLICATE if row in seen else None if text[-1] in ".!?" else TRUNCATED
        found.append(fault)
        seen.add(row)
    return found


def _moves(letter: str, fault: str | None, before: int) -> Iterator[tuple[str, str, int]]:
    """(edit, speaker's letter, cost) of everything that can be done with the next row."""
    yield DELETE, "", COST[DELETE]
    if fault in (BLANK, DUPLICATE):
        return
    extra = UNFINISHED if fault == TRUNCATED else 0
    if letter == DUE[before] or (letter == "s" and before == START):
        yield KEEP, letter, COST[KEEP] + extra
    yield RENAME, DUE[before], COST[RENAME] + extra


def _with_inserts(least: list[int]) -> tuple[int, ...]:
    """Least costs per speaker before, if turns may also be inserted here."""
    insert = COST[INSERT]
    user = min(least[USER], insert + least[ASSISTANT])
    assistant = min(least[ASSISTANT], insert + least[USER])
    return min(least[START], insert + user), min(least[SYSTEM], insert + user), user, assistant


def bounds(letters: list[str], found: list[str | None]) -> list[tuple[int, ...]]:
    """Least cost of repairing the rows from each position on, per speaker before it."""
    never = 1 << 60
    costs = [_with_inserts([0 if before in ENDS else never for before in range(4)])]
    for letter, fault in zip(reversed(letters), reversed(found)):
        after = costs[-1]
        least = [min(cost + after[AFTER.get(to, before)] for _, to, cost in _moves(letter, fault, before)) for before in range(4)]
        costs.append(_with_inserts(least))
    return costs[::-1]


def cheapest_edits(letters: list[str], found: list[str | None]) -> tuple[int, list[tuple[str, str]]]:
    """(cost, edits) of the best repair; each edit is (edit, speaker's letter), and ties go to the least audit in ASCII.

    Edits are tried in ASCII order, so whatever is reached again at no lower
    cost has the greater audit and is dropped.
    """
    left = bounds(letters, found)
    incumbent, best = left[0][START] + 1, None  # some repair costs less than this
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        at, before, cost, path = stack.pop()
        if cost + left[at][before] >= incumbent or reached.get((at, before), incumbent) <= cost:
            continue
        reached[at, before] = cost
        if at == len(letters) and before in ENDS:
            incumbent, best = cost, path
            continue
        options = [(INSERT, DUE[before], COST[INSERT], at)]
        if at < len(letters):
            options += [(edit, to, price, at + 1) for edit, to, price in _moves(letters[at], found[at], before)]
        for edit, to, price, then in sorted(options, reverse=True):
            stack.append((then, AFTER.get(to, before), cost + price, (path, edit, to)))
    edits = []
    while best:
        best, edit, to = best
        edits.append((edit, to))
    return incumbent, edits[::-1]


def repair(conv_id: int | None, turns: list[tuple[int | None, str, str]]) -> dict[str, object]:
    """The report on one conversation, given as (turn, role, text) in order."""
    rows = [(role, text) for _, role, text in turns]
    letters, found = [role[:1] for role, _ in rows], faults(rows)
    cost, edits = cheapest_edits(letters, found)
    repaired, source = [], iter(rows)
    for edit, to in edits:
        role, text = ("", "") if edit == INSERT else next(source)
        if edit != DELETE:
            repaired.append((role if edit == KEEP else ROLES[to], text))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode())
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in ORDERLY for a, b in zip(letters, letters[1:])),
        "cost": cost,
        "audit": "".join(edit for edit, _ in edits),
        "repaired_sha256": digest.hexdigest(),
        "repaired": [{"role": role, "text": text} for role, text in repaired],
    }


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")],
        ("audit", pa.string()), ("repaired_sha256", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ])
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done = []
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        done.append(repair(conv_id, [row[1:] for row in turns]))
        if len(done) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the repaired turns.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns are taken by number, nulls first, and by role and text where
    numbers repeat. A null role or text counts as one space: no speaker, no text.
    Rows without a conv_id form one conversation. gaps counts missing numbers
    between the first and the last turn; blank, duplicate and truncated count rows by their
    first fault; illegal counts neighbours that cannot follow each other. A
    row can be kept, given to the speaker who is due (2) or deleted (3, the only way with
    blank rows and repeats), and turns without text can be inserted (2); a truncated row that stays costs 1.
    """
    text = [f"coalesce({name}, ' ') as {name}" for name in ("role", "text")]
    rows = conversations.selectExpr("cast(conv_id as bigint) as conv_id", "cast(turn as bigint) as turn", *text)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair_sorted, REPORT)
