"""Conversation repair against a plain search over all edits, and on odd rows. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from gemtrail.llm.turn_repair import cheapest_edits, faults, repair_conversations


def plain_repair(rows) -> tuple[int, str, str]:
    """(cost, audit, repaired) by trying edits in order of cost, then audit, over whole role strings."""
    seen_before = [row in rows[:i] for i, row in enumerate(rows)]
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, kept = heapq.heappop(queue)
        if (at, roles) in done:
            continue
        done.add((at, roles))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(kept)
        if len(roles) > len(rows) + 3:
            continue
        for letter, name in (("u", "user"), ("a", "assistant")):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + letter, (*kept, f"{name}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, kept))
            if text.strip() and not seen_before[at]:
                extra = int(text.strip()[-1] not in ".!?")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "-"), (*kept, f"{role}:{text}")))
                for letter, name in (("u", "user"), ("a", "assistant")):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + letter, (*kept, f"{name}:{text}")))


def made_up(draw: random.Random) -> list[tuple[str, str]]:
    return [(draw.choice(["system", "user", "user", "assistant", "assistant", " "]), draw.choice(["a.", "b!", "c", "d?", " \n", "", "e. "]))
            for _ in range(draw.randrange(6))]


def test_repairs_match_a_search_over_all_edits(spark):
    draw = random.Random(4)
    chats = {i: made_up(draw) for i in range(150)}
    rows = [(i, t, role, text, "x") for i, chat in chats.items() for t, (role, text) in enumerate(chat)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert set(got) == {i for i, chat in chats.items() if chat}
    for i, row in got.items():
        cost, audit, repaired = plain_repair(chats[i])
        assert (row.cost, row.audit) == (cost, audit), chats[i]
        assert row.repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
        assert "\n".join(f"{t.role}:{t.text}" for t in row.repaired) == repaired


def test_faults_gaps_and_order(spark):
    rows = [
        (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "user", None), (1, 6, "assistant", "Well"), (1, None, None, "?"),
        (None, None, "user", "a."), (None, None, "assistant", "b."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:8] for r in repair_conversations(frame).collect()}
    # turn 5 has no text and goes, the repeat goes, the speakerless row gets a speaker
    assert got[1] == (2, 1, 1, 1, 3, 10, "DKDDK")
    assert got[None] == (0, 0, 0, 0, 0, 4, "IKKI")


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_a_very_long_conversation_takes_time_in_proportion():
    rows = [("user", f"{i}.") for i in range(60_000)]
    cost, edits = cheapest_edits([role[0] for role, _ in rows], faults(rows))
    assert cost == 60_000 and len(edits) == 60_000
