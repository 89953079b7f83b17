"""The prefix trie against plain dictionaries, cut into many shards. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gemtrail.llm import prefix_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            members[tuple(chat[:depth])].append(i)
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        totals[path] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + saved)
    rows = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(chats[i]) == len(path))
        rows.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children[path]), *totals[path],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_nodes", [trie.SHARD_NODES, 40])
def test_trie_matches_plain_dictionaries(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(trie, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(trie, "ID_BLOCK", 16)
    draw = random.Random(6)
    chats = {draw.randrange(9_000): [(draw.choice(["user", ""]), draw.choice(["a", "bé", ""])) for _ in range(draw.randrange(7))] for _ in range(150)}
    hello = [("system", "hello"), ("user", "hi")]
    chats |= {10_000 + i: hello for i in range(90)}  # copies of one conversation
    chats |= {20_000 + i: [*hello, ("user", str(i)), ("assistant", "x" * i)] for i in range(60)}  # one very common beginning
    chats[30_000] = [("user", str(i)) for i in range(70)]  # one long conversation
    rows = [(i, 2 * t, role or None, text or None, "x") for i, chat in chats.items() for t, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], COLUMNS)
    everyone = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    assert {tuple(r) for r in trie.prefix_trie(turns, everyone).collect()} == plain_trie(chats)


def test_turns_without_a_number_come_first_and_no_rows_give_no_trie(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, "user", "c", ""), (1, 0, "user", "a", ""), (2, 0, "user", "c", "")]
    turns = spark.createDataFrame(rows, COLUMNS)
    assert {tuple(r) for r in trie.prefix_trie(turns).collect()} == plain_trie({1: [("user", "c"), ("user", "a"), ("user", "b")], 2: [("user", "c")]})
    assert trie.prefix_trie(turns.limit(0)).count() == 0
