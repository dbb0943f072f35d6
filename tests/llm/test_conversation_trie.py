"""The prefix trie against one built in plain Python, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from regiflow.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node with its totals, by comparing all prefixes."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def as_rows(conversations):
    return [(c, i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("group_size", [1, 4, 256])
def test_trie_equals_plain_one(spark, group_size):
    draw = random.Random(7)
    words = ["", "yes", "no", "perhaps, then", "ä漢"]
    conversations = {i: [(draw.choice(["user", ""]), draw.choice(words)) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for i in range(60)}
    conversations |= {100 + i: conversations[3] for i in range(30)} | {200: [("user", "again")] * 20, 201: [("user", "again")] * 13}
    rows = as_rows(conversations)
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, group_size=group_size).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_order_and_missing_ids(spark):
    rows = [(1, 2, "user", "c", ""), (1, None, "user", "a", ""), (1, 0, "user", "b", ""), (None, 0, "user", "x", ""), (2, 5, "user", "a", ""), (2, 6, "user", "b", "")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_trie({1: [("user", t) for t in "abc"], 2: [("user", t) for t in "ab"]})


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "a", "")] * 3
    assert {r.depth for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == {0, 1, 2, 3}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
