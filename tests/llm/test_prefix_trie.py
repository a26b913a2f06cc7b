"""The prefix trie of made-up conversations, against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from skyfold.llm import prefix_trie as P

FORM = "conv_id long, turn long, role string, text string, node string"


def plain(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    rows = []
    for node, own in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) > len(x) for y in below[x]) for x in below[node])
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("shard,turns", [(4096, 1 << 18), (3, 1 << 18), (50, 7)])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard, turns):
    """Few different turns, so that openings are shared widely; one long conversation, many equal ones."""
    monkeypatch.setattr(P, "SHARD", shard)
    monkeypatch.setattr(P, "SHARD_TURNS", turns)
    pick = random.Random(shard)
    talk = {i * 7: [(pick.choice(["user", "bot"]), pick.choice(["", "é", "hello", "ok 🎉"])) for _ in range(pick.randint(0, 5))] for i in range(60)}
    talk |= {1000 + i: [("user", "same"), ("bot", "again")] for i in range(40)}
    talk[999] = [("user", "x" * (i % 3)) for i in range(1500 if shard == 4096 else 20)]
    if shard == 4096:
        talk[999] = talk[999][:150]
    rows = [(c, n, *turn, "x") for c, own in talk.items() for n, turn in enumerate(own)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, FORM).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talk], "conv_id long")
    assert found(P.prefix_trie(frame, ids)) == plain(talk)


def test_odd_rows(spark):
    rows = [(1, 2, "a", "late"), (1, None, None, None), (2, 0, "", ""), (2, 1, "a", "late"), (3, 0, "a", "x"), (3, 0, "a", "x"), (None, 0, "a", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talk = {1: [("", ""), ("a", "late")], 2: [("", ""), ("a", "late")], 3: [("a", "x"), ("a", "x")]}
    assert found(P.prefix_trie(frame)) == plain(talk)
    assert P.prefix_trie(frame.limit(0)).count() == 0
    assert found(P.prefix_trie(frame.limit(0), frame.select("conv_id"))) == plain({1: [], 2: [], 3: []})


def test_a_role_is_not_part_of_the_text(spark):
    frame = spark.createDataFrame([(1, 0, "ab", "c"), (2, 0, "a", "bc")], "conv_id long, turn long, role string, text string")
    assert P.prefix_trie(frame).count() == 3
