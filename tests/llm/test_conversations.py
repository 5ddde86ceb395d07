"""The conversation trie against nested loops over small made-up chats."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from quarry.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, node string, size int"


def trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("subtree", [conversations.SUBTREE, 3])
def test_trie_equals_nested_loops(spark, monkeypatch, subtree):
    monkeypatch.setattr(conversations, "SUBTREE", subtree)
    rng = random.Random(2)
    # One conversation is far longer than the others, and many are equal.
    paths = {c: [(rng.choice("ua"), rng.choice(["hi", "", "é漢🎉", "ok"])) for _ in range(rng.choice([1, 2, 2, 5]))] for c in range(60)}
    paths |= {c: [("u", "hi"), ("a", "ok"), ("u", "bye")] for c in range(100, 140)} | {7: [("u", f"t{i % 3}") for i in range(400)]}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", 1) for c, path in paths.items() for i, (r, t) in enumerate(path)]
    paths |= {500: [], -3: []}
    rows.append((None, 1, "u", "nobody", None, None))
    ids = spark.createDataFrame([(500,), (-3,), (7,), (7,), (None,)], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = conversations.prefix_trie(turns, ids)
    assert sorted(map(tuple, out.collect()), key=str) == trie(paths)


def test_one_conversation_over_several_partitions(spark):
    path = [("u", f"text {i}") for i in range(3000)]
    turns = spark.createDataFrame([(1, i, r, t, "", 0) for i, (r, t) in enumerate(path)]
                                  + [(2, i, r, t, "", 0) for i, (r, t) in enumerate(path[:2000])], SCHEMA)
    nodes = conversations.turn_nodes(turns).groupBy("node").count().collect()
    assert collections.Counter(r["count"] for r in nodes) == {2: 2000, 1: 1000}


def test_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a", "", 0)] * 2, SCHEMA)
    out = sorted(map(tuple, conversations.prefix_trie(turns).collect()), key=str)
    assert out == trie({1: [("u", "a"), ("u", "a")]})
    assert conversations.prefix_trie(turns.limit(0)).count() == 0


def test_queue_spills_and_stays_in_order():
    rng, queue = random.Random(4), conversations.SpillingQueue(room=10)
    items = [(rng.randrange(50), i) for i in range(200)]
    for item in items:
        queue.push(item)
    taken = []
    for upto in range(0, 60, 7):
        some = list(queue.take(upto))
        assert sorted(some) == sorted(i for i in items if i[0] <= upto and i not in taken)
        taken += some
    assert len(taken) == len(items)
