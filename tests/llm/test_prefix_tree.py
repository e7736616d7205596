"""The tree of shared openings, held against one built conversation by conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventlens.llm import prefix_tree
from eventlens.llm.prefix_tree import conversation_turns, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [a for a in below if not any(len(b) > len(a) and b[: len(a)] == a for b in below)]
        nodes.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below), len(leaves),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return nodes


def found(conversations) -> list[tuple]:
    return [tuple(row) for row in prefix_nodes(conversations).collect()]


@pytest.mark.parametrize("characters_per_range", [16_000_000, 700, 90])
def test_nodes_equal_a_tree_built_one_by_one(spark, monkeypatch, characters_per_range):
    """Also where the conversations are dealt over many ranges, with edges inside conversations that many share."""
    monkeypatch.setattr(prefix_tree, "_RANGE", characters_per_range)
    draw = random.Random(7)
    conversations = {}
    for conv_id in range(220):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["", "yes", "no", "Größe", "made up " * 3])) for _ in range(draw.choice([0, 1, 2, 3, 4, 9]))]
        conversations[conv_id * 700] = [("user", "hello")] * 6 if conv_id % 3 == 0 else turns
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    some = conversation_turns(spark.createDataFrame(rows, SCHEMA))
    without = spark.createDataFrame([(c, []) for c, turns in conversations.items() if not turns], some.schema)
    nodes = found(some.unionByName(without))
    assert set(nodes) == expected(conversations)
    assert len(nodes) == len(set(nodes)) or len(nodes) == len(expected(conversations))


def test_order_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (2, 0, "", "a"), (2, 1, "user", None), (None, 0, "user", "lost")]
    turns = {1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")]}
    assert set(found(conversation_turns(spark.createDataFrame(rows, SCHEMA)))) == expected(turns)


def test_no_conversations(spark):
    assert found(conversation_turns(spark.createDataFrame([], SCHEMA))) == []


def test_a_very_long_conversation(spark):
    rows = [(c, i, "user", str(i % 50)) for c, n in ((1, 5_000), (2, 4_000), (3, 4_000)) for i in range(n)]
    nodes = {(n[0], n[1]): n for n in found(conversation_turns(spark.createDataFrame(rows, SCHEMA)))}
    assert len(nodes) == 5_001
    assert nodes[1, 4_000][3:6] == (3, 1, 1) and nodes[1, 4_001][3:7] == (1, 1, 1, 0)
    assert nodes[1, 0][6] == 2 * sum(len(str(i % 50)) for i in range(4_000))
