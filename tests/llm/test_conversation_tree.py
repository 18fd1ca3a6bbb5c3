"""The tree of conversations against a plain version over dictionaries."""

import hashlib
import random

import pytest

from gridpulse.llm import conversation_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Invented turns over a small vocabulary, so that many conversations start alike; a quarter are copies of one."""
    rng = random.Random(seed)
    one = [("user", "ä"), ("assistant", "bb")]
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "ä", "bb"]))
    return {rng.randrange(10**6): one if rng.random() < 0.25 else [turn() for _ in range(rng.choice([1, 2, 3, 5, 40]))] for _ in range(count)}


@pytest.mark.parametrize(("shard_turns", "count"), [(10**6, 60), (40, 60), (7, 120), (1, 9)])
def test_equals_plain_version(spark, shard_turns, count):
    for seed in range(3):
        conversations = made_up_conversations(seed, count)
        rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
        found = conversation_tree.nodes(conversation_tree.sequences(spark.createDataFrame(rows, TURNS)), shard_turns).collect()
        assert len(found) == len({tuple(r) for r in found})
        assert {tuple(r) for r in found} == plain_nodes(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "late"), (1, 0, None, None), (2, 0, "", ""), (2, 0, "", ""), (None, 0, "user", "nobody's")]
    sequences = conversation_tree.sequences(spark.createDataFrame(rows, TURNS).withColumn("ids", conversation_tree.F.lit("clash")))
    without_turns = spark.createDataFrame([(3, [], [])], sequences.schema)
    found = {tuple(r) for r in conversation_tree.nodes(sequences.union(without_turns)).collect()}
    assert found == plain_nodes({1: [("user", "late"), ("", "")], 2: [("", ""), ("", "")], 3: []})
    assert conversation_tree.nodes(conversation_tree.sequences(spark.createDataFrame([], TURNS))).count() == 0
    assert conversation_tree.nodes(without_turns).collect()[0][:7] == (3, 0, None, 1, 0, 1, 0)
