"""The prefix trie compared with a plain one, also when it is cut into many blocks."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from joinkeep.llm import conversation_trie
from joinkeep.llm.conversation_trie import Minima, prefix_trie, shared_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for k, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(k)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(map(str, sorted(k for k in ids if len(conversations[k]) == len(node))))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(x) == len(m) + 1 and x[:-1] == m for x in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(rng: random.Random, count: int) -> dict[int, list[tuple[str, str]]]:
    """Invented conversations: many copies of one, the others with few different turns."""
    common = [("user", "hello there"), ("assistant", "hi"), ("user", "tell me more please")]
    return {k: list(common) if rng.random() < 0.4 else
            [(rng.choice(("user", "")), rng.choice(("hello there", "hi", "", "a b c"))) for _ in range(rng.randrange(5))]
            for k in rng.sample(range(10 * count), count)}


def rows_of(conversations):
    return [(k, t, role or None, text or None, "x") for k, turns in conversations.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("per_block", [1, 3, 50_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, per_block):
    conversations = made_up(random.Random(per_block), 150)
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    in_blocks = conversation_trie._in_blocks

    def small(batches):
        conversation_trie.BLOCK_CONVERSATIONS = per_block
        return in_blocks(batches)

    monkeypatch.setattr(conversation_trie, "_in_blocks", small)
    got = prefix_trie(turns.repartition(5), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(conversations)


def test_odd_conversations(spark):
    long = [("user", f"turn {k % 7}") for k in range(300)]
    conversations = {1: long, 2: long[:299], 3: long, 4: [("user", "x " * 100_000)]}
    rows = rows_of(conversations) + [(None, 0, "user", "lost", None)]
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr) == plain_trie(conversations)
    same_place = [(5, None, "user", "first", ""), (5, 1, "b", "y", ""), (5, 1, "b", "y", "")]
    got = prefix_trie(spark.createDataFrame(same_place, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie({5: [("user", "first"), ("b", "y"), ("b", "y")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_and_shared_turns():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 6, 37)
    table = Minima(values)
    for start in range(37):
        for least in range(7):
            stop = next((k for k in range(start, 37) if values[k] < least), 37)
            back = next((k for k in range(start, -1, -1) if values[k] < least), -1)
            one = np.array([start]), np.array([least])
            assert table.reach(*one, 1)[0] == stop and table.reach(*one, -1)[0] == back
    digests = [bytes([k]) * 16 for k in range(200)]
    for common in (0, 1, 5, 63, 64, 65, 150, 199):
        a, b = digests[:common] + [b"x" * 16], digests[:common] + [b"y" * 16, b"z" * 16]
        assert shared_turns(b"".join(a), b"".join(b)) == common == shared_turns(b"".join(a[:-1]), b"".join(b))
