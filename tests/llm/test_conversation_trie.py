"""The conversation trie against a trie built in plain Python. All turns are
made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from treatlift.llm.conversation_trie import conversation_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in subtree if other)
        parents = {other[:-1] for other in members if other}
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(other[:-1] == node for other in members if other), sum(other not in parents for other in subtree), saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return found


SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def test_trie_matches_brute_force(spark):
    rng = random.Random(5)
    conversations = {}
    for conv_id in rng.sample(range(-20, 2000), 150):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40])
        turns = [(rng.choice(["user", "bot"]), rng.choice(["yes", "né", ""])) for _ in range(length)]
        if conversations and rng.random() < 0.7:  # go on from another conversation, or repeat it
            other = rng.choice(list(conversations.values()))
            turns = other[: rng.randint(0, len(other))] + rng.choice([[], turns])
        conversations[conv_id] = turns
    rows = [
        (conv_id, None if at == 0 else 3 * at, role, text or None, "clash")
        for conv_id, turns in conversations.items() for at, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "in no conversation", "clash"))
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, found.collect())) == sorted(expected(conversations), key=lambda row: row[:2])


@pytest.mark.parametrize("rows", [[], [(3, None, None, None, None), (3, None, None, None, None)]])
def test_odd_tables(spark, rows):
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == (expected({3: [("", ""), ("", "")]}) if rows else [])
