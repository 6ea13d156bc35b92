"""The conversation trie against one built turn by turn. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from ledgerloom.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def expected_trie(conversations):
    members, ends = {(): []}, {}
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            above = node[:-1]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
        for node, ids in members.items()
    }


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_matches_one_built_turn_by_turn(spark, band):
    rng = random.Random(band)
    conversations = {i: [(rng.choice(["user", "bot"]), rng.choice(["hi", "où?", ""])) for _ in range(rng.choice([0, 1, 3, 5]))] for i in range(60)}
    long = [("user", f"line {i}") for i in range(40)]
    conversations |= {100 + i: long[: 40 - i % 3] for i in range(30)} | {7: [("", ""), ("user", "hi")]}
    rows = [(c, at, role, text, 9) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows = [(c, at or None, role or None, text or None, x) for c, at, role, text, x in rows]  # nulls count as first and as empty
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3, None]], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), ids, band).collect()]
    expected = expected_trie(conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none, none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(5,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())]
