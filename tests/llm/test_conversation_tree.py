"""The tree of shared openings against one built in plain Python, on made-up chat turns."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from reelframe.llm.conversation_tree import conversation_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node int, parent int, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, who = children.get(node, []), members[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(who) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(node))
        out.append((min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), len(below), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out)


def found(tree) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "", "é" * 9])) for _ in range(rng.randrange(1, 6))] for c in range(60)}
    chats |= {c: [("user", "the same")] * 3 for c in range(100, 130)}  # copies
    chats[200] = [("user", f"step {i}") for i in range(70)]  # a long chain, with a branch within
    chats[201] = [*chats[200][:40], ("user", "leave")]
    chats[-5] = [("a", "b c"), ("a b", "c")]  # role and text keep apart
    return chats


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, i if i else None, r or None, t or None, 1, 2, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return rows


def test_tree_matches_plain_one(spark, conversations):
    docs = spark.createDataFrame([*rows_of(conversations), (None, 1, "user", "of no conversation", 1, 2, "x")], SCHEMA).repartition(4)
    assert found(conversation_tree(docs)) == plain_tree(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    named = spark.createDataFrame([(7,), (3,), (9,)], "conv_id long")
    docs = spark.createDataFrame([(9, 1, "user", "hi", 1, 2, "x"), (9, 2, "user", "hi", 1, 2, "x"), (9, 2, "user", "hi", 1, 2, "x")], SCHEMA)
    assert found(conversation_tree(docs, named)) == plain_tree({3: [], 7: [], 9: [("user", "hi")] * 3})
    assert found(conversation_tree(docs.limit(0), named)) == plain_tree({3: [], 7: [], 9: []})


def test_no_conversation_gives_no_node(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_totals_of_several_trees(spark):
    rng = random.Random(1)
    parent = {i: (None if i < 3 else rng.randrange(max(0, i - 4), i)) for i in range(300)}
    total = dict.fromkeys(parent, 1)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, 1) for i, p in parent.items()], "node long, parent long, size long")
    assert dict(map(tuple, subtree_totals(tree, "size").collect())) == total
