"""The conversation trie against one built with dictionaries. All turns are made up for the tests."""

import hashlib
import random

from vitalframe.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id in sorted(conversations):
        path = tuple(conversations[conv_id])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    children: dict[tuple, int] = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def trie(spark, conversations, extra=()):
    turns = [(c, i, *turn, "x") for c, path in conversations.items() for i, turn in enumerate(path)]
    random.Random(3).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame([*turns, *extra], SCHEMA), ids).collect()
    return sorted((tuple(r) for r in found), key=lambda r: r[:2])


def test_shared_openings_and_copies(spark):
    draw = random.Random(5)
    pool = [("user", "Hallo, wie geht's?"), ("assistant", "Gut, danke. Ünd dir?"), ("user", ""), ("", "ok")]
    conversations = {i * 7: [draw.choice(pool) for _ in range(draw.randrange(6))] for i in range(300)}
    conversations |= {10_000 + i: [("user", "one question"), ("assistant", "asked by many")] for i in range(200)}
    conversations[5] = [("user", f"turn {i}") for i in range(500)]
    assert trie(spark, conversations) == expected(conversations)


def test_sketch_without_room_changes_nothing(spark, monkeypatch):
    conversations = {i: [("user", str(i % 9)), ("assistant", str(i % 27))] for i in range(60)}
    monkeypatch.setattr(conversation_trie, "CELLS", 8)
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 3)
    monkeypatch.setattr(conversation_trie, "HOT_SHARE", 0.2)
    assert trie(spark, conversations) == expected(conversations)


def test_missing_values(spark):
    turns = [(1, None, None, None, "x"), (1, 1, "user", "a", "x"), (2, 0, "", "", "x"), (2, 1, "user", "a", "x"), (None, 0, "", "", "x")]
    found = conversation_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in found) == [(1, 0, 3), (1, 1, 3), (1, 2, 2)]


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
