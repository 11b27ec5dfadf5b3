import hashlib
import random
from collections import defaultdict

import pytest

from reviewlens.llm.prefix_trie import conversation_paths, conversation_tree, shared_beginnings


def plain_tree(conversations):
    """Row of every distinct beginning, found by listing them all."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        words = len(node[-1][1].split()) if node else 0
        parts = [below(c) for c in children[node]]
        return (sum(p[0] for p in parts) or 1, (len(members[node]) - 1) * words + sum(p[1] for p in parts))

    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        leaves, saved = below(node)
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                     leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed, n):
    """Made-up chats over few texts, so that many begin alike; some are copies, some have no turn."""
    rng = random.Random(seed)
    turns = [("user", "hello there"), ("user", ""), ("bot", "a b  c"), ("bot", "hello there"), ("", "x\ty")]
    return {c: [rng.choice(turns[:rng.randint(1, 5)]) for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 9]))] for c in range(n)}


def frames(spark, conversations):
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return (spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(3),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


@pytest.mark.parametrize("seed,n,task_turns", [(1, 60, 100_000), (2, 150, 40), (3, 150, 12), (4, 1, 100)])
def test_tree_equals_the_list_of_all_beginnings(spark, seed, n, task_turns, monkeypatch):
    conversations = made_up(seed, n)
    monkeypatch.setattr("reviewlens.llm.prefix_trie.TASK_TURNS", task_turns)
    got = shared_beginnings(*frames(spark, conversations))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_tree(conversations)


def test_long_conversations_and_many_copies(spark):
    long = [("user", str(i)) for i in range(3000)]
    conversations = {1: long, 2: long[:2999], 3: [*long[:1500], ("bot", "other words")]} | {c: long[:2] for c in range(10, 400)}
    paths = conversation_paths(*frames(spark, conversations))
    rows = conversation_tree(paths, 2000).collect()
    assert len(rows) == 3002
    by_depth = defaultdict(list)
    for r in rows:
        by_depth[r.depth].append((r.conversation, r.parent, r.conversations, r.children, r.leaves))
    assert by_depth[0] == [(1, None, 393, 1, 2)] and by_depth[2] == [(1, 1, 393, 1, 2)]
    assert by_depth[3] == [(1, 1, 3, 1, 2)] and by_depth[1500] == [(1, 1, 3, 2, 2)]
    assert sorted(by_depth[1501]) == [(1, 1, 2, 1, 1), (3, 1, 1, 0, 1)] and by_depth[3000] == [(1, 1, 1, 0, 1)]


def test_odd_rows(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost"), (5, None, None, None), (5, 1, "user", "a"), (5, 1, "user", "a")],
                                  "conv_id long, turn int, role string, text string")
    rows = shared_beginnings(turns).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in rows) == [(d, 5, 1, 0) for d in range(4)]
    assert shared_beginnings(turns.where("false")).count() == 0
