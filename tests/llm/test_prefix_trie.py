import hashlib
import random

import numpy as np
import pytest

from pricelab.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def by_hand(convs):
    """Every node, from all beginnings of all conversations in a dictionary."""
    members = {}
    for i, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def compare(spark, convs, parts=4):
    rows = [(i, k, *turn) for i, turns in convs.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(parts)
    ids = spark.createDataFrame([(i,) for i in convs], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(convs)


@pytest.mark.parametrize("bits", [0, 1, 3, 14])
def test_random_conversations_equal_a_plain_version(spark, bits, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_BITS", bits)
    draw = random.Random(bits)
    # Made up for the test: few texts, so that many beginnings are shared.
    convs = {draw.randrange(10**6): [("user", draw.choice(["a", "ü", ""])) for _ in range(draw.randrange(6))] for _ in range(60)}
    convs |= {10**7 + i: [("user", "a"), ("bot", "same")] for i in range(40)}
    compare(spark, convs)


def test_shards_that_end_inside_one_long_path(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_BITS", 1)
    compare(spark, {i: [("user", "x")] * (i % 9) for i in range(30)})
    compare(spark, {3: [("user", "x")] * 300, 2: [("user", "x")] * 299 + [("user", "y")]})


def test_odd_rows(spark):
    # Made up for the test: missing fields, repeated rows, rows without a conversation.
    rows = [(1, None, None, "first"), (1, 1, "user", None), (2, 5, "", "first"), (2, 6, "user", ""), (None, 1, "user", "lost"), (3, 1, "u", "t"), (3, 1, "u", "t")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 AS depth", "'x' AS node")
    got = prefix_trie.prefix_trie(df).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == by_hand({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("u", "t")] * 2})
    assert prefix_trie.prefix_trie(df.limit(0)).collect() == []


def test_first_below_and_range_minimum():
    draw = np.random.default_rng(1)
    values = np.append(draw.integers(0, 50, 5000), -1)
    start, limit = draw.integers(0, 5001, 3000), draw.integers(0, 50, 3000)
    assert prefix_trie.first_below(values, start, limit).tolist() == [s + int(np.argmax(values[s:] < m)) for s, m in zip(start, limit)]
    stop = np.minimum(start + 1 + draw.integers(0, 5000, 3000), 5001)
    assert prefix_trie.range_minimum(values, start, stop).tolist() == [values[a:b].min() for a, b in zip(start, stop)]
