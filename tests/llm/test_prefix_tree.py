import hashlib

import numpy as np
from pyspark.sql import functions as F

from vitalis.llm import prefix_tree

TURN = "conv_id long, turn long, role string, text string"


def brute_nodes(conversations):
    """{opening: the node's numbers} by listing every opening of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {k: [c for c in members if len(c) == len(k) + 1 and c[: len(k)] == k] for k in members}
    out = []
    for node, convs in members.items():
        below = [c for c in members if c[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[c] for c in below), sum((len(members[c]) - 1) * len(c[-1][1].encode()) for c in below if c),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def rows_of(conversations):
    return [(c, at, role, text) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_conversations(seed, size, words="ab"):
    """Invented chats of few different turns, so that many begin alike."""
    rng = np.random.default_rng(seed)
    return {int(c): [("user", "é" * int(k) + words[int(k) % len(words)]) for k in rng.integers(0, 3, rng.integers(1, 7))]
            for c in rng.permutation(size)}


def test_equals_all_openings_listed(spark):
    for seed in range(3):
        chats = made_up_conversations(seed, 120)
        tree = prefix_tree.prefix_tree(spark.createDataFrame(rows_of(chats), TURN).repartition(5))
        assert found(tree) == brute_nodes(chats)


def test_partition_forests_merge_over_several_rounds(spark, monkeypatch):
    """Thirty partitions, merged three at a time; one long chat runs through many of them."""
    monkeypatch.setattr(prefix_tree, "MERGE_BLOCKS", 3)
    monkeypatch.setattr(prefix_tree, "PACK_IDS", 2)
    chats = made_up_conversations(7, 150)
    long = [("user", f"turn {k}") for k in range(40)]
    chats |= {1000 + k: long[: 40 - k % 3] + [("assistant", str(k % 11))] for k in range(60)}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(prefix_tree.prefix_tree(spark.createDataFrame(rows_of(chats), TURN))) == brute_nodes(chats)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_odd_rows(spark):
    """Null turns come first, null texts are empty, repeated rows are turns of their own."""
    rows = [(1, 0, "user", "a"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "a"), (2, 5, "user", "a"),
            (None, 0, "user", "a")]
    chats = {1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a"), ("user", "a")], 9: []}
    turns = spark.createDataFrame(rows, TURN).withColumns({"depth": F.lit("x"), "key": F.lit(1), "node": F.lit(None)})
    ids = spark.createDataFrame([(1,), (9,)], "conv_id long")
    assert found(prefix_tree.prefix_tree(turns, ids)) == brute_nodes(chats)
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def test_very_long_texts_cost_their_bytes(spark):
    text = "é" * 3_000_000
    turns = spark.createDataFrame([(1, 0, "user", text), (2, 0, "user", text)], TURN)
    assert max(r.saved_tokens for r in prefix_tree.prefix_tree(turns).collect()) == 6_000_000
