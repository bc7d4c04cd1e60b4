import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from vitalis.llm import sharding


def brute_capacity(sizes, shards):
    """The least possible largest run over every way to cut the line."""
    best = sum(sizes)
    for cuts in combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1):
        at = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(at, at[1:])))
    return best


def test_smallest_capacity_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        sizes = rng.integers(1, 30, rng.integers(3, 11))
        for shards in (2, 3):
            assert sharding.smallest_capacity(sizes, shards) == brute_capacity(sizes.tolist(), shards)


def test_a_dominant_group_gets_its_own_shard():
    shards = sharding.partition(np.array([5, 5, 1000, 5, 5]), 3)
    assert shards.tolist() == [1, 1, 0, 2, 2]


def test_equal_texts_stay_together_and_slots_have_no_gaps(documents):
    texts = [f"text {i % 60} " * (i % 7 + 1) for i in range(300)] + ["same"] * 200 + [None, "", None]
    rows = sharding.shard_documents(documents(texts), shards=5).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    where, slots = {}, {}
    for row, text in zip(rows, texts):
        assert row["size"] == len((text or "").encode()) + 8
        assert row.text_crc32 == zlib.crc32((text or "").encode())
        assert where.setdefault(text or "", row.shard) == row.shard
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_repeated_rows_clashing_columns_and_empty_tables(documents):
    docs = documents(["a b", "c"]).withColumns({"shard": F.lit("x"), "size": F.lit(1), "cell": F.lit(2)})
    assert sharding.shard_documents(docs.union(docs)).count() == 4
    assert sharding.shard_documents(docs.limit(0)).count() == 0
