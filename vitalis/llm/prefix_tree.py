"""The tree of conversation openings: which conversations begin with the same turns.

Conversations that share their first turns (a system prompt, an exchange that
was continued in several ways) can be tokenised, cached or trained on once up
to the turn where they part. The tree has one node for each distinct sequence of
first turns, and says how much its sharing saves.

1. Each turn becomes a 16-byte digest, and each conversation the string of its
   digests. Equal conversations are packed together before they are sorted.
2. The strings are sorted over all partitions. In a partition, neighbours are
   joined by edges as deep as their common opening. A union-find takes the edges
   from the deepest up; every merge is a node where conversations part.
3. Openings of a partition's first and last string may go on in the partitions
   beside it. Only these nodes are left open. They are merged over groups of
   neighbouring partitions, round by round, until none is open.

A conversation takes 24 bytes a turn in one row, whatever its texts' lengths.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.operators.strata import broadcast_if, small_side
from vitalis.session import work_dir

DIGEST = 16
# Conversation ids that one row carries, and neighbouring partitions that one task merges.
PACK_IDS, MERGE_BLOCKS = 100_000, 64
NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
OPEN = "block int, first boolean, last boolean, node string, parent string, cost long"


def conversation_strings(turns: DataFrame, conversations: DataFrame | None, cost: Column) -> DataFrame:
    """(conv_id, key, costs): the digests of a conversation's turns in order, and what each turn costs."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.coalesce(cost, F.lit(0)).cast("long").alias("cost"))
    rows = turns.select("conv_id", turn.alias("it"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).alias("it")))
    whole = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list("it")).alias("them"))  # null turns come first
    return whole.select("conv_id", F.unhex(F.array_join("them.digest", "")).alias("key"), F.col("them.cost").alias("costs"))


def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by key and conv_id, with runs of one key put together: (key, costs, conv_id, n, ids)."""
    columns, run = ["key", "costs", "conv_id", "n", "ids"], None
    for batch in batches:
        out = []
        for key, costs, conv in zip(batch["key"], batch["costs"], batch["conv_id"]):
            if run is None or run[0] != key or len(run[3]) == PACK_IDS:
                if run is not None:
                    out.append((*run[:3], len(run[3]), ",".join(run[3])))
                run = (key, costs, conv, [])
            run[3].append(str(conv))
        yield pd.DataFrame(out, columns=columns)
    if run is not None:
        yield pd.DataFrame([(*run[:3], len(run[3]), ",".join(run[3]))], columns=columns)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations have in common."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def opening_names(key: bytes) -> list[str]:
    """A name for each of the conversation's openings, from none of its turns to all."""
    digest, names = hashlib.md5(), [hashlib.md5().hexdigest()]
    for at in range(0, len(key), DIGEST):
        digest.update(key[at : at + DIGEST])
        names.append(digest.hexdigest())
    return names


class Forest:
    """The nodes of the openings of sorted distinct conversations, by union-find.

    Each set of the union-find is the part of the tree found so far over a run of
    neighbours. Its topmost node is kept as numbers at the set's root; nodes are
    put out when the set grows above them. Sets with the first or last
    conversation are open: they count what hangs below them but pass on nothing.
    """

    def __init__(self, keys: list[bytes], costs: list, counts: list[int], convs: list[int], ends: list[str]):
        size = len(keys)
        self.keys, self.costs = keys, costs
        self.up = list(range(size))
        self.depth = [len(k) // DIGEST for k in keys]
        self.count, self.least, self.ends = counts, convs, ends
        self.children, self.leaves, self.saved = [0] * size, [0] * size, [0] * size
        self.below: list[list[int]] = [[] for _ in keys]  # nodes that wait for this parent's conv_id
        self.edge = [0] * size  # 1: has the first conversation, 2: the last one
        self.edge[0] |= 1
        self.edge[-1] |= 2
        self.names = {1: opening_names(keys[0]), 2: opening_names(keys[-1])}
        self.numbers = {c: array("q") for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "cost", "edge")}
        self.texts: dict[str, list] = {"ends": [], "node": [], "parent": []}

    def build(self) -> pd.DataFrame:
        edges = [(shared_turns(a, b), at) for at, (a, b) in enumerate(zip(self.keys, self.keys[1:]))]
        for depth, at in sorted(edges, reverse=True):
            self.merge(self.lift(self.find(at), depth), self.lift(self.find(at + 1), depth))
        top = self.lift(self.find(0), 0)
        self.put(top, 0)
        return pd.DataFrame({**self.numbers, **self.texts})

    def find(self, at: int) -> int:
        while self.up[at] != at:
            self.up[at] = self.up[self.up[at]]
            at = self.up[at]
        return at

    def merge(self, a: int, b: int) -> None:
        """Put two sets together whose topmost nodes are the same opening."""
        if len(self.below[a]) < len(self.below[b]):
            a, b = b, a
        self.up[b] = a
        for values in (self.count, self.children, self.leaves, self.saved):
            values[a] += values[b]
        self.least[a] = min(self.least[a], self.least[b])
        self.ends[a] = self.ends[a] or self.ends[b]
        self.edge[a] |= self.edge[b]
        self.below[a] += self.below[b]
        self.below[b] = []

    def lift(self, at: int, depth: int) -> int:
        """Put out the set's nodes below ``depth``, so that its topmost one is there."""
        while self.depth[at] > depth:
            row = self.put(at, int(self.costs[at][self.depth[at] - 1]))
            self.depth[at] -= 1
            self.below[at], self.ends[at] = [row], None
            self.children[at] = 0 if self.edge[at] else 1
            if self.edge[at]:
                self.leaves[at] = self.saved[at] = 0
        return at

    def put(self, at: int, cost: int) -> int:
        depth, edge = self.depth[at], self.edge[at]
        name = self.names[1 if edge & 1 else 2][depth] if edge else None
        if not edge:
            self.leaves[at] = self.leaves[at] or 1
            self.saved[at] += (self.count[at] - 1) * cost
        for child in self.below[at]:
            self.numbers["parent_conv_id"][child] = self.least[at]
            self.texts["parent"][child] = name
        values = (depth, self.least[at], -1, self.count[at], self.children[at], self.leaves[at], self.saved[at], cost, edge)
        for column, value in zip(self.numbers.values(), values):
            column.append(value)
        for column, value in zip(self.texts.values(), (self.ends[at], name, None)):
            column.append(value)
        return len(self.texts["node"]) - 1


def partition_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one partition of packed conversations, sorted by key and conv_id."""
    keys, costs, counts, convs, ends, digest = [], [], [], [], [], None
    for batch in batches:
        for key, cost, conv, n, ids in zip(*(batch[c] for c in ("key", "costs", "conv_id", "n", "ids"))):
            if keys and keys[-1] == key:
                counts[-1] += n
                digest.update(b"," + ids.encode())
                continue
            if keys:
                ends.append(digest.hexdigest())
            digest = hashlib.sha256(ids.encode())
            for column, value in zip((keys, costs, counts, convs), (key, cost, n, conv)):
                column.append(value)
    if not keys:
        return
    ends.append(digest.hexdigest())
    nodes = Forest(keys, costs, counts, convs, ends).build()
    nodes["block"] = TaskContext.get().partitionId()
    nodes["first"], nodes["last"] = nodes["edge"] % 2 == 1, nodes["edge"] >= 2
    yield nodes.drop(columns="edge")


def merge_blocks(rows: pd.DataFrame, whole: bool) -> pd.DataFrame:
    """Merge the open nodes of neighbouring blocks; with ``whole`` nothing lies beside them and all are closed."""
    low, high = rows["block"].min(), rows["block"].max()
    rows = rows.assign(first=rows["first"] & (rows["block"] == low) & (not whole), last=rows["last"] & (rows["block"] == high) & (not whole))
    merged = rows.groupby("node").agg({
        "depth": "first", "parent": "first", "cost": "first", "ends": "first", "conv_id": "min", "n_convs": "sum",
        "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum", "first": "any", "last": "any",
    }).reset_index()
    nodes = {node["node"]: node for node in merged.sort_values("depth", ascending=False).to_dict("records")}
    for node in nodes.values():
        node["block"], parent = low // MERGE_BLOCKS, nodes.get(node["parent"])
        node["parent_conv_id"] = parent["conv_id"] if parent else -1
        if node["first"] or node["last"]:
            continue
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["cost"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return pd.DataFrame(nodes.values())


def merging(whole: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: merge_blocks(rows, whole)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> DataFrame:
    """The nodes of the tree of openings of a table of turns (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal ones by role and then by
    their texts' hashes, repeated rows staying repeated turns. Null role and text
    are empty. Rows without a conv_id belong to no conversation. ``conversations``
    may name further conversations by conv_id, which are in the root even if
    they have no turn. ``cost`` is what a turn costs, by default its text's bytes.

    One row for each node: conv_id, the smallest among the conversations that
    begin so (members); depth, its number of turns; parent_conv_id, null for the
    root; n_convs, the members; n_children; n_leaves, the childless nodes among
    it and those below it; saved_tokens, what these nodes save when each one's
    last turn is taken once, not once for every member; ends_sha256, the SHA-256
    of the comma-joined ids, in order, of members that end here. Without any
    conversation there are no nodes. Other columns are not read.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "prefix-tree", fresh=True)
    whole = conversation_strings(turns, conversations, F.octet_length("text") if cost is None else cost)
    runs = whole.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(
        packed, "key binary, costs array<long>, conv_id long, n long, ids string")
    runs.repartitionByRange("key").sortWithinPartitions("key", "conv_id").mapInPandas(
        partition_forest, f"{NODE}, {OPEN}").write.parquet(f"{folder}/partitions")

    nodes = spark.read.schema(f"{NODE}, {OPEN}").parquet(f"{folder}/partitions")
    is_open = F.col("first") | F.col("last")
    closed, level = nodes.where(~is_open), nodes.where(is_open)
    blocks, turn, spine = (level.agg(F.max("block")).first()[0] or 0) + 1, 0, None
    while spine is None or blocks > 1:
        path, turn = f"{folder}/round-{turn}", turn + 1
        level.groupBy(F.floor(F.col("block") / MERGE_BLOCKS)).applyInPandas(
            merging(whole=blocks <= MERGE_BLOCKS), f"{NODE}, {OPEN}").write.parquet(path)
        merged = spark.read.schema(f"{NODE}, {OPEN}").parquet(path)
        done, level = merged.where(~is_open), merged.where(is_open)
        spine = done if spine is None else spine.unionByName(done)
        blocks = -(-blocks // MERGE_BLOCKS)

    # Nodes that were closed below an open one learn its smallest member now.
    names, small = small_side(spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("found")))
    return closed.unionByName(spine).join(broadcast_if(small)(names), "parent", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("found", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
