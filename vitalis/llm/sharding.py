"""Shards of nearly equal size that keep equal texts together.

Equal texts form a group that no shard boundary may cut. Groups are laid out in
hash order and the line is cut into contiguous shards: a binary search finds the
smallest capacity that still suffices, checked by filling shards greedily.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vitalis.llm.common import read_documents
from vitalis.session import ensure_checkpoint_dir


def fill(sizes: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Ends of the shards when each takes as many sizes as fit; None if ``shards`` don't suffice."""
    total, ends, at = np.cumsum(sizes), [], 0
    while at < len(sizes):
        if len(ends) == shards:
            return None
        at = int(np.searchsorted(total, (total[at - 1] if at else 0) + capacity, side="right"))
        ends.append(at)
    return ends


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all sizes."""
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if fill(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def partition(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each size: the largest shard is as small as whole sizes allow.

    A size above the fair share of what is left gets a shard of its own, else
    it would set the capacity for all; the others are cut as one ordered line.
    """
    out = np.zeros(len(sizes), dtype=np.int64)
    rest = np.ones(len(sizes), dtype=bool)
    shard = 0
    for at in np.argsort(-sizes, kind="stable")[: shards - 1]:
        if sizes[at] * (shards - shard) <= sizes[rest].sum():
            break
        out[at], rest[at], shard = shard, False, shard + 1
    if rest.any():
        left = sizes[rest]
        ends = fill(left, smallest_capacity(left, shards - shard), shards - shard)
        out[rest] = shard + np.searchsorted(ends, np.arange(len(left)), side="right")
    return out


def shard_of(cell: Column, cells: np.ndarray, shards: np.ndarray) -> Column:
    """The shard of a cell as one expression: a step per run of cells with the same shard."""
    ends = np.flatnonzero(np.append(shards[1:] != shards[:-1], True))
    out = F.lit(int(shards[ends[-1]]))
    for e in ends[-2::-1]:
        out = F.when(cell <= int(cells[e]), int(shards[e])).otherwise(out)
    return out


def shard_documents(docs: DataFrame, shards: int = 24, cell_bits: int = 18) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, ... in each shard) of every row.

    A row's size is the UTF-8 bytes of its text plus 8; a null text has no
    bytes, and null texts are one group, like empty ones. Groups are weighed in
    ``2 ** cell_bits`` hash ranges, so what the Spark driver holds is bounded
    and shards are equal to within a range or the largest group. An empty table
    gives no rows. Columns other than doc_id and text are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - cell_bits).alias("cell"),
    ).checkpoint()
    weights = rows.groupBy("cell").agg(F.sum("size").alias("size")).toPandas().sort_values("cell")
    if weights.empty:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    cells, sizes = weights["cell"].to_numpy(), weights["size"].to_numpy()
    # A partition of the written rows is a bounded piece, whatever keys are frequent:
    # rows are numbered in it, and the pieces' counts give where each one starts.
    placed = rows.withColumns({
        "shard": shard_of(F.col("cell"), cells, partition(sizes, shards)).cast("int"),
        "piece": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    })
    starts = placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "start", F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("place")) - 1
    return placed.withColumn("inside", inside).join(starts, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).cast("long").alias("slot")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return shard_documents(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
