"""Benchmark items inside documents: MinHash containment search, then exact containment.

A benchmark item is short and a document may be long, so the two are never
similar as wholes. Items are partitioned by size; for each partition a document
is cut into overlapping windows of about the items' size, so that an item lies
whole in one of them and takes up a fair share of it. A window and an item that
agree in one of many MinHash values are candidates. The containment of the
item's shingles in the whole document then decides, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.common import among, mix, read_documents, shingle_hashes, word_hashes

SHINGLE = 5


@dataclass
class SizeGroup:
    """Items whose shingle counts differ by less than a factor of two."""

    largest: int
    # For each hash function, the items' MinHash values in order and the items they belong to.
    values: list[np.ndarray]
    items: list[np.ndarray]


@dataclass
class ItemIndex:
    ids: list
    shingles: list[np.ndarray]
    groups: list[SizeGroup]
    salts: np.ndarray
    # The shingles that are some item's minimum, in order, and a table that is true at their leading bits.
    minima: np.ndarray
    leading: np.ndarray


def index_items(items: list[tuple[object, str | None]], functions: int = 48) -> ItemIndex:
    """An index of (id, text) items; texts without a word are left out, as nothing contains them."""
    salts = mix(np.arange(1, functions + 1, dtype=np.uint64))
    kept = [(i, s) for i, t in items if len(s := np.unique(shingle_hashes(word_hashes(t or ""), SHINGLE)))]
    by_size: dict[int, list[int]] = {}
    for k, (_, shingles) in enumerate(kept):
        by_size.setdefault(len(shingles).bit_length(), []).append(k)
    bits = max(16, (len(kept) * functions * 8).bit_length())
    groups, minima = [], [np.empty(0, dtype=np.uint64)]
    for members in by_size.values():
        owners, values, order = np.array(members), [], []
        for salt in salts:
            hashed = [mix(kept[k][1] ^ salt) for k in members]
            least = np.array([x.min() for x in hashed], dtype=np.uint64)
            minima.append(np.array([kept[k][1][x.argmin()] for k, x in zip(members, hashed)], dtype=np.uint64))
            by_value = np.argsort(least, kind="stable")
            values.append(least[by_value])
            order.append(owners[by_value])
        groups.append(SizeGroup(max(len(kept[k][1]) for k in members), values, order))
    least, leading = np.unique(np.concatenate(minima)), np.zeros(1 << bits, dtype=bool)
    leading[least >> np.uint64(64 - bits)] = True
    return ItemIndex([i for i, _ in kept], [s for _, s in kept], groups, salts, least, leading)


def candidates(shingles: np.ndarray, index: ItemIndex) -> set[int]:
    """Items that share a MinHash value with a window of the document's shingles, in text order.

    A window can only share one if it holds the shingle that is the item's
    minimum, so documents without any such shingle need no windows.
    """
    found: set[int] = set()
    likely = shingles[index.leading[shingles >> np.uint64(65 - len(index.leading).bit_length())]]
    if not among(likely, index.minima).any():
        return found
    for salt, at in zip(index.salts, range(len(index.salts))):
        hashed = mix(shingles ^ salt)
        for group in index.groups:
            # Windows of two blocks, one block apart, hold any run of one block's length.
            blocks = np.minimum.reduceat(hashed, np.arange(0, len(hashed), group.largest))
            windows = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
            values = group.values[at]
            first = np.searchsorted(values, windows, side="left")
            hit = first[first < len(values)]
            hit = hit[values[hit] == windows[first < len(values)]]
            for k in np.unique(hit):
                end = np.searchsorted(values, values[k], side="right")
                found.update(group.items[at][k:end].tolist())
    return found


def contained(text: str | None, index: ItemIndex, least: float = 0.75) -> list[tuple[object, float]]:
    """(item id, share of its shingles in the text) of each item with a share of at least ``least``."""
    shingles = shingle_hashes(word_hashes(text or ""), SHINGLE)
    if not len(shingles):
        return []
    near = candidates(shingles, index)
    own = np.unique(shingles) if near else shingles
    shares = [(k, among(index.shingles[k], own).mean()) for k in sorted(near)]
    return [(index.ids[k], float(share)) for k, share in shares if share >= least]


def matchers(benchmark: DataFrame, least: float, block: int) -> Iterator[Column]:
    """For each block of the benchmark, a column with the items that ``text`` contains.

    The benchmark is a query set that all documents are held against. At most
    about ``block`` items at a time go to the executors.
    """
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    blocks = -(-items.count() // block)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        held = spark.sparkContext.broadcast(index_items([(r["item_id"], r["text"]) for r in part.collect()]))
        yield matcher(held, kind, least)(F.col("text"))


def matcher(held: Broadcast, item_kind: str, least: float):
    """A column function from a text to the items of one index that it contains."""

    @F.pandas_udf(f"array<struct<item_id: {item_kind}, containment: double>>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([
                [{"item_id": i, "containment": c} for i, c in contained(t, held.value, least)] for t in part
            ], dtype=object)

    return found


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, block: int = 50_000) -> DataFrame:
    """(doc_id, item_id, containment) of every benchmark item that a document contains.

    An item of fewer than five words is one shingle, the whole item, and is
    found only in a text that equals it. Null and empty texts match nothing;
    a repeated document gives its pairs again.
    """
    rows = docs.select("doc_id", "text")
    found = [rows.select("doc_id", F.inline(x)) for x in matchers(benchmark, least, block)]
    none = rows.limit(0).join(benchmark.select("item_id").limit(0)).withColumn("containment", F.lit(0.0))
    return reduce(DataFrame.union, found) if found else none


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item; the others keep all columns."""
    for found in matchers(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), least=0.75, block=50_000):
        docs = docs.where(F.size(found) == 0)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
