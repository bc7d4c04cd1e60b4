"""Texts whose five-word shingles overlap: an exact Jaccard join and its groups.

Two texts link when their shingle sets have a Jaccard similarity of at least
0.75. The join finds every group of linked texts without comparing all pairs:

1. Texts with equal sets are one item, known by a fingerprint of the set.
2. Linked sets share shingles among the first third or so of each, in hash
   order. Only items with enough of those shingles in common with others go on,
   and each keeps its rarest ones, so a passage that many texts quote doesn't
   bring them together.
3. Items that share a shingle are compared in tiles of similar size. Hashed
   bitmaps bound the overlap of a pair from above, and only pairs that can reach
   the threshold have their sets intersected.
4. A large group of edited copies would give nearly all its pairs. So in the
   first rounds each item is verified with its nearest item of another group
   only, and the groups found are put together. The last round takes all pairs
   that still lie between different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.common import mix, read_documents, shingle_set, short_lived_shuffles, slices
from vitalis.llm.components import components
from vitalis.operators.strata import broadcast_if, small_side
from vitalis.session import ensure_checkpoint_dir, work_dir

BITS = 1024
# Postings that one task sorts at a time, members of one tile, and rows of tiles that one call compares.
PACK_ROWS, TILE_ROWS, CALL_ROWS = 1_000_000, 4_000, 50_000


def least_shared(size: int | np.ndarray) -> int | np.ndarray:
    """How many of its leading shingles a set of this size shares at least with any set that it links to."""
    return (3 * size + 3) // 4 // 10 + 1


def leading(shingles: np.ndarray) -> np.ndarray:
    """The first shingles in hash order: linked sets share at least ``least_shared`` of them."""
    size = len(shingles)
    return shingles[: size - (3 * size + 3) // 4 + size // 10 + 1]


def fingerprint(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(shingles ^ np.uint64(len(shingles)))).astype(np.int64)) if len(shingles) else 0


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit per hash value, flipped by each shingle that has it: sets differ in at least as many shingles as bits."""
    odd = np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def with_key(docs: DataFrame) -> DataFrame:
    """Texts with a key that equal rows share, also where doc_id is null or repeated."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles and the set's fingerprint (item) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row_key": batch["row_key"],
                "n_shingles": [len(s) for s in sets], "item": [fingerprint(s) for s in sets],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_key(docs).mapInPandas(run, f"doc_id {kind}, row_key long, n_shingles long, item long")


def shared_shingles(docs: DataFrame, packs: int) -> DataFrame:
    """(item, size, shingle) for the leading shingles that another item has too.

    Postings travel packed by hash range. A batch sends each shingle once to its
    range; where several items of the batch have it, it is known to be shared
    and all but that one posting skip the search, so that a very frequent
    shingle never gathers in one task.
    """
    kind = np.dtype([("shingle", "u8"), ("item", "i8"), ("size", "i4")])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spread = 0
        for batch in chain.from_iterable(map(slices, batches)):
            sets = {fingerprint(s): s for t in batch["text"] if len(s := shingle_set(t))}
            if not sets:
                continue
            first = [leading(s) for s in sets.values()]
            lengths = [len(x) for x in first]
            rows = np.empty(sum(lengths), dtype=kind)
            rows["shingle"] = np.concatenate(first)
            rows["item"] = np.repeat(np.array(list(sets), dtype=np.int64), lengths)
            rows["size"] = np.repeat([len(s) for s in sets.values()], lengths)
            rows = rows[np.argsort(rows["shingle"], kind="stable")]
            new = np.append(True, rows["shingle"][1:] != rows["shingle"][:-1])
            shared = ~new | ~np.append(new[1:], True)
            home = (rows["shingle"] >> np.uint64(32)) * np.uint64(packs) >> np.uint64(32)
            ends = np.searchsorted(home[new], np.arange(packs + 1))
            search, known = rows[new], rows[shared]
            out = [(k, False, search[a:b].tobytes()) for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            if len(known):
                spread += 1
                out.append(((int(known["item"][0]) + spread) % packs, True, known.tobytes()))
            yield pd.DataFrame(out, columns=["pack", "known", "rows"])

    def search(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(batch["rows"]), dtype=kind)
        if not key[1]:
            rows = rows[np.lexsort((rows["item"], rows["shingle"]))]
            new = np.append(True, rows["shingle"][1:] != rows["shingle"][:-1])
            start = np.flatnonzero(new)
            several = np.minimum.reduceat(rows["item"], start) != np.maximum.reduceat(rows["item"], start)
            rows = rows[np.repeat(several, np.diff(np.append(start, len(rows))))]
        return pd.DataFrame({"item": rows["item"], "size": rows["size"], "shingle": rows["shingle"].astype(np.int64)})

    packed = docs.select("text").mapInPandas(pack, "pack int, known boolean, rows binary")
    return packed.groupBy("pack", "known").applyInPandas(search, "item long, size int, shingle long").distinct()


def rare_lists(shared: DataFrame) -> DataFrame:
    """(shingle, item, size) of the items that may link, each in the lists of its rarest shingles only."""
    frequency = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    size = F.col("size")
    least = F.floor(F.ceil(size * 3 / 4) / 10).cast("int")  # one less than least_shared
    return (
        shared.join(frequency, "shingle")
        .groupBy("item", "size")
        .agg(F.sort_array(F.collect_list(F.struct("items", "shingle"))).alias("rare"))
        .where(F.size("rare") > least)
        .select("item", "size", F.explode(F.slice("rare", F.lit(1), F.size("rare") - least)["shingle"]).alias("shingle"))
    )


def distinct_lists(lists: DataFrame) -> DataFrame:
    """``lists`` without those that have the same items as another one; copies share dozens of shingles."""
    total = F.sum(F.xxhash64("item").cast("decimal(38,0)"))
    members = lists.groupBy("shingle").agg(total.alias("members"), F.count(F.lit(1)).alias("items")).where("items > 1")
    kept = members.groupBy("members", "items").agg(F.min("shingle").alias("shingle")).select("shingle")
    return lists.join(kept, "shingle")


def item_sets(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(item, size, bits, shingles) of the texts with the given row keys, one for each item."""
    rows, small = small_side(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {fingerprint(s): s for t in batch["text"] if len(s := shingle_set(t))}
            yield pd.DataFrame({
                "item": list(sets), "size": [len(s) for s in sets.values()],
                "bits": [bitmap(s) for s in sets.values()],
                "shingles": [s.astype(np.int64) for s in sets.values()],
            })

    chosen = with_key(docs).join(broadcast_if(small)(rows), "row_key", "left_semi")
    return chosen.mapInPandas(run, "item long, size int, bits array<long>, shingles array<long>").dropDuplicates(["item"])


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of at least 0.75."""
    a, b = sets.select(F.col("item").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("item").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    near = pairs.join(a, "a").join(b, "b")
    return near.where(common * 100 >= (F.size("x") + F.size("y") - common) * 75).select("a", "b")


def tile_pairs(lists: DataFrame, bits: DataFrame, nearest: bool, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Pairs of different groups in one list that sizes and bitmaps allow to link; with ``nearest`` one for each item.

    A tile has the items of one list and size band, and as guests those of the
    band below. A band of more than ``tile_rows`` items is cut into cells, and
    each pair of cells is a tile, so no task grows with a frequent shingle.
    """
    mixed = lists.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("items")
    ).where("low <> high").select("shingle", "items").checkpoint()
    # Linked sizes differ by a factor of 4/3 at most, so their bands are the same or neighbours.
    band = F.floor(F.log(1.34, F.col("size").cast("double"))).cast("int")
    cells = F.ceil(F.col("items") / tile_rows).cast("int")
    cell = F.pmod(F.xxhash64("item"), F.col("cells")).cast("int")
    placed = (
        lists.join(mixed, "shingle").join(bits, "item")
        .select("shingle", "item", "group", "size", "bits", cells.alias("cells"), band.alias("own"))
        .withColumn("cell", cell)
        .withColumn("band", F.explode(F.array(F.col("own"), F.col("own") + 1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("shingle", "band", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"),
                "item", "group", "size", "bits", "cell", (F.col("own") < F.col("band")).alias("guest"))
    )

    tiles = ["shingle", "band", "low", "high"]
    # One call takes many small tiles; an item goes to two bands, and there to a tile for each cell.
    calls = max(1, (mixed.agg(F.sum(F.col("items") * cells * 2)).first()[0] or 0) // CALL_ROWS)
    return placed.groupBy(F.pmod(F.xxhash64(*tiles), F.lit(calls))).applyInPandas(
        lambda rows: compare_tiles(rows, tiles, nearest), "a long, b long").distinct()


def compare_tiles(rows: pd.DataFrame, tiles: list[str], nearest: bool) -> pd.DataFrame:
    """The pairs (a, b) of items in one tile, but of different groups, that sizes and bitmaps allow to link.

    With ``nearest`` each item has only the pair with the later item of its tile that it differs least from.
    """
    rows = rows.sort_values(tiles)
    item, group, size, guest, cell, low, high = (
        rows[c].to_numpy() for c in ("item", "group", "size", "guest", "cell", "low", "high"))
    bits = np.stack(rows["bits"].to_list()).view(np.uint64)  # numpy counts the bits of absolute values
    start = np.flatnonzero(np.append(True, (rows[tiles].to_numpy()[1:] != rows[tiles].to_numpy()[:-1]).any(axis=1)))
    found = [np.empty((0, 2), dtype=np.int64)]
    for first, end in zip(start, np.append(start[1:], len(rows))):
        if (group[first:end] == group[first]).all():
            continue
        block = max(1, 65_536 // (end - first))
        for at in range(first, end, block):
            i, j = np.arange(at, min(at + block, end))[:, None], np.arange(at, end)[None, :]
            near = ((j > i) & (group[i] != group[j]) & ~(guest[i] & guest[j]) & ((low[i] == high[i]) | (cell[i] != cell[j]))
                    & (np.minimum(size[i], size[j]) * 4 >= np.maximum(size[i], size[j]) * 3))
            i, j = (x + at for x in np.nonzero(near))
            differing = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
            # |A and B| <= (|A| + |B| - differing) / 2, and links need 7 |A and B| >= 3 (|A| + |B|).
            near = (size[i] + size[j] - differing) * 7 >= (size[i] + size[j]) * 6
            i, j, differing = i[near], j[near], differing[near]
            if nearest:
                order = np.lexsort((j, differing, i))
                i, j = i[order], j[order]
                first = np.append(True, i[1:] != i[:-1])[: len(i)]
                i, j = i[first], j[first]
            a, b = item[i], item[j]
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def group_near_copies(docs: DataFrame, nearest_rounds: int = 2) -> DataFrame:
    """doc_id, row_key, n_shingles and component_id of every row.

    component_id is the smallest doc_id among the texts that links reach, the
    row's own included. A text of fewer than five words is one shingle; null
    and empty texts, and those of white space, have none and stay alone.
    Repeated rows are in one group. Other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with short_lived_shuffles(spark):
        rows = measure(docs).checkpoint()
        # About a third of a set leads, and a pack is sorted by one task.
        total = rows.agg(F.sum("n_shingles")).first()[0] or 0
        packs = max(1, -(-total // (3 * PACK_ROWS)), spark.sparkContext.defaultParallelism)
        lists = distinct_lists(rare_lists(shared_shingles(docs, int(packs)).checkpoint()).checkpoint()).checkpoint()
        first_rows = rows.where("n_shingles > 0").groupBy("item").agg(F.min("row_key").alias("row_key"))
        folder = work_dir(spark, "near-copies", fresh=True)
        item_sets(docs, first_rows.join(lists.select("item").distinct(), "item", "left_semi").select("row_key")).write.parquet(folder)
        sets = spark.read.parquet(folder)

        links, roots = None, None
        for turn in range(nearest_rounds + 1):
            grouped = lists.withColumn("group", F.col("item")) if roots is None else lists.join(
                roots.withColumnRenamed("a", "item"), "item", "left").withColumn("group", F.coalesce("root", "item")).drop("root")
            pairs = tile_pairs(grouped, sets.select("item", "bits"), nearest=turn < nearest_rounds)
            new = verified(pairs, sets).checkpoint()
            links = new if links is None else links.union(new)
            roots = components(links)

        grouped = rows.join(roots.withColumnRenamed("a", "item"), "item", "left").withColumn(
            "group", F.coalesce("root", "item"))
        least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
        return grouped.join(least, "group", "left").select(
            "doc_id", "row_key", "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return group_near_copies(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, with all its columns.

    Documents without words link with nothing and stay. Of rows that repeat
    both doc_id and text one stays.
    """
    rows = group_near_copies(docs).where("n_shingles > 0").checkpoint()
    extra = rows.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("row_key").distinct()
    again = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("row_key").count().where("count > 1")
    key = F.xxhash64("doc_id", "text")

    def without(docs: DataFrame, rows: DataFrame, how: str = "left_anti") -> DataFrame:
        rows, small = small_side(rows.select("row_key"))
        return docs.join(broadcast_if(small)(rows), key == rows["row_key"], how)

    kept = without(docs, extra)
    if again.isEmpty():
        return kept
    return without(kept, again).union(without(kept, again, "left_semi").dropDuplicates(["doc_id", "text"]))
