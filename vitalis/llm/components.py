"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_least(links: DataFrame, keep_all: bool) -> DataFrame:
    """Link each node's neighbours to the least node among it and them.

    With ``keep_all`` only greater neighbours move (a large star); else
    ``links`` names smaller neighbours only and the node itself moves too (a
    small star). Neither changes which nodes hang together.
    """
    if keep_all:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = links.join(least, "a")
    if keep_all:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, root) for every node of ``links`` (a, b) that isn't itself the least of its component.

    The number of passes grows with the logarithm of the longest path.
    """
    order = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = links.select(*order).where("a <> b").distinct().checkpoint()
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(links)
    while before[0]:
        links = _toward_least(_toward_least(links, keep_all=True), keep_all=False).checkpoint()
        after = mark(links)
        if after == before:
            break
        before = after
    return links.withColumnRenamed("b", "root")
