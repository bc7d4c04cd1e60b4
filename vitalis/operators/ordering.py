"""Consecutive row numbers over a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "orden") -> DataFrame:
    """Number rows 1..n in ``order``, keeping the work spread over partitions.

    The rows are range-partitioned and sorted within partitions, so each
    partition holds a contiguous slice of the order. Each row gets its
    position inside its partition; partition sizes (one small row per
    partition) give each partition's offset. The sorted rows are
    checkpointed first so that the positions and the sizes come from the
    same materialised partitioning. ``order`` must be a total order (include
    a unique tie-breaker).
    """
    sorted_ = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    sorted_ = sorted_.checkpoint(eager=True)
    local = sorted_.withColumn("__local", F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33))
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset")
    )
    numbered = local.join(F.broadcast(offsets), "__pid")
    out = numbered.withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("long"))
    return out.drop("__pid", "__pos", "__local", "__offset")
