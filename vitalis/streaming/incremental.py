"""Exactly-once incremental tables fed by a Structured Streaming file source.

The stream tracks which files were processed (in its checkpoint) and hands
each micro-batch to ``foreachBatch``. A micro-batch:

1. removes exact repeats within the batch and, in the same grouping, rows
   already landed by earlier batches (only the years the batch touches are
   read, by partition pruning);
2. lands its new rows under ``rows/batch=<id>``, overwriting, so a replay of
   the same batch after a failure lands the same rows again, not twice;
3. aggregates the new rows to the table's keys and merges that delta into
   the table, rewriting only the touched year partitions. Every partition
   records the last batch it absorbed, so a replayed batch whose delta is
   already in a partition is skipped for it.

State lives in files under the shared folder, not in executor memory, so a
lost executor only costs a task retry and a restart resumes from the
checkpoint without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vitalis.operators.strata import broadcast_if, dealt_out, distinct_rows, null_safe_keys, small_side

BATCH_COL = "__batch"


def try_read(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """Read Parquet at ``path``, or None when nothing was written there yet. Other errors are raised."""
    try:
        reader = spark.read
        if base_path:
            reader = reader.option("basePath", base_path)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; before anything was written there, an empty one with ``schema``."""
    found = try_read(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def land_new_rows(spark: SparkSession, batch: DataFrame, rows_root: str, batch_id: int,
                  partition: str = "anio", narrow_by: Sequence[str] = ("archivo",)) -> DataFrame:
    """Land the batch's rows not seen in earlier batches; return them (read back).

    Exact repeats agree on every column, so earlier rows are only read from the
    batch's years (a batch has few, and they prune the partitions) and compared
    when they share its values of ``narrow_by`` (such as the release file). A
    batch of known rows only lands nothing and gives an empty result.
    """
    columns = batch.columns
    prior = try_read(spark, rows_root)
    if prior is None:
        rows = distinct_rows(batch)
    else:
        keys = [partition, *[c for c in narrow_by if c in columns]]
        seen_keys = batch.select(*keys).distinct().checkpoint(eager=True)
        years = [r[0] for r in seen_keys.select(partition).distinct().collect()]
        same_year = F.col(partition).isin([y for y in years if y is not None])
        prior = (prior.filter((F.col("batch") < batch_id) & (same_year | F.col(partition).isNull() if None in years else same_year))
                 .join(F.broadcast(seen_keys), null_safe_keys_plain(prior, seen_keys, keys), "left_semi")
                 .select(*columns))
        # One grouping removes both kinds of repeats, so a task holds its share of the rows only.
        known = batch.withColumn("__known", F.lit(False)).unionByName(prior.withColumn("__known", F.lit(True)))
        rows = dealt_out(known, columns).groupBy(*columns).agg(F.max("__known").alias("__known")).filter(~F.col("__known"))
    target = f"{rows_root}/batch={batch_id}"
    rows.select(*columns).write.mode("overwrite").partitionBy(partition).parquet(target)
    return spark.read.schema(batch.schema).parquet(target).select(*columns)


def null_safe_keys_plain(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def merge_delta(spark: SparkSession, table_path: str, delta: DataFrame, keys: Sequence[str],
                combine: dict[str, Callable[[Column, Column], Column]], batch_id: int,
                partition: str = "anio") -> None:
    """Merge an aggregated delta into a table partitioned by ``partition``.

    ``combine[c](old, new)`` gives the merged value of column ``c``; a key
    present on one side only keeps that side's values. Partitions that
    already absorbed this batch are left alone. The table meets the delta
    only through anti and inner joins, and new keys are found among the
    delta alone; when the delta is small enough to broadcast (checked by
    counting it) the table's partitions are scanned, not shuffled.
    """
    values = list(combine)
    delta = delta.checkpoint(eager=True)  # read several times below
    current = try_read(spark, table_path)
    if current is None:
        merged = delta.select(*keys, *values).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    else:
        years = delta.select(partition).distinct()
        touched = current.join(F.broadcast(years), partition, "left_semi")
        done = (touched.groupBy(partition).agg(F.max(BATCH_COL).alias("__last"))
                .filter(F.col("__last") >= batch_id).select(partition))
        pending, small = small_side(delta.join(F.broadcast(done), partition, "left_anti").select(*keys, *values))
        hint = broadcast_if(small)
        old = touched.join(F.broadcast(pending.select(partition).distinct()), partition, "left_semi").alias("__o")
        on = null_safe_keys("__o", "__d", keys)
        untouched = old.join(hint(pending).alias("__d"), on, "left_anti").select(*keys, *values)
        hit = old.join(hint(pending).alias("__d"), on, "inner")
        combined = hit.select(
            *[F.col(f"__o.{k}").alias(k) for k in keys],
            *[fn(F.col(f"__o.{c}"), F.col(f"__d.{c}")).alias(c) for c, fn in combine.items()],
        )
        # Keys are unique on both sides, so the matched keys are bounded like the delta.
        hit_keys = hint(hit.select(*[F.col(f"__o.{k}").alias(k) for k in keys]))
        fresh = pending.alias("__d").join(hit_keys.alias("__h"), null_safe_keys("__d", "__h", keys), "left_anti")
        merged = (untouched.unionByName(combined).unionByName(fresh.select(*keys, *values))
                  .withColumn(BATCH_COL, F.lit(batch_id).cast("long")))
    merged = merged.select(*keys, *values, BATCH_COL).checkpoint(eager=True)
    if merged.isEmpty():
        return
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table_path))


def add_nullable(old: Column, new: Column) -> Column:
    """Sum where a null means 'nothing yet': null only when both sides are null."""
    return F.when(old.isNull() & new.isNull(), F.lit(None)).otherwise(F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0)))


def run_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str,
                    process: Callable[[DataFrame, int], None], max_files_per_trigger: int = 1,
                    fmt: str = "parquet") -> None:
    """Process every file that has arrived in ``source_dir`` once, then stop.

    Files are taken oldest first; progress is kept in ``checkpoint`` so a
    later call resumes with the files that arrived since.
    """
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .load(source_dir))
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
