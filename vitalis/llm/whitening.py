"""Whitening of embeddings: uncorrelated components of equal variance.

Embedding tables hold many copies, and the copies weigh in the covariance. So
equal vectors are grouped first and carry how many rows have them: the
covariance is a product of matrices over the distinct vectors with these counts
as weights, each distinct vector is whitened once, and the rows get their
components back by a join on the vector.

Vectors are taken as whole numbers, so that "equal" has one meaning and sums are
exact. The Spark driver holds matrices of dimension by dimension, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.session import work_dir

STEPS, OFFSET = 64, 1_000_000
# Entries beyond this count as this: products with the number of rows stay in 64 bits.
LARGEST = 2**31 - 1 - OFFSET
# Components whose variance is below this part of the greatest are rounding errors and can't be scaled to one.
LEAST_VARIANCE = 1e-10
# A vector with more than a thousandth of all rows is joined by broadcast; there are fewer than a thousand of these.
HEAVY = 1000
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(vector: Column) -> Column:
    """A vector's entries in steps of 1/64, counted from -1,000,000; null if the vector or an entry isn't finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: (step(c) + OFFSET).cast("int")))


def summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` gives for a batch of vectors and their weights."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(np.stack(batch[column]), batch["weight"].to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"sums": [total.ravel()]})

    sums = vectors.select(column, "weight").mapInPandas(run, f"sums array<{kind}>")
    rows = sums.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The values less their mean; for whole numbers the difference is exact before it is divided."""
    return (values * n - sums) / n


def covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    product = lambda values, weight: (centred(values, n, sums) * weight[:, None]).T @ centred(values, n, sums)
    return summed(vectors, column, product, "double").reshape(len(sums), len(sums)) / n


def whiten(rows: DataFrame, components: int = 32, weigh_copies: bool = True) -> DataFrame:
    """Whiten the vectors in column ``x`` (arrays of whole numbers); one row for each of them and component.

    The mean and the covariance are those of all rows, or with ``weigh_copies``
    off those of the distinct vectors; n is their number. To the other columns
    come component (from 1, by falling variance), n, deviation (the sum over the
    dimensions of (n*x - S)^2 with S the sums of the fit; null beyond 64 bits),
    whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened values is from the
    identity at most).

    Null vectors are left out, and so are those of another length than most rows
    have. Components without variance, as of a single vector or of copies only,
    have a null ``whitened``. Equal rows stay repeated; no rows give none.
    Columns with a result's name are replaced.
    """
    spark, results = rows.sparkSession, dict(field.split() for field in RESULT.split(", "))
    own = [c for c in rows.columns if c not in ("x", *results)]
    rows = rows.select(F.struct(*own).alias("own"), "x").where("x is not null")
    folder = work_dir(spark, "whitening", fresh=True)
    rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct").withColumn("weight", F.col("copies") if weigh_copies else F.lit(1))
    usual = distinct.groupBy(F.size("x").alias("length")).agg(
        F.sum("copies").alias("rows"), F.sum("weight").alias("n")).orderBy(F.desc("rows"), F.desc("length")).first()
    if usual is None:
        return rows.select("own.*", *[F.lit(None).cast(kind).alias(name) for name, kind in results.items()])
    n, distinct = usual.n, distinct.where(F.size("x") == usual.length)

    sums = summed(distinct, "x", lambda x, weight: weight @ x.astype(np.int64), "long")
    variance, axes = np.linalg.eigh(covariance(distinct, "x", n, sums))
    variance, axes = np.maximum(variance[::-1], 0), axes[:, ::-1]
    explained = (variance / variance.sum())[:components] if variance.sum() else np.full(min(components, len(variance)), np.nan)
    usable = variance[:components] > LEAST_VARIANCE * variance[0]
    scale = axes[:, :components][:, usable] / np.sqrt(variance[:components][usable])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            far = np.stack(batch["x"]).astype(np.int64) * n - sums
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 - 2.0**53
            yield pd.DataFrame({
                "x": batch["x"], "copies": batch["copies"], "weight": batch["weight"],
                "deviation": pd.Series((far * far).sum(axis=1), index=batch.index).astype("Int64").where(fits),
                "scores": list(far / n @ scale),
            })

    distinct.mapInPandas(run, "x array<int>, copies long, weight long, deviation long, scores array<double>").write.parquet(f"{folder}/whitened")
    white, error = spark.read.parquet(f"{folder}/whitened"), None
    if usable.any():
        means = summed(white, "scores", lambda scores, weight: weight @ scores, "double")
        error = float(np.abs(covariance(white, "scores", n, means) - np.eye(len(means))).max())

    heavy = white.where(F.col("copies") * HEAVY > usual.rows)
    joined = rows.join(F.broadcast(heavy), "x").unionByName(
        rows.join(F.broadcast(heavy.select("x")), "x", "left_anti").join(white.where(F.col("copies") * HEAVY <= usual.rows), "x"))
    shares = F.array(*[F.lit(None if np.isnan(share) else float(share)).cast("double") for share in explained])
    return joined.select("own", "deviation", "scores", F.posexplode(shares).alias("at", "explained")).select(
        "own.*", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.get("scores", F.col("at")).alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 whitened components of every embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whiten(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
