import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalis.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def whitened(df, **options):
    return whitening.whiten(df.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")), **options).collect()


def test_equals_the_covariance_of_all_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (40, 6)) @ rng.normal(0, 1, (6, 6))
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 30, axis=0)]).astype(np.float32)  # a vector with many copies
    rows = whitened(table(spark, vectors.tolist()), components=4)
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :4] / np.sqrt(variance[:4])
    assert len(rows) == n * 4
    found = np.zeros((n, 4))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-8
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
        assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum(), rel=1e-9)
    signs = np.sign((found * expected).sum(axis=0))
    np.testing.assert_allclose(found, expected * signs, atol=1e-8)


def test_copies_may_count_once(spark):
    vectors = [[0.0, 1.0], [1.0, 0.0], [2.0, 5.0], [4.0, 1.0]]
    once = {(r.vec_id, r.component): abs(r.whitened) for r in whitened(table(spark, vectors))}
    copied = whitened(table(spark, vectors + vectors[:1] * 5), weigh_copies=False)
    assert {r.n for r in copied} == {4}
    assert {(r.vec_id, r.component): pytest.approx(abs(r.whitened)) for r in copied if r.vec_id < 4} == once


def test_odd_vectors(spark):
    """Vectors that aren't finite or have another length are left out; huge entries are bounded."""
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [2.0, 1.0], [5.0, 5.0], None, [nan, 1.0], [inf, 1.0], [1.0, None], [], [1.0], [1e38, -1e38]]
    rows = whitened(table(spark, vectors))
    assert sorted({r.vec_id for r in rows}) == [0, 1, 2, 9]
    assert {r.n for r in rows} == {4}


def test_copies_of_one_vector_and_empty_tables(spark):
    rows = whitened(table(spark, [[1.0, 2.0]] * 3))
    assert len(rows) == 6 and {(r.whitened, r.explained, r.identity_error, r.deviation) for r in rows} == {(None, None, None, 0)}
    assert whitened(table(spark, [None])) == []


def test_clashing_column_names(spark):
    rows = spark.createDataFrame([(1, 7, "a", [1, 2]), (2, 8, "b", [3, 1])], "vec_id long, weight long, n string, x array<int>")
    assert {(r.vec_id, r.weight, r.n) for r in whitening.whiten(rows).collect()} == {(1, 7, 2), (2, 8, 2)}
