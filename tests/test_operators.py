"""Worked examples and properties of the strata, grid, ordering and reshape operators."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalis.operators.ordering import number_rows
from vitalis.operators.profile import profile_columns
from vitalis.operators.reshape import pivot_filled, pivot_multi_measure, unpivot_measures
from vitalis.operators.strata import (
    complete_strata, declared_grid, labelled_subtotals, observed_grid, sum_skip_null, sum_strict, sum_strict_where,
)


def test_strict_and_skipping_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None)], "k string, v long")
    got = {r.k: (r.s, r.z) for r in df.groupBy("k").agg(sum_strict("v").alias("s"), sum_skip_null("v").alias("z")).collect()}
    assert got == {"a": (None, 1), "b": (None, 0)}


def test_strict_conditional_sum(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 3), ("b", None, 1), ("c", "y", 4)], "k string, c string, n long")
    got = {r.k: r.s for r in df.groupBy("k").agg(sum_strict_where(F.col("c") == "x", "n").alias("s")).collect()}
    assert got == {"a": 2, "b": None, "c": 0}


def test_subtotals_include_unknowns_before_they_are_dropped(spark):
    # One province and cause. Band 1: 3 male, 2 female, 1 unknown sex. Unspecified age: 4 male.
    rows = [("P", "b1", "Varones", 3), ("P", "b1", "Mujeres", 2), ("P", "b1", "desconocido", 1), ("P", "sin", "Varones", 4)]
    df = spark.createDataFrame(rows, "p string, e string, s string, n long")
    out = labelled_subtotals(df, ["p"], {"s": "Ambos", "e": "Todas"}, [F.sum("n").alias("n")])
    got = {(r.e, r.s): r.n for r in out.collect()}
    assert got[("b1", "Varones")] == 3 and got[("b1", "Mujeres")] == 2 and got[("b1", "Ambos")] == 6
    assert got[("Todas", "Varones")] == 7 and got[("Todas", "Mujeres")] == 2 and got[("Todas", "Ambos")] == 10


def test_a_real_null_is_not_a_subtotal(spark):
    df = spark.createDataFrame([("P", None, 5), ("P", "x", 1)], "p string, s string, n long")
    out = labelled_subtotals(df, ["p"], {"s": "Ambos"}, [F.sum("n").alias("n")])
    got = sorted((r.s or "<null>", r.n) for r in out.collect())
    assert got == [("<null>", 5), ("Ambos", 6), ("x", 1)]


def test_observed_grid_crosses_values_nulls_included(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "x string, y int")
    grid = observed_grid(df, ["x", "y"])
    assert sorted((r.x, r.y if r.y is not None else -1) for r in grid.collect()) == [("a", -1), ("a", 1), ("b", -1), ("b", 1)]


def test_complete_strata_fills_only_missing_cells(spark):
    grid = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    facts = spark.createDataFrame([("a", None), (None, 3)], "k string, n long")
    got = sorted((r.k or "<null>", r.n) for r in complete_strata(grid, facts, ["k"], {"n": 0}).collect())
    assert got == [("<null>", 3), ("a", None), ("b", 0)]


def test_declared_grid_size(spark):
    keys = spark.createDataFrame([(2023,), (2024,)], "anio int")
    grid = declared_grid(keys, {"w": F.sequence(F.lit(1), F.lit(52)), "b": F.array(F.lit("x"), F.lit("y"))})
    assert grid.count() == 2 * 52 * 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=40))
def test_number_rows_is_a_dense_total_order(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "k string, v int, id int").repartition(3)
    numbered = number_rows(df, [F.col("k").asc_nulls_last(), F.col("v"), F.col("id")]).collect()
    assert sorted(r.orden for r in numbered) == list(range(1, len(rows) + 1))
    ordered = [(r.k is None, r.k or "", r.v, r.id) for r in sorted(numbered, key=lambda r: r.orden)]
    assert ordered == sorted(ordered)


def test_unpivot_keeps_nulls_and_numbers_measures(spark):
    df = spark.createDataFrame([("c", 1, None)], "id string, m1 long, m2 long")
    got = sorted((r.variable, r.value, r.o) for r in unpivot_measures(df, ["id"], ["m1", "m2"], ordinal="o").collect())
    assert got == [("m1", 1, 1), ("m2", None, 2)]


def test_pivots(spark):
    df = spark.createDataFrame([("e1", "CE", 2), ("e1", "TUM", 3), ("e2", "CE", 1)], "e string, c string, n long")
    wide = {r.e: (r.CE, r.CV, r.TUM) for r in pivot_filled(df, ["e"], "c", "n", ["CE", "CV", "TUM"]).collect()}
    assert wide == {"e1": (2, 0, 3), "e2": (1, 0, 0)}
    m = df.withColumn("r", F.col("n") * 10)
    multi = pivot_multi_measure(m, ["e"], "c", ["CE", "TUM"], ["n", "r"])
    assert multi.columns == ["e", "n_CE", "r_CE", "n_TUM", "r_TUM"]


def test_profile_counts_every_value_exactly(spark):
    # Made-up rows for the test: two spellings of one event and a null.
    df = spark.createDataFrame([("Dengue", 1), ("dengue ", 1), (None, 2), ("Dengue", 2)], "ev string, n int")
    got = {(r.columna, r.valor): (r.tipo, r.filas) for r in profile_columns(df, "t").collect()}
    assert got[("ev", "Dengue")] == ("string", 2) and got[("ev", "dengue ")] == ("string", 1)
    assert got[("ev", None)] == ("string", 1) and got[("n", "1")] == ("int", 2)


def test_transpose_crosstab_keeps_band_order(spark):
    from vitalis.operators.reshape import transpose_crosstab

    df = spark.createDataFrame([("Covid", 1, None, 3), ("Externas", 4, 5, 6)], "c string, b1 long, b2 long, b3 long")
    out = transpose_crosstab(df, "c", ["b1", "b2", "b3"], "banda", labels=["Covid", "Externas"]).orderBy("ordinal")
    assert [tuple(r) for r in out.collect()] == [(1, "b1", 1, 4), (2, "b2", None, 5), (3, "b3", 3, 6)]
