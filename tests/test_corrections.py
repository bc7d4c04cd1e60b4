"""Manual corrections merged into death strata, worked by hand; the broadcast and shuffle paths agree."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from vitalis.plans import corrections
from vitalis.sources.tables import DEATH_CORRECTIONS, read_table

STRATA = T.StructType([
    T.StructField("anio", T.IntegerType()), T.StructField("provincia", T.StringType()),
    T.StructField("causa", T.StringType()), T.StructField("sexo", T.StringType()),
    T.StructField("grupo_edad", T.StringType()), T.StructField("cantidad", T.LongType()),
    T.StructField("corregido", T.BooleanType()),
])


def at(hour):
    return dt.datetime(2024, 5, 1, hour, tzinfo=dt.timezone.utc)


# Made-up strata and corrections for the test.
STRATA_ROWS = [
    (2021, "06", "I21", "masculino", "01", 5, False),
    (2021, "06", "C50", "femenino", "02", 3, False),
    (2021, None, "A00", "masculino", "03", 2, False),
    (2021, "30", "J18", "femenino", "04", 7, True),
    (2021, "30", "J18", "masculino", "04", 1, False),
]
CORRECTION_ROWS = [
    (1, 2021, "6", "i21 ", "Masculino", "01", "actualizar", 10, at(1)),  # older: superseded
    (2, 2021, "06", "I21", "masculino", "01", "eliminar", None, at(2)),  # same instant, smaller id: superseded
    (3, 2021, " 6", "I21", "MASCULINO", "01", "actualizar", 8, at(2)),  # wins its stratum
    (4, 2021, "06", "C50", "femenino", "02", "eliminar", None, at(1)),
    (5, 2021, None, "A00", "masculino", "03", "actualizar", 9, at(1)),  # null province matches null
    (6, 2021, "2", "X59", "femenino", "05", "actualizar", 4, at(1)),  # stratum not in the table
    (7, 2021, "2", "X60", "femenino", "05", "eliminar", None, at(1)),  # removes nothing
]
MERGED = [
    (2021, "06", "I21", "masculino", "01", 8, True),
    (2021, None, "A00", "masculino", "03", 9, True),
    (2021, "30", "J18", "femenino", "04", 7, True),
    (2021, "30", "J18", "masculino", "04", 1, False),
    (2021, "02", "X59", "femenino", "05", 4, True),
]
AUDIT = [
    (1, "actualizar", "superseded", 5, 8),
    (2, "eliminar", "superseded", 5, 8),
    (3, "actualizar", "applied", 5, 8),
    (4, "eliminar", "applied", 3, None),
    (5, "actualizar", "applied", 2, 9),
    (6, "actualizar", "new", None, 4),
    (7, "eliminar", "new", None, None),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(STRATA_ROWS, STRATA), spark.createDataFrame(CORRECTION_ROWS, DEATH_CORRECTIONS)


def test_latest_correction_sets_removes_or_adds(spark, tables):
    strata, fixes = tables
    assert_same_rows(corrections.apply_corrections(strata, fixes).collect(), MERGED)
    assert_same_rows(corrections.correction_audit_from(strata, fixes).collect(), AUDIT)


def test_shuffle_path_above_the_bound_gives_the_same_rows(spark, tables, monkeypatch):
    strata, fixes = tables
    bounded = corrections.small_side
    monkeypatch.setattr(corrections, "small_side", lambda df: bounded(df, 0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = corrections.apply_corrections(strata, fixes)
        assert "BroadcastHashJoin" not in plan_text(merged)
        assert_same_rows(merged.collect(), MERGED)
        assert_same_rows(corrections.correction_audit_from(strata, fixes).collect(), AUDIT)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_strata_are_not_shuffled_when_corrections_are_few(spark, tables):
    strata, fixes = tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(corrections.apply_corrections(strata, fixes))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_removing_the_only_stratum_of_a_year_empties_it(spark, scratch):
    # Made-up strata: the year 2010 has one, which a correction removes.
    rows = [(2010, "06", "I21", "masculino", "01", 4), (2011, "06", "I21", "masculino", "01", 5)]
    strata = spark.createDataFrame(rows, "anio int, a string, b string, c string, d string, cantidad long").toDF(
        *corrections.STRATUM, "cantidad").withColumn("corregido", F.lit(False))
    corrections.write_strata(spark, f"{scratch}/strata", strata)
    fix = {"correccion_id": 1, "anio": 2010, "jurisdiccion_de_residencia_id": "06", "cie10_causa_id": "I21",
           "sexo": "masculino", "grupo_edad": "01", "accion": "eliminar", "cantidad": None, "corregido_en": None}
    fixes = spark.createDataFrame([tuple(fix[n] for n in DEATH_CORRECTIONS.fieldNames())], DEATH_CORRECTIONS)
    for _ in range(2):
        corrections.merge_corrections(spark, f"{scratch}/strata", fixes)
        left = corrections.read_strata(spark, f"{scratch}/strata").collect()
        assert [(r.anio, r.cantidad, r.corregido) for r in left] == [(2011, 5, False)]


def test_a_merge_that_stops_half_way_leaves_the_table_as_it_was(spark, scratch, tables, monkeypatch):
    strata, fixes = tables
    path = f"{scratch}/strata"
    corrections.write_strata(spark, path, strata)

    def stop(*args):
        raise RuntimeError("the run was stopped")

    with monkeypatch.context() as patch:
        patch.setattr(corrections, "add_version", stop)
        with pytest.raises(RuntimeError):
            corrections.merge_corrections(spark, path, fixes)
    assert_same_rows(corrections.read_strata(spark, path).collect(), STRATA_ROWS)
    for _ in range(2):
        corrections.merge_corrections(spark, path, fixes)
        assert_same_rows(corrections.read_strata(spark, path).collect(), MERGED)


def test_history_of_a_stratum(spark, small_dir):
    """Made-up loads and corrections of one stratum: two loads, a correction, a load without effect, removal, return."""
    deaths = read_table(spark, small_dir, "deaths").schema
    stratum = {"anio": 2020, "jurisdiccion_de_residencia_id": "2", "cie10_causa_id": "i10", "sexo": "femenino", "grupo_edad": "x"}
    loads = [{**stratum, "cantidad": n, "cargado_en": at(h)} for h, n in ((1, 5), (2, None), (3, 2), (5, 9))]
    fixes = [{**stratum, "correccion_id": i, "accion": a, "cantidad": n, "corregido_en": at(h)} for i, h, a, n in (
        (1, 4, "actualizar", 6), (2, 4, "actualizar", 8), (3, 6, "actualizar", 8), (4, 7, "eliminar", None), (5, 9, "actualizar", None))]
    table = lambda rows, schema: spark.createDataFrame(
        [tuple(r.get(c) for c in schema.names) for r in rows], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))
    periods = corrections.strata_history(table(loads, deaths), table(fixes, DEATH_CORRECTIONS)).orderBy("desde").collect()
    plain = lambda t: t and t.replace(tzinfo=None)
    assert [(r["cantidad"], plain(r["desde"]), plain(r["hasta"])) for r in periods] == [
        (n, plain(at(a)), b and plain(at(b))) for n, a, b in ((5, 1, 3), (7, 3, 4), (8, 4, 7), (None, 9, None))]


def test_open_periods_are_the_corrected_strata(spark, small_dir):
    deaths, fixes = read_table(spark, small_dir, "deaths"), read_table(spark, small_dir, "death_corrections")
    now = corrections.apply_corrections(corrections.death_strata(deaths), fixes).drop("corregido")
    still = corrections.strata_history(deaths, fixes).filter("hasta is null").select(now.columns)
    assert now.exceptAll(still).isEmpty() and still.exceptAll(now).isEmpty()
