"""Reports on small hand-built tables with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vitalis.plans import births, causes, surveillance
from vitalis.sources.tables import (
    AGE_BAND_POPULATION, BIRTH_RECORDS, CASE_REPORTS, CAUSE_CROSSTAB, POPULATION_DEPARTMENTS,
)


def bands(spark, year=2021, total=45_376_763):
    rows, share = [], total // 19
    for o in range(1, 20):
        start = 0 if o == 1 else (1 if o == 2 else 5 * (o - 2))
        mid = None if o == 19 else (0.5 if o == 1 else (2.5 if o == 2 else start + 2.5))
        pop = share if o < 19 else total - share * 18
        rows.append((year, o, start, None if o == 19 else start + 4, mid, pop))
    return spark.createDataFrame(rows, AGE_BAND_POPULATION)


def test_ypll_one_death_per_band(spark):
    # One death in every band of both causes; midpoints 0.5, 2.5, 7.5 ... 82.5 and an open band.
    row = lambda fila, label: (2021, fila, label, 19, *([1] * 19), 0)
    tab = spark.createDataFrame([row(1, "Enfermedad por Covid-19"), row(2, " 17. Causas externas ")], CAUSE_CROSSTAB)
    per_band = causes.ypll_bands(tab, bands(spark))
    got = {(r.age_limit, r.cause): r for r in per_band.groupBy("age_limit", "cause").agg(
        F.sum("apvp").alias("apvp"), F.count(F.lit(1)).alias("n")).collect()}
    assert got[(85, "Enfermedad por Covid-19")].apvp == pytest.approx(807.0)
    assert got[(85, "Enfermedad por Covid-19")].n == 19
    assert got[(70, "17. Causas externas")].apvp == pytest.approx(559.5)
    assert got[(70, "17. Causas externas")].n == 16
    open70 = per_band.filter("age_limit = 70 and ordinal = 16").first()
    assert (open70.edad_desde, open70.punto_medio, open70.defunciones) == (70, 70.0, 4)
    assert 807.0 * 100000 / 45_376_763 == pytest.approx(1.778443, rel=1e-6)


def test_cause_rate_rounds_to_one_decimal(spark, scratch):
    tab = spark.createDataFrame([(2019, 1, "Total", 100000, *([None] * 19), None),
                                 (2019, 2, "  sub", 5, *([None] * 19), None)], CAUSE_CROSSTAB)
    pop = spark.createDataFrame([(2019, 1, 0, None, None, 45_808_747)], AGE_BAND_POPULATION)
    tab.write.parquet(f"{scratch}/cause_crosstab.parquet")
    pop.write.parquet(f"{scratch}/age_band_population.parquet")
    rows = causes.cause_specific_rates(spark, scratch).collect()
    assert [(r.Grupo_Causa_Def, r.Tasa) for r in rows] == [("Total", 218.3)]


def test_panel_zero_fills_and_drops_off_grid_cases(spark):
    ts = dt.datetime(2024, 1, 10)
    rows = [(30, "008", 2024, 1, 1, "x", "Dengue", 2, "v.csv", ts),
            (30, "008", 2024, 1, 4, "x", "Dengue", 3, "v.csv", ts),
            (30, "008", 2024, 1, 0, "x", "Dengue", 7, "v.csv", ts),
            (30, "008", 2024, 53, 1, "x", "Dengue", 9, "v.csv", ts)]
    cases = spark.createDataFrame(rows, CASE_REPORTS)
    pop = spark.createDataFrame([(2024, "30008", "D", "Ambos Sexos", "1.0-4", "100,5")], POPULATION_DEPARTMENTS)
    panel = surveillance.panel(cases, pop)
    assert panel.count() == 7956
    cell = panel.filter("semana = 1 and gredad = '1.0-4' and deptos = '008'").first()
    assert (cell.cantidad, cell.LINK, float(cell.POBLACION)) == (5, "30008", 100.5)
    assert panel.agg(F.sum("cantidad")).first()[0] == 5
    dropped = {r.reason: r.casos for r in surveillance.dropped_rows(cases).collect()}
    assert dropped == {"edad": 7, "semana": 9}


def test_birth_percentages_round_half_to_even(spark):
    base = ["06", "1.Simple", "1.Masculino", "3.20 a 24", "6.37 a 41", "3.Secundaria", "3.3000 a 3999 gramos"]
    low = base[:6] + ["1.Menos de 2500 gramos"]
    rows = [(*base, "799", "nacweb22.csv"), (*low, "1", "nacweb22.csv"), (*base, "s/d", "nacweb22.csv"),
            ("PROVRES", "TIPPARTO", "SEXO", "IMEDAD", "ITIEMGEST", "IMINSTRUC", "IPESONAC", "CUENTA", "nacweb22.csv")]
    clean = births.clean_births(spark.createDataFrame(rows, BIRTH_RECORDS))
    r = births.indicators(clean, ["ANIO", "PROVRES"]).first()
    assert (r.ANIO, r.TOTAL_NV, r.BPN, r.PROP_BPN, r.NV_MADRES_ADO, r.PROP_MADRE_ADO) == (2022, 800, 1, 0.12, 0, 0.0)


def test_transposed_crosstab_one_row_per_band(spark, tmp_path):
    # Two made-up yearly cross-tabs: a copied line, a sub-cause, a footer without a total,
    # and a cause present in one year only.
    def line(year, fila, label, total, first):
        return (year, fila, label, total, first, *([1] * 18), 0)

    rows = [
        line(2020, 1, "01. Infecciosas ", 20, 2),
        line(2020, 1, "01. Infecciosas ", 20, 2),
        line(2020, 2, "   Septicemia", 5, 7),
        line(2020, 3, "Enfermedad por Covid-19", 19, None),
        line(2020, 4, "Fuente: propia", None, 9),
        line(2021, 1, "01. Infecciosas", 30, 4),
    ]
    spark.createDataFrame(rows, CAUSE_CROSSTAB).write.parquet(str(tmp_path / "cause_crosstab.parquet"))
    out = causes.transposed_cause_crosstab(spark, str(tmp_path))
    assert out.columns == ["anio", "ordinal", "banda", "01. Infecciosas", "Enfermedad por Covid-19"]
    got = {(r[0], r[1]): tuple(r[2:]) for r in out.collect()}
    assert len(got) == 2 * 19
    assert got[(2020, 1)] == ("menor_1", 2, None)
    assert got[(2020, 19)] == ("de_85_y_mas", 1, 1)
    assert got[(2021, 1)] == ("menor_1", 4, None)


def test_completeness_of_a_week_with_only_missing_counts(spark, tmp_path):
    # Made-up case reports of 2024, whose week 1 starts on Sunday 2023-12-31: in week 1 a report
    # of 3 cases after two days (sent twice), 2 cases after twenty days and a missing count;
    # in week 2 only missing counts.
    utc = dt.timezone.utc

    def report(week, n, day):
        return (30, "008", 2024, week, 3, "x", "Dengue", n, "vigilancia_2024.csv", dt.datetime(2024, 1, day, tzinfo=utc))

    rows = [report(1, 3, 2), report(1, 3, 2), report(1, 2, 20), report(1, None, 3), report(2, None, 8), report(2, None, 9)]
    spark.createDataFrame(rows, CASE_REPORTS).write.parquet(str(tmp_path / "case_reports.parquet"))
    got = {r.sepi_min: r for r in surveillance.reporting_completeness_by_week(spark, str(tmp_path)).collect()}
    one, two = got[1], got[2]
    assert (one.total, one.hasta_1, one.hasta_2, one.hasta_4, one.hasta_8) == (5, 3, 3, 5, 5)
    assert (one.completo_1, one.completo_4) == (pytest.approx(0.6), pytest.approx(1.0))
    assert (two.total, two.hasta_1, two.hasta_2, two.hasta_4, two.hasta_8) == (0, 0, 0, 0, 0)
    assert (two.completo_1, two.completo_8) == (None, None)
