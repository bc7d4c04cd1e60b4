"""Small cases worked by hand; all figures are made up for the tests."""

import math

import numpy as np
import pytest

from vitalis.functions.rules import VITAL_LABELS
from vitalis.plans import demography, surveillance
from vitalis.sources.tables import read_table

CHILD, YOUNG = VITAL_LABELS[:2]


def deaths_of(spark, small_dir, rows):
    """Rows (anio, province, sex, age, cause, count) with the other columns null."""
    schema = read_table(spark, small_dir, "deaths").schema
    names = ["anio", "jurisdiccion_de_residencia_id", "sexo", "grupo_edad", "cie10_causa_id", "cantidad"]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in schema.names) for r in rows],
                                 ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema))


def test_unknowns_follow_the_known_deaths_then_the_nation_then_equal_parts(spark, small_dir):
    deaths = deaths_of(spark, small_dir, [
        (2020, "2", "masculino", CHILD, "I10", 3), (2020, "2", "femenino", CHILD, "I10", 1),
        (2020, "2", None, CHILD, "I20", 8),  # 3 : 1 as in its province
        (2020, "6", "desconocido", CHILD, "I10", 4),  # its province has none, so 3 : 1 as in the country
        (2021, "6", "masculino", None, "C10", 10),  # no other deaths that year: five bands, two each
        (2021, "6", "femenino", YOUNG, "R99", None), (2021, "98", None, None, None, 50),
    ])
    rows = demography.share_out_unknowns(deaths).collect()
    assert len(rows) == 3 * 50 and sum(r["total"] for r in rows) == pytest.approx(26)
    shared = {(r["anio"], r["IDPROV"], r["SEXO"], r["EDAD"][:2], r["causa"]): r["repartidas"] for r in rows if r["repartidas"]}
    assert shared == pytest.approx({
        (2020, "02", "Varones", "01", "CV"): 6, (2020, "02", "Mujeres", "01", "CV"): 2,
        (2020, "06", "Varones", "01", "CV"): 3, (2020, "06", "Mujeres", "01", "CV"): 1,
        **{(2021, "06", "Varones", f"0{i}", "TUM"): 2 for i in range(1, 6)}})


def test_growth_alone_explains_a_change_at_constant_shares_and_risks(spark, small_dir):
    history = read_table(spark, small_dir, "population_history")
    labels = {4: "1.0-4", 30: "4.15-19", 40: "8.35-39", 20: "12.55-59", 6: "16.75-79"}
    people = [(year, 2, "Uno", label, "Ambos sexos", n * times) for year, times in ((2005, 100), (2006, 200)) for n, label in labels.items()]
    names = ["ano", "codigo", "localidad", "gredad", "sexo", "poblacion"]
    history = spark.createDataFrame([tuple(dict(zip(names, p)).get(c) for c in history.columns) for p in people], history.schema)
    deaths = deaths_of(spark, small_dir, [(2005, "2", "masculino", YOUNG, "I10", 5), (2006, "2", "masculino", YOUNG, "I10", 10)])
    rows = {(r["anio"], r["causa"]): r for r in demography.explain_change(deaths, history).collect()}
    assert len(rows) == 16 * 5
    grown = rows[2006, "CV"]
    assert grown["cambio"] == 5 and tuple(grown)[4:] == pytest.approx((5, 0, 0))
    assert tuple(rows[2007, "CV"])[3:] == (-5, None, None, None)  # no population that year


def test_scan_finds_the_shortest_run_of_excess_years(spark, small_dir):
    quiet = [(y, p, "masculino", CHILD, " a90x", 2) for y in range(2005, 2024) for p in ("2", "6")]
    burst = [(y, "2", "femenino", CHILD, "A90", 20) for y in (2010, 2011)]
    rows = {r["IDPROV"]: r for r in demography.scan_clusters(deaths_of(spark, small_dir, quiet + burst)).collect()}
    best, total = rows["02"], 116
    assert (best["desde"], best["hasta"], best["observadas"]) == (2010, 2011, 44)
    expected = 78 * 48 / total
    assert best["esperadas"] == pytest.approx(expected)
    assert best["puntaje"] == pytest.approx(44 * math.log(44 / expected) + 72 * math.log(72 / (total - expected)))


def test_births_of_unknown_age_are_spread(spark):
    clean = spark.createDataFrame(
        [(2020, "02", "1.Menor de 15", 1), (2020, "02", "2.15 a 19", 3), (2020, "02", "4.25 a 29", 4), (2020, "02", None, 8),
         (2020, "06", "9.Sin especificar", 5), (2020, "99", "2.15 a 19", 5)], "ANIO int, PROVRES string, IMEDAD string, n long")
    women = spark.createDataFrame([(2020, p, i, 100) for p in ("02", "06") for i in range(1, 18)], "ANIO int, PROVRES string, id_edad int, n long")
    rows = {r["PROVRES"]: tuple(r)[2:] for r in demography.fertility(clean, women).collect()}
    assert rows["02"] == pytest.approx((16, 5 * 0.16, 80, (17.5 + 27.5) / 2))
    assert rows["06"] == (5, None, None, None) and len(rows) == 2


def test_equal_rates_in_all_bands_need_no_standard(spark):
    panel = spark.createDataFrame(
        [(2020, link, week, band, cases, pop) for link, pops in (("30008", (100, 300)), ("30015", (100, 0)))
         for week in (1, 2) for band, cases, pop in (("a", 1, pops[0]), ("b", 3, pops[1]))],
        "anio int, LINK string, semana int, gredad string, cantidad long, POBLACION long")
    standard = spark.createDataFrame([("a", 7), ("b", 1)], "GREDAD_EPI string, POBLACION long")
    rows = {r["LINK"]: tuple(r)[2:] for r in surveillance.standardised_incidence(panel, standard).collect()}
    assert rows["30008"] == pytest.approx((8, 2000, 2000)) and rows["30015"] == (8, None, None)


def test_no_deaths_give_no_rows(spark, small_dir):
    nothing = read_table(spark, small_dir, "deaths").limit(0)
    assert demography.share_out_unknowns(nothing).count() == 0 and demography.scan_clusters(nothing).count() == 0


def test_forecast_continues_a_common_trend(spark):
    level, pace = np.array([-7, -6, -5, -4, -3.0]), np.array([3, 2, 1, 1, 0.5])
    log_rate = lambda band, year: float(level[band] - 0.01 * pace[band] * (year - 2005))
    rows = [(sex, label, year, math.exp(log_rate(i, year))) for sex in ("Varones", "Mujeres") for i, label in enumerate(VITAL_LABELS)
            for year in range(2005, 2022) if (sex, i, year) != ("Mujeres", 2, 2010)]  # one rate is missing
    found = demography.forecast_rates(spark.createDataFrame(rows, "SEXO string, EDAD string, anio int, m double")).collect()
    assert len(found) == 5 * 6 and {r["SEXO"] for r in found} == {"Varones"}
    for r in found:
        assert math.log(r["m"]) == pytest.approx(log_rate(VITAL_LABELS.index(r["EDAD"]), r["anio"]))
