"""Births by department, and the risk factors of low weight against a plain fit."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from vitalis.plans import births
from vitalis.sources.tables import BIRTH_RECORDS_DEPARTMENTS


def birth(**values):
    """A made-up record: an ordinary birth but for the given values."""
    row = {"PROVRES": "06", "DEPRES": "008", "TIPPARTO": "1.Simple", "SEXO": "1.Masculino", "IMEDAD": "4.25 a 29",
           "ITIEMGEST": "6.37 a 41 semanas", "IMINSTRUC": "3.Secundaria", "IPESONAC": "3.3000 a 3999 gramos", "CUENTA": "1",
           "archivo": "nacdep20.csv"} | values
    return tuple(row[c] for c in BIRTH_RECORDS_DEPARTMENTS.fieldNames())


def test_departments_count_once_however_their_code_is_written(spark, scratch):
    (rows := [birth(CUENTA="10"), birth(CUENTA="10"), birth(DEPRES="8 ", CUENTA=" 5", IPESONAC=births.LOW_WEIGHT), birth(DEPRES=None),
              birth(CUENTA="s/d"), birth(IPESONAC=None, CUENTA="1"), birth(archivo="nacdep21.csv", CUENTA="0")])
    spark.createDataFrame(rows, BIRTH_RECORDS_DEPARTMENTS).write.parquet(f"{scratch}/in/birth_records_departments.parquet")
    got = births.birth_indicators_by_department(spark, f"{scratch}/in", f"{scratch}/out")
    assert_same_rows(got.select("ANIO", "PROVRES", "DEPRES", "TOTAL_NV", "BPN", "PROP_BPN").collect(), [
        (2020, "06", "008", 16, 5, 31.25), (2020, "06", None, 1, 0, 0.0), (2021, "06", "008", 0, 0, None)])
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_odds_ratios_equal_a_fit_on_single_births(spark):
    rng = np.random.default_rng(5)
    flags = rng.integers(0, 2, (4000, 4))
    low = rng.random(4000) < 1 / (1 + np.exp(1.5 - flags @ np.array([1.2, 0.8, 0.3, -0.4])))
    choices = [("ITIEMGEST", "5.34 a 36 semanas"), ("TIPPARTO", "2.Múltiple"), ("IMEDAD", "2.15 a 19"), ("IMINSTRUC", births.PRIMARY_SCHOOLING_AT_MOST)]
    rows = [birth(DEPRES=f"{i}", **{c: v for (c, v), f in zip(choices, flag) if f}, **({"IPESONAC": births.LOW_WEIGHT} if y else {}))
            for i, (flag, y) in enumerate(zip(flags, low))]
    rows += [birth(IPESONAC="9.Sin especificar", CUENTA="500"), birth(ITIEMGEST="Sin dato", CUENTA="500"), birth(IMEDAD=None, CUENTA="500")]
    got = {r.termino: r for r in births.low_birth_weight_risks(spark.createDataFrame(rows, BIRTH_RECORDS_DEPARTMENTS)).collect()}

    design, beta = np.column_stack([np.ones(4000), flags]), np.zeros(5)
    for _ in range(5000):  # plain gradient ascent on all births
        beta += design.T @ (low - 1 / (1 + np.exp(-design @ beta))) / 1000
    p = 1 / (1 + np.exp(-design @ beta))
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ (design * (p * (1 - p))[:, None]))))
    for i, name in enumerate(["intercepto", "pretermino", "multiple", "madre_adolescente", "primaria"]):
        assert got[name].coeficiente == pytest.approx(beta[i], abs=1e-7) and got[name].error_estandar == pytest.approx(errors[i], rel=1e-6)
        assert got[name].ic_superior == pytest.approx(np.exp(beta[i] + 1.96 * errors[i]), rel=1e-6)
        assert got[name].nacimientos == 4000


def test_factors_that_never_vary_have_no_estimates(spark):
    rows = spark.createDataFrame([birth(), birth(IPESONAC=births.LOW_WEIGHT)], BIRTH_RECORDS_DEPARTMENTS)
    assert {(r.coeficiente, r.nacimientos) for r in births.low_birth_weight_risks(rows).collect()} == {(None, 2)}
    assert {(r.coeficiente, r.nacimientos) for r in births.low_birth_weight_risks(rows.limit(0)).collect()} == {(None, 0)}
