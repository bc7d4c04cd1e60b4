"""The command-line runner writes a report by name."""

import pytest

from tests.conftest import sf_dir
from vitalis import cli
from vitalis.plans import causes, deaths, population, surveillance


def test_runner_writes_the_named_report(spark, tmp_path):
    out = str(tmp_path / "covid")
    cli.main(["covid_death_share", sf_dir("sf0.001"), out, "--format", "parquet"])
    back = spark.read.parquet(out)
    assert back.columns == ["anio", "provincia", "defunciones", "covid", "proporcion"]
    assert back.count() == deaths.covid_death_share(spark, sf_dir("sf0.001")).count()


def test_runner_offers_the_transposed_crosstab():
    assert cli.REPORTS["transposed_cause_crosstab"] is causes.transposed_cause_crosstab


def test_runner_passes_year_and_tables_folder(spark, tmp_path):
    out, tables = str(tmp_path / "out"), str(tmp_path / "tables")
    cli.main(["population_denominators", sf_dir("sf0.001"), out, "--year", "2025", "--tables", tables])
    assert [r.anio for r in spark.read.parquet(out).select("anio").distinct().collect()] == [2025]
    assert spark.read.parquet(f"{tables}/table").count() == spark.read.parquet(out).count()
    with pytest.raises(SystemExit):
        cli.main(["covid_death_share", sf_dir("sf0.001"), out, "--year", "2025"])


def test_a_second_call_leaves_the_first_result_readable(spark):
    first = population.population_denominators(spark, sf_dir("sf0.001"), 2025)
    rows = first.count()
    population.population_denominators(spark, sf_dir("sf0.001"), 2022)
    assert {r.anio for r in first.collect()} == {2025} and first.count() == rows


def test_panel_of_another_province_needs_its_departments(spark):
    cases = spark.read.parquet(f"{sf_dir('sf0.001')}/case_reports.parquet")
    people = spark.read.parquet(f"{sf_dir('sf0.001')}/population_departments.parquet")
    with pytest.raises(ValueError, match="departments"):
        surveillance.panel(cases, people, province=82)
    found = surveillance.panel(cases, people, 82, ["021"]).select("deptos", "LINK").distinct().collect()
    assert [tuple(r) for r in found] == [("021", "82021")]
