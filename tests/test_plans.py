"""Plan checks and properties of the report jobs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitalis.functions.rules import PANEL_DEPARTMENTS, POPULATION_AGE_BANDS, classify
from vitalis.plans import  surveillance
from vitalis.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_of_two_columns_reads_two_columns(spark):
    deaths = read_table(spark, sf_dir("sf0.001"), "deaths").groupBy("anio").agg(F.sum("cantidad"))
    text = plan_text(deaths)
    assert "ReadSchema: struct<anio:int,cantidad:bigint>" in text


def test_panel_has_a_row_per_grid_cell(spark):
    d = sf_dir("sf0.001")
    panel = surveillance.surveillance_panel(spark, d)
    years = read_table(spark, d, "case_reports").filter("id_prov_indec_residencia = 30").select("anio").distinct().count()
    assert panel.count() == years * 52 * 9 * 17
    assert panel.select("anio", "semana", "gredad", "deptos").distinct().count() == panel.count()


def test_panel_conserves_in_grid_cases(spark):
    d = sf_dir("sf0.001")
    cases = read_table(spark, d, "case_reports").dropDuplicates().filter("id_prov_indec_residencia = 30")
    dropped = surveillance.dropped_case_rows(spark, d).agg(F.sum("filas")).first()[0] or 0
    total_panel = surveillance.surveillance_panel(spark, d).agg(F.sum("cantidad")).first()[0]
    grid_cases = cases.filter(
        F.col("sepi_min").between(1, 52) & F.col("id_grupo_etario").between(1, 12)
        & F.col("id_depto_indec_residencia").isin(*PANEL_DEPARTMENTS)
    ).agg(F.sum(F.coalesce("cantidad", F.lit(0)))).first()[0]
    assert total_panel == grid_cases
    kept_rows = cases.count() - dropped
    assert kept_rows == cases.filter(
        F.col("sepi_min").between(1, 52) & F.col("id_grupo_etario").between(1, 12)
        & F.col("id_depto_indec_residencia").isin(*PANEL_DEPARTMENTS)
    ).count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 17), st.integers(0, 1000)), min_size=1, max_size=30))
def test_regrouping_ages_conserves_totals(spark, rows):
    df = spark.createDataFrame(rows, "o int, n long")
    banded = df.groupBy(classify("o", POPULATION_AGE_BANDS).alias("b")).agg(F.sum("n").alias("n"))
    assert banded.agg(F.sum("n")).first()[0] == sum(n for _, n in rows)
    assert banded.filter(F.col("b").isNull()).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from vitalis.plans import deaths as death_views

    d = sf_dir("sf0.001")
    jobs = [death_views.profile_raw_columns, surveillance.reporting_delay_distribution,
            surveillance.reporting_completeness_by_week]
    before = [sorted(map(tuple, job(spark, d).collect()), key=str) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    try:
        after = [sorted(map(tuple, job(spark, d).collect()), key=str) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
