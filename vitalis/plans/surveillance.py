"""Weekly arbovirus surveillance: zero-filled panels, incidence and reporting delays.

Case reports grow with the data; the panels do not (years x 52 weeks x nine
bands x departments). Each job removes exact repeats, restricts to the
panel's domains, bands the ages and aggregates to the panel's keys before
any join, so the grid join and the population join only see aggregates.
The grid itself is generated by exploding declared domains from the
distinct years (and, for every province, its reported departments), never
by a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.measures import MICROS_PER_DAY, epi_week_start_micros, ratio, whole_weeks_between
from vitalis.functions.rules import (
    CASE_AGE_BANDS,
    NO_AGE_DATA,
    PANEL_AGE_CODES,
    PANEL_DEPARTMENTS,
    PANEL_PROVINCE,
    PANEL_WEEKS,
    SURVEILLANCE_LABELS,
    classify,
    event_label,
)
from vitalis.operators.strata import declared_grid, distinct_rows, sum_skip_null
from vitalis.plans.population import department_bands, provincial_standard
from vitalis.session import work_dir
from vitalis.sources.sinks import publish, publish_bundle
from vitalis.sources.tables import read_table
from vitalis.sources.versions import read_current

PANEL_KEYS = ["anio", "semana", "gredad", "deptos"]
PANEL_COLUMNS = ["anio", "semana", "gredad", "evento", "deptos", "cantidad", "LINK", "POBLACION"]
PANEL_EVENT = "Dengue"  # every panel row is labelled with this event, whatever was notified


def _lit_array(values) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def _in_grid(departments=PANEL_DEPARTMENTS) -> F.Column:
    week, code = F.col("sepi_min"), F.col("id_grupo_etario")
    cond = week.between(*PANEL_WEEKS) & code.between(*PANEL_AGE_CODES)
    if departments is not None:
        cond = cond & F.col("id_depto_indec_residencia").isin(*departments)
    else:
        cond = cond & F.col("id_depto_indec_residencia").isNotNull()
    return F.coalesce(cond, F.lit(False))


def _weekly_band_cases(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Cases in the grid's domains, banded and summed to the panel keys (null counts as 0)."""
    return (
        rows.select(
            *[c for c in keys if c not in ("semana", "gredad", "deptos")],
            F.col("sepi_min").alias("semana"),
            classify("id_grupo_etario", CASE_AGE_BANDS).alias("gredad"),
            F.col("id_depto_indec_residencia").alias("deptos"),
            F.coalesce(F.col("cantidad"), F.lit(0)).alias("cantidad"),
        )
        .groupBy(*keys)
        .agg(F.sum("cantidad").alias("cantidad"))
    )


def province_cases(cases: DataFrame, province: int = PANEL_PROVINCE) -> DataFrame:
    """The province's case rows, exact repeats once."""
    return distinct_rows(cases.filter(F.col("id_prov_indec_residencia") == province))


def panel(cases: DataFrame, departments_pop: DataFrame, province: int = PANEL_PROVINCE,
          departments: Sequence[str] | None = None) -> DataFrame:
    """Zero-filled panel of one province: year x week x band x listed department.

    A province other than the default one needs its own list of department codes.
    """
    if departments is None:
        if province != PANEL_PROVINCE:
            raise ValueError(f"province {province} needs its list of departments")
        departments = PANEL_DEPARTMENTS
    # Repeats don't change which years there are, so only the counts need them removed.
    years = cases.filter(F.col("id_prov_indec_residencia") == province).select("anio").distinct()
    return panel_from(province_cases(cases, province), years, departments_pop, province, departments)


def panel_from(rows: DataFrame, years: DataFrame, departments_pop: DataFrame, province: int = PANEL_PROVINCE,
               departments: Sequence[str] = PANEL_DEPARTMENTS) -> DataFrame:
    """The panel of one province's distinct case rows over the given years."""
    agg = _weekly_band_cases(rows.filter(_in_grid(departments)), PANEL_KEYS)
    grid = declared_grid(years, {
        "semana": F.sequence(F.lit(PANEL_WEEKS[0]), F.lit(PANEL_WEEKS[1])),
        "gredad": _lit_array(SURVEILLANCE_LABELS),
        "deptos": _lit_array(departments),
    })
    dense = grid.join(agg, PANEL_KEYS, "left").withColumn("cantidad", F.coalesce("cantidad", F.lit(0)).cast("long"))
    dense = dense.withColumn("LINK", F.concat(F.lit(str(province)), F.col("deptos")))
    pop = department_bands(departments_pop).select(
        F.col("ANO").alias("anio"), "LINK", "gredad", "POBLACION"
    )
    out = dense.join(pop, ["anio", "LINK", "gredad"], "left").withColumn("evento", F.lit(PANEL_EVENT))
    return out.select(*PANEL_COLUMNS)


def surveillance_panel(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Zero-filled weekly case panel for province 30 with department population.

    Publishes the panel with the department population and the provincial
    standard population as one bundle, and writes the rows the grid leaves
    out (with the reason) beside it. Returns the published panel.
    """
    cases = read_table(spark, data_dir, "case_reports")
    deps = read_table(spark, data_dir, "population_departments")
    root = out_root or work_dir(spark, "surveillance_panel")
    rows = province_cases(cases).checkpoint()  # the panel and the report of dropped rows share them
    publish(dropped_from(rows), f"{root}/filas_descartadas")
    table = panel_from(rows, rows.select("anio").distinct(), deps)
    _publish_surveillance(spark, root, table, deps)
    return read_current(spark, root, "panel", table.schema)


def _panel_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(read_table(spark, data_dir, "case_reports"), read_table(spark, data_dir, "population_departments"))


def dropped_rows(cases: DataFrame, province: int = PANEL_PROVINCE) -> DataFrame:
    """Rows of the province that the panel grid leaves out, by year and first failing test."""
    return dropped_from(province_cases(cases, province))


def dropped_from(rows: DataFrame) -> DataFrame:
    """The same for one province's distinct case rows."""
    week, code, dep = F.col("sepi_min"), F.col("id_grupo_etario"), F.col("id_depto_indec_residencia")
    reason = (
        F.when(~F.coalesce(week.between(*PANEL_WEEKS), F.lit(False)), F.lit("semana"))
        .when(~F.coalesce(code.between(*PANEL_AGE_CODES), F.lit(False)), F.lit("edad"))
        .when(~F.coalesce(dep.isin(*PANEL_DEPARTMENTS), F.lit(False)), F.lit("depto"))
    )
    return (
        rows.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("anio", "reason")
        .agg(F.count(F.lit(1)).alias("filas"), sum_skip_null("cantidad").alias("casos"))
    )


def dropped_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province-30 case rows left out of the panel, with the reason, so none is lost silently."""
    return dropped_rows(read_table(spark, data_dir, "case_reports"))


def panel_all_provinces(cases: DataFrame, departments_pop: DataFrame) -> DataFrame:
    """Zero-filled panel of every province over the departments it reports."""
    rows = distinct_rows(cases)
    years = cases.select(F.array_sort(F.collect_set("anio"))).scalar()
    prov_deps = (
        cases.filter(F.col("id_depto_indec_residencia").isNotNull())
        .select(F.col("id_prov_indec_residencia").alias("provincia"), F.col("id_depto_indec_residencia").alias("deptos"))
        .distinct()
    )
    grid = declared_grid(prov_deps, {
        "anio": years,
        "semana": F.sequence(F.lit(PANEL_WEEKS[0]), F.lit(PANEL_WEEKS[1])),
        "gredad": _lit_array(SURVEILLANCE_LABELS),
    })
    keys = ["anio", "provincia", "semana", "gredad", "deptos"]
    agg = _weekly_band_cases(
        rows.filter(_in_grid(None)).withColumn("provincia", F.col("id_prov_indec_residencia")), keys
    )
    dense = grid.join(agg, keys, "left").withColumn("cantidad", F.coalesce("cantidad", F.lit(0)).cast("long"))
    dense = dense.withColumn("LINK", F.concat(F.col("provincia").cast("string"), F.col("deptos")))
    pop = department_bands(departments_pop).select(F.col("ANO").alias("anio"), "LINK", "gredad", "POBLACION")
    out = dense.join(pop, ["anio", "LINK", "gredad"], "left")
    return out.select("anio", "provincia", "semana", "gredad", "deptos", "cantidad", "LINK", "POBLACION")


def surveillance_panel_all_provinces(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Zero-filled panel of every province, written partitioned by year."""
    out = panel_all_provinces(read_table(spark, data_dir, "case_reports"), read_table(spark, data_dir, "population_departments"))
    return publish(out, out_root or work_dir(spark, "surveillance_panel_all_provinces"), ["anio"])


# ------------------------------------------------------------ panel measures

def incidence(panel_df: DataFrame) -> DataFrame:
    """Cumulative incidence per 100,000 by year and department."""
    week_one = F.col("semana") == PANEL_WEEKS[0]
    agg = panel_df.groupBy("anio", "LINK").agg(
        F.sum("cantidad").cast("long").alias("casos"),
        F.when(
            F.count(F.when(week_one, F.lit(1))) == F.count(F.when(week_one, F.col("POBLACION"))),
            F.sum(F.when(week_one, F.col("POBLACION"))),
        ).cast("decimal(18,4)").alias("poblacion"),
    )
    return agg.select("anio", "LINK", "casos", "poblacion", ratio("casos", "poblacion", 100000).alias("incidencia"))


def dengue_incidence_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cumulative incidence per 100,000 for each listed department of province 30."""
    return incidence(_panel_from_tables(spark, data_dir))


def standardised_incidence(panel_df: DataFrame, standard: DataFrame) -> DataFrame:
    """Crude and age-standardised incidence per 100,000 by year and department.

    ``standard`` has the people of the standard population by GREDAD_EPI. Both
    rates are null where a band's population is unknown or 0.
    """
    weights = standard.groupBy(F.col("GREDAD_EPI").alias("gredad")).agg(F.sum("POBLACION").cast("double").alias("people"))
    # A department's people are the same in every week.
    bands = panel_df.groupBy("anio", "LINK", "gredad").agg(
        F.sum("cantidad").alias("cases"), F.max("POBLACION").cast("double").alias("pop"))
    usable = F.count(F.when(F.col("pop") != 0, 1)) == F.count(F.lit(1))
    weighted = F.sum(F.col("people") * F.try_divide(F.col("cases") * 100000, F.col("pop")))
    return bands.join(weights, "gredad", "left").groupBy("anio", "LINK").agg(
        F.sum("cases").alias("casos"),
        F.when(usable, F.try_divide(F.sum("cases") * 100000, F.sum("pop"))).alias("tasa_cruda"),
        F.when(usable, F.try_divide(weighted, F.sum("people"))).alias("tasa_ajustada"))


def standardised_incidence_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence of each listed department as if all had the province's age structure of 2010."""
    departments = read_table(spark, data_dir, "population_departments")
    standard = provincial_standard(departments).filter((F.col("ANO") == 2010) & (F.col("LINK") == f"{PANEL_PROVINCE}000"))
    return standardised_incidence(_panel_from_tables(spark, data_dir), standard)


def top_departments_by_incidence(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five departments with the highest incidence in each year (a top-k report)."""
    inc = dengue_incidence_by_department(spark, data_dir).filter(F.col("incidencia").isNotNull())
    w = Window.partitionBy("anio").orderBy(F.col("incidencia").desc(), F.col("LINK").asc())
    ranked = inc.withColumn("rango", F.row_number().over(w))
    return ranked.filter(F.col("rango") <= k).select("anio", "rango", "LINK", "casos", "incidencia")


def weekly_trend(panel_df: DataFrame) -> DataFrame:
    """Weekly cases per department with running total and three-week moving mean."""
    weekly = panel_df.groupBy("anio", "deptos", "semana").agg(F.sum("cantidad").cast("long").alias("casos"))
    by_week = Window.partitionBy("anio", "deptos").orderBy("semana")
    return weekly.select(
        "anio", "deptos", "semana", "casos",
        F.sum("casos").over(by_week.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("acumulado"),
        F.avg("casos").over(by_week.rangeBetween(-2, 0)).alias("media_3"),
    )


def weekly_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases per department of the panel with running total and moving mean."""
    return weekly_trend(_panel_from_tables(spark, data_dir))


def peak_week_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week with most cases of each year and department, and its share of the year."""
    weekly = weekly_case_trend(spark, data_dir)
    agg = weekly.groupBy("anio", "deptos").agg(
        F.min(F.struct((-F.col("casos")).alias("neg"), F.col("semana").alias("semana"))).alias("__peak"),
        F.sum("casos").cast("long").alias("total"),
    ).filter(F.col("total") > 0)
    return agg.select(
        "anio", "deptos",
        F.col("__peak.semana").alias("semana_pico"),
        (-F.col("__peak.neg")).cast("long").alias("casos_pico"),
        "total",
        ratio(-F.col("__peak.neg"), "total").alias("proporcion"),
    )


def _publish_surveillance(spark: SparkSession, root: str, table: DataFrame, deps: DataFrame) -> DataFrame:
    prefix = str(PANEL_PROVINCE)
    pop = department_bands(deps).filter(
        F.col("LINK").startswith(prefix) & (F.col("LINK") != F.lit(prefix + "000"))
    )
    return publish_bundle(spark, root, [
        ("panel", table),
        ("poblacion", pop),
        ("estandar", provincial_standard(deps)),
    ])


def surveillance_report_bundle(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the panel, the department population and the provincial standard together."""
    cases = read_table(spark, data_dir, "case_reports")
    deps = read_table(spark, data_dir, "population_departments")
    return _publish_surveillance(spark, out_root or work_dir(spark, "surveillance_report_bundle"), panel(cases, deps), deps)


# ----------------------------------------------------------- case-table views

def _clean_cases(cases: DataFrame) -> DataFrame:
    return distinct_rows(cases).withColumn("evento", event_label("evento_nombre"))


def case_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases in each surveillance band by year, province and event."""
    rows = _clean_cases(read_table(spark, data_dir, "case_reports"))
    band = F.coalesce(classify("id_grupo_etario", CASE_AGE_BANDS), F.lit(NO_AGE_DATA))
    agg = rows.groupBy("anio", "id_prov_indec_residencia", "evento", band.alias("gredad")).agg(
        sum_skip_null("cantidad").alias("casos")
    )
    total = F.sum("casos").over(Window.partitionBy("anio", "id_prov_indec_residencia", "evento"))
    return agg.select("anio", "id_prov_indec_residencia", "evento", "gredad", "casos", ratio("casos", total).alias("proporcion"))


def cases_by_event_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cases by event and province with reporting departments and active weeks."""
    rows = _clean_cases(read_table(spark, data_dir, "case_reports"))
    return rows.groupBy("anio", "evento", "id_prov_indec_residencia").agg(
        sum_skip_null("cantidad").alias("casos"),
        F.count_distinct("id_depto_indec_residencia").alias("departamentos"),
        F.count_distinct(F.when(F.col("cantidad") >= 1, F.col("sepi_min"))).alias("semanas"),
    )


def _with_week_start(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("sepi_min").isNotNull()).withColumn(
        "__start", epi_week_start_micros("anio", "sepi_min")
    )


def reporting_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases by whole weeks between the start of their week and the report."""
    rows = _with_week_start(_clean_cases(read_table(spark, data_dir, "case_reports")))
    agg = rows.groupBy("anio", "evento", whole_weeks_between(F.col("__start"), "reportado_en").alias("delay_weeks")).agg(
        sum_skip_null("cantidad").alias("casos")
    )
    total = F.sum("casos").over(Window.partitionBy("anio", "evento"))
    return agg.select("anio", "evento", "delay_weeks", "casos", ratio("casos", total).alias("share"))


COMPLETENESS_WEEKS = (1, 2, 4, 8)


def reporting_completeness_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's final count reported within 1, 2, 4 and 8 weeks of its start."""
    rows = _with_week_start(distinct_rows(read_table(spark, data_dir, "case_reports")))
    reported = F.unix_micros("reportado_en")
    aggs = [sum_skip_null("cantidad").alias("total")]
    for k in COMPLETENESS_WEEKS:
        before = reported < F.col("__start") + F.lit(7 * k * MICROS_PER_DAY)
        aggs.append(sum_skip_null(F.when(before, F.col("cantidad"))).alias(f"hasta_{k}"))
    agg = rows.groupBy("anio", "sepi_min", "id_prov_indec_residencia").agg(*aggs)
    return agg.select(
        "anio", "sepi_min", "id_prov_indec_residencia", "total",
        *[f"hasta_{k}" for k in COMPLETENESS_WEEKS],
        *[ratio(f"hasta_{k}", "total").alias(f"completo_{k}") for k in COMPLETENESS_WEEKS],
    )
