"""Views of the death registrations: yearly cause groups, excess deaths, data quality.

Each job is one pass over the distinct death rows with a grouped
aggregation; partial aggregation combines hot provinces before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.measures import ratio
from vitalis.functions.rules import EXCLUDED_PROVINCES, cause_group
from vitalis.functions.text import cause_code, digits_to_long, pad_code
from vitalis.operators.profile import profile_columns
from vitalis.operators.strata import distinct_rows, not_in, sum_skip_null
from vitalis.sources.tables import read_table

COVID_CODE = "U07"
BASELINE_YEARS = (2015, 2019)
EXCESS_YEARS = (2020, 2023)
# The first release file of each year: one historical file up to 2021, then one per year.
HISTORICAL_RELEASE = "defweb_2005_2021.csv"
HISTORICAL_LAST_YEAR = 2021


def _grouped_deaths(deaths: DataFrame) -> DataFrame:
    return distinct_rows(deaths).select(
        "anio",
        pad_code("jurisdiccion_de_residencia_id").alias("provincia"),
        cause_group(cause_code("cie10_causa_id")).alias("grupo"),
        cause_code("cie10_causa_id").alias("codigo"),
        "cantidad",
        "archivo",
    )


def deaths_by_cause_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """National deaths per year and cause group, provinces 98 and 99 left out."""
    rows = _grouped_deaths(read_table(spark, data_dir, "deaths")).filter(not_in("provincia", EXCLUDED_PROVINCES))
    return rows.groupBy("anio", "grupo").agg(sum_skip_null("cantidad").alias("defunciones"), F.count(F.lit(1)).alias("filas"))


def excess_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths of 2020-2023 against the 2015-2019 mean, by province and cause group."""
    rows = _grouped_deaths(read_table(spark, data_dir, "deaths")).filter(
        not_in("provincia", EXCLUDED_PROVINCES) & F.col("anio").between(BASELINE_YEARS[0], EXCESS_YEARS[1])
    )
    years = list(range(EXCESS_YEARS[0], EXCESS_YEARS[1] + 1))
    base = F.col("anio").between(*BASELINE_YEARS)
    n_base = BASELINE_YEARS[1] - BASELINE_YEARS[0] + 1
    agg = rows.groupBy("provincia", "grupo").agg(
        (F.coalesce(F.sum(F.when(base, F.col("cantidad"))), F.lit(0)) / F.lit(float(n_base))).alias("esperadas"),
        *[F.coalesce(F.sum(F.when(F.col("anio") == y, F.col("cantidad"))), F.lit(0)).alias(str(y)) for y in years],
    )
    long = agg.unpivot(["provincia", "grupo", "esperadas"], [str(y) for y in years], "anio", "observadas")
    return long.select(
        F.col("anio").cast("int").alias("anio"), "provincia", "grupo",
        F.col("observadas").cast("long").alias("observadas"), "esperadas",
        (F.col("observadas") - F.col("esperadas")).alias("exceso"),
        ratio("observadas", "esperadas").alias("razon"),
    )


def covid_death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deaths coded COVID-19 by year and province (98 and 99 kept)."""
    rows = _grouped_deaths(read_table(spark, data_dir, "deaths"))
    covid = F.coalesce(F.col("codigo") == COVID_CODE, F.lit(False))
    agg = rows.groupBy("anio", "provincia").agg(
        sum_skip_null("cantidad").alias("defunciones"),
        sum_skip_null(F.when(covid, F.col("cantidad"))).alias("covid"),
    )
    return agg.select("anio", "provincia", "defunciones", "covid", ratio("covid", "defunciones").alias("proporcion"))


def first_release(year: F.Column) -> F.Column:
    return F.when(year <= HISTORICAL_LAST_YEAR, F.lit(HISTORICAL_RELEASE)).otherwise(
        F.concat(F.lit("defweb_"), year.cast("string"), F.lit(".csv"))
    )


def late_registration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths of each year by release file, flagging later releases, with each file's share."""
    rows = distinct_rows(read_table(spark, data_dir, "deaths"))
    agg = rows.groupBy("anio", "archivo").agg(sum_skip_null("cantidad").alias("defunciones"), F.count(F.lit(1)).alias("filas"))
    year_total = F.sum("defunciones").over(Window.partitionBy("anio"))
    return agg.select(
        "anio", "archivo", (F.col("archivo") != first_release(F.col("anio"))).alias("tardio"),
        "defunciones", "filas", ratio("defunciones", year_total).alias("proporcion"),
    )


def province_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each province name with its rows, the canonical spelling marked."""
    deaths = read_table(spark, data_dir, "deaths")
    spellings = deaths.groupBy(
        pad_code("jurisdiccion_de_residencia_id").alias("provincia"),
        F.col("jurisdicion_residencia_nombre").alias("nombre"),
    ).agg(F.count(F.lit(1)).alias("filas"))
    trimmed = (
        spellings.filter(F.col("nombre").isNotNull())
        .groupBy("provincia", F.trim("nombre").alias("__name"))
        .agg(F.sum("filas").alias("__rows"))
    )
    best = trimmed.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("provincia").orderBy(F.col("__rows").desc(), F.col("__name").asc()))
    ).filter(F.col("__rank") == 1).select("provincia", F.col("__name").alias("__best"))
    out = spellings.join(best, "provincia", "left")
    return out.select(
        "provincia", "nombre", "filas",
        F.coalesce(F.trim("nombre") == F.col("__best"), F.lit(False)).alias("canonico"),
    )


def cause_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw cause code with its normalised code, cause group and rows."""
    deaths = read_table(spark, data_dir, "deaths")
    agg = deaths.groupBy("cie10_causa_id").agg(F.count(F.lit(1)).alias("filas"))
    code = cause_code("cie10_causa_id")
    return agg.select("cie10_causa_id", code.alias("codigo"), cause_group(code).alias("grupo"), "filas")


def code_form(c: F.Column) -> F.Column:
    """The form of a raw cause code, first that applies."""
    t = F.trim(c)
    return (
        F.when(c.isNull(), F.lit("nula"))
        .when(t == "", F.lit("vacia"))
        .when(c != t, F.lit("espacios"))
        .when(c != F.upper(c), F.lit("minusculas"))
        .when(F.length(c) == 4, F.lit("cuatro"))
        .when(c.rlike("^[A-Z][0-9][0-9]$"), F.lit("tres"))
        .otherwise(F.lit("otra"))
    )


def cause_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rows by the form of their cause code, to size the cleaning the codes need."""
    deaths = read_table(spark, data_dir, "deaths")
    return deaths.groupBy("anio", code_form(F.col("cie10_causa_id")).alias("forma")).agg(
        F.count(F.lit(1)).alias("filas"), sum_skip_null("cantidad").alias("defunciones")
    )


def _repeat_counts(df: DataFrame, table: str, count: F.Column) -> DataFrame:
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.groupBy("archivo").agg(
        F.sum("__n").alias("filas"),
        F.count(F.lit(1)).alias("distintas"),
        F.coalesce(F.sum((F.col("__n") - 1) * count), F.lit(0)).cast("long").alias("cantidad_repetida"),
    ).select(
        F.lit(table).alias("tabla"), "archivo", "filas", "distintas",
        (F.col("filas") - F.col("distintas")).alias("repetidas"), "cantidad_repetida",
    )


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw table and file, and the counts they would add twice."""
    return (
        _repeat_counts(read_table(spark, data_dir, "deaths"), "deaths", F.col("cantidad"))
        .unionByName(_repeat_counts(read_table(spark, data_dir, "case_reports"), "case_reports", F.col("cantidad")))
        .unionByName(_repeat_counts(read_table(spark, data_dir, "birth_records"), "birth_records", digits_to_long("CUENTA")))
    )


PROFILED_TABLES = ["deaths", "case_reports", "birth_records"]


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw death, case and birth tables before any join."""
    out = None
    for name in PROFILED_TABLES:
        prof = profile_columns(read_table(spark, data_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out
