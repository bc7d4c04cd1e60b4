"""Deaths by cause as the registry offices send them: one workbook per office and year.

Offices order their columns differently and use different programs, and some
files arrive cut short. Each workbook is read on an executor; a file that can't
be read gives no rows and is reported with its path and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.measures import ratio
from vitalis.operators.strata import sum_skip_null
from vitalis.plans.births import clean_births, indicators
from vitalis.session import work_dir
from vitalis.sources.sinks import publish
from vitalis.sources.tables import read_table
from vitalis.sources.xlsx import first_sheets, whole_number

LABEL = "GRUPO DE CAUSAS DE MUERTE"
COUNTS = ["TOTAL", "Menor de 1", "De 1 a 4", *[f"De {age} a {age + 4}" for age in range(5, 85, 5)], "De 85 y mas", "Sin especificar"]
FIRST_YEAR, LAST_YEAR = 2020, 2023


def column_name(header: str) -> str:
    return header.replace(" ", "_")


def office_tables(files: DataFrame) -> DataFrame:
    """The typed rows of every workbook's first sheet, and one row with ``problem`` for each unreadable one."""
    counts = [whole_number(F.col("cells")[header]).alias(column_name(header)) for header in COUNTS]
    return first_sheets(files).select("path", "fila", F.col("cells")[LABEL].alias(column_name(LABEL)), *counts, "problem")


def read_offices(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Every workbook read once: its rows, and the unreadable ones (``path, problem``), both published under ``root``."""
    files = read_table(spark, data_dir, "cause_workbooks")
    tables = publish(office_tables(files), f"{root}/tablas")
    unreadable = publish(tables.where("problem is not null").select("path", "problem"), f"{root}/libros_ilegibles")
    return tables.where("problem is null").drop("problem"), unreadable


def cause_workbook_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The first sheets of all workbooks as one table; unreadable workbooks are listed in ``libros_ilegibles``."""
    return read_offices(spark, data_dir, out_root or work_dir(spark, "cause_workbook_table"))[0]


def infant_mortality(tables: DataFrame, paths: DataFrame, unreadable: DataFrame, births: DataFrame) -> DataFrame:
    """Infant deaths per 1,000 births by year and province, with how many of its workbooks could be read.

    ``paths`` lists all workbooks and ``births`` has anio, provincia and
    nacimientos. Deaths are null where no workbook could be read.
    """
    place = [F.regexp_extract("path", r"(\d{4})\.xlsx$", 1).try_cast("int").alias("anio"),
             F.regexp_extract("path", r"causas/([^/]+)/", 1).alias("provincia")]
    top_level = ~F.col(column_name(LABEL)).startswith(" ") & F.col("TOTAL").isNotNull()

    def measured(rows: DataFrame, *by: F.Column | str, **values: F.Column) -> DataFrame:
        """``rows`` with the given measures, the others null, so that all sources add up in one aggregation."""
        names = ("births", "books", "unreadable", "deaths")
        return rows.select(*by, *[values.get(n, F.lit(None)).cast("long").alias(n) for n in names])

    parts = (
        measured(tables.where(top_level), *place, deaths=F.col("Menor_de_1"))
        .unionByName(measured(paths, *place, books=F.lit(1)))
        .unionByName(measured(unreadable, *place, unreadable=F.lit(1)))
        .unionByName(measured(births, "anio", "provincia", births=F.col("nacimientos")))
    )
    total = lambda name: sum_skip_null(name).cast("long")
    sums = parts.where(F.col("anio").between(FIRST_YEAR, LAST_YEAR)).groupBy("anio", "provincia").agg(
        F.sum("births").alias("nacimientos"), (total("books") - total("unreadable")).alias("libros"),
        total("unreadable").alias("libros_ilegibles"), total("deaths").alias("deaths"))
    out = sums.withColumn("defunciones", F.when(F.col("libros") > 0, F.col("deaths")))
    return out.select("anio", "provincia", "nacimientos", "libros", "libros_ilegibles", "defunciones",
                      ratio("defunciones", "nacimientos", 1000).alias("tasa"))


def infant_mortality_by_province(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Infant mortality from the offices' workbooks and the birth records."""
    tables, unreadable = read_offices(spark, data_dir, out_root or work_dir(spark, "infant_mortality_by_province"))
    births = indicators(clean_births(read_table(spark, data_dir, "birth_records")), ["ANIO", "PROVRES"]).select(
        F.col("ANIO").alias("anio"), F.col("PROVRES").alias("provincia"), F.col("TOTAL_NV").alias("nacimientos"))
    return infant_mortality(tables, read_table(spark, data_dir, "cause_workbooks").select("path"), unreadable, births)
