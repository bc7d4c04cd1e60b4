"""Live-birth indicators by year and province of residence.

Birth records arrive as raw text: each yearly file's header line appears as
a row, counts are text and some are unreadable. Cleaning drops the header
rows, removes exact repeats and sets unreadable counts aside; the
indicators are then one grouped aggregation with conditional strict sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.measures import ratio, rounded_ratio
from vitalis.functions.text import digits_to_long, label_ordinal, leading_digit, pad_code, year_from_file_name
from vitalis.operators.logistic import odds_ratios
from vitalis.operators.strata import sum_strict, sum_strict_where, sum_where
from vitalis.plans.population import projections
from vitalis.session import work_dir
from vitalis.sources.sinks import publish, read_locale_delimited, write_locale_delimited
from vitalis.sources.tables import read_table

LOW_WEIGHT = "1.Menos de 2500 gramos"
ADOLESCENT_MOTHER = ["1.Menor de 15", "2.15 a 19"]
PRIMARY_SCHOOLING_AT_MOST = "1.Hasta Primaria/C.EGB Completa"
PRETERM_BELOW = 6  # gestation bands whose leading digit is below this are preterm

COUNTS = ["BPN", "NV_MADRES_ADO", "NV_PRETERMINO", "NV_MADRE_ANALF"]
PROPORTIONS = {"BPN": "PROP_BPN", "NV_MADRES_ADO": "PROP_MADRE_ADO",
               "NV_PRETERMINO": "PROP_PRETERMINO", "NV_MADRE_ANALF": "PROP_MADRE_ANALF"}
INDICATOR_COLUMNS = ["ANIO", "PROVRES", "TOTAL_NV", *COUNTS, *PROPORTIONS.values()]


def is_header_row(c: str = "PROVRES") -> F.Column:
    """A file's header line read as data: the column holds its own name."""
    return F.coalesce(F.col(c) == F.lit(c), F.lit(False))


def clean_births(records: DataFrame) -> DataFrame:
    """Header rows dropped, exact repeats once, ``ANIO`` from the file and ``n`` the parsed count."""
    rows = records.filter(~is_header_row()).dropDuplicates()
    return rows.withColumns({"ANIO": year_from_file_name("archivo").cast("int"), "n": digits_to_long("CUENTA")})


def indicators(clean: DataFrame, by: list[str]) -> DataFrame:
    """Births and the four risk counts (strict) with their percentages, grouped by ``by``."""
    rows = clean.filter(F.col("n").isNotNull())
    conditions = {
        "BPN": F.col("IPESONAC") == LOW_WEIGHT,
        "NV_MADRES_ADO": F.coalesce(F.col("IMEDAD").isin(*ADOLESCENT_MOTHER), F.lit(False)),
        "NV_PRETERMINO": leading_digit("ITIEMGEST") < PRETERM_BELOW,
        "NV_MADRE_ANALF": F.col("IMINSTRUC") == PRIMARY_SCHOOLING_AT_MOST,
    }
    agg = rows.groupBy(*by).agg(
        sum_strict("n").alias("TOTAL_NV"),
        *[sum_strict_where(cond, "n").alias(name) for name, cond in conditions.items()],
    )
    return agg.withColumns({p: rounded_ratio(c, "TOTAL_NV", 100, 2) for c, p in PROPORTIONS.items()})


def birth_indicators(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Births and four risk indicators by year and province; one output folder per year.

    Rows whose count cannot be read are written to a quarantine table.
    """
    clean = clean_births(read_table(spark, data_dir, "birth_records"))
    root = out_root or work_dir(spark, "birth_indicators")
    publish(clean.filter(F.col("n").isNull()).drop("n"), f"{root}/quarantine")
    out = indicators(clean, ["ANIO", "PROVRES"]).select(*INDICATOR_COLUMNS)
    return publish(out, f"{root}/indicators", ["ANIO"])


# ------------------------------------------------------ births by department

MULTIPLE_BIRTH = "2.Múltiple"
UNKNOWN_DIGIT = 9  # the leading digit of labels such as "9.Sin especificar"


def clean_department_births(records: DataFrame) -> DataFrame:
    """Exact repeats once, three-digit department codes, ``ANIO`` from the file and ``n`` the parsed count."""
    code = F.trim("DEPRES")
    return clean_births(records).withColumn("DEPRES", F.when(F.length(code) < 3, F.lpad(code, 3, "0")).otherwise(code))


def risk_conditions() -> dict[str, F.Column]:
    """The four risks of the birth indicators; unknown attributes make none of them true."""
    return {
        "BPN": F.col("IPESONAC") == LOW_WEIGHT,
        "NV_MADRES_ADO": F.col("IMEDAD").isin(*ADOLESCENT_MOTHER),
        "NV_PRETERMINO": leading_digit("ITIEMGEST") < PRETERM_BELOW,
        "NV_MADRE_ANALF": F.col("IMINSTRUC") == PRIMARY_SCHOOLING_AT_MOST,
    }


def birth_indicators_by_department(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Births and four risk indicators by year and department of residence; one output folder per year.

    Births with an unknown attribute count in the total and add nothing to that
    attribute's indicator. Rows whose count can't be read go to a quarantine table.
    """
    clean = clean_department_births(read_table(spark, data_dir, "birth_records_departments"))
    root = out_root or work_dir(spark, "birth_indicators_by_department")
    publish(clean.filter(F.col("n").isNull()).drop("n"), f"{root}/quarantine")
    keys = ["ANIO", "PROVRES", "DEPRES"]
    counts = clean.filter(F.col("n").isNotNull()).groupBy(*keys).agg(
        F.sum("n").alias("TOTAL_NV"),
        *[F.coalesce(sum_where(cond, "n"), F.lit(0)).alias(name) for name, cond in risk_conditions().items()])
    out = counts.withColumns({p: rounded_ratio(c, "TOTAL_NV", 100, 2) for c, p in PROPORTIONS.items()})
    return publish(out.select(*keys, "TOTAL_NV", *COUNTS, *PROPORTIONS.values()), f"{root}/indicators", ["ANIO"])


def low_birth_weight_risks(records: DataFrame) -> DataFrame:
    """Odds ratios of low birth weight for four risk factors, each adjusted for the others.

    Every birth counts once. Births with an unknown weight or factor are left out.
    """
    known = F.lit(True)
    for column in ("IPESONAC", "ITIEMGEST", "IMEDAD", "IMINSTRUC", "TIPPARTO"):
        known = known & (leading_digit(column) < UNKNOWN_DIGIT)
    conditions = risk_conditions()
    return odds_ratios(
        clean_department_births(records).filter(known & F.col("n").isNotNull()), conditions["BPN"],
        {"pretermino": conditions["NV_PRETERMINO"], "multiple": F.col("TIPPARTO") == MULTIPLE_BIRTH,
         "madre_adolescente": conditions["NV_MADRES_ADO"], "primaria": conditions["NV_MADRE_ANALF"]},
        F.col("n"))


def low_birth_weight_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which births are at risk of low weight, from the records by department."""
    return low_birth_weight_risks(read_table(spark, data_dir, "birth_records_departments"))


def birth_indicators_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same indicators over the whole territory, one row per year (PROVRES ``TOTAL``)."""
    clean = clean_births(read_table(spark, data_dir, "birth_records"))
    return indicators(clean, ["ANIO"]).withColumn("PROVRES", F.lit("TOTAL")).select(*INDICATOR_COLUMNS)


WEIGHT_BANDS = {"p1": 1, "p2": 2, "p3": 3, "p4": 4, "p9": 9}


def births_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per year and province with one column per birth-weight band (0 where none)."""
    clean = clean_births(read_table(spark, data_dir, "birth_records"))
    band = leading_digit("IPESONAC")
    aggs = [F.coalesce(F.sum(F.when(band == d, F.col("n"))), F.lit(0)).alias(name) for name, d in WEIGHT_BANDS.items()]
    aggs.append(F.coalesce(F.sum(F.when(F.col("IPESONAC").isNull(), F.col("n"))), F.lit(0)).alias("sin_dato"))
    return clean.groupBy("ANIO", "PROVRES").agg(*aggs)


def crude_birth_rate(spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Live births per 1,000 population by year and province of residence."""
    clean = clean_births(read_table(spark, data_dir, "birth_records")).filter(F.col("ANIO").between(first_year, last_year))
    clean = clean.withColumn("PROVRES", pad_code("PROVRES"))  # before grouping, so that one province has one row
    births = indicators(clean, ["ANIO", "PROVRES"]).select("ANIO", "PROVRES", F.col("TOTAL_NV").alias("nacimientos"))
    history = read_table(spark, data_dir, "population_history")
    estimated = (
        history.filter((F.col("sexo") == "Ambos sexos") & label_ordinal("gredad").between(1, 17)
                       & F.col("ano").between(first_year, min(last_year, 2021)))
        .groupBy(F.col("ano").alias("ANIO"), pad_code(F.col("codigo").cast("string")).alias("PROVRES"))
        .agg(F.sum("poblacion").alias("poblacion"))
    )
    projected = (
        projections(read_table(spark, data_dir, "projection_cells"))
        .filter((F.col("sexo") == "Ambos sexos") & (F.col("id_edad") == 22) & F.col("anio").between(2022, last_year))
        .groupBy(F.col("anio").alias("ANIO"), pad_code(F.col("codigo").cast("string")).alias("PROVRES"))
        .agg(F.sum("value").alias("poblacion"))
    )
    pop = estimated.unionByName(projected)
    out = births.join(pop, ["ANIO", "PROVRES"], "left")
    return out.select("ANIO", "PROVRES", "nacimientos", "poblacion", ratio("nacimientos", "poblacion", 1000).alias("tasa"))


def birth_indicators_text(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the birth indicators as semicolon text with decimal commas, and read them back.

    The text has a header, no row names and ``NA`` for nulls; reading it
    back with the same rules gives the same rows and values.
    """
    clean = clean_births(read_table(spark, data_dir, "birth_records"))
    table = indicators(clean, ["ANIO", "PROVRES"]).select(*INDICATOR_COLUMNS)
    path = f"{out_root or work_dir(spark, 'birth_indicators_text')}/indicadores_csv"
    write_locale_delimited(table, path)
    return read_locale_delimited(spark, path, table.schema)
