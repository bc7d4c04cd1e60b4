"""Ingestion of raw tables: validate, quarantine bad rows, drop exact repeats, publish.

Each ingest is one pass: exact repeats are removed (a shuffle on all
columns), every row gets the first failing reason or none, and the two
outcomes are written side by side. Clean tables are partitioned by year and
written with overwrite, so a rerun replaces the earlier load instead of
appending it a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.rules import DEATH_AGE_LABELS, event_label
from vitalis.functions.text import digits_to_long, pad_code, year_from_file_name
from vitalis.operators.strata import distinct_rows
from vitalis.plans.births import is_header_row
from vitalis.session import work_dir
from vitalis.sources.sinks import publish
from vitalis.sources.tables import BIRTH_COLUMNS, read_table

DEATH_SEXES = ["masculino", "femenino", "desconocido", "indeterminado"]
CLEAN, QUARANTINE = "limpio", "cuarentena"


def write_outcomes(checked: DataFrame, root: str, year: str) -> tuple[DataFrame, DataFrame]:
    """Write every checked row once, split by outcome and year; return the clean and the quarantined rows.

    Rows without a reason land in ``<root>/estado=limpio/<year>=...`` (the
    clean table) and the others in ``<root>/estado=cuarentena/...`` (the
    quarantine, with its reason). One pass over the data writes both, and
    ``overwrite`` replaces an earlier run instead of appending to it.
    """
    estado = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    written = publish(checked.withColumn("estado", estado), root, ["estado", year])
    return written.where(F.col("estado") == CLEAN), written.where(F.col("estado") == QUARANTINE)


def first_failing(checks: list[tuple[str, F.Column]]) -> F.Column:
    """The name of the first check that fails (a null test counts as failing), else null."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def normalised_death_strata(df: DataFrame) -> DataFrame:
    """Adds the normalised stratum columns used by the clean table and the corrections."""
    return df.withColumns({
        "provincia": pad_code("jurisdiccion_de_residencia_id"),
        "causa": F.upper(F.trim("cie10_causa_id")),
        "sexo_n": F.lower(F.trim("sexo")),
    })


STRATUM = ["anio", "provincia", "causa", "sexo", "grupo_edad"]


def validate_deaths(deaths: DataFrame) -> DataFrame:
    """Distinct raw rows with normalised fields and ``reason`` (null for a good row)."""
    rows = normalised_death_strata(distinct_rows(deaths))
    reason = first_failing([
        ("cantidad", F.col("cantidad") >= 1),
        ("grupo_edad", F.col("grupo_edad").isin(*DEATH_AGE_LABELS)),
        ("causa", F.col("causa") != ""),
        ("sexo", F.col("sexo_n").isin(*DEATH_SEXES)),
        ("provincia", F.col("provincia").rlike("^[0-9]{2}$")),
    ])
    return rows.withColumn("reason", reason)


def deaths_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean death registrations partitioned by year; bad rows quarantined with a reason."""
    checked = validate_deaths(read_table(spark, data_dir, "deaths"))
    root = out_root or work_dir(spark, "deaths_ingest")
    clean, _ = write_outcomes(checked.withColumnRenamed("sexo", "sexo_raw").withColumnRenamed("sexo_n", "sexo"), root, "anio")
    return clean.select("anio", "provincia", "causa", "sexo", "grupo_edad", "cantidad", "archivo", "cargado_en")


def validate_cases(cases: DataFrame) -> DataFrame:
    rows = distinct_rows(cases).withColumn("evento", event_label("evento_nombre"))
    reason = first_failing([
        ("evento", F.col("evento").isNotNull()),
        ("cantidad", F.col("cantidad") >= 1),
        ("semana", F.col("sepi_min").between(1, 53)),
        ("depto", F.col("id_depto_indec_residencia").rlike("^[0-9]{3}$")),
        ("edad", F.col("id_grupo_etario").isNotNull()),
    ])
    return rows.withColumn("reason", reason)


CASE_COLUMNS = ["id_prov_indec_residencia", "id_depto_indec_residencia", "anio", "sepi_min", "id_grupo_etario",
                "grupo_etario", "evento", "cantidad", "archivo", "reportado_en"]


def case_reports_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean case reports partitioned by year; bad rows quarantined with the first failing reason."""
    checked = validate_cases(read_table(spark, data_dir, "case_reports"))
    checked = checked.withColumn("grupo_etario_raw", F.col("grupo_etario")).withColumn("grupo_etario", F.trim("grupo_etario"))
    root = out_root or work_dir(spark, "case_reports_ingest")
    clean, _ = write_outcomes(checked, root, "anio")
    return clean.select(*CASE_COLUMNS)


def birth_records_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean birth records partitioned by year; header rows counted, unreadable counts quarantined."""
    records = read_table(spark, data_dir, "birth_records")
    root = out_root or work_dir(spark, "birth_records_ingest")
    headers = records.filter(is_header_row()).groupBy("archivo").agg(F.count(F.lit(1)).alias("header_rows"))
    publish(headers, f"{root}/header_rows")
    rows = records.filter(~is_header_row()).dropDuplicates().withColumns({
        "ANIO": year_from_file_name("archivo").cast("int"),
        "CUENTA_texto": F.col("CUENTA"),
        "CUENTA": digits_to_long("CUENTA"),
    })
    checked = rows.withColumn("reason", F.when(F.col("CUENTA").isNull(), F.lit("CUENTA")))
    clean, _ = write_outcomes(checked, f"{root}/rows", "ANIO")
    attrs = [c for c in BIRTH_COLUMNS if c != "CUENTA"]
    return clean.select("ANIO", *attrs, "CUENTA")

