"""Declared schemas of the raw tables and a reader that applies them.

Schemas are declared, never inferred: inference costs a second scan and
turns codes such as department ``008`` into the number 8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEATHS = _schema(
    ("anio", I),
    ("jurisdiccion_de_residencia_id", S),
    ("jurisdicion_residencia_nombre", S),
    ("cie10_causa_id", S),
    ("sexo", S),
    ("grupo_edad", S),
    ("cantidad", L),
    ("archivo", S),
    ("cargado_en", TS),
)

DEATH_CORRECTIONS = _schema(
    ("correccion_id", L),
    ("anio", I),
    ("jurisdiccion_de_residencia_id", S),
    ("cie10_causa_id", S),
    ("sexo", S),
    ("grupo_edad", S),
    ("accion", S),
    ("cantidad", L),
    ("corregido_en", TS),
)

CASE_REPORTS = _schema(
    ("id_prov_indec_residencia", I),
    ("id_depto_indec_residencia", S),
    ("anio", I),
    ("sepi_min", I),
    ("id_grupo_etario", I),
    ("grupo_etario", S),
    ("evento_nombre", S),
    ("cantidad", L),
    ("archivo", S),
    ("reportado_en", TS),
)

BIRTH_COLUMNS = ["PROVRES", "TIPPARTO", "SEXO", "IMEDAD", "ITIEMGEST", "IMINSTRUC", "IPESONAC", "CUENTA"]
BIRTH_RECORDS = _schema(*[(c, S) for c in BIRTH_COLUMNS], ("archivo", S))

BIRTH_RECORDS_DEPARTMENTS = _schema(("PROVRES", S), ("DEPRES", S), *[(c, S) for c in BIRTH_COLUMNS[1:]], ("archivo", S))

POPULATION_HISTORY = _schema(
    ("ano", I), ("codigo", I), ("localidad", S), ("sexo", S), ("gredad", S), ("poblacion", L)
)

POPULATION_DEPARTMENTS = _schema(
    ("ANO", I), ("LINK", S), ("DEPARTAMENTO", S), ("SEXO", S), ("GRUPEDAD", S), ("VALOR", S)
)

PROJECTION_CELLS = _schema(
    ("path", S), ("sheet_index", I), ("sheet", S), ("row", I), ("col", I), ("value", S)
)

# The nineteen age columns of a cause cross-tab, youngest first.
CROSSTAB_AGE_COLUMNS = [
    "menor_1", "de_1_a_4", "de_5_a_9", "de_10_a_14", "de_15_a_19", "de_20_a_24",
    "de_25_a_29", "de_30_a_34", "de_35_a_39", "de_40_a_44", "de_45_a_49", "de_50_a_54",
    "de_55_a_59", "de_60_a_64", "de_65_a_69", "de_70_a_74", "de_75_a_79", "de_80_a_84",
    "de_85_y_mas",
]
CAUSE_CROSSTAB = _schema(
    ("anio", I), ("fila", I), ("grupo_de_causas_de_muerte", S), ("total", L),
    *[(c, L) for c in CROSSTAB_AGE_COLUMNS],
    ("sin_especificar", L),
)

AGE_BAND_POPULATION = _schema(
    ("anio", I), ("ordinal", I), ("edad_desde", I), ("edad_hasta", I), ("punto_medio", D), ("poblacion", L)
)

# Files kept in a table, one row each.
WORKBOOKS = _schema(("path", S), ("content", T.BinaryType()))

SCHEMAS: dict[str, T.StructType] = {
    "deaths": DEATHS,
    "death_corrections": DEATH_CORRECTIONS,
    "case_reports": CASE_REPORTS,
    "birth_records": BIRTH_RECORDS,
    "birth_records_departments": BIRTH_RECORDS_DEPARTMENTS,
    "population_history": POPULATION_HISTORY,
    "population_departments": POPULATION_DEPARTMENTS,
    "projection_cells": PROJECTION_CELLS,
    "cause_crosstab": CAUSE_CROSSTAB,
    "age_band_population": AGE_BAND_POPULATION,
    "cause_workbooks": WORKBOOKS,
    "projection_workbooks": WORKBOOKS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
