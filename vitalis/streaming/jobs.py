"""Streaming jobs: per-stratum death totals loaded file by file, weekly case tables.

Each job reads a landing folder with a file stream (one release or report
file per micro-batch by default) and keeps its table current with
:mod:`vitalis.streaming.incremental`. All three accept being stopped and
restarted at any point: they resume from the checkpoint, and a replayed
batch neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.functions.measures import MICROS_PER_DAY, epi_week_start_micros
from vitalis.functions.rules import event_label
from vitalis.operators.strata import sum_skip_null
from vitalis.plans.corrections import STRATUM, stratum_columns
from vitalis.sources.tables import CASE_REPORTS, DEATHS
from vitalis.streaming.incremental import add_nullable, land_new_rows, merge_delta, read_or_empty, run_file_stream

# ------------------------------------------------------------ death strata

STRATA_VALUES = ["cantidad", "archivos_set", "ultimo"]


def _death_delta(rows: DataFrame) -> DataFrame:
    # First by release file, with numbers and times only: Spark hashes these, but sorts to collect sets.
    by_file = rows.select(*stratum_columns(), "cantidad", "archivo", "cargado_en").groupBy(*STRATUM, "archivo").agg(
        sum_skip_null("cantidad").alias("cantidad"), F.max("cargado_en").alias("cargado_en"))
    return by_file.groupBy(*STRATUM).agg(
        sum_skip_null("cantidad").alias("cantidad"),
        F.array_sort(F.collect_set("archivo")).alias("archivos_set"),
        F.max(F.struct(F.col("cargado_en").alias("t"), F.col("archivo").alias("a"))).alias("ultimo"),
    )


DEATH_COMBINE = {
    "cantidad": add_nullable,
    "archivos_set": lambda old, new: F.array_sort(F.array_union(old, new)),
    "ultimo": lambda old, new: F.greatest(old, new),
}


def load_deaths_incrementally(spark: SparkSession, landing_dir: str, state_root: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Load every death release file that has arrived, once, into per-stratum totals.

    ``state_root`` holds the stream checkpoint, the landed distinct rows and
    the strata table. Returns the strata table: one row per normalised
    stratum with the summed deaths, the number of release files that
    reported it and the latest of them by load time.
    """
    rows_root, table = f"{state_root}/rows", f"{state_root}/strata"

    def process(batch: DataFrame, batch_id: int) -> None:
        new_rows = land_new_rows(spark, batch, rows_root, batch_id)
        merge_delta(spark, table, _death_delta(new_rows), STRATUM, DEATH_COMBINE, batch_id)

    run_file_stream(spark, landing_dir, DEATHS, f"{state_root}/checkpoint", process, max_files_per_trigger)
    return death_strata_view(spark, table)


def death_strata_view(spark: SparkSession, table: str) -> DataFrame:
    empty = _death_delta(spark.createDataFrame([], DEATHS))
    return read_or_empty(spark, table, empty.schema).select(
        *STRATUM, "cantidad", F.size("archivos_set").alias("archivos"), F.col("ultimo.a").alias("ultimo_archivo")
    )


# ---------------------------------------------------------- weekly cases

WEEKLY_KEYS = ["anio", "sepi_min", "id_prov_indec_residencia", "id_depto_indec_residencia", "evento"]
WEEKLY_COMBINE = {
    "casos": add_nullable,
    "reportes": lambda old, new: old + new,
    "ultimo_reporte": lambda old, new: F.greatest(old, new),
}


def _weekly_delta(rows: DataFrame) -> DataFrame:
    return rows.withColumn("evento", event_label("evento_nombre")).groupBy(*WEEKLY_KEYS).agg(
        sum_skip_null("cantidad").alias("casos"),
        F.count(F.lit(1)).alias("reportes"),
        F.max("reportado_en").alias("ultimo_reporte"),
    )


def stream_weekly_cases(spark: SparkSession, landing_dir: str, state_root: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Weekly case counts kept current as report files arrive; late reports count in their week."""
    rows_root, table = f"{state_root}/rows", f"{state_root}/weekly"

    def process(batch: DataFrame, batch_id: int) -> None:
        new_rows = land_new_rows(spark, batch, rows_root, batch_id)
        merge_delta(spark, table, _weekly_delta(new_rows), WEEKLY_KEYS, WEEKLY_COMBINE, batch_id)

    run_file_stream(spark, landing_dir, CASE_REPORTS, f"{state_root}/checkpoint", process, max_files_per_trigger)
    empty = _weekly_delta(spark.createDataFrame([], CASE_REPORTS))
    return read_or_empty(spark, table, empty.schema).select(*WEEKLY_KEYS, "casos", "reportes", "ultimo_reporte")


# -------------------------------------------------------- lateness cutoff

LATE_AFTER_DAYS = 56
CUTOFF_KEYS = ["anio", "sepi_min", "id_prov_indec_residencia", "evento"]
CUTOFF_COMBINE = {"casos": add_nullable, "casos_tardios": add_nullable}


def is_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """A report more than ``days`` after the start of its epidemiological week."""
    start = epi_week_start_micros("anio", "sepi_min")
    return F.unix_micros("reportado_en") > start + F.lit(days * MICROS_PER_DAY)


def _cutoff_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("sepi_min").isNotNull()).withColumns({
        "evento": event_label("evento_nombre"), "__late": is_late(),
    })


def _cutoff_delta(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CUTOFF_KEYS).agg(
        sum_skip_null(F.when(~F.col("__late"), F.col("cantidad"))).alias("casos"),
        sum_skip_null(F.when(F.col("__late"), F.col("cantidad"))).alias("casos_tardios"),
    )


def stream_cases_with_cutoff(spark: SparkSession, landing_dir: str, state_root: str,
                             max_files_per_trigger: int = 1) -> DataFrame:
    """Weekly timely and late case counts; late reports are also kept in a side table.

    Lateness depends only on a row's own week and report time, so the
    result does not depend on how the stream is cut into batches.
    """
    rows_root, table, late_root = f"{state_root}/rows", f"{state_root}/weekly", f"{state_root}/late"

    def process(batch: DataFrame, batch_id: int) -> None:
        new_rows = land_new_rows(spark, batch, rows_root, batch_id)
        rows = _cutoff_rows(new_rows)
        rows.filter("__late").drop("__late").write.mode("overwrite").parquet(f"{late_root}/batch={batch_id}")
        merge_delta(spark, table, _cutoff_delta(rows), CUTOFF_KEYS, CUTOFF_COMBINE, batch_id)

    run_file_stream(spark, landing_dir, CASE_REPORTS, f"{state_root}/checkpoint", process, max_files_per_trigger)
    empty = _cutoff_delta(_cutoff_rows(spark.createDataFrame([], CASE_REPORTS)))
    return read_or_empty(spark, table, empty.schema).select(*CUTOFF_KEYS, "casos", "casos_tardios")
