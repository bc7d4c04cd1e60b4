"""Manual corrections of death strata: upsert of the latest correction, and its audit.

Strata are the normalised (year, province, cause, sex, age) keys; nulls in a
key match nulls. For each stratum only the latest correction applies (ties
to the larger id): ``actualizar`` sets the count, adding the stratum when
absent, and ``eliminar`` removes it. Corrections are few next to deaths: the
strata meet them only through inner, anti and semi joins whose other side is
the corrections, materialised once and broadcast when their row count is
under a bound, so the strata table is never shuffled for a merge or an
audit. Above the bound the same joins run as shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.text import pad_code
from vitalis.operators.strata import broadcast_if, distinct_rows, null_safe_keys, small_side, sum_skip_null
from vitalis.session import work_dir
from vitalis.sources.sinks import publish
from vitalis.sources.tables import read_table
from vitalis.sources.versions import add_version, current_version, read_current, read_entries, write_parts

STRATUM = ["anio", "provincia", "causa", "sexo", "grupo_edad"]
UPDATE, DELETE = "actualizar", "eliminar"


def stratum_columns() -> list[F.Column]:
    return [
        F.col("anio"),
        pad_code("jurisdiccion_de_residencia_id").alias("provincia"),
        F.upper(F.trim("cie10_causa_id")).alias("causa"),
        F.lower(F.trim("sexo")).alias("sexo"),
        F.col("grupo_edad"),
    ]


def death_strata(deaths: DataFrame) -> DataFrame:
    """Summed deaths per normalised stratum (exact repeats once; null counts add nothing, so
    a stratum whose counts are all null sums to 0)."""
    rows = distinct_rows(deaths).select(*stratum_columns(), "cantidad")
    return rows.groupBy(*STRATUM).agg(sum_skip_null("cantidad").alias("cantidad"))


def ranked_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with normalised strata and ``wins``: the latest of its stratum (ties to larger id).

    The winner of each stratum is found with a max over ``(corregido_en,
    correccion_id)``, an aggregation that combines map-side, so a stratum
    corrected very many times does not land whole in one task.
    """
    rows = corrections.select("correccion_id", *stratum_columns(), "accion", "cantidad", "corregido_en")
    latest = rows.groupBy(*STRATUM).agg(
        F.max(F.struct("corregido_en", "correccion_id")).getField("correccion_id").alias("__winner")
    )
    joined = rows.alias("__r").join(latest.alias("__l"), null_safe_keys("__r", "__l", STRATUM), "left")
    return joined.select(
        "__r.correccion_id", *[F.col(f"__r.{k}").alias(k) for k in STRATUM], "__r.accion", "__r.cantidad",
        "__r.corregido_en", (F.col("__r.correccion_id") == F.col("__l.__winner")).alias("wins"),
    )


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """The latest correction of each stratum: ``STRATUM, __accion, __nuevo``."""
    return ranked_corrections(corrections).filter("wins").select(
        *STRATUM, F.col("accion").alias("__accion"), F.col("cantidad").alias("__nuevo")
    )


def apply_corrections(strata: DataFrame, corrections: DataFrame) -> DataFrame:
    """Strata after applying the winning corrections: ``STRATUM, cantidad, corregido``.

    A stratum no correction touches keeps its count and its ``corregido``
    flag (false when ``strata`` has none). A touched stratum takes the new
    count (``actualizar``) or is removed (``eliminar``); a corrected stratum
    the table lacks is added. The strata are joined only to the winning
    corrections (anti and inner joins), and the additions are found among
    the corrections alone, so the strata are scanned, not shuffled, when the
    corrections are broadcast.
    """
    winners, small = small_side(winning_corrections(corrections))
    winners = broadcast_if(small)(winners)
    was = F.col("corregido") if "corregido" in strata.columns else F.lit(False)
    base = strata.select(*STRATUM, "cantidad", was.alias("corregido")).alias("__s")
    on = null_safe_keys("__s", "__c", STRATUM)
    untouched = base.join(winners.alias("__c"), on, "left_anti").select(*STRATUM, "cantidad", "corregido")
    hit = base.join(winners.alias("__c"), on, "inner")
    action = F.col("__c.__accion")
    kept = hit.filter(F.coalesce(action != DELETE, F.lit(True))).select(
        *[F.col(f"__s.{k}").alias(k) for k in STRATUM],
        F.when(action == UPDATE, F.col("__c.__nuevo")).otherwise(F.col("__s.cantidad")).alias("cantidad"),
        F.lit(True).alias("corregido"),
    )
    # At most one stratum per winning correction, so bounded like the winners.
    hit_keys = broadcast_if(small)(hit.select(*[F.col(f"__s.{k}").alias(k) for k in STRATUM]))
    absent = winners.alias("__c").join(hit_keys.alias("__h"), null_safe_keys("__c", "__h", STRATUM), "left_anti")
    added = absent.filter(F.coalesce(F.col("__accion") != DELETE, F.lit(True))).select(
        *STRATUM, F.when(F.col("__accion") == UPDATE, F.col("__nuevo")).alias("cantidad"), F.lit(True).alias("corregido"),
    )
    return untouched.unionByName(kept).unionByName(added)


def death_strata_corrected(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the latest manual corrections into the death strata table, in place.

    The strata table lives under ``out_root`` in one folder per year. The merge
    rewrites only the years that corrections touch; rerunning with the same
    corrections leaves the table as it is. The applied corrections are kept in
    an audit table.
    """
    root = out_root or work_dir(spark, "death_strata_corrected")
    deaths = read_table(spark, data_dir, "deaths")
    corrections = read_table(spark, data_dir, "death_corrections")
    strata_path = f"{root}/strata"
    write_strata(spark, strata_path, death_strata(deaths).withColumn("corregido", F.lit(False)))
    publish(correction_audit_from(read_strata(spark, strata_path).drop("corregido"), corrections), f"{root}/audit")
    merge_corrections(spark, strata_path, corrections)
    return read_strata(spark, strata_path)


TABLE = "estratos"
TABLE_SCHEMA = "anio int, provincia string, causa string, sexo string, grupo_edad string, cantidad long, corregido boolean"


def write_strata(spark: SparkSession, strata_path: str, strata: DataFrame) -> None:
    """Replace the whole strata table."""
    add_version(spark, strata_path, write_parts(strata, strata_path, TABLE, F.col("anio")))


def read_strata(spark: SparkSession, strata_path: str) -> DataFrame:
    """The strata table as the last complete run left it."""
    return read_current(spark, strata_path, TABLE, TABLE_SCHEMA)


def merge_corrections(spark: SparkSession, strata_path: str, corrections: DataFrame) -> None:
    """Apply corrections to a strata table, reading and rewriting only the years that they touch.

    The new folders of these years replace the old ones in one step, so a merge
    that stops half-way changes nothing and can be run again. A year whose
    strata were all removed has no folder any more.
    """
    found = [r["anio"] for r in corrections.select("anio").distinct().collect()]  # a few dozen years at most
    years = {"null" if y is None else str(y) for y in found}
    _, entries = current_version(spark, strata_path)
    touched = read_entries(spark, strata_path, [e for e in entries if e.part in years], TABLE_SCHEMA)
    merged = apply_corrections(touched, corrections).select(*STRATUM, "cantidad", "corregido")
    written = write_parts(merged, strata_path, TABLE, F.col("anio"))
    add_version(spark, strata_path, [e for e in entries if e.part not in years] + written)


def correction_audit_from(strata: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per correction: applied, superseded or new, with the counts before and after."""
    ranked = ranked_corrections(corrections)
    winners = ranked.filter("wins").select(*STRATUM, F.col("accion").alias("__win_accion"), F.col("cantidad").alias("__win_n"))
    with_win = ranked.alias("__r").join(winners.alias("__w"), null_safe_keys("__r", "__w", STRATUM), "left").select(
        *[F.col(f"__r.{k}").alias(k) for k in STRATUM], "__r.correccion_id", "__r.accion", "__r.wins",
        "__w.__win_accion", "__w.__win_n",
    )
    keys, small = small_side(ranked.select(*STRATUM).distinct())
    keys = broadcast_if(small)(keys)
    seen = strata.alias("__s").join(keys.alias("__k"), null_safe_keys("__s", "__k", STRATUM), "left_semi")
    marked = seen.select(*STRATUM, "cantidad", F.lit(True).alias("__present"))
    joined = with_win.alias("__a").join(marked.alias("__d"), null_safe_keys("__a", "__d", STRATUM), "left")
    present = F.col("__d.__present").isNotNull()
    estado = F.when(~F.col("__a.wins"), F.lit("superseded")).when(present, F.lit("applied")).otherwise(F.lit("new"))
    despues = F.when(F.col("__a.__win_accion") == UPDATE, F.col("__a.__win_n"))
    return joined.select(
        F.col("__a.correccion_id").alias("correccion_id"), F.col("__a.accion").alias("accion"),
        estado.alias("estado"), F.col("__d.cantidad").alias("antes"), despues.alias("despues"),
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manual correction classified as applied, superseded or new."""
    deaths = read_table(spark, data_dir, "deaths")
    return correction_audit_from(death_strata(deaths), read_table(spark, data_dir, "death_corrections"))


# --------------------------------------------------------------------- history

def strata_history(deaths: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every count that a stratum has had, from ``desde`` until ``hasta`` (null where it still holds).

    A load adds to the count until the stratum is first corrected; from then on
    only corrections change it. All that happens at one instant takes effect
    together, and what leaves the count as it was begins no new period. A
    stratum has no row for the time in which it is removed.
    """
    correction = F.struct("correccion_id", "accion", "cantidad")
    loads = distinct_rows(deaths).select(
        *stratum_columns(), F.col("cargado_en").alias("desde"), F.coalesce("cantidad", F.lit(0)).alias("added"))
    fixes = corrections.select(*stratum_columns(), F.col("corregido_en").alias("desde"), correction.alias("fix"))
    # One row per stratum and instant; of several corrections the one with the largest id counts.
    events = loads.unionByName(fixes, allowMissingColumns=True).groupBy(*STRATUM, "desde").agg(
        F.sum("added").alias("added"), F.max("fix").alias("fix"))
    in_order = Window.partitionBy(*STRATUM).orderBy("desde")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = events.select(*STRATUM, "desde", F.sum("added").over(so_far).alias("loaded"), F.last("fix", ignorenulls=True).over(so_far).alias("fix"))
    state = F.when(F.col("fix").isNull(), F.struct(F.lit(True).alias("exists"), F.col("loaded").alias("cantidad"))).otherwise(
        F.struct((F.col("fix.accion") != DELETE).alias("exists"), F.when(F.col("fix.accion") == UPDATE, F.col("fix.cantidad")).alias("cantidad")))
    states = states.select(*STRATUM, "desde", state.alias("state"))
    changes = states.withColumn("before", F.lag("state").over(in_order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    periods = changes.withColumn("hasta", F.lead("desde").over(in_order)).filter("state.exists")
    return periods.select(*STRATUM, F.col("state.cantidad").alias("cantidad"), "desde", "hasta")


def death_strata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count that each death stratum has had, with the period in which it held."""
    return strata_history(read_table(spark, data_dir, "deaths"), read_table(spark, data_dir, "death_corrections"))
