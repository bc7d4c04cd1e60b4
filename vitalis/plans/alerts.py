"""Early warning from the weekly case reports: outbreaks, and estimates of weeks still being reported.

The case reports are aggregated to weekly counts first; everything after that
works on tables bounded by departments or provinces times weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.measures import MICROS_PER_DAY, epi_week_start_micros, ratio
from vitalis.functions.rules import PANEL_WEEKS
from vitalis.operators.strata import declared_grid, distinct_rows
from vitalis.plans.surveillance import _in_grid
from vitalis.sources.tables import read_table

DEPARTMENT = ["provincia", "deptos"]
# A week is compared with the seven weeks from nine to three weeks before it.
BASELINE = (-9, -3)


def department_weeks(cases: DataFrame) -> DataFrame:
    """Cases of every reported department in each week of every year, 0 where none: ``provincia, deptos, anio, semana, casos``."""
    named = cases.withColumns({"provincia": F.col("id_prov_indec_residencia"), "deptos": F.col("id_depto_indec_residencia")})
    years = cases.select(F.array_sort(F.collect_set("anio"))).scalar()
    grid = declared_grid(named.where("deptos is not null").select(*DEPARTMENT).distinct(), {
        "anio": years, "semana": F.sequence(F.lit(PANEL_WEEKS[0]), F.lit(PANEL_WEEKS[1]))})
    counts = distinct_rows(named).where(_in_grid(None)).groupBy(*DEPARTMENT, "anio", F.col("sepi_min").alias("semana")).agg(
        F.sum("cantidad").alias("casos"))
    return grid.join(counts, [*DEPARTMENT, "anio", "semana"], "left").withColumn("casos", F.coalesce("casos", F.lit(0)))


def is_alarm(cases: Column, total: Column, squares: Column, weeks: int) -> Column:
    """Whether ``cases`` exceed a baseline's mean by more than three sample standard deviations.

    The baseline is given by its sum and its sum of squares. Both sides are
    multiplied out and squared, so whole numbers are compared and equality is exact.
    """
    # x - S/n > 3 sqrt((n Q - S^2) / (n (n - 1)))  <=>  n x > S and (n - 1) (n x - S)^2 > 9 n (n Q - S^2)
    above = cases * weeks - total
    return (above > 0) & (above * above * (weeks - 1) > (squares * weeks - total * total) * (9 * weeks))


def outbreaks(weekly: DataFrame) -> DataFrame:
    """Unbroken runs of alarm weeks of each department in a dense table of weekly cases.

    Week 52 is followed by week 1 of the next year. The first nine weeks have no
    whole baseline and are never alarms.
    """
    in_order = Window.partitionBy(*DEPARTMENT).orderBy("anio", "semana")
    before = in_order.rowsBetween(*BASELINE)
    count = F.col("casos").cast("decimal(18,0)")
    marked = weekly.select(
        *DEPARTMENT, "anio", "semana", "casos", F.row_number().over(in_order).alias("turn"),
        F.sum(count).over(before).cast("decimal(19,0)").alias("total"), F.sum(count * count).over(before).cast("decimal(36,0)").alias("squares"))
    weeks = BASELINE[1] - BASELINE[0] + 1
    alarms = marked.where((F.col("turn") > -BASELINE[0]) & is_alarm(count, F.col("total"), F.col("squares"), weeks))
    runs = alarms.withColumn("run", F.col("turn") - F.row_number().over(in_order))
    week = F.struct("turn", "anio", "semana")
    found = runs.groupBy(*DEPARTMENT, "run").agg(
        F.min(week).alias("first"), F.max(week).alias("last"), F.count(F.lit(1)).cast("int").alias("semanas"),
        F.sum("casos").alias("casos"), F.max("casos").alias("pico"),
        F.min(F.struct((-F.col("casos")).alias("least"), "turn", "anio", "semana")).alias("top"))
    return found.select(
        *DEPARTMENT, F.col("first.anio").alias("anio_inicio"), F.col("first.semana").alias("semana_inicio"),
        F.col("last.anio").alias("anio_fin"), F.col("last.semana").alias("semana_fin"), "semanas", "casos", "pico",
        F.col("top.anio").alias("anio_pico"), F.col("top.semana").alias("semana_pico"))


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbreaks of all reported departments."""
    return outbreaks(department_weeks(read_table(spark, data_dir, "case_reports")))


# ------------------------------------------------------------------- nowcast

# A week's count is taken as final after so many weeks; younger weeks are estimated.
FINAL_WEEKS, NOWCAST_YEAR = 12, 2024


def reporting_triangle(cases: DataFrame) -> DataFrame:
    """``provincia, day, within``: each week's cases reported within 1, 2, ... 12 weeks of its start.

    ``day`` is the start in days since 1970; weeks of two years that start on the
    same day are one.
    """
    start = epi_week_start_micros("anio", "sepi_min")
    rows = distinct_rows(cases).where("sepi_min is not null")
    day = (start / MICROS_PER_DAY).cast("int")
    reported, counts = F.unix_micros("reportado_en"), F.coalesce("cantidad", F.lit(0))
    sums = [F.sum(F.when(reported < start + 7 * k * MICROS_PER_DAY, counts).otherwise(0)).alias(f"within_{k}") for k in range(1, FINAL_WEEKS + 1)]
    weekly = rows.groupBy(F.col("id_prov_indec_residencia").alias("provincia"), day.alias("day")).agg(*sums)
    return weekly.select("provincia", "day", F.array(*[f"within_{k}" for k in range(1, FINAL_WEEKS + 1)]).alias("within"))


def nowcasts(cases: DataFrame, year: int = NOWCAST_YEAR) -> DataFrame:
    """Estimates of the last eleven weeks as of each week's start in ``year``, and what finally came.

    A week's known cases are divided by the share that was known at the same age
    in all the province's weeks whose counts were final by then. So an estimate
    uses only reports from before its date.
    """
    triangle = reporting_triangle(cases)
    first = epi_week_start_micros(F.lit(year), F.lit(1)) / MICROS_PER_DAY
    weeks = F.sequence(F.lit(0), F.lit(PANEL_WEEKS[1] - 1))
    dates = cases.select(F.col("id_prov_indec_residencia").alias("provincia")).distinct().withColumn(
        "date", F.explode(F.transform(weeks, lambda w: first.cast("int") + w * 7)))

    # The sums over all weeks up to a date's last final one: weeks and dates in one order, a running sum over both.
    measures = [f"within_{k}" for k in range(1, FINAL_WEEKS + 1)]
    values = triangle.select("provincia", "day", F.lit(None).cast("int").alias("date"), *[F.col("within")[i].alias(m) for i, m in enumerate(measures)])
    asked = dates.select("provincia", (F.col("date") - 7 * FINAL_WEEKS).alias("day"), "date", *[F.lit(0).cast("long").alias(m) for m in measures])
    until = Window.partitionBy("provincia").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    history = values.unionByName(asked).select(
        "provincia", "date", F.array(*[F.sum(m).over(until) for m in measures]).alias("past")).where("date is not null")

    ages = history.withColumn("edad", F.explode(F.sequence(F.lit(1), F.lit(FINAL_WEEKS - 1)))).withColumn("day", F.col("date") - F.col("edad") * 7)
    known = F.coalesce(F.get("within", F.col("edad") - 1), F.lit(0))
    complete = ratio(F.get("past", F.col("edad") - 1), F.get("past", F.lit(FINAL_WEEKS - 1)))
    return ages.join(triangle, ["provincia", "day"], "left").select(
        "provincia", F.date_from_unix_date("date").alias("fecha"), "edad", F.date_from_unix_date("day").alias("inicio"),
        known.alias("conocidos"), complete.alias("completitud"), ratio(known, complete).alias("estimados"),
        F.coalesce(F.get("within", F.lit(FINAL_WEEKS - 1)), F.lit(0)).alias("finales"))


def case_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated and final counts of the latest weeks, as of every week of 2024."""
    return nowcasts(read_table(spark, data_dir, "case_reports"))
