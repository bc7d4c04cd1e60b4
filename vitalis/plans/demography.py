"""Why deaths change and where they cluster; how many children women have.

Each job reduces the registrations to yearly counts per category in one pass.
What follows works on these counts, whose number is bounded by the categories
and not by the registrations.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.rules import BOTH_SEXES, CAUSE_LABELS, EXCLUDED_PROVINCES, VITAL_LABELS, cause_group, sex_label
from vitalis.functions.text import cause_code, label_ordinal, leading_digit, pad_code
from vitalis.operators.strata import distinct_rows, not_in, sum_skip_null
from vitalis.plans.births import clean_births
from vitalis.plans.mortality import classified_deaths
from vitalis.plans.population import history_vital_bands, projections, vital_population
from vitalis.sources.tables import read_table


def _choices(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


# --------------------------------------------------------- unknowns shared out

CELL = {"SEXO": ["Varones", "Mujeres"], "EDAD": VITAL_LABELS, "causa": CAUSE_LABELS}


def share_out_unknowns(deaths: DataFrame) -> DataFrame:
    """Deaths by year, province, sex, age band and cause group, with the incompletely described ones shared out.

    A death of unknown sex, unknown age or ill-defined cause goes in parts to
    all cells that agree with what is known of it, in proportion to the fully
    described deaths there; where the province has none, to those of the whole
    country; else in equal parts. The sum of all deaths stays as it was.
    """
    code = cause_code("cie10_causa_id")
    ill_defined = code.isNull() | (code == "I46") | code.between("R00", "R99")
    known_or_null = lambda c, values: F.when(c.isin(*values), c)
    place = ["anio", "IDPROV"]
    counts = (
        distinct_rows(deaths)
        .select(
            "anio", pad_code("jurisdiccion_de_residencia_id").alias("IDPROV"),
            known_or_null(sex_label("sexo"), CELL["SEXO"]).alias("SEXO"),
            known_or_null(F.col("grupo_edad"), CELL["EDAD"]).alias("EDAD"),
            F.when(~ill_defined, cause_group(code)).alias("causa"), "cantidad",
        )
        .filter(not_in("IDPROV", EXCLUDED_PROVINCES))
        .groupBy(*place, *CELL).agg(sum_skip_null("cantidad").alias("n"))
        .checkpoint()
    )
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in CELL])
    registered = counts.filter(complete).withColumnRenamed("n", "registradas")
    nation = registered.groupBy("anio", *CELL).agg(F.sum("registradas").alias("pais"))

    parts = counts.filter(~complete & (F.col("n") != 0)).withColumn("known", F.struct(*CELL))
    for c, values in CELL.items():
        parts = parts.withColumn(c, F.explode(F.when(F.col(c).isNull(), _choices(values)).otherwise(F.array(c))))
    parts = parts.join(registered, [*place, *CELL], "left").join(nation, ["anio", *CELL], "left").fillna(0, ["registradas", "pais"])
    cells = Window.partitionBy(*place, "known")
    here, everywhere = F.sum("registradas").over(cells), F.sum("pais").over(cells)
    share = (F.when(here != 0, F.try_divide("registradas", here)).when(everywhere != 0, F.try_divide("pais", everywhere))
             .otherwise(1 / F.count(F.lit(1)).over(cells)))
    shared = parts.withColumn("part", F.col("n") * share).groupBy(*place, *CELL).agg(F.sum("part").alias("repartidas"))

    grid = counts.select(*place).distinct()
    for c, values in CELL.items():
        grid = grid.withColumn(c, F.explode(_choices(values)))
    out = grid.join(registered, [*place, *CELL], "left").join(shared, [*place, *CELL], "left")
    out = out.fillna(0, ["registradas"]).fillna(0.0, ["repartidas"])
    return out.select(*place, *CELL, "registradas", "repartidas", (F.col("registradas") + F.col("repartidas")).alias("total"))


def redistributed_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per cell with those of unknown sex, unknown age or ill-defined cause shared out."""
    return share_out_unknowns(read_table(spark, data_dir, "deaths"))


# ------------------------------------------------------- why the deaths changed

BASE_YEAR, LAST_YEAR = 2005, 2021


def explain_change(deaths: DataFrame, history: DataFrame) -> DataFrame:
    """The change in deaths since 2005, split into growth, ageing and risk, by year, province and cause group.

    Deaths are people times the bands' shares of them times the deaths per head.
    Letting the three change one after the other gives each a part of the whole
    change; the part depends on the order, so it is averaged over all orders.
    The parts are null where a band has no people in either year.
    """
    years = F.col("anio").between(BASE_YEAR, LAST_YEAR)
    per_band = lambda value, name: [F.sum(F.when(F.col("EDAD") == b, F.col(value))).alias(f"{name}{i}") for i, b in enumerate(VITAL_LABELS)]
    bands = range(len(VITAL_LABELS))
    died = classified_deaths(deaths.filter(years)).withColumnRenamed("grupo", "causa").groupBy("anio", "IDPROV", "causa").agg(
        *per_band("cantidad", "d")).checkpoint()
    people = history_vital_bands(history).filter(F.col("sexo") == BOTH_SEXES).withColumnRenamed("ano", "anio").groupBy(
        "anio", "IDPROV").agg(*per_band("poblacion", "p")).checkpoint()
    base = lambda df: df.filter(F.col("anio") == BASE_YEAR).drop("anio").withColumnsRenamed(
        {c: f"{c}_base" for c in df.columns if c[1:].isdigit()})

    grid = history_provinces(history).withColumn("anio", F.explode(F.sequence(F.lit(BASE_YEAR + 1), F.lit(LAST_YEAR))))
    grid = grid.withColumn("causa", F.explode(_choices(CAUSE_LABELS)))
    counts = [f"d{i}{when}" for i in bands for when in ("", "_base")]
    table = (
        grid.join(died, ["anio", "IDPROV", "causa"], "left").join(base(died), ["IDPROV", "causa"], "left").fillna(0, counts)
        .join(people, ["anio", "IDPROV"], "left").join(base(people), "IDPROV", "left")
    )

    def factors(when: str) -> list[tuple[Column, Column, Column]]:
        """People, share and deaths per head of each band."""
        whole = reduce(add, [F.col(f"p{i}{when}") for i in bands]).cast("double")
        return [(whole, F.try_divide(f"p{i}{when}", whole), F.try_divide(f"d{i}{when}", f"p{i}{when}")) for i in bands]

    def part(which: int) -> Column:
        """The mean over the six orders: the other two are both old or both new in two orders each, and mixed in one each."""
        one, two = (k for k in range(3) if k != which)
        return reduce(add, [
            (new[which] - old[which]) * ((old[one] * old[two] + new[one] * new[two]) / 3 + (old[one] * new[two] + new[one] * old[two]) / 6)
            for old, new in zip(factors("_base"), factors(""))
        ])

    change = reduce(add, [F.col(f"d{i}") - F.col(f"d{i}_base") for i in bands])
    return table.select("anio", "IDPROV", "causa", change.cast("long").alias("cambio"),
                        part(0).alias("crecimiento"), part(1).alias("envejecimiento"), part(2).alias("riesgo"))


def history_provinces(history: DataFrame) -> DataFrame:
    """``IDPROV`` of every province with yearly estimates; code 1 is the nation."""
    return history.filter(F.col("codigo") != 1).select(pad_code(F.col("codigo").cast("string")).alias("IDPROV")).distinct()


def mortality_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the change in deaths since 2005 is due to growth, ageing and risk."""
    return explain_change(read_table(spark, data_dir, "deaths"), read_table(spark, data_dir, "population_history"))


# ------------------------------------------------------------ clusters in time

SCAN_YEARS = (2005, 2023)
LONGEST_RUN = 9


def scan_clusters(deaths: DataFrame) -> DataFrame:
    """For every province and cause code the run of up to nine years with the clearest excess of deaths.

    A run's deaths are compared with those expected if the province's deaths had
    followed the nation's course, by the likelihood ratio of a Poisson scan.
    Runs that score the same up to rounding are ties: the shortest wins, then the
    earliest. Provinces without any excess have no row.
    """
    first, last = SCAN_YEARS
    n_years = last - first + 1
    counts = (
        distinct_rows(deaths)
        .select("anio", pad_code("jurisdiccion_de_residencia_id").alias("IDPROV"), cause_code("cie10_causa_id").alias("causa"), "cantidad")
        .filter(not_in("IDPROV", EXCLUDED_PROVINCES) & F.col("causa").isNotNull())
        .groupBy("IDPROV", "causa").agg(
            sum_skip_null("cantidad").alias("own"),
            # Deaths up to and with each year, after a 0: a run's deaths are a difference of two.
            F.array(F.lit(0).cast("long"), *[
                sum_skip_null(F.when(F.col("anio").between(first, y), F.col("cantidad"))) for y in range(first, last + 1)
            ]).alias("until"))
        .checkpoint()
    )
    nation = counts.groupBy("causa").agg(
        F.sum("own").alias("all"), F.array(*[F.sum(F.get("until", F.lit(i))) for i in range(n_years + 1)]).alias("all_until"))

    # The runs of a province and cause stay in the partition that the join brought them to.
    runs = counts.filter("own > 0").join(nation, "causa").withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(n_years - 1))))
    runs = runs.withColumn("length", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_RUN), n_years - F.col("start")))))
    within = lambda sums: F.get(sums, F.col("start") + F.col("length")) - F.get(sums, F.col("start"))
    runs = runs.select("causa", "IDPROV", "length", "start", "all", within("until").alias("c"),
                       (F.col("own") * within("all_until") / F.col("all")).alias("e")).filter("c > e")
    rest = F.col("all") - F.col("c")
    outside = F.when(rest > 0, rest * F.ln(rest / (F.col("all") - F.col("e")))).otherwise(0.0)
    runs = runs.withColumn("score", F.col("c") * F.ln(F.col("c") / F.col("e")) + outside)
    scored = runs.groupBy("causa", "IDPROV").agg(
        F.max("score").alias("highest"), F.collect_list(F.struct("length", "start", "c", "e", "score")).alias("runs"))
    best = F.array_min(F.filter("runs", lambda r: r["score"] > F.col("highest") * (1 - 1e-9)))
    return scored.filter("highest > 1e-9").select("IDPROV", "causa", best.alias("best")).select(
        "IDPROV", "causa", (F.col("best.start") + first).alias("desde"), (F.col("best.start") + F.col("best.length") + first - 1).alias("hasta"),
        F.col("best.c").alias("observadas"), F.col("best.e").alias("esperadas"), F.col("best.score").alias("puntaje"))


def cause_cluster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which each cause of death stood out most in each province."""
    return scan_clusters(read_table(spark, data_dir, "deaths"))


# ------------------------------------------------------------------- fertility

# Mothers' bands 15-19 to 45-49; the youngest and oldest mothers count in the nearest one.
MOTHER_BANDS = {(1, 2): 17.5, (3,): 22.5, (4,): 27.5, (5,): 32.5, (6,): 37.5, (7,): 42.5, (8,): 47.5}
FIRST_BAND_ID = 4  # the five-year id of ages 15-19 in the population tables
LAST_ESTIMATED_YEAR = 2021


def fertility(clean: DataFrame, women: DataFrame) -> DataFrame:
    """Children per woman, adolescent birth rate and mean age of mothers by year and province.

    ``clean`` are cleaned birth rows, ``women`` has ANIO, PROVRES, id_edad and n.
    Births to mothers of unknown age are spread like the others of the province
    and year. The rates are null where a band has no women or no age is known.
    """
    digit, bands = leading_digit("IMEDAD"), range(len(MOTHER_BANDS))
    births = clean.filter(F.col("n").isNotNull() & not_in("PROVRES", EXCLUDED_PROVINCES)).groupBy("ANIO", "PROVRES").agg(
        F.sum("n").alias("nacimientos"), *[sum_skip_null(F.when(digit.isin(*d), F.col("n"))).alias(f"b{i}") for i, d in enumerate(MOTHER_BANDS)])
    women = women.groupBy("ANIO", "PROVRES").agg(
        *[F.max(F.when(F.col("id_edad") == FIRST_BAND_ID + i, F.col("n"))).alias(f"w{i}") for i in bands])
    total = lambda columns: reduce(add, columns)
    spread = F.try_divide("nacimientos", total([F.col(f"b{i}") for i in bands]))
    rates = [F.try_divide(F.col(f"b{i}") * spread, F.col(f"w{i}")) for i in bands]
    weighted = total([r * age for r, age in zip(rates, MOTHER_BANDS.values())])
    children = 5 * total(rates)
    return births.join(women, ["ANIO", "PROVRES"], "left").select(
        "ANIO", "PROVRES", "nacimientos", children.alias("hijos_por_mujer"),
        F.when(children.isNotNull(), rates[0] * 1000).alias("tasa_adolescente"), F.try_divide(weighted, total(rates)).alias("edad_media"))


def fertility_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children per woman, adolescent birth rate and mean age of mothers by year and province."""
    code = pad_code(F.col("codigo").cast("string")).alias("PROVRES")
    women = F.col("sexo") == "Mujeres"
    estimated = read_table(spark, data_dir, "population_history").filter(women & (F.col("ano") <= LAST_ESTIMATED_YEAR)).select(
        F.col("ano").alias("ANIO"), code, label_ordinal("gredad").alias("id_edad"), F.col("poblacion").alias("n"))
    projected = projections(read_table(spark, data_dir, "projection_cells")).filter(women & (F.col("anio") > LAST_ESTIMATED_YEAR)).select(
        F.col("anio").alias("ANIO"), code, "id_edad", F.col("value").alias("n"))
    return fertility(clean_births(read_table(spark, data_dir, "birth_records")), estimated.unionByName(projected))


# -------------------------------------------------------------------- forecast

FORECAST_YEARS = (2022, 2027)


def forecast_log_rates(logs: np.ndarray, steps: int) -> np.ndarray:
    """The next ``steps`` columns of a table of log death rates (bands x years), by the Lee-Carter model.

    Each band moves around its mean in proportion to one index of all bands,
    fitted by least squares. The index goes on by its mean yearly change.
    """
    mean = logs.mean(axis=1, keepdims=True)
    u, s, v = np.linalg.svd(logs - mean, full_matrices=False)
    index = s[0] * v[0]
    drift = (index[-1] - index[0]) / (len(index) - 1)
    return mean + u[:, :1] * (index[-1] + drift * np.arange(1, steps + 1))


def forecast_rates(rates: DataFrame) -> DataFrame:
    """Death rates per head for 2022-2027 by SEXO and EDAD, from ``rates`` (SEXO, EDAD, anio, m) of 2005-2021.

    A sex with a rate of 0 or without one in any band and year has none here.
    """
    steps = FORECAST_YEARS[1] - FORECAST_YEARS[0] + 1
    cells = len(VITAL_LABELS) * (LAST_YEAR - BASE_YEAR + 1)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="EDAD", columns="anio", values="m").sort_index()
        ahead = np.exp(forecast_log_rates(np.log(table.to_numpy(dtype=float)), steps))
        return pd.DataFrame({"SEXO": rows["SEXO"].iloc[0], "EDAD": np.repeat(table.index, steps),
                             "anio": np.tile(np.arange(steps) + FORECAST_YEARS[0], len(table)), "m": ahead.ravel()})

    # A sex has one row per band and year, 85 in all.
    complete = F.count("*").over(Window.partitionBy("SEXO"))
    usable = rates.filter("m > 0").withColumn("cells", complete).filter(F.col("cells") == cells).drop("cells")
    return usable.groupBy("SEXO").applyInPandas(fit, "SEXO string, EDAD string, anio int, m double")


def mortality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nation's deaths of 2022-2027 by sex and age band, from the trend of the death rates."""
    cell = ["anio", "SEXO", "EDAD"]
    listed = F.col("SEXO").isin(*CELL["SEXO"]) & F.col("EDAD").isin(*VITAL_LABELS)
    died = classified_deaths(read_table(spark, data_dir, "deaths").filter(F.col("anio").between(BASE_YEAR, LAST_YEAR))).filter(
        listed & not_in("IDPROV", EXCLUDED_PROVINCES)).groupBy(*cell).agg(sum_skip_null("cantidad").alias("d"))
    people = history_vital_bands(read_table(spark, data_dir, "population_history")).select(
        F.col("ano").alias("anio"), F.col("sexo").alias("SEXO"), "EDAD", "poblacion").filter(listed).groupBy(*cell).agg(F.sum("poblacion").alias("p"))
    rates = forecast_rates(died.join(people, cell).select("SEXO", "EDAD", "anio", F.try_divide("d", "p").alias("m")))

    projected = vital_population(projections(read_table(spark, data_dir, "projection_cells"))).filter(listed).groupBy(*cell).agg(
        F.sum("POBLACION").cast("long").alias("poblacion"))
    grid = spark.range(1).select(F.explode(F.sequence(*map(F.lit, FORECAST_YEARS))).alias("anio"))
    for c in ("SEXO", "EDAD"):
        grid = grid.withColumn(c, F.explode(_choices(CELL[c])))
    out = grid.join(projected, cell, "left").join(rates, cell, "left")
    return out.select(*cell, "poblacion", (F.col("m") * 100000).alias("tasa"), (F.col("m") * F.col("poblacion")).alias("defunciones"))
