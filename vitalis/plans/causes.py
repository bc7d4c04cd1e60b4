"""Cause-of-death cross-tabs: crude cause rates, years of potential life lost, hierarchy.

A cross-tab has one row per cause (top-level causes unindented, sub-causes
indented with spaces beneath them) and one column per age band. Age bands
are joined by an explicit ordinal, never by row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.measures import ratio, rounded_ratio
from vitalis.functions.text import trim_unicode
from vitalis.operators.reshape import transpose_crosstab, unpivot_measures
from vitalis.sources.tables import CROSSTAB_AGE_COLUMNS, read_table

LABEL = "grupo_de_causas_de_muerte"
# The two causes of the YPLL report, as labelled in the cross-tabs.
YPLL_CAUSES = ["Enfermedad por Covid-19", "17. Causas externas"]
YPLL_LIMITS = [85, 70]
YPLL_YEAR = 2021


def _is_top_level() -> F.Column:
    return ~F.col(LABEL).startswith(" ")


def year_population(bands: DataFrame) -> DataFrame:
    """Whole population of each year: the sum over its age bands."""
    return bands.groupBy("anio").agg(F.sum("poblacion").alias("__pop"))


def cause_specific_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude rate per 100,000 (one decimal, half to even) of each top-level cause and year."""
    tab = read_table(spark, data_dir, "cause_crosstab")
    bands = read_table(spark, data_dir, "age_band_population")
    top = tab.filter(_is_top_level() & F.col("total").isNotNull())
    out = top.join(year_population(bands), "anio", "left")
    return out.select(
        "anio", "fila", F.col(LABEL).alias("Grupo_Causa_Def"), F.col("total").alias("TOTAL"),
        rounded_ratio("total", "__pop", 100000, 1).alias("Tasa"),
    )


def ypll_bands(tab: DataFrame, bands: DataFrame, year: int = YPLL_YEAR,
               causes=YPLL_CAUSES, limits=YPLL_LIMITS) -> DataFrame:
    """Years of potential life lost per band, cause and age limit.

    At each limit, the bands starting at or above the limit merge into one
    open band whose midpoint is the limit (so its weight is 0). Deaths of
    band ordinal ``i`` are the ``i``-th age column; an empty cell is 0.
    """
    rows = tab.filter((F.col("anio") == year)).withColumn("cause", trim_unicode(LABEL)).filter(F.col("cause").isin(*causes))
    long = unpivot_measures(rows, ["cause"], CROSSTAB_AGE_COLUMNS, "banda", "defunciones", ordinal="ordinal")
    deaths = long.groupBy("cause", "ordinal").agg(F.coalesce(F.sum("defunciones"), F.lit(0)).alias("defunciones"))
    year_bands = bands.filter(F.col("anio") == year).select("ordinal", "edad_desde", "punto_medio", "poblacion")
    joined = deaths.join(year_bands, "ordinal").withColumn(
        "age_limit", F.explode(F.array(*[F.lit(x) for x in limits]))
    )
    merged = F.col("edad_desde") >= F.col("age_limit")
    grouped = joined.groupBy(
        "age_limit", "cause", F.when(merged, F.lit(-1)).otherwise(F.col("ordinal")).alias("__band")
    ).agg(
        F.min("ordinal").alias("ordinal"),
        F.min("edad_desde").alias("edad_desde"),
        F.max(F.when(~merged, F.col("punto_medio"))).alias("__mid"),
        F.sum("defunciones").cast("long").alias("defunciones"),
        F.sum("poblacion").cast("long").alias("poblacion"),
    )
    mid = F.when(F.col("__band") == -1, F.col("age_limit").cast("double")).otherwise(F.col("__mid"))
    return grouped.select(
        F.col("age_limit").cast("int").alias("age_limit"), "cause", F.col("ordinal").cast("int").alias("ordinal"),
        "edad_desde", mid.alias("punto_medio"), "defunciones", "poblacion",
        (F.col("defunciones") * (F.col("age_limit") - mid)).alias("apvp"),
    )


def ypll_by_age(spark: SparkSession, data_dir: str, year: int = YPLL_YEAR) -> DataFrame:
    """YPLL per age band for COVID-19 and external causes at limits 85 and 70."""
    return ypll_bands(read_table(spark, data_dir, "cause_crosstab"), read_table(spark, data_dir, "age_band_population"), year)


def ypll_index(spark: SparkSession, data_dir: str, year: int = YPLL_YEAR) -> DataFrame:
    """Total YPLL and YPLL per 100,000 of the whole population, per limit and cause."""
    bands = read_table(spark, data_dir, "age_band_population")
    per_band = ypll_bands(read_table(spark, data_dir, "cause_crosstab"), bands, year)
    pop = bands.filter(F.col("anio") == year).agg(F.sum("poblacion").alias("poblacion"))
    agg = per_band.groupBy("age_limit", "cause").agg(F.sum("apvp").alias("apvp"))
    total = pop.select("poblacion").scalar()
    return agg.select(
        "age_limit", "cause", "apvp", total.cast("long").alias("poblacion"),
        ratio("apvp", total, 100000).alias("indice_apvp"),
    )


def cause_hierarchy_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-tabs as a long table by year, top-level cause, sub-cause and age band."""
    tab = read_table(spark, data_dir, "cause_crosstab")
    measures = ["total", *CROSSTAB_AGE_COLUMNS, "sin_especificar"]
    has_count = F.lit(False)
    for c in measures:
        has_count = has_count | F.col(c).isNotNull()
    rows = tab.filter(has_count)
    top = _is_top_level()
    by_line = Window.partitionBy("anio").orderBy("fila").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "anio", "fila", *CROSSTAB_AGE_COLUMNS, "sin_especificar",
        F.last(F.when(top, trim_unicode(LABEL)), ignorenulls=True).over(by_line).alias("causa"),
        F.when(~top, trim_unicode(LABEL)).alias("subcausa"),
    )
    bands = [*CROSSTAB_AGE_COLUMNS, "sin_especificar"]
    long = unpivot_measures(rows, ["anio", "fila", "causa", "subcausa"], bands, "banda", "defunciones", ordinal="ordinal")
    return long.select("anio", "fila", "causa", "subcausa", F.col("ordinal").cast("int").alias("ordinal"), "banda", "defunciones")


def transposed_cause_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's cross-tab turned around: one row per age band, one column per top-level cause.

    Top-level causes are the unindented lines that carry a total; their
    trimmed labels become the column names (sorted, so numbered chapters come
    in chapter order), and a cause absent in a year is null there. The band
    ordinal is carried so the rows keep the age order. Copies of a line are
    read once. The set of causes is found from the data in one small job; it
    is bounded by the lines of the cross-tabs, not by the deaths behind them.
    """
    tab = read_table(spark, data_dir, "cause_crosstab").dropDuplicates(["anio", "fila"])
    top = tab.filter(_is_top_level() & F.col("total").isNotNull()).withColumn("causa", trim_unicode(LABEL))
    wide = transpose_crosstab(top, "causa", CROSSTAB_AGE_COLUMNS, "banda", "ordinal", ids=["anio"])
    causes = [c for c in wide.columns if c not in ("anio", "ordinal", "banda")]
    return wide.select("anio", F.col("ordinal").cast("int").alias("ordinal"), "banda", *[F.col(f"`{c}`") for c in causes])


# ------------------------------------------------------------- life expectancy

# Years that those who die in a band have lived in it, by band; later bands are like the third.
YEARS_LIVED = [0.5, 1.5, 2.5]


def expectancy(bands: F.Column) -> F.Column:
    """Life expectancy at birth from an array of bands in order of age: ``deaths, people, width`` each.

    Of those who reach a band a share dies in it, as its death rate says, and the
    others live through it. In the last band, which is open, people live one over
    the rate years on average. Null if a band has no people or the last no deaths.
    """
    start = F.struct(F.lit(0).alias("band"), F.lit(1.0).alias("alive"), F.lit(0.0).alias("years"))

    def live_through(so_far: F.Column, band: F.Column) -> F.Column:
        lived = F.coalesce(F.get(F.array(*[F.lit(a) for a in YEARS_LIVED]), so_far["band"]), F.lit(YEARS_LIVED[-1]))
        rate, width = band["deaths"] / band["people"], band["width"]
        share = F.least(width * rate / (1 + (width - lived) * rate), F.lit(1.0))
        return F.struct((so_far["band"] + 1).alias("band"), (so_far["alive"] * (1 - share)).alias("alive"),
                        (so_far["years"] + so_far["alive"] * ((1 - share) * width + share * lived)).alias("years"))

    last = F.element_at(bands, -1)
    total = F.aggregate(F.slice(bands, 1, F.size(bands) - 1), start, live_through,
                        lambda end: end["years"] + end["alive"] * last["people"] / last["deaths"])
    usable = F.forall(bands, lambda b: F.coalesce(b["people"] > 0, F.lit(False))) & (last["deaths"] > 0)
    return F.when(usable, total)


def life_expectancy_gains(tab: DataFrame, bands: DataFrame) -> DataFrame:
    """Life expectancy of each year, and what it would be without each top-level cause of death."""
    ages = range(len(CROSSTAB_AGE_COLUMNS))
    top = tab.dropDuplicates(["anio", "fila"]).filter(_is_top_level() & F.col("total").isNotNull())
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("double") for c in CROSSTAB_AGE_COLUMNS]
    by_cause = top.groupBy("anio", trim_unicode(LABEL).alias("causa")).agg(F.array(*counts).alias("own"))
    of_all = top.groupBy("anio").agg(F.array(*counts).alias("all"))
    # One small row per year: the bands' people and first ages, at their ordinals.
    measure = lambda name: F.array(*[F.max(F.when(F.col("ordinal") == i + 1, F.col(name).cast("double"))) for i in ages])
    years = bands.groupBy("anio").agg(measure("poblacion").alias("people"), measure("edad_desde").alias("from"))

    def table(deaths: F.Column) -> F.Column:
        return F.transform(deaths, lambda d, i: F.struct(
            d.alias("deaths"), F.get("people", i).alias("people"), (F.get("from", i + 1) - F.get("from", i)).alias("width")))

    without = F.zip_with("all", "own", lambda a, b: a - b)
    out = by_cause.join(of_all, "anio").join(years, "anio", "left").select(
        "anio", "causa", expectancy(table(F.col("all"))).alias("esperanza"), expectancy(table(without)).alias("esperanza_sin_causa"))
    return out.withColumn("ganancia", F.col("esperanza_sin_causa") - F.col("esperanza"))


def life_expectancy_gain_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer people would live without each cause of death, by year."""
    return life_expectancy_gains(read_table(spark, data_dir, "cause_crosstab"), read_table(spark, data_dir, "age_band_population"))
