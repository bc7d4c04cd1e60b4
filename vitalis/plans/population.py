"""Population inputs: projections, denominators, standard populations and checks.

All population tables are dimension-sized (years x areas x sexes x age
bands) and do not grow with the death or case tables; joins against them are
left to adaptive execution, which broadcasts them once their runtime size
is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.functions.measures import ratio
from vitalis.functions.rules import (
    ALL_AGES,
    BOTH_SEXES,
    POPULATION_AGE_BANDS,
    PROJECTION_TOTAL_ID,
    TOP_CODED_OPEN,
    TOP_CODED_TOTAL_LABEL,
    VITAL_BANDS,
    VITAL_TOTAL_LABEL,
    classify,
)
from vitalis.functions.text import label_ordinal, pad_code, parse_decimal_comma
from vitalis.operators.strata import labelled_subtotals
from vitalis.session import work_dir
from vitalis.sources.sinks import publish, write_locale_delimited
from vitalis.sources.tables import read_table
from vitalis.sources.workbook import block_number_counts, decode_projection_block, rejected_sheets
from vitalis.sources.xlsx import decode_workbooks

NATION_CODE = 1
DEPARTMENT_BOTH_SEXES = "Ambos Sexos"  # spelled with a capital S in the department table
DEPARTMENT_TOTAL_AGE = "18.TOTAL"

# Vital bands over the seventeen ordinals of the population estimates.
STANDARD_BANDS = [
    ("01.De a 0  a 14 anios", [(1, 3)], []),
    ("02.De 15 a 34 anios", [(4, 7)], []),
    ("03.De 35 a 54 anios", [(8, 11)], []),
    ("04.De 55 a 74 anios", [(12, 15)], []),
    ("05.De 75 anios y mas", [(16, 17)], []),
]
STANDARD_YEARS = (2000, 2010)


# ---------------------------------------------------------------- projections

def projections(cells: DataFrame) -> DataFrame:
    """Long projected population by area, year, sex and age id (see :mod:`vitalis.sources.workbook`)."""
    return decode_projection_block(cells).drop("path")


def population_projections(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Decode every data sheet of the projection workbook into a long table.

    Also writes the list of data sheets, with the numbers found in each
    block and whether the sheet was accepted, to ``out_root`` or the work folder.
    """
    cells = read_table(spark, data_dir, "projection_cells")
    sheets = block_number_counts(cells).withColumn("accepted", F.col("numbers") == 396)
    publish(sheets, f"{out_root or work_dir(spark, 'population_projections')}/sheets")
    return projections(cells)


def edition_changes(decoded: DataFrame, editions: DataFrame) -> DataFrame:
    """Each edition's figures beside those of the edition before it.

    ``decoded`` has edicion, codigo, anio, sexo, id_edad and value; ``editions``
    lists the years of all editions. A figure that only one of the two has keeps
    its row, with the other side null. The earliest edition has nothing to be
    compared with.
    """
    # A handful of editions: one row each.
    order = Window.orderBy("edicion")
    years = editions.select("edicion").distinct().select(
        "edicion", F.lag("edicion").over(order).alias("before"), F.lead("edicion").over(order).alias("after"))
    figures = decoded.join(F.broadcast(years), "edicion")
    keys, none = ["codigo", "anio", "sexo", "id_edad"], F.lit(None).cast("long")
    new = figures.where("before is not null").select("edicion", *keys, none.alias("anterior"), F.col("value").alias("nueva"))
    old = figures.where("after is not null").select(F.col("after").alias("edicion"), *keys, F.col("value").alias("anterior"), none.alias("nueva"))
    both = new.unionByName(old).groupBy("edicion", *keys).agg(F.max("anterior").alias("anterior"), F.max("nueva").alias("nueva"))
    change = F.col("nueva") - F.col("anterior")
    return both.select("edicion", *keys, "anterior", "nueva", change.alias("cambio"), ratio(change, "anterior", 100).alias("cambio_pct"))


def projection_revisions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """How each edition of the population projections changed the figures of the one before.

    Sheets whose block isn't complete and editions that can't be read are
    written, with their edition, to ``hojas_rechazadas`` and ``libros_ilegibles``.
    """
    root = out_root or work_dir(spark, "projection_revisions")
    edition = F.regexp_extract("path", r"(\d{4})\.xlsx$", 1).try_cast("int").alias("edicion")
    files = read_table(spark, data_dir, "projection_workbooks")
    cells = publish(decode_workbooks(files), f"{root}/celdas")
    publish(rejected_sheets(cells).select(edition, "*"), f"{root}/hojas_rechazadas")
    publish(cells.where("problem is not null").select(edition, "path", "problem"), f"{root}/libros_ilegibles")
    return edition_changes(decode_projection_block(cells).select(edition, "*"), files.select(edition))


def vital_scheme(proj: DataFrame, total_label: str = VITAL_TOTAL_LABEL) -> F.Column:
    return F.when(F.col("id_edad") == PROJECTION_TOTAL_ID, F.lit(total_label)).otherwise(
        classify("id_edad", VITAL_BANDS)
    )


def top_coded_scheme() -> F.Column:
    label, low, high = TOP_CODED_OPEN
    return (
        F.when(F.col("id_edad") == PROJECTION_TOTAL_ID, F.lit(TOP_CODED_TOTAL_LABEL))
        .when(F.col("id_edad").between(low, high), F.lit(label))
        .otherwise(F.col("gredad"))
    )


def denominators(proj: DataFrame, year: int | None = None) -> DataFrame:
    """Provincial populations under the vital and top-coded schemes, national rows left out."""
    p = proj.filter(F.col("codigo") != NATION_CODE)
    if year is not None:
        p = p.filter(F.col("anio") == year)
    base = p.select(
        "anio",
        pad_code(F.col("codigo").cast("string")).alias("codigo"),
        "localidad",
        "sexo",
        "value",
        vital_scheme(p).alias("vitales"),
        top_coded_scheme().alias("epidemio"),
    )
    long = base.unpivot(["anio", "codigo", "localidad", "sexo", "value"], ["vitales", "epidemio"], "scheme", "edad")
    return (
        long.groupBy("scheme", "anio", "codigo", "localidad", "edad", "sexo")
        .agg(F.sum("value").alias("poblacion"))
        .select("scheme", "anio", "codigo", "localidad", "edad", "sexo", "poblacion")
    )


def population_denominators(spark: SparkSession, data_dir: str, year: int = 2022, out_root: str | None = None) -> DataFrame:
    """Populations of one projection year under both schemes; each scheme is also written as text."""
    proj = projections(read_table(spark, data_dir, "projection_cells"))
    root = out_root or work_dir(spark, "population_denominators")
    dens = publish(denominators(proj, year), f"{root}/table")
    for scheme in ("vitales", "epidemio"):
        write_locale_delimited(dens.filter(F.col("scheme") == scheme), f"{root}/{scheme}_csv")
    return dens


def vital_population(proj: DataFrame) -> DataFrame:
    """Projected population keyed like the mortality table: ``anio, IDPROV, EDAD, SEXO, POBLACION``.

    The all-ages id is labelled with the mortality table's all-ages label so
    the two sides join.
    """
    p = proj.filter(F.col("codigo") != NATION_CODE)
    return (
        p.select(
            "anio",
            pad_code(F.col("codigo").cast("string")).alias("IDPROV"),
            vital_scheme(p, ALL_AGES).alias("EDAD"),
            F.col("sexo").alias("SEXO"),
            "value",
        )
        .groupBy("anio", "IDPROV", "EDAD", "SEXO")
        .agg(F.sum("value").alias("POBLACION"))
    )


def province_names(proj: DataFrame) -> DataFrame:
    """``IDPROV, NOMPROV`` from the projection sheet names (one name per code)."""
    return (
        proj.filter(F.col("codigo") != NATION_CODE)
        .select(pad_code(F.col("codigo").cast("string")).alias("IDPROV"), F.col("localidad").alias("NOMPROV"))
        .groupBy("IDPROV")
        .agg(F.min("NOMPROV").alias("NOMPROV"))
    )


def projection_age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each five-year age group in the projected population of each area, year and sex."""
    proj = projections(read_table(spark, data_dir, "projection_cells"))
    group = Window.partitionBy("codigo", "anio", "sexo")
    with_totals = proj.withColumns({
        "__total": F.max(F.when(F.col("id_edad") == PROJECTION_TOTAL_ID, F.col("value"))).over(group),
        "suma_partes": F.sum(F.when(F.col("id_edad").between(1, 21), F.col("value"))).over(group),
    })
    return with_totals.filter(F.col("id_edad").between(1, 21)).select(
        "codigo", "anio", "sexo", "id_edad", "value",
        ratio("value", "__total").alias("proporcion"),
        F.col("suma_partes").cast("long").alias("suma_partes"),
    )


def projection_national_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """National sheet against the sum of the provincial sheets, per year, sex and age id."""
    proj = projections(read_table(spark, data_dir, "projection_cells"))
    nation = F.col("codigo") == NATION_CODE
    out = (
        proj.filter(F.col("id_edad").between(1, PROJECTION_TOTAL_ID))
        .groupBy("anio", "sexo", "id_edad")
        .agg(
            F.max(F.when(nation, F.col("value"))).alias("nacional"),
            F.sum(F.when(~nation, F.col("value"))).alias("provincias"),
        )
    )
    return out.select(
        "anio", "sexo", "id_edad", "nacional", F.col("provincias").cast("long").alias("provincias"),
        (F.col("nacional") - F.col("provincias")).cast("long").alias("diferencia"),
    )


# ------------------------------------------------------- population estimates

def national_standard(history: DataFrame, years=STANDARD_YEARS) -> DataFrame:
    """Both-sexes national population by the five vital bands, for the standard years."""
    rows = history.filter(
        (F.col("codigo") == NATION_CODE) & (F.col("sexo") == BOTH_SEXES) & F.col("ano").isin(*years)
    )
    banded = rows.withColumn("EDAD", classify(label_ordinal("gredad"), STANDARD_BANDS))
    return (
        banded.groupBy("ano", "EDAD")
        .agg(
            F.min("codigo").alias("codigo"),
            F.min("localidad").alias("localidad"),
            F.min("sexo").alias("sexo"),
            F.sum("poblacion").alias("poblacion"),
        )
        .select("ano", "codigo", "localidad", "EDAD", "sexo", "poblacion")
    )


def national_standard_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both-sexes national population by vital band for 2000 and 2010."""
    return national_standard(read_table(spark, data_dir, "population_history"))


def history_vital_bands(history: DataFrame) -> DataFrame:
    """Provincial population of every year in the five vital bands plus all ages, by sex."""
    rows = history.filter(F.col("codigo") != NATION_CODE).withColumn("__ord", label_ordinal("gredad"))
    rows = rows.filter(F.col("__ord").between(1, 17)).select(
        "ano",
        pad_code(F.col("codigo").cast("string")).alias("IDPROV"),
        classify("__ord", STANDARD_BANDS).alias("EDAD"),
        "sexo",
        "poblacion",
    )
    out = labelled_subtotals(rows, ["ano", "IDPROV", "sexo"], {"EDAD": ALL_AGES}, [F.sum("poblacion").alias("poblacion")])
    return out.select("ano", "IDPROV", "EDAD", "sexo", "poblacion")


def population_history_vital_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provincial population 1990-2021 in the five vital bands and all ages, by sex."""
    return history_vital_bands(read_table(spark, data_dir, "population_history"))


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly both-sexes population of each province and the nation with its growth rate."""
    history = read_table(spark, data_dir, "population_history")
    totals = (
        history.filter((F.col("sexo") == BOTH_SEXES) & label_ordinal("gredad").between(1, 17))
        .groupBy("ano", "codigo")
        .agg(F.min("localidad").alias("localidad"), F.sum("poblacion").alias("poblacion"))
    )
    previous = totals.select((F.col("ano") + 1).alias("ano"), "codigo", F.col("poblacion").alias("__prev"))
    joined = totals.join(previous, ["ano", "codigo"], "left")
    return joined.select(
        "ano", "codigo", "localidad", "poblacion",
        F.when(F.col("__prev") != 0, F.col("poblacion") / F.col("__prev") - 1).alias("crecimiento"),
    )


# ------------------------------------------------------ department population

def department_population(departments: DataFrame) -> DataFrame:
    """Department population as numbers, stored totals flagged, decimal commas read."""
    ordinal = label_ordinal("GRUPEDAD")
    departamento = F.expr("substring(LINK, 3)")
    sexo = F.lower(F.trim("SEXO"))
    return departments.select(
        "ANO",
        "LINK",
        F.substring("LINK", 1, 2).alias("provincia"),
        departamento.alias("departamento"),
        F.col("DEPARTAMENTO").alias("nombre"),
        F.when(sexo == "ambos sexos", F.lit("Ambos sexos"))
        .when(sexo == "varones", F.lit("Varones"))
        .when(sexo == "mujeres", F.lit("Mujeres"))
        .otherwise(F.col("SEXO"))
        .alias("sexo"),
        ordinal.alias("ordinal"),
        ((departamento == "000") | F.coalesce(ordinal == 18, F.lit(False))).alias("es_total"),
        parse_decimal_comma("VALOR").alias("poblacion"),
    )


def department_population_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department population by year, area, sex and age ordinal with totals flagged."""
    return department_population(read_table(spark, data_dir, "population_departments"))


def department_bands(departments: DataFrame) -> DataFrame:
    """Both-sexes department population in the nine surveillance bands.

    ``ANO, LINK, DEPARTAMENTO, gredad, POBLACION``; ordinals 1-17 only, so
    stored totals are not counted twice; an all-null band sums to null.
    """
    rows = departments.filter(F.col("SEXO") == DEPARTMENT_BOTH_SEXES).withColumn("__ord", label_ordinal("GRUPEDAD"))
    rows = rows.filter(F.col("__ord").between(1, 17))
    return (
        rows.groupBy("ANO", "LINK", classify("__ord", POPULATION_AGE_BANDS).alias("gredad"))
        .agg(F.min("DEPARTAMENTO").alias("DEPARTAMENTO"), F.sum(parse_decimal_comma("VALOR")).alias("POBLACION"))
        .select("ANO", "LINK", "DEPARTAMENTO", "gredad", F.col("POBLACION").cast("decimal(18,4)").alias("POBLACION"))
    )


def provincial_standard(departments: DataFrame, last_year: int = 2010) -> DataFrame:
    """Province-total population by the nine surveillance bands, each year up to ``last_year``."""
    rows = departments.filter(
        (F.col("DEPARTAMENTO") == "TOTAL")
        & (F.col("SEXO") == DEPARTMENT_BOTH_SEXES)
        & (F.col("ANO") <= last_year)
        & (F.col("GRUPEDAD") != DEPARTMENT_TOTAL_AGE)
    )
    banded = rows.withColumn("GREDAD_EPI", classify(label_ordinal("GRUPEDAD"), POPULATION_AGE_BANDS))
    return (
        banded.groupBy("ANO", "LINK", "DEPARTAMENTO", "GREDAD_EPI")
        .agg(F.coalesce(F.sum(parse_decimal_comma("VALOR")), F.lit(0)).alias("POBLACION"))
        .select("ANO", "LINK", "DEPARTAMENTO", "GREDAD_EPI", F.col("POBLACION").cast("decimal(18,4)").alias("POBLACION"))
    )


def provincial_standard_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province-total population of each province by surveillance band, years up to 2010."""
    return provincial_standard(read_table(spark, data_dir, "population_departments"))


# --------------------------------------------------------------- total checks

def _strict_sum(c):
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def _check_rows(stored: DataFrame, computed: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    joined = stored.join(computed, keys, "full_outer")
    diff = F.abs(F.col("stored") - F.col("computed"))
    failing = F.col("stored").isNull() | F.col("computed").isNull() | (diff > F.lit(tolerance))
    return joined.filter(failing)


def population_totals(history: DataFrame, departments: DataFrame) -> DataFrame:
    """Stored total rows that differ from the sums of their parts."""
    h = history.select("ano", "codigo", "sexo", "gredad", F.col("poblacion").cast("double").alias("v"))
    # Both sexes against males + females, for every province.
    prov = h.filter(F.col("codigo") != NATION_CODE)
    both = prov.filter(F.col("sexo") == BOTH_SEXES).select("ano", "codigo", "gredad", F.col("v").alias("stored"))
    parts = (prov.filter(F.col("sexo").isin("Varones", "Mujeres"))
             .groupBy("ano", "codigo", "gredad").agg(_strict_sum(F.col("v")).alias("computed")))
    sex_check = _check_rows(both, parts, ["ano", "codigo", "gredad"], 0.0).select(
        F.lit("population_history").alias("fuente"), "ano", F.col("codigo").cast("string").alias("area"),
        F.lit(BOTH_SEXES).alias("sexo"), F.col("gredad").alias("edad"), "stored", "computed")
    # Nation against the sum of the provinces.
    nat = h.filter(F.col("codigo") == NATION_CODE).select("ano", "sexo", "gredad", F.col("v").alias("stored"))
    nat_parts = prov.groupBy("ano", "sexo", "gredad").agg(_strict_sum(F.col("v")).alias("computed"))
    nation_check = _check_rows(nat, nat_parts, ["ano", "sexo", "gredad"], 0.0).select(
        F.lit("population_history").alias("fuente"), "ano", F.lit(str(NATION_CODE)).alias("area"),
        "sexo", F.col("gredad").alias("edad"), "stored", "computed")

    d = departments.select(
        "ANO", "LINK", "SEXO", "GRUPEDAD",
        F.substring("LINK", 1, 2).alias("prov"), F.expr("substring(LINK, 3)").alias("dep"),
        label_ordinal("GRUPEDAD").alias("ord"),
        parse_decimal_comma("VALOR").cast("double").alias("v"),
    )
    # Province total row against its departments, ordinals 1-17.
    ages = d.filter(F.col("ord").between(1, 17))
    ptotal = ages.filter(F.col("dep") == "000").select("ANO", "prov", "SEXO", "GRUPEDAD", "LINK", F.col("v").alias("stored"))
    pparts = (ages.filter(F.col("dep") != "000").groupBy("ANO", "prov", "SEXO", "GRUPEDAD")
              .agg(_strict_sum(F.col("v")).alias("computed")))
    prov_check = _check_rows(ptotal, pparts, ["ANO", "prov", "SEXO", "GRUPEDAD"], 1.0).select(
        F.lit("population_departments").alias("fuente"), F.col("ANO").alias("ano"),
        F.coalesce(F.col("LINK"), F.concat(F.col("prov"), F.lit("000"))).alias("area"),
        F.col("SEXO").alias("sexo"), F.col("GRUPEDAD").alias("edad"), "stored", "computed")
    # 18.TOTAL against ordinals 1-17 of the same area and sex.
    atotal = d.filter(F.col("ord") == 18).select("ANO", "LINK", "SEXO", F.col("GRUPEDAD").alias("edad"), F.col("v").alias("stored"))
    aparts = ages.groupBy("ANO", "LINK", "SEXO").agg(_strict_sum(F.col("v")).alias("computed"))
    age_check = _check_rows(atotal, aparts, ["ANO", "LINK", "SEXO"], 1.0).select(
        F.lit("population_departments").alias("fuente"), F.col("ANO").alias("ano"), F.col("LINK").alias("area"),
        F.col("SEXO").alias("sexo"), F.coalesce(F.col("edad"), F.lit(DEPARTMENT_TOTAL_AGE)).alias("edad"),
        "stored", "computed")
    return sex_check.unionByName(nation_check).unionByName(prov_check).unionByName(age_check)


def population_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals of both population tables compared with the sums of their parts."""
    return population_totals(read_table(spark, data_dir, "population_history"),
                             read_table(spark, data_dir, "population_departments"))
