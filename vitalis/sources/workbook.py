"""Decoding of projection workbooks held as a cell table.

A cell table has one row per non-empty cell: ``path, sheet_index, sheet,
row, col, value`` (``col`` 1 is column A). Meaning lies in a cell's
position, so positions are turned into ranks: the numeric columns of a
block are numbered ``j = 0..`` and its numeric rows ``r = 0..``. Each sheet
is small and bounded (a 24 x 24 block), so a sheet's layout fits in one
small row; sheets are decoded in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The population block of every data sheet: A61:X84.
BLOCK_ROWS = (61, 84)
BLOCK_COLS = (1, 24)
DATA_FIRST_ROW = 62
LABEL_COL = 1
FIRST_YEAR = 2022
SEXES_IN_GROUP = ["Ambos sexos", "Varones", "Mujeres"]
EXPECTED_NUMBERS = 396  # 18 numeric columns x 22 age rows
TOTAL_AGE_ID = 22

SHEET = ["path", "sheet_index"]


def data_sheets(cells: DataFrame) -> DataFrame:
    """The sheets after the cover sheet: ``path, sheet_index, sheet``."""
    return cells.filter(F.col("sheet_index") != 0).select("path", "sheet_index", "sheet").distinct()


def _block(cells: DataFrame) -> DataFrame:
    return (
        cells.filter(
            (F.col("sheet_index") != 0)
            & F.col("row").between(*BLOCK_ROWS)
            & F.col("col").between(*BLOCK_COLS)
        )
        .select("path", "sheet_index", "sheet", "row", "col", "value")
        .withColumn("number", F.col("value").try_cast("double"))
    )


def block_number_counts(cells: DataFrame) -> DataFrame:
    """Numbers found in the data rows of each sheet's block: ``path, sheet_index, sheet, numbers``."""
    block = _block(cells).filter(F.col("row") >= DATA_FIRST_ROW)
    counts = block.groupBy(*SHEET).agg(F.count("number").alias("numbers"))
    return data_sheets(cells).join(counts, SHEET, "left").select(
        "path", "sheet_index", "sheet", F.coalesce("numbers", F.lit(0)).cast("long").alias("numbers")
    )


def rejected_sheets(cells: DataFrame) -> DataFrame:
    """Sheets whose block does not hold exactly the expected 396 numbers."""
    return block_number_counts(cells).filter(F.col("numbers") != EXPECTED_NUMBERS)


def sheet_layouts(cells: DataFrame) -> DataFrame:
    """One row per data sheet describing its block.

    ``cols`` and ``rows`` are the sorted numeric columns (other than the
    label column) and numeric rows of the data rows; ``labels`` maps a row
    to its trimmed label; ``numbers`` counts the numbers. A block holds at
    most 24 x 24 cells, so each sheet's arrays are small and bounded.
    """
    data = _block(cells).filter(F.col("row") >= DATA_FIRST_ROW)
    numeric = F.col("number").isNotNull() & (F.col("col") != LABEL_COL)
    return data.groupBy(*SHEET).agg(
        F.first("sheet").alias("sheet"),
        F.array_sort(F.collect_set(F.when(numeric, F.col("col")))).alias("cols"),
        F.array_sort(F.collect_set(F.when(numeric, F.col("row")))).alias("rows"),
        F.map_from_entries(F.collect_list(F.when(F.col("col") == LABEL_COL, F.struct("row", F.trim("value"))))).alias("labels"),
        F.count("number").alias("numbers"),
    )


def decode_projection_block(cells: DataFrame) -> DataFrame:
    """Long population table from the projection sheets.

    Columns: ``path, codigo, localidad, anio, sexo, id_edad, age_label, gredad, value``.
    Within a three-column group the columns are both sexes, males, females;
    group ``j div 3`` is the year ``2022 + j div 3``; numeric row 0 is the
    all-ages total (id 22) and row ``r`` is age id ``r``. Rejected sheets
    yield no rows (see :func:`rejected_sheets`). Each sheet's layout is one
    small row, joined back to the sheet's numeric cells.
    """
    layouts = sheet_layouts(cells).filter(F.col("numbers") == EXPECTED_NUMBERS)
    numbers = _block(cells).filter(
        (F.col("row") >= DATA_FIRST_ROW) & F.col("number").isNotNull() & (F.col("col") != LABEL_COL)
    ).select(*SHEET, "row", "col", "number")
    located = numbers.join(layouts, SHEET).select(
        "path", "sheet",
        (F.array_position("cols", F.col("col")) - 1).alias("j"),
        (F.array_position("rows", F.col("row")) - 1).alias("r"),
        F.element_at("labels", F.col("row")).alias("age_label"),
        "number",
    )
    sexes = F.array(*[F.lit(s) for s in SEXES_IN_GROUP])
    decoded = located.select(
        "path",
        F.substring("sheet", 1, 2).try_cast("int").alias("codigo"),
        F.expr("substring(sheet, 4)").alias("localidad"),
        (F.lit(FIRST_YEAR) + F.floor(F.col("j") / 3)).cast("int").alias("anio"),
        F.element_at(sexes, (F.col("j") % 3 + 1).cast("int")).alias("sexo"),
        F.when(F.col("r") == 0, F.lit(TOTAL_AGE_ID)).otherwise(F.col("r")).cast("int").alias("id_edad"),
        "age_label",
        F.col("number").cast("long").alias("value"),
    ).withColumn("gredad", F.concat(F.col("id_edad").cast("string"), F.lit("."), F.col("age_label")))
    return decoded.select("path", "codigo", "localidad", "anio", "sexo", "id_edad", "age_label", "gredad", "value")
