"""Workbooks read by their headers or into cell tables, readable and unreadable ones together."""

import os

from pyspark.sql import functions as F

from tests.test_sources import _sheet
from tests.xlsx_files import write_xlsx
from vitalis.plans import offices, population
from vitalis.sources.workbook import decode_projection_block
from vitalis.sources.xlsx import decode_workbooks, first_sheets, read_workbook_files, sheet_names, sheet_range, whole_number

# Made-up cause table whose sub-causes are indented with spaces.
HEADERS = ["GRUPO DE CAUSAS DE MUERTE", "TOTAL", "Menor de 1", "De 85 y mas"]
ROWS = [(2, ["01. Infecciosas", 18357, 12, "40"]), (3, ["   Tuberculosis", 3927, None, 7.0]), (5, ["Nota al pie", None, None, None])]


def cause_sheet(order):
    """Cells of the cause table with its columns in the given order."""
    cells = [(1, at + 1, HEADERS[c]) for at, c in enumerate(order)]
    return cells + [(row, at + 1, values[c]) for row, values in ROWS for at, c in enumerate(order) if values[c] is not None]


def write_offices(folder):
    """Three offices' workbooks; the one of 2021 is cut short for the test, another file is no workbook at all."""
    for name, order, shared in (("06/oficina_1/CausaDef2020", (0, 1, 2, 3), True), ("06/oficina_1/CausaDef2021", (0, 1, 2, 3), True),
                                ("30/oficina_2/CausaDef2020", (0, 2, 3, 1), False)):
        path = os.path.join(folder, "causas", f"{name}.xlsx")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        write_xlsx(path, [("Cuadro 1", cause_sheet(order)), ("Notas", [(1, 1, "TOTAL"), (2, 1, 5)])], shared=shared)
    path = os.path.join(folder, "causas", "06/oficina_1/CausaDef2021.xlsx")
    with open(path, "rb+") as file:
        file.truncate(os.path.getsize(path) * 2 // 3)
    with open(os.path.join(folder, "causas", "30/oficina_2/CausaDef2022.xlsx"), "wb") as file:
        file.write(b"no workbook")


def test_first_sheets_go_by_headers_and_report_unreadable_files(spark, scratch):
    write_offices(scratch)
    files = read_workbook_files(spark, scratch)
    rows = offices.office_tables(files).collect()
    found = {(r.path.rpartition("causas/")[2], r.fila): (r.GRUPO_DE_CAUSAS_DE_MUERTE, r.TOTAL, r.Menor_de_1, r.De_85_y_mas) for r in rows if r.problem is None}
    expected = {(name, row): tuple(v if i == 0 or v is None else int(v) for i, v in enumerate(values))
                for name in ("06/oficina_1/CausaDef2020.xlsx", "30/oficina_2/CausaDef2020.xlsx") for row, values in ROWS}
    assert found == expected
    assert {(r.path.rpartition("/")[2], r.fila, r.TOTAL) for r in rows if r.problem} == {
        ("CausaDef2021.xlsx", None, None), ("CausaDef2022.xlsx", None, None)}
    nulls = files.limit(1).withColumn("content", F.lit(None).cast("binary"))
    assert [r.problem is not None for r in first_sheets(nulls).collect()] == [True]
    assert first_sheets(files.limit(0)).count() == 0


def test_infant_mortality_shows_unreadable_workbooks(spark, scratch):
    write_offices(scratch)
    files = read_workbook_files(spark, scratch)
    tables = offices.office_tables(files)
    births = spark.createDataFrame([(2020, "06", 4000), (2020, "99", 10), (2019, "06", 5)], "anio int, provincia string, nacimientos long")
    got = offices.infant_mortality(tables.where("problem is null"), files, tables.where("problem is not null"), births).collect()
    assert sorted(map(tuple, got)) == [
        (2020, "06", 4000, 1, 0, 12, 3.0), (2020, "30", None, 1, 0, 12, None), (2020, "99", 10, 0, 0, None, None),
        (2021, "06", None, 0, 1, None, None), (2022, "30", None, 0, 1, None, None)]


def test_whole_numbers_however_they_are_stored(spark):
    texts = ["12", " 12 ", "12.0", "1.2E1", "12.5", "s/d", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, 12, 12, 12, None, None, None, None]


def test_projection_workbook_decodes_like_its_cell_table(spark, scratch):
    sheets = [("Indice", [(1, 1, "cover")])]
    for idx, name in ((1, "02-Ciudad Capital"), (2, "06-Llanura Central")):
        sheets.append((name, [(r, c, int(v) if v.isdigit() else v) for (_, _, _, r, c, v) in _sheet(idx, name)]))
    write_xlsx(os.path.join(scratch, "proy.xlsx"), sheets)
    cells = decode_workbooks(read_workbook_files(spark, scratch))
    assert [r.sheet for r in sheet_names(cells).orderBy("sheet_index").collect()] == [n for n, _ in sheets]
    assert sheet_range(cells, "A61:X84").filter("row = 61").count() == 12
    decoded = decode_projection_block(cells)
    assert decoded.count() == 2 * 396
    row = decoded.filter("codigo = 6 and anio = 2027 and sexo = 'Mujeres' and id_edad = 21").first()
    assert row.value == 17 * 1000 + 21 and row.localidad == "Llanura Central"


def test_editions_are_compared_with_the_one_before(spark):
    figures = [(2016, 2, 100), (2019, 2, 150), (2019, 6, 0), (2024, 6, 7), (2024, 2, 150)]  # code 6 is new in 2019
    decoded = spark.createDataFrame(figures, "edicion int, codigo int, value long").selectExpr(
        "edicion", "codigo", "2022 anio", "'Mujeres' sexo", "1 id_edad", "value")
    editions = spark.createDataFrame([(2016,), (2019,), (2024,), (2030,)], "edicion int")  # nothing of 2030 could be read
    got = population.edition_changes(decoded, editions).drop("anio", "sexo", "id_edad").collect()
    assert sorted(map(tuple, got)) == [
        (2019, 2, 100, 150, 50, 50.0), (2019, 6, None, 0, None, None), (2024, 2, 150, 150, 0, 0.0), (2024, 6, 0, 7, 7, None),
        (2030, 2, 150, None, None, None), (2030, 6, 7, None, None, None)]
