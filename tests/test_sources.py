"""Text scans, workbook decoding and sinks on small files written by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from vitalis.sources import text
from vitalis.sources.sinks import publish_bundle, read_locale_delimited, write_locale_delimited
from vitalis.sources.tables import BIRTH_COLUMNS, POPULATION_HISTORY
from vitalis.sources.versions import read_current
from vitalis.sources.workbook import decode_projection_block, rejected_sheets

def write(path, content, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(content)

DEATH_HEADER = "anio,jurisdiccion_de_residencia_id,jurisdicion_residencia_nombre,cie10_causa_id,sexo,grupo_edad,cantidad,archivo,cargado_en\n"

def test_latin1_csv_keeps_codes_accents_and_empty_strings(spark, scratch):
    # Made-up rows for the test, written in Latin-1 with NA for nulls.
    body = (
        '2022,06,Valle del Ñandú,I21,masculino,02.De 15 a 34 anios,3,defweb_2022.csv,2023-01-02T03:04:05.123456Z\n'
        '2022, 6,"Río, Claro", i21 ,NA,NA,NA,defweb_2022.csv,2023-01-02T03:04:05.000001Z\n'
        '2021,98,"",,femenino,06.Sin especificar,1,defweb_2005_2021.csv,NA\n'
    )
    write(f"{scratch}/d/a.csv", DEATH_HEADER + body, "latin-1")
    rows = text.scan_csv_encoded(spark, f"{scratch}/d").orderBy("cantidad").collect()
    assert len(rows) == 3
    by_name = {r.jurisdicion_residencia_nombre: r for r in rows}
    assert "Valle del Ñandú" in by_name and "Río, Claro" in by_name
    odd = by_name["Río, Claro"]
    assert odd.jurisdiccion_de_residencia_id == " 6" and odd.cie10_causa_id == " i21 " and odd.sexo is None
    assert odd.cantidad is None and odd.cargado_en.microsecond == 1
    empty = by_name[""]
    assert empty.cie10_causa_id is None and empty.cargado_en is None

def test_delimited_trims_fields_and_keeps_leading_zeros(spark, scratch):
    header = " id_prov_indec_residencia ; id_depto_indec_residencia ; anio ; sepi_min ; id_grupo_etario ; grupo_etario ; evento_nombre ; cantidad ; archivo ; reportado_en \n"
    body = " 30 ; 008 ; 2024 ; 14 ; 3 ; De 5 a 9 ; dengue  ; 2 ; vigilancia_2024.csv ; 2024-04-15T19:37:42.396067Z \n" \
           " 30 ;  ; 2024 ;  ; 0 ; Sin dato ; Dengue ;  ; vigilancia_2024.csv ; 2024-04-15T19:37:42.000000Z \n"
    write(f"{scratch}/c/vigilancia_2024.csv", header + body)
    rows = text.scan_delimited(spark, f"{scratch}/c").orderBy("id_grupo_etario").collect()
    assert rows[1].id_depto_indec_residencia == "008" and rows[1].evento_nombre == "dengue" and rows[1].cantidad == 2
    assert rows[0].id_depto_indec_residencia is None and rows[0].sepi_min is None and rows[0].cantidad is None

def test_period_files_are_one_scan_tagged_by_year(spark, scratch):
    write(f"{scratch}/b/nacweb20.csv", "06;1.Simple;1.Masculino;2.15 a 19;5.34 a 36;1.Hasta;1.Menos;7\n")
    write(f"{scratch}/b/nacweb21.csv", "PROVRES;TIPPARTO;SEXO;IMEDAD;ITIEMGEST;IMINSTRUC;IPESONAC;CUENTA\n02;;;;;;;\n")
    rows = text.scan_period_files(spark, f"{scratch}/b").collect()
    assert sorted(r.ANIO for r in rows) == [2020, 2021, 2021]
    empty = [r for r in rows if r.PROVRES == "02"][0]
    assert all(getattr(empty, c) is None for c in BIRTH_COLUMNS[1:])
    assert any(r.PROVRES == "PROVRES" for r in rows)

def test_whitespace_table_drops_header_and_row_names(spark, scratch):
    content = 'ano codigo localidad sexo gredad poblacion\n' \
              '1  1990  2  "Ciudad Capital"  "Ambos sexos"  "1.0-4"  65653\n' \
              '2 1990 14 "Valle del Ñandú" "Mujeres" "17.80 y más" 12\n'
    write(f"{scratch}/p/poblacion.txt", content)
    rows = text.scan_whitespace_table(spark, f"{scratch}/p", POPULATION_HISTORY).orderBy("codigo").collect()
    assert [tuple(r) for r in rows] == [
        (1990, 2, "Ciudad Capital", "Ambos sexos", "1.0-4", 65653),
        (1990, 14, "Valle del Ñandú", "Mujeres", "17.80 y más", 12),
    ]

def test_locale_text_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(2021, "06", 800, 12.5, 3.0, None), (2022, None, 0, 0.12, 1e-7, 123456789.25), (2023, " 6 ", 1, -2.5, 0.0, 1.0)],
        "ANIO int, PROVRES string, TOTAL_NV long, a double, b double, c double",
    )
    write_locale_delimited(df, f"{scratch}/t")
    lines = spark.read.text(f"{scratch}/t").collect()
    joined = "\n".join(r.value for r in lines)
    assert "12,5" in joined and ";3;" in joined and "NA" in joined and "0,0000001" in joined
    back = read_locale_delimited(spark, f"{scratch}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)

def test_bundle_overwrites_and_lists_tables_in_order(spark, scratch):
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "y")
    first = publish_bundle(spark, scratch, [("uno", a), ("dos", b)]).collect()
    again = publish_bundle(spark, scratch, [("uno", a), ("dos", b)]).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again] == [(1, "uno", 3), (2, "dos", 5)]
    assert read_current(spark, scratch, "uno", a.schema).count() == 3


def test_a_bundle_that_stops_half_way_leaves_the_old_one(spark, scratch):
    old, new = spark.range(3), spark.range(10)
    publish_bundle(spark, scratch, [("uno", old), ("dos", old)])
    broken = new.select(F.raise_error(F.lit("the run was stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="the run was stopped"):
        publish_bundle(spark, scratch, [("uno", new), ("dos", broken)])
    assert [read_current(spark, scratch, name, old.schema).count() for name in ("uno", "dos")] == [3, 3]
    publish_bundle(spark, scratch, [("uno", new)])
    assert [read_current(spark, scratch, name, old.schema).count() for name in ("uno", "dos")] == [10, 0]
    publish_bundle(spark, scratch, [])
    assert read_current(spark, scratch, "uno", old.schema).count() == 0

def _sheet(sheet_index, name, numbers_per_cell=True, drop=0):
    cells = [("wb.xlsx", sheet_index, name, 61, 2 + 4 * g, str(2022 + g)) for g in range(6)]
    for r_i, row in enumerate([62] + list(range(64, 85))):
        cells.append(("wb.xlsx", sheet_index, name, row, 1, " Total" if r_i == 0 else f"{5 * (r_i - 1)}-{5 * r_i - 1}"))
        for j in range(18):
            col = 2 + (j // 3) * 4 + (j % 3)
            cells.append(("wb.xlsx", sheet_index, name, row, col, str(1000 * j + r_i)))
    return cells[: len(cells) - drop]

def test_projection_block_positions(spark):
    cells = [("wb.xlsx", 0, "Indice", 1, 1, "cover")] + _sheet(1, "02-Ciudad Capital") + _sheet(2, "06-Bad Sheet", drop=1)
    df = spark.createDataFrame(cells, "path string, sheet_index int, sheet string, row int, col int, value string")
    out = decode_projection_block(df)
    assert out.count() == 396
    got = {(r.anio, r.sexo, r.id_edad): r.value for r in out.collect()}
    assert got[(2022, "Ambos sexos", 22)] == 0 and got[(2023, "Varones", 3)] == 4 * 1000 + 3
    assert got[(2027, "Mujeres", 21)] == 17 * 1000 + 21
    row = out.filter("id_edad = 22").first()
    assert row.codigo == 2 and row.localidad == "Ciudad Capital" and row.gredad == "22.Total"
    assert [r.sheet for r in rejected_sheets(df).collect()] == ["06-Bad Sheet"]


def test_whitespace_table_raises_on_a_line_with_a_missing_field(spark, scratch):
    content = 'ano codigo localidad sexo gredad poblacion\n1 1990 2 "Ciudad Capital" "Ambos sexos" 65653\n'
    write(f"{scratch}/w/poblacion.txt", content)
    with pytest.raises(Exception, match="expected a row name and 6 fields"):
        text.scan_whitespace_table(spark, f"{scratch}/w", POPULATION_HISTORY).collect()
