"""Reading ``.xlsx`` workbooks from a table of files (``path, content``).

A workbook is a zip of XML parts, decoded on the executors with the standard
library's ``zipfile`` and a streaming XML parser. There are two results:

- the cell table, one row per non-empty cell: ``path, sheet_index, sheet, row,
  col, value`` (``col`` 1 is column A; ``sheet_index`` 0 is the first sheet);
- the rows of each workbook's first sheet, by the headers in its first row.

Shared strings, inline strings, rich-text runs and leading spaces are kept as
text; numbers stay in their stored text form and are cast by the caller.

A file that can't be opened, is cut short or lacks a part gives no rows but one
that names the problem, so the others are read and the caller can report it.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"^([A-Z]+)(\d+)$")
# What decoding a file raises when the file, not the reader, is at fault.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, AttributeError, TypeError,
              NotImplementedError, RuntimeError, StopIteration, OSError)


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(el: ET.Element) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _related(z: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that ``part`` refers to: ``{id: (kind, name)}``. Only these references say what a part is."""
    folder, name = posixpath.split(part)
    rels = ET.fromstring(z.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    place = lambda target: posixpath.normpath(posixpath.join("/", folder, target)).lstrip("/")
    return {r.get("Id"): (r.get("Type").rpartition("/")[2], place(r.get("Target"))) for r in rels if r.get("TargetMode") != "External"}


def _sheet_parts(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], list[str]]:
    """The sheets ``(name, part)`` in the workbook's order, and its shared strings."""
    book = next(name for kind, name in _related(z, "").values() if kind == "officeDocument")
    related = _related(z, book)
    sheets = ET.fromstring(z.read(book)).find(f"{_MAIN}sheets")
    strings = [_text(si) for kind, name in related.values() if kind == "sharedStrings"
               for si in ET.fromstring(z.read(name)).findall(f"{_MAIN}si")]
    return [(sheet.get("name"), related[sheet.get(_REL_ID)][1]) for sheet in sheets], strings


def workbook_cells(content: bytes, sheets: int | None = None) -> Iterator[tuple[int, str, int, int, str]]:
    """Yield ``(sheet_index, sheet, row, col, value)`` for every non-empty cell of the first ``sheets`` sheets, or of all."""
    z = zipfile.ZipFile(io.BytesIO(content))
    parts, shared = _sheet_parts(z)
    for index, (name, part) in enumerate(parts[:sheets]):
        row_no, col_no = 0, 0
        with z.open(part) as fh:
            for event, el in ET.iterparse(fh, events=("start", "end")):
                if event == "start" and el.tag == f"{_MAIN}row":
                    row_no = int(el.get("r")) if el.get("r") else row_no + 1
                    col_no = 0
                elif event == "end" and el.tag == f"{_MAIN}c":
                    ref = _REF.match(el.get("r") or "")
                    col_no = column_number(ref.group(1)) if ref else col_no + 1
                    kind, v = el.get("t"), el.find(f"{_MAIN}v")
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        node = el.find(f"{_MAIN}is")
                        value = _text(node) if node is not None else None
                    elif kind == "b" and v is not None:
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text if v is not None else None
                    if value not in (None, ""):
                        yield index, name, row_no, col_no, value
                    el.clear()
                elif event == "end" and el.tag == f"{_MAIN}row":
                    el.clear()


_TEXT, _INT = (T.StringType(), pa.string()), (T.IntegerType(), pa.int32())
_BY_HEADER = (T.MapType(T.StringType(), T.StringType()), pa.map_(pa.string(), pa.string()))
CELLS = {"path": _TEXT, "sheet_index": _INT, "sheet": _TEXT, "row": _INT, "col": _INT, "value": _TEXT, "problem": _TEXT}
SHEET_ROWS = {"path": _TEXT, "fila": _INT, "cells": _BY_HEADER, "problem": _TEXT}
# Rows that go to Spark at once.
BATCH_ROWS = 20_000


def _cell_rows(content: bytes) -> list[tuple]:
    return list(workbook_cells(content))


def _sheet_rows(content: bytes) -> list[tuple]:
    """``(fila, cells)`` of the first sheet below its first row, ``cells`` being its values by header."""
    headers: dict[int, str] = {}
    rows: dict[int, dict[str, str]] = {}
    for _, _, row, col, value in workbook_cells(content, sheets=1):
        if row == 1:
            if value.strip() not in headers.values():
                headers[col] = value.strip()
        else:
            found = rows.setdefault(row, {})
            if col in headers:
                found[headers[col]] = value
    return [(row, list(found.items())) for row, found in rows.items()]


def _decoded(files: DataFrame, decode: Callable[[bytes], list[tuple]], columns: dict[str, tuple]) -> DataFrame:
    """Each file's rows as ``decode`` gives them, or one row with the file's problem."""
    arrow = pa.schema([(name, kind) for name, (_, kind) in columns.items()])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    # A file's rows are complete before the first one counts.
                    rows += [(path, *row, None) for row in decode(content.as_py())]
                except UNREADABLE as problem:
                    rows.append((path, *[None] * (len(columns) - 2), f"{type(problem).__name__}: {problem}"))
                while len(rows) >= BATCH_ROWS:
                    yield batch_of(rows[:BATCH_ROWS])
                    rows = rows[BATCH_ROWS:]
        if rows:
            yield batch_of(rows)

    schema = T.StructType([T.StructField(name, kind) for name, (kind, _) in columns.items()])
    return files.select("path", "content").mapInArrow(run, schema)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """The cell table of a table of files, with ``problem`` set in the one row of an unreadable file."""
    return _decoded(files, _cell_rows, CELLS)


def first_sheets(files: DataFrame) -> DataFrame:
    """The rows below the headers of each file's first sheet: ``path, fila, cells, problem``.

    ``cells`` maps a header, found in row 1 whatever its column, to the row's
    value; empty cells are missing. Of columns with equal headers the first
    counts. An unreadable file has one row with its ``problem``.
    """
    return _decoded(files, _sheet_rows, SHEET_ROWS)


def whole_number(c: F.Column) -> F.Column:
    """A cell as a whole number, however the file stores it (``12``, ``12.0``, ``1.2E1``, text); else null."""
    number = F.trim(c).try_cast("decimal(38,9)")
    return F.when(number == F.floor(number), number).try_cast("long")


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The files under ``path`` as a table (``path, content``); Spark doesn't list files of no bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select("path", "content")


def sheet_range(cells: DataFrame, a1_range: str, skip_sheets: tuple[int, ...] = (0,)) -> DataFrame:
    """The cells of ``a1_range`` (such as ``A61:X84``) in every sheet but ``skip_sheets``."""
    first, last = a1_range.upper().split(":")
    (c1, r1), (c2, r2) = _REF.match(first).groups(), _REF.match(last).groups()
    return cells.filter(
        ~F.col("sheet_index").isin(*skip_sheets)
        & F.col("row").between(int(r1), int(r2))
        & F.col("col").between(column_number(c1), column_number(c2))
    )


def sheet_names(cells: DataFrame) -> DataFrame:
    """The sheets of each workbook in order: ``path, sheet_index, sheet``."""
    return cells.select("path", "sheet_index", "sheet").distinct()
