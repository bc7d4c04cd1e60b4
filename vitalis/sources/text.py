"""Readers for delimited and whitespace-separated text files, all with declared schemas.

No reader infers types: inference costs a second pass over the files and
turns codes such as ``008`` into numbers. Every reader is a single scan
over all the files given (a folder or a list), split by Spark into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.functions.text import year_from_file_name
from vitalis.sources.tables import BIRTH_COLUMNS, CASE_REPORTS, DEATHS, POPULATION_HISTORY

# ISO-8601 with microseconds and offset, the format the text sinks write.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_csv_encoded(spark: SparkSession, path: str | Sequence[str], schema: T.StructType = DEATHS,
                     encoding: str = "ISO-8859-1", null_value: str = "NA",
                     timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Comma-separated text with a header in a given encoding (``latin1`` is ``ISO-8859-1``).

    ``NA`` reads as null, a quoted empty field stays an empty string and
    codes keep their leading zeros and spaces.
    """
    charset = "ISO-8859-1" if encoding.lower() in ("latin1", "latin-1") else encoding
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", charset)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", False)
        .option("timestampFormat", timestamp_format)
        .option("mode", "FAILFAST")
        .csv(path if isinstance(path, str) else list(path))
    )


def scan_delimited(spark: SparkSession, path: str | Sequence[str], schema: T.StructType = CASE_REPORTS,
                   sep: str = ";", trim: bool = True, doubled_quotes: bool = True,
                   timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Delimited text with a header; white space around fields trimmed; empty fields null."""
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .option("timestampFormat", timestamp_format)
        .option("mode", "FAILFAST")
    )
    if doubled_quotes:
        reader = reader.option("escape", '"')
    return reader.csv(path if isinstance(path, str) else list(path))


def scan_period_files(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = BIRTH_COLUMNS,
                      sep: str = ";", year_column: str = "ANIO") -> DataFrame:
    """Headerless yearly files in one scan: columns named in order, each row tagged with its file's year.

    The year is ``2000 +`` the two digits in the file name (``nacweb21.csv``
    is 2021), taken from the file metadata of each row.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .csv(path if isinstance(path, str) else list(path))
    )
    fields = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns]  # an empty field is a missing value
    return raw.select(*fields, year_from_file_name(F.col("_metadata.file_name")).cast("int").alias(year_column))


# A double-quoted field (doubled quotes inside) or a run of non-blank characters.
_TOKEN = r'"(?:[^"]|"")*"|[^\s"]+'


def scan_whitespace_table(spark: SparkSession, path: str | Sequence[str],
                          schema: T.StructType = POPULATION_HISTORY) -> DataFrame:
    """A whitespace-separated table with quoted strings, a header line and row names.

    Each data line is a row name followed by one field per column. The header
    line, which holds the column names, is dropped, as are empty lines and the
    row names. A line with another number of fields raises an error that shows it.
    """
    lines = spark.read.text(path if isinstance(path, str) else list(path))
    tokens = lines.select("value", F.regexp_extract_all("value", F.lit(_TOKEN), 0).alias("t"))
    width = len(schema.fields)
    names = F.array(*[F.lit(name) for name in schema.fieldNames()])
    is_header = F.transform("t", lambda x: F.btrim(x, F.lit('"'))) == names
    wrong = F.raise_error(F.concat(F.lit(f"expected a row name and {width} fields: "), "value")).cast("array<string>")
    rows = tokens.filter((F.size("t") > 0) & ~is_header).select(F.when(F.size("t") == width + 1, F.col("t")).otherwise(wrong).alias("t"))
    cols = []
    for i, field in enumerate(schema.fields, start=2):
        raw = F.element_at("t", i)
        unquoted = F.when(raw.startswith('"'), F.regexp_replace(F.expr(f"substring(t[{i - 1}], 2, length(t[{i - 1}]) - 2)"), '""', '"')).otherwise(raw)
        value = unquoted if isinstance(field.dataType, T.StringType) else unquoted.cast(field.dataType)
        cols.append(value.alias(field.name))
    return rows.select(*cols)
