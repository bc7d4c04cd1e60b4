"""Sinks: published tables, report bundles with a manifest, locale-aware text.

Tables are written as Parquet under a root folder with ``mode('overwrite')``,
so a rerun replaces the earlier run instead of appending to it. A report
bundle writes several named tables together plus a manifest of their names,
order and row counts, and replaces the earlier bundle at one stroke.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalis.sources.versions import add_version, write_table

MANIFEST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back.

    Reading back cuts the lineage: later steps start from the written files
    instead of recomputing the plan. With ``partition_by`` every value gets
    its own folder (for example one folder per year).
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given, as a partitioned write of no rows leaves no file to learn it from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_bundle(spark: SparkSession, root: str, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Write named tables under one root, in order, with a manifest; return the manifest.

    The tables count from the moment when all are complete (see
    :mod:`vitalis.sources.versions`, whose log is the manifest); until then, and
    if the run stops, readers see the bundle of the run before. Read a table with
    :func:`vitalis.sources.versions.read_current`.
    """
    entries = [write_table(df, root, name) for name, df in tables]
    add_version(spark, root, entries)
    return spark.createDataFrame([(i, e.table_name, e.rows) for i, e in enumerate(entries, start=1)], MANIFEST_SCHEMA)


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _plain_decimal_text(c: F.Column, dtype: T.DataType) -> F.Column:
    """A number as plain decimal text with a comma mark and no grouping (12.5 -> 12,5; 3.0 -> 3)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        fixed = F.regexp_replace(F.regexp_replace(d.cast("decimal(38,17)").cast("string"), r"0+$", ""), r"\.$", "")
        text = F.when(F.abs(d) < F.lit(1e20), fixed).otherwise(d.cast("string"))
    elif isinstance(dtype, T.DecimalType):
        raw = c.cast("string")
        text = F.when(raw.contains("."), F.regexp_replace(F.regexp_replace(raw, r"0+$", ""), r"\.$", "")).otherwise(raw)
    else:
        text = c.cast("string")
    return F.translate(text, ".", ",")


def write_locale_delimited(df: DataFrame, path: str, sep: str = ";", null_value: str = "NA") -> None:
    """Write ``df`` as delimited text with decimal commas, a header and ``NA`` for nulls."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, NUMERIC):
            c = _plain_decimal_text(c, field.dataType)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    (df.select(*cols).write.mode("overwrite")
     .option("sep", sep).option("header", True).option("nullValue", null_value).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_locale_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                          null_value: str = "NA") -> DataFrame:
    """Read text written by :func:`write_locale_delimited` back into ``schema``."""
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(as_text).option("sep", sep).option("header", True)
           .option("nullValue", null_value).option("encoding", "UTF-8").csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, NUMERIC):
            c = F.translate(c, ",", ".").try_cast(field.dataType)
        elif not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
