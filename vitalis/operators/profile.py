"""Column profiles: type, nulls and rows per distinct value of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    """A value rendered as text; timestamps as ISO-8601 UTC with microseconds."""
    if isinstance(dtype, T.TimestampType):
        utc = F.to_utc_timestamp(c, F.current_timezone())
        return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    return c.cast("string")


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column and distinct value (null included): ``tabla, columna, tipo, valor, filas``.

    Values are compared exactly (case and white space matter) and repeated
    rows count each time. Every column is cast to text and the table is
    unpivoted, so one aggregation (with map-side partial counts) covers all
    columns.
    """
    fields = df.schema.fields
    text = df.select(*[as_text(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    long = text.unpivot([], [f.name for f in fields], "columna", "valor")
    counts = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("filas"))
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return counts.select(F.lit(table).alias("tabla"), "columna", types[F.col("columna")].alias("tipo"), "valor", "filas")
