"""Tables that change as a whole: readers see the old rows or the new ones, never a mixture.

Under one root, every run writes its tables to new folders. Only when all of
them are complete does it add a version to the log ``<root>/_versions``: a small
file that names the folders which count from now on, and whose appearance is the
switch. A run that stops before leaves the last version as it was; its folders
are in no version and no reader looks at them.

A table may be kept in parts, such as years, and a new version may take over the
folders of parts that it doesn't change. Folders of earlier versions stay, so that
running readers can finish; remove them when no reader needs them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "version long, run string, position int, table_name string, part string, folder string, rows long"
PART = "particion"


@dataclass(frozen=True)
class Entry:
    """One folder of a version: a whole table, or one part of it."""

    table_name: str
    folder: str
    rows: int
    part: str | None = None


def current_version(spark: SparkSession, root: str) -> tuple[int, list[Entry]]:
    """The number and the entries of the version that counts; 0 and none under a new root."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_versions")
        last = log.agg(F.max(F.struct("version", "run")).alias("last")).first()["last"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None:
        return 0, []
    # Of two runs that added the same number at once, the same one wins for every reader.
    rows = log.where((F.col("version") == last.version) & (F.col("run") == last.run) & (F.col("position") > 0)).orderBy("position").collect()
    return last.version, [Entry(r.table_name, r.folder, r.rows, r.part) for r in rows]


def add_version(spark: SparkSession, root: str, entries: Sequence[Entry]) -> None:
    """Make these entries the version that counts, by one file that appears at once."""
    number, run = current_version(spark, root)[0] + 1, uuid.uuid4().hex
    # The row at position 0 says that there is a version, even one without tables.
    rows = [(number, run, 0, None, None, None, None)]
    rows += [(number, run, position, e.table_name, e.part, e.folder, e.rows) for position, e in enumerate(entries, start=1)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_versions")


def new_folder(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, root: str, name: str) -> Entry:
    """Write a table to a new folder; it counts once a version names it."""
    folder = new_folder(name)
    df.write.parquet(f"{root}/{folder}")
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{folder}").count()
    return Entry(name, folder, rows)


def write_parts(df: DataFrame, root: str, name: str, part: Column) -> list[Entry]:
    """Write a table to a new folder with one folder for each value of ``part``; null is a part too."""
    folder = new_folder(name)
    df.withColumn(PART, F.coalesce(part.cast("string"), F.lit("null"))).write.partitionBy(PART).parquet(f"{root}/{folder}")
    written = df.sparkSession.read.schema(T.StructType([*df.schema, T.StructField(PART, T.StringType())])).parquet(f"{root}/{folder}")
    counts = written.groupBy(PART).count().collect()
    return [Entry(name, f"{folder}/{PART}={r[PART]}", r["count"], r[PART]) for r in sorted(counts)]


def read_entries(spark: SparkSession, root: str, entries: Sequence[Entry], schema: T.StructType | str) -> DataFrame:
    """The rows of some entries of one table; no entries give an empty table."""
    if not entries:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{e.folder}" for e in entries])


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Table ``name`` of the version that counts."""
    return read_entries(spark, root, [e for e in current_version(spark, root)[1] if e.table_name == name], schema)
