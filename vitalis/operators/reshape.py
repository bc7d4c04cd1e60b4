"""Wide <-> long reshaping with explicit value lists (no extra job to find them)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_measures(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "variable",
                     value: str = "value", ordinal: str | None = None) -> DataFrame:
    """Wide to long, keeping null cells; optionally numbering the measures from 1 in order."""
    long = df.unpivot(list(ids), list(values), name, value)
    if ordinal:
        lookup = F.create_map(*[x for i, v in enumerate(values, 1) for x in (F.lit(v), F.lit(i))])
        long = long.withColumn(ordinal, lookup[F.col(name)])
    return long


def pivot_filled(df: DataFrame, ids: Sequence[str], names_from: str, values_from: str,
                 values: Sequence[str], fill: object = 0) -> DataFrame:
    """One column per listed value of ``names_from``; absent cells get ``fill``."""
    wide = df.groupBy(*ids).pivot(names_from, list(values)).agg(F.sum(values_from))
    return wide.fillna(fill, subset=list(values)) if fill is not None else wide


def pivot_multi_measure(df: DataFrame, ids: Sequence[str], names_from: str, values: Sequence[str],
                        measures: Sequence[str]) -> DataFrame:
    """Pivot several measures into ``<measure>_<value>`` columns, grouped by value."""
    aggs = [F.max(m).alias(m) for m in measures]  # each (ids, value) cell is unique
    wide = df.groupBy(*ids).pivot(names_from, list(values)).agg(*aggs)
    renamed = {f"{v}_{m}": f"{m}_{v}" for v in values for m in measures}
    wide = wide.withColumnsRenamed(renamed)
    ordered = [f"{m}_{v}" for v in values for m in measures]
    return wide.select(*ids, *ordered)


def transpose_crosstab(df: DataFrame, row_label: str, value_columns: Sequence[str], name: str = "variable",
                       ordinal: str = "ordinal", labels: Sequence[str] | None = None,
                       ids: Sequence[str] = ()) -> DataFrame:
    """Turn a rows x measures table around: one row per measure, one column per row label.

    The measure ordinal is carried so the new rows keep their original order.
    ``labels`` lists the row labels to become columns; when omitted they are
    read from the data (one small extra job, bounded by the table's rows and
    by ``spark.sql.pivotMaxValues``). ``ids`` are kept as keys, so several
    tables (one per year, say) are turned around in the same pass.
    """
    long = unpivot_measures(df, [*ids, row_label], value_columns, name, "__value", ordinal=ordinal)
    grouped = long.groupBy(*ids, ordinal, name)
    wide = grouped.pivot(row_label, list(labels)) if labels is not None else grouped.pivot(row_label)
    return wide.agg(F.sum("__value"))
