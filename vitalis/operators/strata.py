"""Sums over count tables, labelled subtotals and zero-filled strata grids.

A count table holds one row per stratum with a count, so every measure is a
sum of that count, never a row count. Two null rules are offered: a strict
sum, where one missing count makes the group's sum missing, and a skipping
sum, where missing counts add nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.functions.text import col_


def sum_strict(c: Column | str) -> Column:
    """Sum that is null as soon as one value of the group is null."""
    c = col_(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_skip_null(c: Column | str) -> Column:
    """Sum that skips nulls; a group of nulls only gives 0."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))


def sum_strict_where(cond: Column, value: Column | str) -> Column:
    """Strict sum of ``value`` over the rows where ``cond`` holds; 0 if none does.

    A selected row with a null value makes the result null; so does a row
    whose condition is itself unknown.
    """
    value = col_(value)
    contribution = F.when(cond, value).when(~cond, F.lit(0))
    return sum_strict(contribution)


def sum_where(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over the rows where ``cond`` holds, nulls adding nothing."""
    return F.sum(F.when(cond, col_(value)))


# Rows that one task compares with each other; with the widest table here they take about 150 MB.
ROWS_PER_TASK = 250_000
# The same for tables of which such shares would be too many to deal out row by row.
MOST_ROWS_PER_TASK = 2_500_000


def dealt_out(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with rows that agree in ``columns`` in one partition, in as many partitions as its number of rows asks for.

    The rows are counted first. With the session's fixed number of partitions, the
    rows in a task, and with them its memory, would grow with the table.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task writes each row
    as it comes; beyond, it first holds all rows that it reads, which are many millions
    in well compressed files. So from there on the partitions get larger, up to
    ``MOST_ROWS_PER_TASK``, before they get more.
    """
    rows = df.count()
    row_by_row = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(min(rows // ROWS_PER_TASK + 1, max(row_by_row, rows // MOST_ROWS_PER_TASK + 1)), *columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every row once; rows count as equal when they agree in every column, nulls included.

    The rows are dealt out by their whole content first, so that a task looks for
    repeats in its share of the rows only. Without that it would first hold
    all distinct rows of an input split, which is many times the size of the file.
    """
    return dealt_out(df, df.columns).dropDuplicates()


def labelled_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    subtotals: dict[str, str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate with every combination of subtotals over the ``subtotals`` columns.

    ``keys`` stay in every grouping; each column of ``subtotals`` is either
    kept or summed over, and a summed-over column takes its label. This is
    the same as adding a total over the first column and then a total over
    the second on top of the first, but it runs as one aggregation (an
    ``Expand`` and one shuffle). Labels come from ``grouping()``, so a real
    null in the data stays null and is never mistaken for a total.
    """
    cols = list(subtotals)
    sets: list[list[str]] = []
    for mask in range(1 << len(cols)):
        kept = [c for i, c in enumerate(cols) if not mask & (1 << i)]
        sets.append(list(keys) + kept)
    grouped = df.groupingSets(sets, *keys, *cols).agg(
        *aggs, *[F.grouping(c).alias(f"__grouping_{c}") for c in cols]
    )
    labelled = [
        F.when(F.col(f"__grouping_{c}") == 1, F.lit(label)).otherwise(F.col(c)).alias(c)
        for c, label in subtotals.items()
    ]
    others = [c for c in grouped.columns if c not in cols and not c.startswith("__grouping_")]
    ordered = list(keys) + cols
    rest = [c for c in others if c not in keys]
    return grouped.select(*keys, *labelled, *rest).select(*ordered, *rest)


def not_in(c: Column | str, values: Sequence) -> Column:
    """True unless the value is one of ``values``; a null value is kept (true)."""
    return ~F.coalesce(col_(c).isin(*values), F.lit(False))


def observed_grid(df: DataFrame, dims: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Every combination of the values seen in each of ``dims`` (within each ``by`` group).

    Nulls are values too. The distinct values of each dimension are gathered
    into arrays and exploded, so the grid is generated row by row without a
    join; its size is the product of the dimensions' distinct counts, which
    are small category domains (provinces, age bands, sexes), not data.
    """
    packed = df.groupBy(*by).agg(
        *[F.array_sort(F.collect_set(F.struct(F.col(d).alias("v")))).alias(f"__vals_{d}") for d in dims]
    )
    grid = packed
    for d in dims:
        grid = grid.withColumn("__e", F.explode(f"__vals_{d}")).withColumn(d, F.col("__e.v")).drop("__e", f"__vals_{d}")
    return grid.select(*by, *dims)


def declared_grid(df_keys: DataFrame, domains: dict[str, Column]) -> DataFrame:
    """Extend each row of ``df_keys`` with every combination of declared domains.

    ``domains`` maps a column name to an array Column (a literal list or a
    ``sequence``); each is exploded in turn.
    """
    grid = df_keys
    for name, values in domains.items():
        grid = grid.withColumn(name, F.explode(values))
    return grid


def null_safe_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` between two aliased sides, nulls matching nulls."""
    cond = None
    for k in keys:
        part = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = part if cond is None else cond & part
    return cond


def complete_strata(
    grid: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    fill: dict[str, object],
) -> DataFrame:
    """Give every grid cell a row: facts joined by key (nulls matching nulls), gaps filled.

    ``facts`` must already be aggregated to ``keys`` so the join adds no rows.
    Only cells with no fact row are filled; a fact whose own value is null
    (a strict sum over a missing count) stays null.
    """
    marked = facts.withColumn("__present", F.lit(True))
    joined = grid.alias("__g").join(marked.alias("__f"), null_safe_keys("__g", "__f", keys), "left")
    out = [F.col(f"__g.{k}").alias(k) for k in keys]
    out += [F.col(f"__g.{c}").alias(c) for c in grid.columns if c not in keys]
    for c in facts.columns:
        if c in keys:
            continue
        value = F.col(f"__f.{c}")
        if c in fill:
            value = F.when(F.col("__f.__present").isNull(), F.lit(fill[c])).otherwise(value)
        out.append(value.alias(c))
    return joined.select(*out)


# A side with at most this many rows (about 100 bytes each) may be broadcast; beyond it
# joins shuffle both sides.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``df`` materialised in the checkpoint folder, and whether it has at most ``max_rows`` rows."""
    df = df.checkpoint(eager=True)
    return df, df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(small: bool):
    """``F.broadcast`` for a side checked to be small, else no hint."""
    return F.broadcast if small else (lambda df: df)
