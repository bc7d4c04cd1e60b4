"""Reports deal the registrations out before they look for repeats, so a task holds its share of the rows only."""

import re

import pytest
from pyspark.sql import Row

from vitalis.operators import strata
from vitalis.operators.strata import distinct_rows
from vitalis.sources.tables import read_table


def test_distinct_rows_counts_nulls_as_equal(spark):
    rows = [("a", None), ("a", None), ("a", 1), (None, None), (None, None), ("a", 1), ("b", 1)]
    got = distinct_rows(spark.createDataFrame(rows, "x string, n int")).collect()
    assert sorted(got, key=str) == sorted([Row(x=x, n=n) for x, n in set(rows)], key=str)


def test_more_rows_make_more_shares_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(strata, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).selectExpr("id % 1900 AS id")
    shares = [len(rows) for rows in distinct_rows(rows).rdd.glom().collect()]
    assert sum(shares) == 1900 and max(shares) < 200


def test_shares_stop_growing_at_their_largest_size(spark, monkeypatch):
    monkeypatch.setattr(strata, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(strata, "MOST_ROWS_PER_TASK", 5)
    assert distinct_rows(spark.range(2000)).rdd.getNumPartitions() == 401
