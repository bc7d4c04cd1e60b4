"""Ratios, rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalis.functions.text import col_


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as a double; null if the denominator is 0 or null."""
    n, d = col_(numerator), col_(denominator)
    return F.when(d != 0, n.cast("double") * F.lit(float(scale)) / d.cast("double"))


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: float, digits: int) -> Column:
    """``round(numerator * scale / denominator, digits)``, half to even.

    The scaling to whole units happens before rounding, so the rounding acts
    on the exact quotient of two integers rather than on a binary fraction
    such as 1.015 that a double cannot hold.
    """
    unit = 10 ** digits
    n, d = col_(numerator), col_(denominator)
    scaled = n.cast("double") * F.lit(float(scale * unit)) / d.cast("double")
    return F.when(d != 0, F.bround(scaled, 0) / F.lit(float(unit)))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def epi_week_start_micros(year: Column | str, week: Column | str) -> Column:
    """Start of an epidemiological week, in microseconds since the epoch (UTC).

    Week 1 starts on the Sunday on or before 4 January; week ``w`` starts
    ``7 (w - 1)`` days later.
    """
    jan4 = F.make_date(col_(year), F.lit(1), F.lit(4))
    first_sunday = F.date_sub(jan4, F.dayofweek(jan4) - 1)
    days = F.unix_date(first_sunday) + (col_(week) - 1) * 7
    return days.cast("long") * F.lit(MICROS_PER_DAY)


def whole_weeks_between(start_micros: Column, ts: Column | str) -> Column:
    """Whole weeks from a start (microseconds) to a timestamp, rounded down."""
    diff = F.unix_micros(col_(ts)) - start_micros
    return F.floor(diff / F.lit(MICROS_PER_WEEK)).cast("int")
