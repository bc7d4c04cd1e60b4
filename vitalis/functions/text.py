"""Cleaning of codes, labels and numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces included).
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip surrounding white space of any kind; ``F.trim`` strips only spaces."""
    return F.regexp_replace(col_(c), _UNICODE_EDGE_SPACE, "")


def pad_code(c: Column | str) -> Column:
    """Trim a code and left-pad a lone digit to two characters (``6`` -> ``06``).

    Idempotent: ``06`` stays ``06`` and longer codes are never cut.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike("^[0-9]$"), F.concat(F.lit("0"), t)).otherwise(t)


def cause_code(c: Column | str) -> Column:
    """Normalised ICD-10 code: trimmed, upper-cased, first three characters; null if empty."""
    t = F.upper(F.trim(col_(c)))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.substring(t, 1, 3))


def label_ordinal(c: Column | str) -> Column:
    """The integer before the first dot of a label (``18.TOTAL`` -> 18); null if unreadable."""
    return F.substring_index(col_(c), ".", 1).try_cast("int")


def leading_digit(c: Column | str) -> Column:
    """The first character of a label read as a number; null if it is not a digit."""
    first = F.substring(col_(c), 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int"))


def parse_decimal_comma(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Read a number written with a decimal comma (``12,5`` -> 12.5); null if unreadable."""
    return F.translate(col_(c), ",", ".").try_cast(f"decimal({precision},{scale})")


def digits_to_long(c: Column | str) -> Column:
    """A trimmed text count made only of digits, as a long; null otherwise."""
    t = F.trim(col_(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))


def year_from_file_name(c: Column | str) -> Column:
    """``2000 +`` the two digits in a yearly file name (``nacweb21.csv`` -> 2021)."""
    return F.lit(2000) + F.regexp_extract(col_(c), r"(\d\d)", 1).try_cast("int")
