"""First-match range classifiers and the reporting category presets.

A rule list is ``[(label, [(low, high), ...], [excluded, ...]), ...]``.
Bounds are inclusive and compared with the column's own ordering (text for
codes, numbers for ordinals). The first rule that matches wins; a null input
matches nothing and gets the default.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalis.functions.text import col_

Rule = tuple[str, Sequence[tuple[Any, Any]], Sequence[Any]]


def classify(c: Column | str, rules: Sequence[Rule], default: Any = None) -> Column:
    """Label a column by the first rule whose ranges hold it, else ``default``."""
    c = col_(c)
    expr = None
    for label, ranges, excluded in rules:
        cond = None
        for low, high in ranges:
            part = c.between(F.lit(low), F.lit(high))
            cond = part if cond is None else cond | part
        if excluded:
            cond = cond & ~c.isin(*excluded)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default) if not isinstance(default, Column) else default)


def recode(c: Column | str, mapping: dict[Any, Any], default: Any = None) -> Column:
    """Map values through a literal dictionary; unmatched values get ``default``."""
    c = col_(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default) if not isinstance(default, Column) else default)


# ICD-10 cause groups of the mortality reports, checked in this order.
CAUSE_GROUPS: list[Rule] = [
    ("CV", [("I00", "I99")], ["I46"]),
    ("TUM", [("C00", "D48")], []),
    ("INF", [("A00", "B99"), ("J00", "J22"), ("G00", "G03")], []),
    ("CE", [("V01", "V99"), ("W00", "Y98")], []),
]
CAUSE_DEFAULT = "TLD"
CAUSE_LABELS = ["CE", "CV", "INF", "TLD", "TUM"]  # the pivoted columns, in published order


def cause_group(code: Column | str) -> Column:
    """Cause group of a normalised three-character ICD-10 code; TLD for the rest and null."""
    return classify(code, CAUSE_GROUPS, CAUSE_DEFAULT)


# Sex labels of the death registrations (lower-cased, trimmed) -> published labels.
SEX_LABELS = {"masculino": "Varones", "femenino": "Mujeres", "desconocido": "desconocido", "indeterminado": "indeterminado"}
UNKNOWN_SEXES = ["desconocido", "indeterminado"]
BOTH_SEXES = "Ambos sexos"


def sex_label(c: Column | str) -> Column:
    return recode(F.lower(F.trim(col_(c))), SEX_LABELS)


# The six age labels of the death registrations.
DEATH_AGE_LABELS = [
    "01.De a 0  a 14 anios",
    "02.De 15 a 34 anios",
    "03.De 35 a 54 anios",
    "04.De 55 a 74 anios",
    "05.De 75 anios y mas",
    "06.Sin especificar",
]
UNKNOWN_AGE = "06.Sin especificar"
ALL_AGES = "07.TODAS LAS EDADES"

# Vital age bands over five-year population ids (id k covers ages 5(k-1)..5k-1).
VITAL_BANDS: list[Rule] = [
    ("01.De a 0  a 14 anios", [(1, 3)], []),
    ("02.De 15 a 34 anios", [(4, 7)], []),
    ("03.De 35 a 54 anios", [(8, 11)], []),
    ("04.De 55 a 74 anios", [(12, 15)], []),
    ("05.De 75 anios y mas", [(16, 21)], []),
]
VITAL_LABELS = [r[0] for r in VITAL_BANDS]
PROJECTION_TOTAL_ID = 22
VITAL_TOTAL_LABEL = "06.TODAS LAS EDADES"

# Top-coded scheme: ages 65 and over merged; other ids keep their own label.
TOP_CODED_OPEN = ("14.De 65 anios y mas", 14, 21)
TOP_CODED_TOTAL_LABEL = "15.TODAS LAS EDADES"

# Nine surveillance bands over the twelve case age codes.
CASE_AGE_BANDS: list[Rule] = [
    ("1.0-4", [(1, 4)], []),
    ("2.5-9", [(5, 5)], []),
    ("3.10-14", [(6, 6)], []),
    ("4.15-19", [(7, 7)], []),
    ("5.20-24", [(8, 8)], []),
    ("6.25-34", [(9, 9)], []),
    ("7.35-44", [(10, 10)], []),
    ("8.45-64", [(11, 11)], []),
    ("9.+ de 65", [(12, 12)], []),
]
# The same nine bands over the seventeen five-year population ordinals.
POPULATION_AGE_BANDS: list[Rule] = [
    ("1.0-4", [(1, 1)], []),
    ("2.5-9", [(2, 2)], []),
    ("3.10-14", [(3, 3)], []),
    ("4.15-19", [(4, 4)], []),
    ("5.20-24", [(5, 5)], []),
    ("6.25-34", [(6, 7)], []),
    ("7.35-44", [(8, 9)], []),
    ("8.45-64", [(10, 13)], []),
    ("9.+ de 65", [(14, 17)], []),
]
SURVEILLANCE_LABELS = [r[0] for r in CASE_AGE_BANDS]
NO_AGE_DATA = "Sin dato"

# Departments of province 30 that the surveillance panel covers.
PANEL_PROVINCE = 30
PANEL_DEPARTMENTS = [
    "008", "015", "021", "028", "035", "042", "049", "056", "063",
    "070", "077", "084", "088", "091", "098", "105", "113",
]
PANEL_WEEKS = (1, 52)
PANEL_AGE_CODES = (1, 12)

# Arbovirus events, matched trimmed and case-insensitively.
EVENTS = {"dengue": "Dengue", "zika": "Zika", "chikungunya": "Chikungunya"}


def event_label(c: Column | str) -> Column:
    return recode(F.lower(F.trim(col_(c))), EVENTS)


# Provinces excluded from the mortality reports: no residence, abroad.
EXCLUDED_PROVINCES = ["98", "99"]
