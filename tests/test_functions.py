"""Worked examples for the column builders: codes, labels, numbers and rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from vitalis.functions.measures import epi_week_start_micros, rounded_ratio, whole_weeks_between
from vitalis.functions.rules import CASE_AGE_BANDS, POPULATION_AGE_BANDS, cause_group, classify, event_label, sex_label
from vitalis.functions.text import (
    cause_code, digits_to_long, label_ordinal, leading_digit, pad_code, parse_decimal_comma, trim_unicode,
    year_from_file_name,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_cause_groups_at_their_bounds(spark):
    codes = ["I00", "I99", "C00", "D48", "A00", "B99", "G03", "J22", "V01", "W00", "Y98"]
    assert one_column(spark, codes, lambda c: cause_group(cause_code(c))) == [
        "CV", "CV", "TUM", "TUM", "INF", "INF", "INF", "INF", "CE", "CE", "CE"]


def test_codes_outside_every_group_fall_to_the_rest(spark):
    codes = ["I46", "D49", "G04", "J23", "V00", "Y99", "U07", None, "", "  "]
    assert set(one_column(spark, codes, lambda c: cause_group(cause_code(c)))) == {"TLD"}


def test_four_character_codes_classify_on_their_first_three(spark):
    assert one_column(spark, ["D489", "I469", " i21 ", "c50"], lambda c: cause_group(cause_code(c))) == [
        "TUM", "TLD", "CV", "TUM"]


def test_pad_code_is_idempotent_and_never_truncates(spark):
    assert one_column(spark, ["6", "06", "30", "123", " 6", None], pad_code) == ["06", "06", "30", "123", "06", None]


def test_decimal_comma(spark):
    got = one_column(spark, ["12,5", "12", "1.234,5", None, "x"], parse_decimal_comma)
    assert got == [Decimal("12.5000"), Decimal("12.0000"), None, None, None]


def test_label_ordinal(spark):
    assert one_column(spark, ["1.0-4", "06.x", "18.TOTAL", "x", None], label_ordinal) == [1, 6, 18, None, None]


def test_leading_digit_and_text_counts(spark):
    assert one_column(spark, ["5.34 a 36 semanas", "Sin dato", None], leading_digit) == [5, None, None]
    assert one_column(spark, ["12", " 7 ", "", "NA", "s/d", None, "1.5"], digits_to_long) == [12, 7, None, None, None, None, None]


def test_year_from_file_name(spark):
    assert one_column(spark, ["nacweb20.csv", "nacweb23.csv"], year_from_file_name) == [2020, 2023]


def test_unicode_trim_strips_tabs_and_no_break_spaces(spark):
    assert one_column(spark, ["  Tuberculosis\t", "  x  "], trim_unicode) == ["Tuberculosis", "x"]


def test_sex_and_event_labels(spark):
    assert one_column(spark, ["masculino", " FEMENINO", "desconocido", "Indeterminado", "otro", None], sex_label) == [
        "Varones", "Mujeres", "desconocido", "indeterminado", None, None]
    assert one_column(spark, ["Dengue", "dengue ", "ZIKA", "Chikungunya", "Fiebre"], event_label) == [
        "Dengue", "Dengue", "Zika", "Chikungunya", None]


def test_surveillance_bands_first_match_wins(spark):
    pop = one_column(spark, [1, 6, 7, 13, 14, 17, 18], lambda c: classify(c, POPULATION_AGE_BANDS), "int")
    assert pop == ["1.0-4", "6.25-34", "6.25-34", "8.45-64", "9.+ de 65", "9.+ de 65", None]
    cases = one_column(spark, [0, 1, 4, 5, 12, 99], lambda c: classify(c, CASE_AGE_BANDS), "int")
    assert cases == [None, "1.0-4", "1.0-4", "2.5-9", "9.+ de 65", None]


def test_rounding_is_half_to_even_on_the_exact_quotient(spark):
    df = spark.createDataFrame([(1, 800), (1, 8), (3, 8), (1, 0), (None, 5), (125, 10000)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 100, 2)).collect()]
    # 0.125% -> 0.12; 12.5 -> 12.5; 37.5 -> 37.5; /0 -> null; 1.25% -> 1.25
    assert got == [0.12, 12.5, 37.5, None, None, 1.25]
    tenth = spark.createDataFrame([(100000, 45808747), (5, 200000)], "a long, b long")
    assert [r[0] for r in tenth.select(rounded_ratio("a", "b", 100000, 1)).collect()] == [218.3, 2.5]


def test_epidemiological_week_start_and_delay(spark):
    df = spark.createDataFrame([(2024, 1), (2023, 1), (2022, 14)], "y int, w int")
    starts = df.select((epi_week_start_micros("y", "w") / F.lit(86400000000)).cast("long").alias("d"))
    days = [r[0] for r in starts.select(F.date_from_unix_date("d")).collect()]
    assert [str(d) for d in days] == ["2023-12-31", "2023-01-01", "2022-04-03"]
    ts = spark.sql("select timestamp'2024-01-13 23:59:59' as t, timestamp'2024-01-14 00:00:00' as u")
    row = ts.select(whole_weeks_between(epi_week_start_micros(F.lit(2024), F.lit(1)), "t"),
                    whole_weeks_between(epi_week_start_micros(F.lit(2024), F.lit(1)), "u")).first()
    assert tuple(row) == (1, 2)
