"""Edge cases of the column expressions, on small rows built here."""

from pyspark.sql import functions as F

from crashlake.functions import (
    age_band, hospital_name, hospitalised, lenient_int, normalize_header, parse_month, rate,
    release_tag, round_half_away, vehicle_age_band, yes_flag,
)
from crashlake.functions.text import missing_to_null


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    got = _apply(spark, ["025", "25.0", "25.5", "-0.5", " 7 ", "XX", None, "99999999999"], lenient_int)
    assert got == [25, 25, 26, -1, 7, None, None, None]


def test_parse_month(spark):
    got = _apply(spark, ["August", " august ", "Aug", "8", "13", "0", "Smarch", "Sept.", " May", None], parse_month)
    assert got == [8, 8, 8, 8, 13, 0, None, None, 5, None]


def test_yes_flag(spark):
    assert _apply(spark, ["Y", "y", " Y", "Yes", "N", None], yes_flag) == [True, True, False, False, False, False]


def test_hospital_fields(spark):
    values = [" General ", "XXXXXX", "  ", None, " Royal ", "\tClinic"]
    assert _apply(spark, values, hospital_name) == ["General", "XXXXXX", None, None, "Royal", "\tClinic"]
    assert _apply(spark, values, hospitalised) == [True, True, False, False, True, True]


def test_age_band(spark):
    ages = [-1, 17, 18, 25, 26, 39, 40, 59, 60, 74, 75, None]
    expected = ["Under 18", "Under 18", "18–25", "18–25", "26–39", "26–39", "40–59", "40–59",
                "60–74", "60–74", "75+", "Unknown"]
    assert _apply(spark, ages, age_band, "int") == expected


def test_vehicle_age_band(spark):
    years = [2025, 2022, 2021, 2019, 2018, 2014, 2013, 2004, 2003, None]
    expected = ["0–2 years", "0–2 years", "3–5 years", "3–5 years", "6–10 years", "6–10 years",
                "11–20 years", "11–20 years", "20+ years", "Unknown"]
    assert _apply(spark, years, vehicle_age_band, "int") == expected


def test_release_tag(spark):
    assert _apply(spark, ["2024-7-R1", "abc", "abc-", None], release_tag) == ["R1", "abc", "", None]


def test_missing_tokens(spark):
    tokens = ["", "#N/A", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", "<NA>", "-nan"]
    assert _apply(spark, tokens + [" NA", "0"], missing_to_null) == [None] * len(tokens) + [" NA", "0"]


def test_normalize_header(spark):
    got = _apply(spark, [" Report ID ", "Stats-Area", "Age (years)", "A - B", "Speed (km/h)"], normalize_header)
    assert got == ["report_id", "statsarea", "age_years", "a__b", "speed_kmh"]


def test_rate_rounds_on_exact_double(spark):
    df = spark.createDataFrame([(1, 3), (1, 32), (23, 4000), (1, 0), (None, 5)], "x long, n long")
    got = [r[0] for r in df.select(rate("x", "n", 2)).collect()]
    assert got == [33.33, 3.13, 0.57, None, None]


def test_round_half_away_negative(spark):
    got = _apply(spark, [-2.5, 2.5, -0.001, 0.125], lambda c: round_half_away(c, 0), "double")
    assert got[:2] == [-3.0, 3.0]
    assert got[2] == 0.0
