"""Banding and month parsing expressions used by staging and the marts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlake.functions.numbers import lenient_int
from crashlake.functions.text import col_, trim_spaces

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# Casualty age bands; the dashes are en dashes (U+2013).
AGE_BANDS = ("Under 18", "18–25", "26–39", "40–59", "60–74", "75+", "Unknown")
# Vehicle age bands, measured from a fixed reference year; en dashes again.
VEHICLE_AGE_BANDS = ("0–2 years", "3–5 years", "6–10 years", "11–20 years", "20+ years", "Unknown")
VEHICLE_AGE_REFERENCE_YEAR = 2024


def _lookup(names: tuple[str, ...]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(n), F.lit(i + 1)) for i, n in enumerate(names)))


def parse_month(c: Column | str) -> Column:
    """Month number from a full name, an abbreviation or a number (not range checked).

    Names are matched ignoring case after trimming Unicode spaces; anything
    else falls back to the lenient whole-number reading of the trimmed text.
    """
    key = F.lower(trim_spaces(c))
    return F.coalesce(
        F.try_element_at(_lookup(MONTH_NAMES), key),
        F.try_element_at(_lookup(MONTH_ABBREVIATIONS), key),
        lenient_int(trim_spaces(c)),
    ).cast("int")


def age_band(age: Column | str) -> Column:
    """Casualty age → band label; inclusive bounds, negative ages fall under 18."""
    a = col_(age)
    under18, b18, b26, b40, b60, b75, unknown = AGE_BANDS
    return (
        F.when(a.isNull(), F.lit(unknown))
        .when(a < 18, F.lit(under18))
        .when(a <= 25, F.lit(b18))
        .when(a <= 39, F.lit(b26))
        .when(a <= 59, F.lit(b40))
        .when(a <= 74, F.lit(b60))
        .otherwise(F.lit(b75))
    )


def vehicle_age_band(vehicle_year: Column | str, as_of: int = VEHICLE_AGE_REFERENCE_YEAR) -> Column:
    """Vehicle year → age band, age being ``as_of`` minus the year (negative ages are newest)."""
    y = col_(vehicle_year)
    age = F.lit(as_of).cast("long") - y.cast("long")
    b0, b3, b6, b11, b20, unknown = VEHICLE_AGE_BANDS
    return (
        F.when(y.isNull(), F.lit(unknown))
        .when(age <= 2, F.lit(b0))
        .when(age <= 5, F.lit(b3))
        .when(age <= 10, F.lit(b6))
        .when(age <= 20, F.lit(b11))
        .otherwise(F.lit(b20))
    )
