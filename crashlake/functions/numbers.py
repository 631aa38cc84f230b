"""Numeric readers and the rate/rounding rule used by every mart.

Raw fields are text.  Two readers exist:

* ``lenient_int`` reads a whole number or gives null (ages, years, days,
  speed limits);
* ``strict_int`` / ``strict_double`` read the same way but fail the job on
  a value that cannot be read, via ``raise_error`` evaluated per row inside
  codegen, so a bad row surfaces exactly when its column is computed.

``round_half_away`` rounds a double half away from zero judged on the
double's exact binary value, which is what a decimal reading of ``0.575``
(really 0.57499999...) must give: 0.57, while the true tie 3.125 gives 3.13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crashlake.functions.text import col_, trim_white

# Wide enough for any 32-bit integer with 18 fractional digits to spare.
_DECIMAL = DecimalType(38, 18)
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Veltkamp splitting constant 2^27 + 1 for IEEE doubles.
_SPLITTER = 134217729.0
_TWO_52 = 4503599627370496.0


def read_decimal(c: Column | str) -> Column:
    """Trimmed text read as a decimal number, or null."""
    return trim_white(c).try_cast(_DECIMAL)


def lenient_int(c: Column | str) -> Column:
    """Whole number rounded half away from zero, or null if unreadable or not 32-bit."""
    return F.round(read_decimal(c), 0).try_cast("int")


def whole_number(c: Column | str) -> Column:
    """The number a text reads as, when that number is whole; else null (``2019.0`` → 2019)."""
    d = read_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def is_decimal_text(c: Column | str) -> Column:
    return trim_white(c).rlike(_DECIMAL_TEXT)


def strict_int_ok(c: Column | str) -> Column:
    """True when a non-null value reads under the strict integer rule."""
    return lenient_int(c).isNotNull()


def strict_double_ok(c: Column | str) -> Column:
    return is_decimal_text(c)


def _fail(name: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"strict cast of column {name} failed for value '"), c, F.lit("'")))


def strict_int(c: Column | str, name: str) -> Column:
    """Integer value of a raw field; a non-null value that cannot be read fails the job."""
    c = col_(c)
    value = lenient_int(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(value.isNull(), _fail(name, c).cast("int")).otherwise(value)


def strict_double(c: Column | str, name: str) -> Column:
    """Double value of a raw field; a non-null value that cannot be read fails the job."""
    c = col_(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(~is_decimal_text(c), _fail(name, c).cast("double"))
        .otherwise(trim_white(c).try_cast("double"))
    )


def round_half_away(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, half away from zero, on its exact value.

    The product ``|x| * 10^places`` is formed exactly as ``p + err`` (Dekker's
    two-product with a Veltkamp split), so a value just below a decimal tie
    rounds down even when the floating product lands on the tie.
    """
    x = col_(x)
    scale = float(10 ** places)
    a = F.abs(x)
    p = a * F.lit(scale)
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p).cast("double")
    up = ((p - f) - F.lit(0.5)) + err >= F.lit(0.0)
    k = f + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))
    magnitude = F.when(p >= F.lit(_TWO_52), a).otherwise(k / F.lit(scale))
    return F.when(x < 0, -magnitude).otherwise(magnitude) + F.lit(0.0)


def rate(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """100 × numerator ÷ denominator in double precision, rounded; null on a zero divisor."""
    ratio = F.try_divide(col_(numerator).cast("double") * F.lit(100.0), col_(denominator).cast("double"))
    return round_half_away(ratio, places)
