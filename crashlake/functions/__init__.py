"""Column expressions: missing values, numeric readers, flags, bands and rates."""

from crashlake.functions.bands import (
    AGE_BANDS,
    VEHICLE_AGE_BANDS,
    age_band,
    parse_month,
    vehicle_age_band,
)
from crashlake.functions.numbers import (
    lenient_int,
    rate,
    read_decimal,
    round_half_away,
    strict_double,
    strict_int,
    whole_number,
)
from crashlake.functions.text import (
    MISSING_TOKENS,
    hospital_name,
    hospitalised,
    missing_to_null,
    normalize_header,
    release_tag,
    trim_spaces,
    trim_white,
    yes_flag,
)

__all__ = [
    "AGE_BANDS", "VEHICLE_AGE_BANDS", "MISSING_TOKENS", "age_band", "hospital_name",
    "hospitalised", "lenient_int", "missing_to_null", "normalize_header", "parse_month",
    "rate", "read_decimal", "release_tag", "round_half_away", "strict_double", "strict_int",
    "trim_spaces", "trim_white", "vehicle_age_band", "whole_number", "yes_flag",
]
