"""The five marts and the two child-to-crash joins they read.

Every mart is one aggregation: Catalyst plans a partial (map-side) aggregate,
one exchange on the grouping keys and a final aggregate, so a hot group such
as the city-centre postcode is combined before it is shuffled.  Rates come
from the named aggregates, never from a second pass.

Ordering (``MART_ORDER``) is applied when a mart is stored or reported, not
inside the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crashlake.functions.bands import age_band, vehicle_age_band
from crashlake.functions.numbers import rate
from crashlake.operators.staging import STAGING_CTES

c = F.col

# Exact sum for coordinate means: doubles are summed as decimals so the mean
# does not depend on the order rows reach the aggregate.
_COORD_DECIMAL = DecimalType(38, 12)

OUTCOMES = ("total_fatalities", "total_serious_injuries", "total_minor_injuries", "total_casualties")

SEVERITY_FATAL = "4: Fatal"
SEVERITY_SERIOUS = "3: SI"
SEVERITY_MINOR = "2: MI"
SEVERITY_PDO = "1: PDO"


def _rows() -> Column:
    return F.count(F.lit(1))


def _outcome_sums() -> list[Column]:
    return [F.sum(c(o)).cast("long").alias(o) for o in OUTCOMES]


def _severity_is(value: str) -> Column:
    return c("csef_severity") == F.lit(value)


def _mean6(col: str) -> Column:
    """Mean of the non-null values, rounded to six places.

    It is computed in decimal unless a value is too large for that, which no
    real coordinate is.
    """
    exact = F.round(F.avg(c(col).try_cast(_COORD_DECIMAL)), 6).cast("double")
    return F.when(F.max(F.abs(c(col))) < 1e20, exact).otherwise(F.round(F.avg(c(col)), 6))


def mart_crash_severity_trends(stg_crash: DataFrame) -> DataFrame:
    """Crashes, outcomes and drink/drug-driving rates by year and severity."""
    grouped = stg_crash.where(c("crash_year").isNotNull() & c("csef_severity").isNotNull()).groupBy(
        "crash_year", "csef_severity"
    ).agg(
        _rows().alias("total_crashes"),
        *_outcome_sums(),
        F.count_if(c("dui_involved")).alias("dui_crashes"),
        F.count_if(c("drugs_involved")).alias("drug_crashes"),
    )
    return grouped.select(
        "crash_year", "csef_severity", "total_crashes", *OUTCOMES, "dui_crashes", "drug_crashes",
        rate("dui_crashes", "total_crashes", 2).alias("dui_rate_pct"),
        rate("drug_crashes", "total_crashes", 2).alias("drug_rate_pct"),
    )


def mart_high_risk_locations(stg_crash: DataFrame) -> DataFrame:
    """Outcomes, severity counts, rates and centre point per suburb, council area and postcode."""
    grouped = stg_crash.where(c("suburb").isNotNull() & c("lga_name").isNotNull()).groupBy(
        "suburb", "lga_name", "postcode"
    ).agg(
        _rows().alias("total_crashes"),
        *_outcome_sums(),
        F.count_if(_severity_is(SEVERITY_FATAL)).alias("fatal_crashes"),
        F.count_if(_severity_is(SEVERITY_SERIOUS)).alias("serious_injury_crashes"),
        F.count_if(_severity_is(SEVERITY_MINOR)).alias("minor_injury_crashes"),
        F.count_if(_severity_is(SEVERITY_PDO)).alias("pdo_crashes"),
        F.count_if(c("dui_involved")).alias("_dui"),
        _mean6("longitude").alias("avg_longitude"),
        _mean6("latitude").alias("avg_latitude"),
    )
    return grouped.select(
        "suburb", "lga_name", "postcode", "total_crashes", *OUTCOMES,
        "fatal_crashes", "serious_injury_crashes", "minor_injury_crashes", "pdo_crashes",
        rate("total_fatalities", "total_crashes", 3).alias("fatality_rate_pct"),
        rate("_dui", "total_crashes", 2).alias("dui_rate_pct"),
        "avg_longitude", "avg_latitude",
    )


def mart_conditions_analysis(stg_crash: DataFrame) -> DataFrame:
    """Outcomes and rates by weather, road surface, moisture, light and speed limit."""
    keys = ["weather_condition", "road_surface", "moisture_condition", "day_or_night", "speed_limit"]
    grouped = stg_crash.where(c("weather_condition").isNotNull() & c("road_surface").isNotNull()).groupBy(
        *keys
    ).agg(
        _rows().alias("total_crashes"),
        *_outcome_sums(),
        F.count_if(_severity_is(SEVERITY_FATAL)).alias("fatal_crashes"),
        F.count_if(_severity_is(SEVERITY_SERIOUS)).alias("serious_injury_crashes"),
        F.count_if(c("dui_involved")).alias("dui_crashes"),
        F.count_if(c("drugs_involved")).alias("drug_crashes"),
    )
    return grouped.select(
        *keys, "total_crashes", *OUTCOMES, "fatal_crashes", "serious_injury_crashes",
        rate("total_fatalities", "total_crashes", 3).alias("fatality_rate_pct"),
        rate("total_serious_injuries", "total_crashes", 3).alias("serious_injury_rate_pct"),
        "dui_crashes", "drug_crashes",
    )


def casualty_with_crash(stg_casualty: DataFrame, stg_crash: DataFrame) -> DataFrame:
    """Each casualty with its crash's severity, year and type; orphans keep nulls."""
    crash = stg_crash.select(
        c("report_id").alias("_crash_id"), "csef_severity", "crash_year", "crash_type"
    )
    joined = stg_casualty.join(crash, c("report_id") == c("_crash_id"), "left")
    return joined.select(*stg_casualty.columns, "csef_severity", "crash_year", "crash_type")


def units_with_crash(stg_units: DataFrame, stg_crash: DataFrame) -> DataFrame:
    """Each unit with its crash's severity, year, type and substance flags; orphans keep nulls."""
    crash = stg_crash.select(
        c("report_id").alias("_crash_id"), "csef_severity", "crash_year", "crash_type",
        "dui_involved", "drugs_involved",
    )
    joined = stg_units.join(crash, c("report_id") == c("_crash_id"), "left")
    return joined.select(
        *stg_units.columns, "csef_severity", "crash_year", "crash_type", "dui_involved", "drugs_involved"
    )


def no_seatbelt(seat_belt: Column, fixed: bool = False) -> Column:
    """Belt non-use as counted by the mart.

    The published rule compares the upper-cased value with mixed-case
    literals and therefore never matches; ``fixed=True`` compares ignoring
    case instead, as intended.
    """
    literals = ("Not Worn", "Unknown")
    if fixed:
        return F.upper(seat_belt).isin(*(s.upper() for s in literals))
    return F.upper(seat_belt).isin(*literals)


def mart_casualty_demographics(casualties: DataFrame, fix_seatbelt: bool = False) -> DataFrame:
    """Casualties, hospitalisation, belt non-use and ejection by year, age band, sex, role, injury, severity.

    ``casualties`` is :func:`casualty_with_crash`.
    """
    keys = ["crash_year", "age_group", "sex", "casualty_type", "injury_extent", "csef_severity"]
    grouped = (
        casualties.where(c("sex").isNotNull() & c("casualty_type").isNotNull())
        .withColumn("age_group", age_band(c("age")))
        .groupBy(*keys)
        .agg(
            _rows().alias("total_casualties"),
            F.count_if(c("hospitalised")).alias("hospitalised_count"),
            F.count_if(no_seatbelt(c("seat_belt"), fix_seatbelt)).alias("no_seatbelt_count"),
            F.count_if(c("thrown_out")).alias("thrown_out_count"),
        )
    )
    return grouped.select(
        *keys, "total_casualties", "hospitalised_count",
        rate("hospitalised_count", "total_casualties", 2).alias("hospitalisation_rate_pct"),
        "no_seatbelt_count", "thrown_out_count",
    )


def mart_vehicle_analysis(units: DataFrame, as_of: int = 2024) -> DataFrame:
    """Involvement, casualties, rollovers, fires, substances and towing by year, unit type, age band, severity.

    ``units`` is :func:`units_with_crash`; units without a crash drop out.
    """
    keys = ["crash_year", "unit_type", "vehicle_age_group", "csef_severity"]
    grouped = (
        units.where(c("crash_year").isNotNull() & c("unit_type").isNotNull())
        .withColumn("vehicle_age_group", vehicle_age_band(c("vehicle_year"), as_of))
        .groupBy(*keys)
        .agg(
            _rows().alias("total_units_involved"),
            F.sum(c("casualties_in_unit")).cast("long").alias("total_casualties"),
            F.count_if(c("rolled_over")).alias("rollover_count"),
            F.count_if(c("caught_fire")).alias("fire_count"),
            F.count_if(c("dui_involved")).alias("dui_involved_units"),
            F.count_if(c("drugs_involved")).alias("drug_involved_units"),
            F.count_if(c("is_towing")).alias("towing_count"),
        )
    )
    return grouped.select(
        *keys, "total_units_involved", "total_casualties", "rollover_count", "fire_count",
        rate("rollover_count", "total_units_involved", 3).alias("rollover_rate_pct"),
        rate("fire_count", "total_units_involved", 3).alias("fire_rate_pct"),
        "dui_involved_units", "drug_involved_units", "towing_count",
    )


# Stored order of each mart as (column, descending); nulls last in both directions.
MART_ORDER = {
    "mart_crash_severity_trends": [("crash_year", False), ("csef_severity", False)],
    "mart_high_risk_locations": [("total_fatalities", True), ("total_crashes", True)],
    "mart_conditions_analysis": [("total_fatalities", True), ("total_crashes", True)],
    "mart_casualty_demographics": [("crash_year", False), ("total_casualties", True)],
    "mart_vehicle_analysis": [("crash_year", False), ("total_units_involved", True)],
}


def ordered(mart: DataFrame, name: str) -> DataFrame:
    """A mart in its stored order."""
    return mart.orderBy(*[c(k).desc_nulls_last() if desc else c(k).asc_nulls_last() for k, desc in MART_ORDER[name]])


# Reference SQL (DuckDB) for the marts, building on the staging CTEs.
def _rate(x: str, n: str, d: int) -> str:
    return f"round(CAST({x} AS DOUBLE) * 100.0 / nullif(CAST({n} AS DOUBLE), 0), {d})"


_OUTCOME_SQL = ", ".join(f"CAST(sum({o}) AS BIGINT) AS {o}" for o in OUTCOMES)

SEVERITY_TRENDS_SQL = "WITH" + STAGING_CTES + f"""
SELECT crash_year, csef_severity, count(*) AS total_crashes, {_OUTCOME_SQL},
       count(*) FILTER (WHERE dui_involved) AS dui_crashes, count(*) FILTER (WHERE drugs_involved) AS drug_crashes,
       {_rate('count(*) FILTER (WHERE dui_involved)', 'count(*)', 2)} AS dui_rate_pct,
       {_rate('count(*) FILTER (WHERE drugs_involved)', 'count(*)', 2)} AS drug_rate_pct
FROM stg_crash WHERE crash_year IS NOT NULL AND csef_severity IS NOT NULL
GROUP BY crash_year, csef_severity"""

HIGH_RISK_LOCATIONS_SQL = "WITH" + STAGING_CTES + f"""
SELECT suburb, lga_name, postcode, count(*) AS total_crashes, {_OUTCOME_SQL},
       count(*) FILTER (WHERE csef_severity = '4: Fatal') AS fatal_crashes, count(*) FILTER (WHERE csef_severity = '3: SI') AS serious_injury_crashes,
       count(*) FILTER (WHERE csef_severity = '2: MI') AS minor_injury_crashes, count(*) FILTER (WHERE csef_severity = '1: PDO') AS pdo_crashes,
       {_rate('sum(total_fatalities)', 'count(*)', 3)} AS fatality_rate_pct,
       {_rate('count(*) FILTER (WHERE dui_involved)', 'count(*)', 2)} AS dui_rate_pct,
       round(avg(longitude), 6) AS avg_longitude, round(avg(latitude), 6) AS avg_latitude
FROM stg_crash WHERE suburb IS NOT NULL AND lga_name IS NOT NULL
GROUP BY suburb, lga_name, postcode"""

CONDITIONS_ANALYSIS_SQL = "WITH" + STAGING_CTES + f"""
SELECT weather_condition, road_surface, moisture_condition, day_or_night, speed_limit,
       count(*) AS total_crashes, {_OUTCOME_SQL},
       count(*) FILTER (WHERE csef_severity = '4: Fatal') AS fatal_crashes, count(*) FILTER (WHERE csef_severity = '3: SI') AS serious_injury_crashes,
       {_rate('sum(total_fatalities)', 'count(*)', 3)} AS fatality_rate_pct,
       {_rate('sum(total_serious_injuries)', 'count(*)', 3)} AS serious_injury_rate_pct,
       count(*) FILTER (WHERE dui_involved) AS dui_crashes, count(*) FILTER (WHERE drugs_involved) AS drug_crashes
FROM stg_crash WHERE weather_condition IS NOT NULL AND road_surface IS NOT NULL
GROUP BY weather_condition, road_surface, moisture_condition, day_or_night, speed_limit"""

_AGE_GROUP_SQL = """CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'Under 18' WHEN age <= 25 THEN '18–25'
         WHEN age <= 39 THEN '26–39' WHEN age <= 59 THEN '40–59' WHEN age <= 74 THEN '60–74' ELSE '75+' END"""


def _demographics_sql(fixed: bool) -> str:
    belt = "upper(seat_belt) IN ('NOT WORN', 'UNKNOWN')" if fixed else "upper(seat_belt) IN ('Not Worn', 'Unknown')"
    return "WITH" + STAGING_CTES + f""",
joined AS (
    SELECT s.*, c.csef_severity, c.crash_year, c.crash_type FROM stg_casualty s
    LEFT JOIN stg_crash c ON s.report_id = c.report_id
)
SELECT crash_year, {_AGE_GROUP_SQL} AS age_group, sex, casualty_type, injury_extent, csef_severity,
       count(*) AS total_casualties, count(*) FILTER (WHERE hospitalised) AS hospitalised_count,
       {_rate('count(*) FILTER (WHERE hospitalised)', 'count(*)', 2)} AS hospitalisation_rate_pct,
       count(*) FILTER (WHERE {belt}) AS no_seatbelt_count, count(*) FILTER (WHERE thrown_out) AS thrown_out_count
FROM joined WHERE sex IS NOT NULL AND casualty_type IS NOT NULL
GROUP BY ALL"""


CASUALTY_DEMOGRAPHICS_SQL = _demographics_sql(False)
CASUALTY_DEMOGRAPHICS_FIXED_SQL = _demographics_sql(True)

VEHICLE_ANALYSIS_SQL = "WITH" + STAGING_CTES + f""",
joined AS (
    SELECT u.*, c.csef_severity, c.crash_year, c.crash_type, c.dui_involved, c.drugs_involved FROM stg_units u
    LEFT JOIN stg_crash c ON u.report_id = c.report_id
)
SELECT crash_year, unit_type,
       CASE WHEN vehicle_year IS NULL THEN 'Unknown' WHEN 2024 - vehicle_year <= 2 THEN '0–2 years'
            WHEN 2024 - vehicle_year <= 5 THEN '3–5 years' WHEN 2024 - vehicle_year <= 10 THEN '6–10 years'
            WHEN 2024 - vehicle_year <= 20 THEN '11–20 years' ELSE '20+ years' END AS vehicle_age_group,
       csef_severity, count(*) AS total_units_involved, CAST(sum(casualties_in_unit) AS BIGINT) AS total_casualties,
       count(*) FILTER (WHERE rolled_over) AS rollover_count, count(*) FILTER (WHERE caught_fire) AS fire_count,
       {_rate('count(*) FILTER (WHERE rolled_over)', 'count(*)', 3)} AS rollover_rate_pct,
       {_rate('count(*) FILTER (WHERE caught_fire)', 'count(*)', 3)} AS fire_rate_pct,
       count(*) FILTER (WHERE dui_involved) AS dui_involved_units, count(*) FILTER (WHERE drugs_involved) AS drug_involved_units,
       count(*) FILTER (WHERE is_towing) AS towing_count
FROM joined WHERE crash_year IS NOT NULL AND unit_type IS NOT NULL
GROUP BY ALL"""
