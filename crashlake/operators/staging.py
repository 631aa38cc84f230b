"""Staging: typed, renamed views over the consolidated raw tables.

Each staging function is a single ``where`` + ``select`` so Catalyst can
inline it into every mart, prune unused columns and push the null-id filter
to the scan.  Strict casts raise when a value cannot be read; lenient reads
turn such values into nulls; flags follow the "only Y counts" rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.bands import parse_month
from crashlake.functions.numbers import (
    lenient_int,
    strict_double,
    strict_double_ok,
    strict_int,
    strict_int_ok,
)
from crashlake.functions.text import hospital_name, hospitalised, yes_flag
from crashlake.operators.consolidate import CONSOLIDATION_CTES
from crashlake.schemas import CASUALTY, CRASH, ROW_NO, SOURCE_FILE, STRICT_COLUMNS, UNITS

c = F.col


def stg_crash(raw_crash: DataFrame) -> DataFrame:
    """Typed crashes: 35 columns, rows without a report id removed."""
    return raw_crash.where(c("report_id").isNotNull()).select(
        c("report_id").cast("string").alias("report_id"),
        c("stats_area"),
        c("suburb"),
        c("postcode").cast("string").alias("postcode"),
        c("lga_name"),
        strict_double("accloc_x", "accloc_x").alias("longitude"),
        strict_double("accloc_y", "accloc_y").alias("latitude"),
        c("position_type"),
        c("unique_loc"),
        strict_int("year", "year").alias("crash_year"),
        parse_month("month").alias("crash_month"),
        c("month").alias("crash_month_name"),
        lenient_int("day").alias("crash_day"),
        c("time").alias("crash_time"),
        c("crash_date_time"),
        c("csef_severity"),
        c("crash_type"),
        c("daynight").alias("day_or_night"),
        c("unit_resp").alias("responsible_unit"),
        lenient_int("area_speed").alias("speed_limit"),
        c("road_surface"),
        c("moisture_cond").alias("moisture_condition"),
        c("weather_cond").alias("weather_condition"),
        c("horizontal_align"),
        c("vertical_align"),
        c("other_feat").alias("other_feature"),
        c("traffic_ctrls").alias("traffic_controls"),
        yes_flag("dui_involved").alias("dui_involved"),
        yes_flag("drugs_involved").alias("drugs_involved"),
        strict_int("total_units", "total_units").alias("total_units"),
        strict_int("total_cas", "total_cas").alias("total_casualties"),
        strict_int("total_fats", "total_fats").alias("total_fatalities"),
        strict_int("total_si", "total_si").alias("total_serious_injuries"),
        strict_int("total_mi", "total_mi").alias("total_minor_injuries"),
        c("entity_code"),
    )


def stg_units(raw_units: DataFrame) -> DataFrame:
    """Typed units: 18 columns, rows without a report id removed."""
    return raw_units.where(c("report_id").isNotNull()).select(
        c("report_id").cast("string").alias("report_id"),
        strict_int("unit_no", "unit_no").alias("unit_number"),
        c("unit_type"),
        lenient_int("veh_year").alias("vehicle_year"),
        c("veh_reg_state").cast("string").alias("vehicle_reg_state"),
        c("postcode").cast("string").alias("driver_postcode"),
        c("sex").alias("driver_sex"),
        lenient_int("age").alias("driver_age"),
        c("lic_state").alias("licence_state"),
        c("licence_class"),
        c("licence_type"),
        c("direction_of_travel"),
        c("unit_movement"),
        strict_int("number_occupants", "number_occupants").alias("number_occupants"),
        strict_int("no_of_cas", "no_of_cas").alias("casualties_in_unit"),
        yes_flag("towing").alias("is_towing"),
        yes_flag("rollover").alias("rolled_over"),
        yes_flag("fire").alias("caught_fire"),
    )


def stg_casualty(raw_casualty: DataFrame) -> DataFrame:
    """Typed casualties: 13 columns, rows without a report id removed."""
    return raw_casualty.where(c("report_id").isNotNull()).select(
        c("report_id").cast("string").alias("report_id"),
        strict_int("und_unit_number", "und_unit_number").alias("unit_number"),
        strict_int("casualty_number", "casualty_number").alias("casualty_number"),
        c("casualty_type"),
        c("sex"),
        lenient_int("age").alias("age"),
        c("injury_extent"),
        c("position_in_veh").alias("position_in_vehicle"),
        c("seat_belt"),
        c("helmet"),
        yes_flag("thrown_out").alias("thrown_out"),
        hospitalised("hospital").alias("hospitalised"),
        hospital_name("hospital").alias("hospital_name"),
    )


def strict_cast_violations(raw: DataFrame, table_type: str) -> DataFrame:
    """Values a strict staging cast cannot read, one row per (row, column).

    The bad values of each row are gathered into one array and exploded, so
    each raw row is scanned once however many strict columns it has.
    """
    checks = []
    for name, kind in STRICT_COLUMNS[table_type]:
        ok = strict_double_ok(name) if kind == "double" else strict_int_ok(name)
        bad = c(name).isNotNull() & ~ok
        checks.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), c(name).alias("value"))))
    found = raw.where(c("report_id").isNotNull()).select(
        c(SOURCE_FILE), c(ROW_NO), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_bad")
    )
    return found.select(
        F.lit(table_type).alias("table_type"),
        c(SOURCE_FILE).alias("source_file"),
        c(ROW_NO).alias("row_no"),
        c("_bad.column_name").alias("column_name"),
        c("_bad.value").alias("value"),
    )


STAGING = {CRASH: stg_crash, UNITS: stg_units, CASUALTY: stg_casualty}


# Reference SQL (DuckDB) for staging, building on the consolidation CTEs.
def _int(c: str) -> str:
    return (f"CAST(round(try_cast(regexp_replace({c}, '^[\\s\\p{{Zs}}]+|[\\s\\p{{Zs}}]+$', '', 'g') "
            f"AS DECIMAL(38,18))) AS INTEGER)")


def _flag(c: str) -> str:
    return f"coalesce({c} IN ('Y', 'y'), false)"


def _month(c: str) -> str:
    names = "['january','february','march','april','may','june','july','august','september','october','november','december']"
    abbreviations = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    trimmed = f"regexp_replace({c}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')"
    key = f"lower({trimmed})"
    return (f"CAST(coalesce(nullif(list_position({names}, {key}), 0), "
            f"nullif(list_position({abbreviations}, {key}), 0), {_int(trimmed)}) AS INTEGER)")


STAGING_CTES = CONSOLIDATION_CTES + f""",
stg_crash AS (
    SELECT report_id, stats_area, suburb, postcode, lga_name,
           CAST(trim(accloc_x) AS DOUBLE) AS longitude, CAST(trim(accloc_y) AS DOUBLE) AS latitude,
           position_type, unique_loc, {_int('year')} AS crash_year, {_month('month')} AS crash_month,
           month AS crash_month_name, {_int('day')} AS crash_day, time AS crash_time, crash_date_time,
           csef_severity, crash_type, daynight AS day_or_night, unit_resp AS responsible_unit,
           {_int('area_speed')} AS speed_limit, road_surface, moisture_cond AS moisture_condition,
           weather_cond AS weather_condition, horizontal_align, vertical_align, other_feat AS other_feature,
           traffic_ctrls AS traffic_controls, {_flag('dui_involved')} AS dui_involved,
           {_flag('drugs_involved')} AS drugs_involved, {_int('total_units')} AS total_units,
           {_int('total_cas')} AS total_casualties, {_int('total_fats')} AS total_fatalities,
           {_int('total_si')} AS total_serious_injuries, {_int('total_mi')} AS total_minor_injuries, entity_code
    FROM consolidated_crash WHERE report_id IS NOT NULL
),
stg_units AS (
    SELECT report_id, {_int('unit_no')} AS unit_number, unit_type, {_int('veh_year')} AS vehicle_year,
           veh_reg_state AS vehicle_reg_state, postcode AS driver_postcode, sex AS driver_sex,
           {_int('age')} AS driver_age, lic_state AS licence_state, licence_class, licence_type,
           direction_of_travel, unit_movement, {_int('number_occupants')} AS number_occupants,
           {_int('no_of_cas')} AS casualties_in_unit, {_flag('towing')} AS is_towing,
           {_flag('rollover')} AS rolled_over, {_flag('fire')} AS caught_fire
    FROM consolidated_units WHERE report_id IS NOT NULL
),
stg_casualty AS (
    SELECT report_id, {_int('und_unit_number')} AS unit_number, {_int('casualty_number')} AS casualty_number,
           casualty_type, sex, {_int('age')} AS age, injury_extent, position_in_veh AS position_in_vehicle,
           seat_belt, helmet, {_flag('thrown_out')} AS thrown_out,
           nullif(regexp_replace(hospital, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g'), '') IS NOT NULL AS hospitalised,
           nullif(regexp_replace(hospital, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g'), '') AS hospital_name
    FROM consolidated_casualty WHERE report_id IS NOT NULL
)"""

STAGED_CRASH_SQL = "WITH" + STAGING_CTES + "\nSELECT * FROM stg_crash"
STAGED_UNITS_SQL = "WITH" + STAGING_CTES + "\nSELECT * FROM stg_units"
STAGED_CASUALTY_SQL = "WITH" + STAGING_CTES + "\nSELECT * FROM stg_casualty"
