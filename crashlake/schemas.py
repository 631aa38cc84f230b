"""Table specifications for the three release table types.

Each release CSV type (Crash, Casualty, Units) is described once here: the raw
data columns as they stand after header normalisation, the natural key used to
deduplicate consolidated rows, and the name of the stored raw table.  Every raw
column is carried as a nullable string; typing happens in staging.
"""

from __future__ import annotations

from dataclasses import dataclass

# Lineage columns added to every landed row: the release file it came from and
# its position within that file.
SOURCE_FILE = "source_file"
ROW_NO = "row_no"
LINEAGE_COLUMNS = (SOURCE_FILE, ROW_NO)

CRASH = "Crash"
CASUALTY = "Casualty"
UNITS = "Units"

# Processing order: children filter on the crash ids that survive, so Crash
# must be consolidated first.
TABLE_TYPES = (CRASH, CASUALTY, UNITS)

CRASH_COLUMNS = (
    "report_id", "stats_area", "suburb", "postcode", "lga_name", "accloc_x",
    "accloc_y", "position_type", "unique_loc", "year", "month", "day", "time",
    "crash_date_time", "csef_severity", "crash_type", "daynight", "unit_resp",
    "area_speed", "road_surface", "moisture_cond", "weather_cond",
    "horizontal_align", "vertical_align", "other_feat", "traffic_ctrls",
    "dui_involved", "drugs_involved", "total_units", "total_cas", "total_fats",
    "total_si", "total_mi", "entity_code",
)

UNIT_COLUMNS = (
    "report_id", "unit_no", "unit_type", "veh_year", "veh_reg_state",
    "postcode", "sex", "age", "lic_state", "licence_class", "licence_type",
    "direction_of_travel", "unit_movement", "number_occupants", "no_of_cas",
    "towing", "rollover", "fire",
)

CASUALTY_COLUMNS = (
    "report_id", "und_unit_number", "casualty_number", "casualty_type", "sex",
    "age", "injury_extent", "position_in_veh", "seat_belt", "helmet",
    "thrown_out", "hospital",
)


@dataclass(frozen=True)
class TableSpec:
    """What the pipeline needs to know about one release table type."""

    table_type: str
    landing_table: str
    raw_table: str
    columns: tuple[str, ...]
    # Natural key. Parts listed in ``numeric_keys`` compare as whole numbers
    # when their text reads as one, so ``01`` and ``1`` are the same unit.
    keys: tuple[str, ...]
    numeric_keys: tuple[str, ...] = ()

    @property
    def all_columns(self) -> tuple[str, ...]:
        return LINEAGE_COLUMNS + self.columns


SPECS = {
    CRASH: TableSpec(CRASH, "crash_rows", "raw_crash", CRASH_COLUMNS, ("report_id",)),
    CASUALTY: TableSpec(
        CASUALTY, "casualty_rows", "raw_casualty", CASUALTY_COLUMNS,
        ("report_id", "und_unit_number", "casualty_number"),
        ("und_unit_number", "casualty_number"),
    ),
    UNITS: TableSpec(
        UNITS, "unit_rows", "raw_units", UNIT_COLUMNS,
        ("report_id", "unit_no"), ("unit_no",),
    ),
}

# Columns read by a strict numeric cast in staging, per table type, with the
# target type.  A value that cannot be read fails the staging job.
STRICT_COLUMNS = {
    CRASH: (
        ("accloc_x", "double"), ("accloc_y", "double"), ("year", "int"),
        ("total_units", "int"), ("total_cas", "int"), ("total_fats", "int"),
        ("total_si", "int"), ("total_mi", "int"),
    ),
    UNITS: (("unit_no", "int"), ("number_occupants", "int"), ("no_of_cas", "int")),
    CASUALTY: (("und_unit_number", "int"), ("casualty_number", "int")),
}

# Columns read leniently (a bad value becomes null), per table type.
LENIENT_COLUMNS = {
    CRASH: ("day", "area_speed"),
    UNITS: ("veh_year", "age"),
    CASUALTY: ("age",),
}

# Columns mapped by the "only Y counts" flag rule, per table type.
FLAG_COLUMNS = {
    CRASH: ("dui_involved", "drugs_involved"),
    UNITS: ("towing", "rollover", "fire"),
    CASUALTY: ("thrown_out",),
}
