"""The model graph: landed rows → raw → staging → joins → marts, built lazily.

:class:`Layers` wires the operators together once, so every job asks for the
relation it needs and Catalyst sees one plan from the Parquet scans to the
result.  Nothing is computed until an action runs, except the release
resolution, which is a handful of rows taken from the folder listing.

``raw`` tables can come from the landing area (consolidated on the fly) or
from a :class:`~crashlake.sources.store.Workspace` where an ingestion run
stored them. A table type that no release file has gives an empty table with
the same columns, so everything built on it is empty too instead of missing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from crashlake.operators import marts as M
from crashlake.operators.consolidate import consolidate_child, consolidate_crash, keep_owned_years
from crashlake.operators.quality import Relations
from crashlake.operators.releases import Releases, resolve_releases
from crashlake.operators.staging import stg_casualty, stg_crash, stg_units
from crashlake.schemas import CASUALTY, CRASH, ROW_NO, SPECS, TABLE_TYPES, UNITS
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace

STAGING_NAMES = {CRASH: "stg_crash", UNITS: "stg_units", CASUALTY: "stg_casualty"}
# The staging tables that each mart reads.
MART_READS = {
    "mart_crash_severity_trends": {"stg_crash"},
    "mart_high_risk_locations": {"stg_crash"},
    "mart_conditions_analysis": {"stg_crash"},
    "mart_casualty_demographics": {"stg_casualty", "stg_crash"},
    "mart_vehicle_analysis": {"stg_units", "stg_crash"},
}
MART_NAMES = tuple(MART_READS)


class Layers:
    """Lazily built relations of one landing area (or of stored raw tables)."""

    def __init__(self, landing: Landing | None = None, store: Workspace | None = None):
        if landing is None and store is None:
            raise ValueError("need a landing area or a workspace with raw tables")
        self.landing = landing
        self.store = store

    # ------------------------------------------------------------ releases
    @cached_property
    def releases(self) -> Releases:
        return resolve_releases(self.landing.release_files())

    # ------------------------------------------------------------ raw
    def has(self, table_type: str) -> bool:
        """Whether any release of this table type is used, or was when the tables were stored."""
        if self.landing is None:
            return self.store.exists(SPECS[table_type].raw_table)
        return self.releases.is_used(table_type)

    def _raw(self, table_type: str, consolidated: Callable[[], DataFrame]) -> DataFrame:
        spec = SPECS[table_type]
        if not self.has(table_type):
            spark = (self.landing or self.store).spark
            return spark.createDataFrame([], ", ".join(f"{c} {'long' if c == ROW_NO else 'string'}" for c in spec.all_columns))
        return self.store.load(spec.raw_table) if self.landing is None else consolidated()

    @cached_property
    def raw_crash(self) -> DataFrame:
        # Owned rows have a year, so none of them is empty.
        return self._raw(CRASH, lambda: consolidate_crash(self.landing.rows(CRASH, drop_empty=False), self.releases))

    @cached_property
    def crash_ids(self) -> DataFrame | None:
        """The report ids in ``raw_crash``, repeated ones too: keeping first rows never loses an id.

        ``None`` without a Crash file, since then no child row is dropped for want of a crash.
        """
        if not self.has(CRASH):
            return None
        if self.landing is None:
            return self.raw_crash
        return keep_owned_years(self.landing.rows(CRASH, drop_empty=False), self.releases, CRASH).select("report_id")

    def _raw_child(self, table_type: str) -> DataFrame:
        return self._raw(table_type, lambda: consolidate_child(self.landing.rows(table_type), self.releases, table_type, self.crash_ids))

    @cached_property
    def raw_units(self) -> DataFrame:
        return self._raw_child(UNITS)

    @cached_property
    def raw_casualty(self) -> DataFrame:
        return self._raw_child(CASUALTY)

    def raw(self, table_type: str) -> DataFrame:
        return {CRASH: self.raw_crash, UNITS: self.raw_units, CASUALTY: self.raw_casualty}[table_type]

    # ------------------------------------------------------------ staging
    @cached_property
    def stg_crash(self) -> DataFrame:
        return stg_crash(self.raw_crash)

    @cached_property
    def stg_units(self) -> DataFrame:
        return stg_units(self.raw_units)

    @cached_property
    def stg_casualty(self) -> DataFrame:
        return stg_casualty(self.raw_casualty)

    # ------------------------------------------------------------ joins and marts
    @cached_property
    def casualty_with_crash(self) -> DataFrame:
        return M.casualty_with_crash(self.stg_casualty, self.stg_crash)

    @cached_property
    def units_with_crash(self) -> DataFrame:
        return M.units_with_crash(self.stg_units, self.stg_crash)

    @cached_property
    def mart_crash_severity_trends(self) -> DataFrame:
        return M.mart_crash_severity_trends(self.stg_crash)

    @cached_property
    def mart_high_risk_locations(self) -> DataFrame:
        return M.mart_high_risk_locations(self.stg_crash)

    @cached_property
    def mart_conditions_analysis(self) -> DataFrame:
        return M.mart_conditions_analysis(self.stg_crash)

    @cached_property
    def mart_casualty_demographics(self) -> DataFrame:
        return M.mart_casualty_demographics(self.casualty_with_crash)

    @cached_property
    def mart_vehicle_analysis(self) -> DataFrame:
        return M.mart_vehicle_analysis(self.units_with_crash)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    def relations(self, without: frozenset[str] = frozenset()) -> Relations:
        """Every relation the quality checks read.

        ``without`` names staging tables to leave out, and with them the marts that read them.
        """
        tables = {SPECS[t].raw_table: self.raw(t) for t in TABLE_TYPES}
        tables.update({name: getattr(self, name) for name in STAGING_NAMES.values() if name not in without})
        tables.update({name: self.mart(name) for name, reads in MART_READS.items() if reads <= tables.keys()})
        return Relations(tables)
