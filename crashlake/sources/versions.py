"""Raw tables in versions: parts by crash year, and a list of parts that switches last.

A version is a small table that names, for every raw table and crash year, the folder with its
rows. Writing a version never changes an earlier folder. A run that stops leaves
the last complete version in force, and its rerun starts from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.schemas import ROW_NO, SPECS
from crashlake.sources.store import Workspace

# The crash year that a row is stored by. Rows without one (no Crash file is used) are in part NO_YEAR.
PART = "crash_part"
NO_YEAR = -1
PARTS_SCHEMA = f"table_type string, {PART} int, folder string"
FOLDER = "_part"

Parts = dict[tuple[str, int], str]


def part_of(year: Column) -> Column:
    return F.coalesce(year, F.lit(NO_YEAR)).cast("int").alias(PART)


class VersionedTables:
    """The raw tables of a workspace, in numbered versions."""

    def __init__(self, store: Workspace):
        self.store = store
        self.spark = store.spark

    def _name(self, version: int, table: str) -> str:
        return f"versions/{version}/{table}"

    def latest(self) -> int:
        """The number of the last complete version; 0 before the first."""
        version = 0
        while self.store.exists(self._name(version + 1, "parts")):
            version += 1
        return version

    def parts(self, version: int) -> Parts:
        """The folder of every part: one for each table type and crash year."""
        if not version:
            return {}
        return {(r.table_type, r[PART]): r.folder for r in self.store.load(self._name(version, "parts")).collect()}

    def plan(self, version: int) -> DataFrame:
        """The release plan that a version was made by."""
        return self.store.load(self._name(version, "plan"))

    def load(self, parts: Parts, table_type: str, years: set[int] | None = None) -> DataFrame:
        """Rows of a table, or of some of its parts, with the column ``PART``."""
        folders = [folder for (t, year), folder in sorted(parts.items()) if t == table_type and (years is None or year in years)]
        schema = ", ".join(f"{c} {'long' if c == ROW_NO else 'string'}" for c in SPECS[table_type].all_columns) + f", {PART} int"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, table_type: str) -> Parts:
        """Write rows to new folders, one for each crash year that they have."""
        name = f"{SPECS[table_type].raw_table}/{uuid.uuid4().hex}"
        dealt = rows.withColumn(FOLDER, F.col(PART)).hint("rebalance", FOLDER)
        return self.written(self.store.save(dealt, name, partition_by=[FOLDER]), self.store.path(name), table_type) if not rows.isEmpty() else {}

    def written(self, rows: DataFrame, path: str, table_type: str) -> Parts:
        """The parts of ``rows`` as they are stored at ``path``, in folders by crash year."""
        return {(table_type, r[PART]): f"{path}/{FOLDER}={r[PART]}" for r in rows.select(PART).distinct().collect()}

    def publish(self, parts: Parts, plan: DataFrame) -> int:
        """Put a new version in force; the list of parts is written last."""
        version = self.latest() + 1
        self.store.save(plan, self._name(version, "plan"))
        rows = [(table_type, year, folder) for (table_type, year), folder in sorted(parts.items())]
        self.store.save(self.spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1), self._name(version, "parts"))
        return version

    def table(self, table_type: str, version: int | None = None) -> DataFrame:
        """A raw table as it stands in a version, by default the latest."""
        parts = self.parts(self.latest() if version is None else version)
        return self.load(parts, table_type).select(*SPECS[table_type].all_columns)
