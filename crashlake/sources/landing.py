"""Landed release data: the folder listing and the rows of every release CSV.

The landing area holds one Parquet table per kind of landed input:

* ``release_files``: listing of the landing folder, one row per file;
* ``crash_rows``, ``unit_rows``, ``casualty_rows``: every data row of every
  release CSV of that type, as text, with ``source_file`` and ``row_no``;
* ``portal_pages``: stored snapshots of the data portal's dataset page;
* ``release_archives``: downloaded ZIP archives of releases.

Reading applies the project's missing-value rule: a field whose whole text is
one of the missing tokens becomes null, and rows whose data fields are all
missing are dropped.  Lineage columns are kept so later steps can order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.text import MISSING_TOKENS, missing_to_null
from crashlake.schemas import ROW_NO, SOURCE_FILE, SPECS, TableSpec


def not_all_missing(columns: list[str]) -> F.Column:
    """True when at least one of the raw text columns holds a value that is not missing.

    One test over an array of the columns keeps the code that Spark generates for a scan of a wide table small enough for the JVM to
    compile; with a predicate for each column it is interpreted, which more than doubles the time of a scan. It also shares no
    subexpression with the projected columns, from which the optimizer would infer constraints that grow exponentially in number.
    """
    return F.exists(F.array(*columns), lambda text: ~text.isin(*MISSING_TOKENS))


def read_release_rows(rows: DataFrame, spec: TableSpec, drop_empty: bool = True) -> DataFrame:
    """Apply the missing-value rule to landed rows of one table type.

    Columns the landed table lacks come out as null, so releases whose headers
    omit a column still align by name.  The test for empty rows reads every
    column; readers that need some column to be present anyway turn it off with
    ``drop_empty``, so that the scan reads only what they use.
    """
    present = [c for c in spec.columns if c in set(rows.columns)]
    data = [
        (missing_to_null(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c)
        for c in spec.columns
    ]
    if not present:
        rows = rows.where(F.lit(False))
    kept = rows.where(not_all_missing(present)) if present and drop_empty else rows
    return kept.select(F.col(SOURCE_FILE), F.col(ROW_NO).cast("long").alias(ROW_NO), *data)


class Landing:
    """The landed tables under one folder, read lazily as DataFrames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def release_files(self) -> DataFrame:
        return self.table("release_files")

    def landed_rows(self, table_type: str) -> DataFrame:
        """Rows of every release file of a type, exactly as landed."""
        return self.table(SPECS[table_type].landing_table)

    def rows(self, table_type: str, drop_empty: bool = True) -> DataFrame:
        """Rows of every release file of a type, read with the missing-value rule."""
        return read_release_rows(self.landed_rows(table_type), SPECS[table_type], drop_empty)

    def portal_pages(self) -> DataFrame:
        return self.table("portal_pages")

    def release_archives(self) -> DataFrame:
        return self.table("release_archives")
