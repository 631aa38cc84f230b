"""Ingestion: resolve releases, consolidate Crash then its children, store the raw tables.

Crash is consolidated and stored first; the child tables then filter on the
stored crash ids, which also cuts the lineage between the stages.  Every
table is written with ``overwrite``, so a rerun after a stop replaces what an
interrupted run left and never appends.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crashlake.operators.consolidate import (
    dedup_on_available_keys,
    keep_owned_years,
    place_child_rows,
    row_year,
    used_child_rows,
    with_read_order,
)
from crashlake.operators.releases import Releases, resolve_releases
from crashlake.schemas import CRASH, SPECS, TABLE_TYPES
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace
from crashlake.sources.versions import FOLDER, NO_YEAR, PART, part_of

log = logging.getLogger(__name__)

AUDIT_SCHEMA = "table_type string, files_used int, rows_before long, rows_after long, removed long, loaded long"


def _candidates(landing: Landing, releases: Releases, table_type: str, crash: DataFrame | None, carry: tuple[str, ...]) -> DataFrame:
    """Rows after the year (Crash) or parent (children) filter, before deduplication."""
    if table_type == CRASH:
        rows = landing.rows(CRASH, drop_empty=False)  # owned rows have a year, so none is empty
        return with_read_order(keep_owned_years(rows, releases, CRASH), releases, CRASH)
    return place_child_rows(used_child_rows(landing.rows(table_type), releases, table_type), crash, SPECS[table_type], carry)


def ingest_releases(landing: Landing, store: Workspace, releases: Releases | None = None, by_year: bool = False) -> DataFrame:
    """Store ``raw_crash``, ``raw_casualty`` and ``raw_units``; return one audit row per table type.

    With ``by_year`` every table lies in folders by crash year, and its rows have the column ``PART``.
    """
    spark = landing.spark
    releases = releases or resolve_releases(landing.release_files())
    used_counts = {
        r.table_type: r.n
        for r in releases.plan.where(F.col("status") == "used").groupBy("table_type").agg(
            F.count(F.lit(1)).alias("n")).collect()
    }
    audit = []
    crash: DataFrame | None = None
    for table_type in TABLE_TYPES:
        spec = SPECS[table_type]
        if not releases.is_used(table_type):
            log.warning("no release files to process for %s; skipping", table_type)
            continue
        read, written = Observation(f"{spec.raw_table}_read"), Observation(f"{spec.raw_table}_rows")
        carry = (PART,) if by_year and crash is not None else ()
        candidates = _candidates(landing, releases, table_type, crash, carry).observe(read, F.count(F.lit(1)).alias("n"))
        # A key column that no file has can't tell rows apart; without any, whole rows are compared.
        absent = [k for k in spec.keys if k not in landing.landed_rows(table_type).columns]
        first = dedup_on_available_keys(candidates.drop(*absent), spec)
        deduped = first.select(*(F.lit(None).cast("string").alias(k) if k in absent else k for k in (*spec.all_columns, *carry)))
        if by_year:
            if not carry:
                deduped = deduped.withColumn(PART, part_of(row_year("year")) if table_type == CRASH else F.lit(NO_YEAR))
            deduped = deduped.withColumn(FOLDER, F.col(PART))
        stored = store.save(deduped.observe(written, F.count(F.lit(1)).alias("n")), spec.raw_table, [FOLDER] if by_year else None)
        # Both counts come from the run that wrote the table. Spark reports none where it knows there are no rows.
        rows_before, rows_after = (int(counted.get.get("n") or 0) for counted in (read, written))
        loaded = stored.count()
        log.info("%s: %d rows -> %d rows (%d duplicates removed), %d loaded",
                 table_type, rows_before, rows_after, rows_before - rows_after, loaded)
        if table_type == CRASH:
            crash = stored
        audit.append((table_type, used_counts.get(table_type, 0), rows_before, rows_after,
                      rows_before - rows_after, loaded))
    return spark.createDataFrame(audit, AUDIT_SCHEMA)
