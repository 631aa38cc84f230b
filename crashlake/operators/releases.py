"""Release resolution: which release file owns each year of each table type.

Releases overlap (``2019-2023``, ``2021-2024``, ...), and the same crash
appears in every release covering its year under a different report id, so
key deduplication alone cannot remove the overlap.  Instead each year is
taken from exactly one file: the covering file with the latest end year, then
the widest range, then the smallest name.

All of this works on the folder listing, which holds one row per file.  The
listing is bounded by the number of release files, not by the data, so
:func:`resolve_releases` computes it with DataFrame operations and then keeps
the result as a small local relation (after checking its size) that later
joins broadcast to every executor.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.small import collect_small, localize
from crashlake.schemas import TABLE_TYPES

log = logging.getLogger(__name__)

# A release file: any prefix, then the table type, exactly as published.
RELEASE_FILE_PATTERN = r"(?s)^.*_DATA_SA_(Crash|Casualty|Units)\.csv$"
# Year-range prefixes: ``2019-2023_`` or ``2022_``; ASCII digits only.
RANGE_PREFIX = r"^(20[0-9]{2})-(20[0-9]{2})_"
SINGLE_PREFIX = r"^(20[0-9]{2})_"

USED = "used"
SUPERSEDED = "superseded"


def list_release_files(release_files: DataFrame) -> DataFrame:
    """Release CSVs in the landing folder: ``(table_type, file_name, path)``."""
    return release_files.where(F.col("file_name").rlike(RELEASE_FILE_PATTERN)).select(
        F.regexp_extract("file_name", RELEASE_FILE_PATTERN, 1).alias("table_type"),
        F.col("file_name"),
        F.concat(F.col("folder"), F.lit("/"), F.col("file_name")).alias("path"),
    )


def warn_missing_types(listed: DataFrame) -> list[str]:
    """Log a warning for each table type without files; returns those types."""
    present = {r.table_type for r in listed.select("table_type").distinct().limit(len(TABLE_TYPES) + 1).collect()}
    missing = [t for t in TABLE_TYPES if t not in present]
    for t in missing:
        log.warning("no release files found for table type %s", t)
    return missing


def parse_release_range(listed: DataFrame) -> DataFrame:
    """Year range each release name declares; unparsed names get nulls and ``parsed`` false."""
    two_start = F.regexp_extract("file_name", RANGE_PREFIX, 1).try_cast("int")
    two_end = F.regexp_extract("file_name", RANGE_PREFIX, 2).try_cast("int")
    one = F.regexp_extract("file_name", SINGLE_PREFIX, 1).try_cast("int")
    start = F.coalesce(two_start, one)
    end = F.coalesce(two_end, one)
    parsed = start.isNotNull()
    return listed.select(
        "table_type",
        "file_name",
        start.alias("range_start"),
        end.alias("range_end"),
        parsed.alias("parsed"),
        (parsed & (start <= end)).alias("covers"),
    )


def resolve_year_owner(parsed: DataFrame) -> DataFrame:
    """One owner file per ``(table_type, year)``: latest end, then widest, then smallest name."""
    covering = parsed.where(F.col("covers")).select(
        "table_type",
        "file_name",
        "range_start",
        "range_end",
        F.explode(F.sequence("range_start", "range_end")).alias("year"),
    )
    best = Window.partitionBy("table_type", "year").orderBy(
        F.col("range_end").desc(), F.col("range_start").asc(), F.col("file_name").asc()
    )
    return (
        covering.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("table_type", F.col("year").cast("int").alias("year"), "file_name")
    )


def release_plan(parsed: DataFrame, owners: DataFrame) -> DataFrame:
    """Each parsed file as ``used`` (owned years, read order) or ``superseded``."""
    owned = owners.groupBy("table_type", "file_name").agg(
        F.sort_array(F.collect_list("year")).alias("owned_years"),
        F.min("year").alias("_first_year"),
    )
    files = parsed.where(F.col("parsed")).select("table_type", "file_name").join(
        owned, ["table_type", "file_name"], "left"
    )
    order = Window.partitionBy("table_type", F.col("_first_year").isNull()).orderBy("_first_year", "file_name")
    used = F.col("_first_year").isNotNull()
    return files.select(
        "table_type",
        "file_name",
        F.when(used, F.lit(USED)).otherwise(F.lit(SUPERSEDED)).alias("status"),
        F.coalesce(F.col("owned_years"), F.array().cast("array<int>")).alias("owned_years"),
        F.when(used, F.row_number().over(order)).cast("int").alias("file_rank"),
    )


@dataclass
class Releases:
    """Resolved releases: listing, parsed ranges, year owners and the read plan."""

    listed: DataFrame
    parsed: DataFrame
    owners: DataFrame
    plan: DataFrame
    used_types: frozenset[str]

    def owners_of(self, table_type: str) -> DataFrame:
        return self.owners.where(F.col("table_type") == table_type).select("file_name", "year")

    def ranks_of(self, table_type: str) -> DataFrame:
        """``(file_name, file_rank)`` of the used files of one type."""
        return self.plan.where(
            (F.col("table_type") == table_type) & (F.col("status") == USED)
        ).select("file_name", "file_rank")

    def is_used(self, table_type: str) -> bool:
        return table_type in self.used_types


def resolve_releases(release_files: DataFrame, warn: bool = True) -> Releases:
    """Resolve ownership and read order from the folder listing.

    Year owners and the read plan are computed once and kept as small local
    relations (after a size check), so every later join broadcasts them
    instead of re-reading the listing.  The listing and parsed ranges stay
    lazy; they are cheap to recompute where a job reports them.
    """
    listed = list_release_files(release_files)
    parsed = parse_release_range(listed)
    owners = localize(resolve_year_owner(parsed), "year owners")
    plan_rows = collect_small(release_plan(parsed, owners), "release plan")
    if plan_rows is None:
        plan = release_plan(parsed, owners)
        used = frozenset(
            r.table_type for r in plan.where(F.col("status") == USED).select("table_type").distinct().collect()
        )
    else:
        plan = F.broadcast(release_files.sparkSession.createDataFrame(plan_rows, release_plan(parsed, owners).schema))
        used = frozenset(r.table_type for r in plan_rows if r.status == USED)
    if warn:
        listed_types = {r.table_type for r in plan_rows or plan.select("table_type").distinct().collect()}
        for t in TABLE_TYPES:
            if t not in listed_types:
                log.warning("no parsed release files for table type %s", t)
    return Releases(listed, parsed, owners, plan, used)


# Reference SQL (DuckDB) for the release resolution, over a view named
# ``release_files``.  Used by the tests as an independent statement of the rules.
RELEASE_RESOLUTION_CTES = r"""
listed AS (
    SELECT regexp_extract(file_name, '^.*_DATA_SA_(Crash|Casualty|Units)\.csv$', 1) AS table_type,
           file_name, folder || '/' || file_name AS path
    FROM release_files
    WHERE regexp_full_match(file_name, '.*_DATA_SA_(Crash|Casualty|Units)\.csv')
),
parsed AS (
    SELECT table_type, file_name,
           coalesce(try_cast(regexp_extract(file_name, '^(20[0-9]{2})-(20[0-9]{2})_', 1) AS INTEGER),
                    try_cast(regexp_extract(file_name, '^(20[0-9]{2})_', 1) AS INTEGER)) AS range_start,
           coalesce(try_cast(regexp_extract(file_name, '^(20[0-9]{2})-(20[0-9]{2})_', 2) AS INTEGER),
                    try_cast(regexp_extract(file_name, '^(20[0-9]{2})_', 1) AS INTEGER)) AS range_end
    FROM listed
),
owners AS (
    SELECT table_type, CAST(year AS INTEGER) AS year, file_name FROM (
        SELECT table_type, file_name, range_start, range_end,
               unnest(range(range_start, range_end + 1)) AS year
        FROM parsed WHERE range_start <= range_end
    )
    QUALIFY row_number() OVER (PARTITION BY table_type, year
                               ORDER BY range_end DESC, range_start, file_name) = 1
),
ranks AS (
    SELECT table_type, file_name,
           CAST(row_number() OVER (PARTITION BY table_type ORDER BY min(year), file_name) AS INTEGER) AS file_rank,
           list_sort(list(year)) AS owned_years
    FROM owners GROUP BY table_type, file_name
)"""

RESOLVE_YEAR_OWNER_SQL = "WITH" + RELEASE_RESOLUTION_CTES + "\nSELECT table_type, year, file_name FROM owners"

RELEASE_PLAN_SQL = "WITH" + RELEASE_RESOLUTION_CTES + r"""
SELECT p.table_type, p.file_name,
       CASE WHEN r.file_rank IS NULL THEN 'superseded' ELSE 'used' END AS status,
       coalesce(r.owned_years, CAST([] AS INTEGER[])) AS owned_years,
       r.file_rank
FROM parsed p LEFT JOIN ranks r USING (table_type, file_name)
WHERE p.range_start IS NOT NULL"""
