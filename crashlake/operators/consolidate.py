"""Consolidation of landed release rows into deduplicated raw tables.

Crash rows are kept only from the file that owns their year; unit and
casualty rows are kept from the used files of their own type when their crash
survived; then every table keeps one row per natural key, the first in read
order (file rank, then row number).

Keep-first is the first row number of each key. Spark prunes the columns that
nobody reads through it, and drops all but the first row of a key in each map
task, so a key that holds a large share of all rows (null ids, a hot report)
reaches the shuffle as one row per task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.numbers import read_decimal, whole_number
from crashlake.functions.text import MISSING_TOKENS
from crashlake.operators.releases import RELEASE_RESOLUTION_CTES, Releases
from crashlake.schemas import CRASH, ROW_NO, SOURCE_FILE, SPECS, TableSpec

log = logging.getLogger(__name__)

FILE_RANK = "_file_rank"
# Rows without a report id are dealt over so many keys in joins on it.
NULL_SPREAD = 32
# The id and spread by which matched child rows lie together. Both follow from a row's natural key.
MATCHED = ("_matched_id", "_matched_spread")


def row_year(year: Column | str) -> Column:
    """The year a row belongs to: trimmed text read as a whole number, else null."""
    return whole_number(year)


def keep_owned_years(rows: DataFrame, releases: Releases, table_type: str = CRASH) -> DataFrame:
    """Rows whose own file owns the row's year; everything else drops out."""
    owners = releases.owners_of(table_type).select(
        F.col("file_name").alias("_owner_file"), F.col("year").alias("_owned_year")
    )
    cond = (F.col(SOURCE_FILE) == F.col("_owner_file")) & (row_year(F.col("year")) == F.col("_owned_year"))
    return rows.join(owners, cond, "left_semi")


def superseded(rows: DataFrame, releases: Releases) -> DataFrame:
    """Crash rows of parsed files that ``keep_owned_years`` drops, with the reason.

    ``no_year``: the year does not read as a number; ``out_of_range``: the row's own
    file does not cover it; ``superseded``: another file owns it.
    """
    owners = releases.owners_of(CRASH).select(F.col("file_name").alias("_owner_file"), F.col("year").alias("_owned_year"))
    parsed = releases.parsed.where((F.col("table_type") == CRASH) & F.col("parsed")).select(
        F.col("file_name").alias("_file"), "range_start", "range_end")
    year = row_year(F.col("year"))
    owned = (F.col(SOURCE_FILE) == F.col("_owner_file")) & (year == F.col("_owned_year"))
    covered = F.coalesce(year.between(F.col("range_start"), F.col("range_end")), F.lit(False))
    reason = (
        F.when(read_decimal(F.col("year")).isNull(), F.lit("no_year"))
        .when(~covered, F.lit("out_of_range"))
        .otherwise(F.lit("superseded"))
    )
    dropped = rows.join(parsed, F.col(SOURCE_FILE) == F.col("_file")).join(owners, owned, "left_anti")
    return dropped.select(SOURCE_FILE, ROW_NO, "report_id", "year", reason.alias("reason"))


def with_read_order(rows: DataFrame, releases: Releases, table_type: str) -> DataFrame:
    """Attach the rank of each row's file; rows of files that are not used drop out."""
    ranks = releases.ranks_of(table_type).select(
        F.col("file_name").alias("_rank_file"), F.col("file_rank").alias(FILE_RANK)
    )
    return rows.join(ranks, F.col(SOURCE_FILE) == F.col("_rank_file"), "inner").drop("_rank_file")


def number_or_text_key(c: Column | str, name: str) -> list[Column]:
    """Key parts that compare a field as a whole number when it reads as one, else as text."""
    c = F.col(c) if isinstance(c, str) else c
    d = read_decimal(c)
    number = F.when(d == F.floor(d), d.try_cast("long"))
    return [number.alias(f"_{name}_num"), F.when(number.isNull(), c).alias(f"_{name}_text")]


def key_columns(spec: TableSpec, available: list[str]) -> list[Column]:
    """Grouping expressions for the natural key parts present in ``available``."""
    parts: list[Column] = []
    for k in spec.keys:
        if k not in available:
            continue
        if k in spec.numeric_keys:
            parts.extend(number_or_text_key(k, k))
        else:
            parts.append(F.col(k).alias(f"_{k}_key"))
    return parts


def keep_first(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """One row per key, the first by read order; null key parts compare equal.

    ``rows`` must carry ``FILE_RANK`` and the row number, which order them.  With
    no key parts the whole data row is the key.  Rows that lie together by ``MATCHED`` aren't shuffled again.
    """
    if not keys:
        data = [c for c in rows.columns if c not in (SOURCE_FILE, ROW_NO, FILE_RANK, *MATCHED)]
        keys = [F.col(c) for c in data]
    together = [F.col(c) for c in MATCHED if c in rows.columns]
    place = F.row_number().over(Window.partitionBy(*together, *keys).orderBy(FILE_RANK, ROW_NO))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place", FILE_RANK, *MATCHED)


def dedup_on_available_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep-first on the key columns present; warns when the key had to be coarsened."""
    present = [k for k in spec.keys if k in rows.columns]
    if len(present) < len(spec.keys):
        if present:
            log.warning(
                "%s rows lack key columns %s; deduplicating on %s only",
                spec.table_type, [k for k in spec.keys if k not in present], present,
            )
        else:
            log.warning("%s rows lack every key column; deduplicating on whole rows", spec.table_type)
    return keep_first(rows, key_columns(spec, rows.columns))


def _finish(rows: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    return rows.select(*(columns or list(spec.all_columns)))


def consolidate_crash(crash_rows: DataFrame, releases: Releases) -> DataFrame:
    """Crash rows of owning releases, one per report id, first in read order."""
    spec = SPECS[CRASH]
    owned = keep_owned_years(crash_rows, releases, CRASH)
    ordered = with_read_order(owned, releases, CRASH)
    return _finish(dedup_on_available_keys(ordered, spec), spec)


def match_ids(rows: DataFrame, ids: DataFrame, how: str, carry: tuple[str, ...] = (), keys: list[Column] | None = None) -> DataFrame:
    """Rows whose ``report_id`` is among ``ids`` (``how`` = left_semi) or is not (left_anti); null equals null.

    An inner join adds the columns ``carry`` of ``ids``, which must then hold each id once.

    The join compares plain values. Rows without an id, which can be many, are spread over
    several keys, and a missing id in ``ids`` is given once for each of them. With the natural ``keys`` of the rows, these
    decide the spread and the rows keep the columns ``MATCHED``, so that ``keep_first`` finds equal keys in one place.
    """
    missing = F.col("report_id").isNull()
    spread = F.when(missing, F.pmod(F.xxhash64(*(keys or (SOURCE_FILE, ROW_NO))), F.lit(NULL_SPREAD)) + 1).otherwise(0)
    known = ids.where(~missing).select(F.col("report_id").alias("_id"), F.lit(0).cast("long").alias("_spread"), *carry)
    unknown = ids.where(missing).limit(1).select(
        F.lit("").alias("_id"), F.explode(F.sequence(F.lit(1).cast("long"), F.lit(NULL_SPREAD).cast("long"))).alias("_spread"), *carry)
    matched_id, matched_spread = MATCHED
    placed = rows.withColumns({matched_id: F.coalesce("report_id", F.lit("")), matched_spread: spread.cast("long")})
    same = (F.col(matched_id) == F.col("_id")) & (F.col(matched_spread) == F.col("_spread"))
    found = placed.join(known.union(unknown), same, how).drop("_id", "_spread")
    return found if keys else found.drop(*MATCHED)


def keep_child_rows(children: DataFrame, crash: DataFrame | None) -> DataFrame:
    """Child rows whose report id survived in Crash; null matches null.

    ``crash`` is ``None`` when no Crash file is used, and then nothing is filtered.
    """
    return children if crash is None else match_ids(children, crash, "left_semi")


def place_child_rows(children: DataFrame, crash: DataFrame | None, spec: TableSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """``keep_child_rows`` for rows that are deduplicated next: both steps share one shuffle.

    The columns ``carry`` of ``crash``, which then holds each id once, are added.
    """
    if crash is None:
        return children
    return match_ids(children, crash, "inner" if carry else "left_semi", carry, key_columns(spec, children.columns))


def orphan_rows(children: DataFrame, crash: DataFrame | None) -> DataFrame:
    """Child rows the parent filter removes (no surviving crash, null matching null)."""
    return children.limit(0) if crash is None else match_ids(children, crash, "left_anti")


def used_child_rows(child_rows: DataFrame, releases: Releases, table_type: str) -> DataFrame:
    """Read rows of the used files of a child type, with their read order."""
    return with_read_order(child_rows, releases, table_type)


def consolidate_child(
    child_rows: DataFrame, releases: Releases, table_type: str, crash: DataFrame | None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Child rows of used files whose crash survived, one per natural key, with the columns ``carry`` of their crash."""
    spec = SPECS[table_type]
    kept = place_child_rows(used_child_rows(child_rows, releases, table_type), crash, spec, carry)
    return _finish(dedup_on_available_keys(kept, spec), spec, [c for c in (*spec.all_columns, *carry) if c in kept.columns])


# Reference SQL (DuckDB) for consolidation, over views named after the landed
# tables.  ``window`` keep-first here is an independent statement of the rule
# that the aggregation above implements.
def _read_cte(name: str, table: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    lineage = "EXCLUDE (source_file, row_no)"
    return (
        f"{name}_all AS (SELECT source_file, CAST(row_no AS BIGINT) AS row_no, "
        f"if(COLUMNS(* {lineage}) IN ({tokens}), NULL, COLUMNS(* {lineage})) FROM {table}),\n"
        f"{name}_empty AS (SELECT source_file, row_no FROM {name}_all WHERE COLUMNS(* {lineage}) IS NULL),\n"
        f"{name} AS (SELECT * FROM {name}_all ANTI JOIN {name}_empty USING (source_file, row_no))"
    )


_TRIMMED_DECIMAL = r"try_cast(regexp_replace({c}, '^[\s\p{{Zs}}]+|[\s\p{{Zs}}]+$', '', 'g') AS DECIMAL(38,18))"


def _whole(c: str) -> str:
    d = _TRIMMED_DECIMAL.format(c=c)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


CONSOLIDATION_CTES = RELEASE_RESOLUTION_CTES + ",\n" + ",\n".join([
    _read_cte("crash_read", "crash_rows"),
    _read_cte("units_read", "unit_rows"),
    _read_cte("casualty_read", "casualty_rows"),
]) + f""",
crash_owned AS (
    SELECT k.* FROM crash_read k
    SEMI JOIN owners o ON o.table_type = 'Crash' AND o.file_name = k.source_file
                      AND o.year = {_whole('k.year')}
),
consolidated_crash AS (
    SELECT k.* FROM crash_owned k JOIN ranks r ON r.table_type = 'Crash' AND r.file_name = k.source_file
    QUALIFY row_number() OVER (PARTITION BY k.report_id ORDER BY r.file_rank, k.row_no) = 1
),
consolidated_units AS (
    SELECT u.* FROM units_read u JOIN ranks r ON r.table_type = 'Units' AND r.file_name = u.source_file
    WHERE EXISTS (SELECT 1 FROM consolidated_crash c WHERE c.report_id IS NOT DISTINCT FROM u.report_id)
    QUALIFY row_number() OVER (
        PARTITION BY u.report_id, {_whole('u.unit_no')}, CASE WHEN {_whole('u.unit_no')} IS NULL THEN u.unit_no END
        ORDER BY r.file_rank, u.row_no) = 1
),
consolidated_casualty AS (
    SELECT u.* FROM casualty_read u JOIN ranks r ON r.table_type = 'Casualty' AND r.file_name = u.source_file
    WHERE EXISTS (SELECT 1 FROM consolidated_crash c WHERE c.report_id IS NOT DISTINCT FROM u.report_id)
    QUALIFY row_number() OVER (
        PARTITION BY u.report_id,
            {_whole('u.und_unit_number')}, CASE WHEN {_whole('u.und_unit_number')} IS NULL THEN u.und_unit_number END,
            {_whole('u.casualty_number')}, CASE WHEN {_whole('u.casualty_number')} IS NULL THEN u.casualty_number END
        ORDER BY r.file_rank, u.row_no) = 1
)"""

CONSOLIDATED_CRASH_SQL = "WITH" + CONSOLIDATION_CTES + "\nSELECT * FROM consolidated_crash"
CONSOLIDATED_UNITS_SQL = "WITH" + CONSOLIDATION_CTES + "\nSELECT * FROM consolidated_units"
CONSOLIDATED_CASUALTY_SQL = "WITH" + CONSOLIDATION_CTES + "\nSELECT * FROM consolidated_casualty"
