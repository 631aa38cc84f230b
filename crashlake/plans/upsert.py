"""Merge newly landed releases into stored raw tables without rebuilding them.

The stored tables lie in parts by crash year (:mod:`crashlake.sources.versions`). A new release
changes the owner of some years, the used child files, and sometimes the order in which files are read.
These changes follow from the old and new release plan, which hold a row for each file. Only the
report ids they can affect are decided again, from the landed rows; only the years in which rows differ
are written, and all three tables switch to them at once. A stop before the switch leaves the old
tables in force. Merging the same releases again finds the same plan and writes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.consolidate import (
    consolidate_child,
    consolidate_crash,
    keep_owned_years,
    match_ids,
    row_year,
)
from crashlake.operators.releases import USED, resolve_releases
from crashlake.plans.ingest import ingest_releases
from crashlake.schemas import CASUALTY, CRASH, ROW_NO, SOURCE_FILE, SPECS, TABLE_TYPES, UNITS
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace
from crashlake.sources.versions import PART, Parts, VersionedTables, part_of

log = logging.getLogger(__name__)


def start_versions(landing: Landing, store: Workspace) -> VersionedTables:
    """Ingest all releases of ``landing`` and store the raw tables as a new version."""
    releases = resolve_releases(landing.release_files())
    first = Workspace(landing.spark, store.path(f"ingested/{uuid.uuid4().hex}"))
    loaded = {r.table_type for r in ingest_releases(landing, first, releases, by_year=True).where("loaded > 0").collect()}
    tables, parts = VersionedTables(store), {}
    for table_type in TABLE_TYPES:
        if table_type in loaded:
            name = SPECS[table_type].raw_table
            parts |= tables.written(first.load(name), first.path(name), table_type)
    tables.publish(parts, releases.plan)
    return tables


def _ranks(plan: list, table_type: str) -> dict[str, int]:
    return {r.file_name: r.file_rank for r in plan if r.table_type == table_type and r.status == USED}


def reordered(before: dict[str, int], after: dict[str, int]) -> set[str]:
    """Files that come before another one in one plan and behind it in the other."""
    both = [f for f in before if f in after]
    return {f for f in both for g in both if (before[f] < before[g]) != (after[f] < after[g])}


def changed_years(before: list, after: list) -> set[int]:
    """Crash years whose owning file differs between two plans."""
    old, new = ({y: r.file_name for r in plan if r.table_type == CRASH for y in r.owned_years} for plan in (before, after))
    return {year for year in old | new if old.get(year) != new.get(year)}


def _near(rows: DataFrame, ids: DataFrame, groups: dict[str, Column]) -> DataFrame:
    """Rows of the groups that hold any of ``ids``, and all rows without an id.

    Ids alone are compared for this. A join on ids afterwards then shuffles whole rows of these groups only. There are few groups: files, or
    years of files.
    """
    named = rows.where("report_id is not null")
    held = match_ids(named.select(SOURCE_FILE, ROW_NO, "report_id", *(c.alias(n) for n, c in groups.items())), ids, "left_semi")
    held = held.select(*groups).distinct().withColumn("_held", F.lit(True))
    same = [c == F.col(n) for n, c in groups.items()]
    return rows.join(F.broadcast(held), same, "left").where("_held or report_id is null").select(*rows.columns)


class _Merge:
    """One merge: the parts as they change, and a folder for what it stores on the way."""

    def __init__(self, tables: VersionedTables, parts: Parts):
        self.tables = tables
        self.parts = parts
        self.folder = f"merge/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        return self.tables.store.save(rows, f"{self.folder}/{name}")

    def replace(self, table_type: str, touched: DataFrame, decided: DataFrame) -> DataFrame:
        """Put ``decided``, the rows that the ids ``touched`` have now, in place of their stored ones.

        Returns the rows that came or went, with ``PART``. Parts in which none did keep their folders.
        """
        decided = self.keep(decided, f"{table_type}-decided")
        stored = match_ids(self.tables.load(self.parts, table_type), touched, "left_semi")
        signed = stored.select(SOURCE_FILE, ROW_NO, "report_id", PART, F.lit(-1).alias("sign")).union(
            decided.select(SOURCE_FILE, ROW_NO, "report_id", PART, F.lit(1)))
        different = signed.groupBy(SOURCE_FILE, ROW_NO, "report_id", PART).agg(F.sum("sign").alias("sign")).where("sign <> 0")
        different = self.keep(different, f"{table_type}-different")
        years = {r[PART] for r in different.select(PART).distinct().collect()}
        if years:
            rest = match_ids(self.tables.load(self.parts, table_type, years), touched, "left_anti")
            written = self.tables.write(rest.unionByName(decided.where(F.col(PART).isin(*years))), table_type)
            self.parts = {k: v for k, v in self.parts.items() if k[0] != table_type or k[1] not in years} | written
        log.info("%s: rewrote the years %s", table_type, sorted(years))
        return different


def merge_release(landing: Landing, tables: VersionedTables) -> int:
    """Bring the versioned raw tables up to date with the landing listing; returns the version in force.

    The tables then equal a rebuild from all landed files. Nothing changes when no Crash file is used.
    """
    version = tables.latest()
    releases = resolve_releases(landing.release_files(), warn=False)
    if not releases.is_used(CRASH):
        return version
    before, after = tables.plan(version).collect(), releases.plan.collect()
    if not _ranks(before, CRASH):
        return start_versions(landing, tables.store).latest()
    years = changed_years(before, after)
    moved = {t: reordered(_ranks(before, t), _ranks(after, t)) for t in TABLE_TYPES}
    files = {t: moved[t] | (_ranks(before, t).keys() ^ _ranks(after, t).keys()) for t in (CASUALTY, UNITS)}
    if not (years or any(moved.values()) or any(files.values())):
        return version

    merge = _Merge(tables, tables.parts(version))
    landed = landing.rows(CRASH, drop_empty=False)
    owned = keep_owned_years(landed, releases, CRASH)
    concerned = F.coalesce(row_year("year").isin(*years) | F.col(SOURCE_FILE).isin(*moved[CRASH]), F.lit(False))
    touched = tables.load(merge.parts, CRASH).where(concerned).select("report_id").union(owned.where(concerned).select("report_id"))
    touched = merge.keep(touched.distinct(), "crashes")
    near = _near(owned, touched, {"_file": F.col(SOURCE_FILE), "_year": row_year("year")})
    decided = consolidate_crash(match_ids(near, touched, "left_semi"), releases)
    different = merge.replace(CRASH, touched, decided.withColumn(PART, part_of(row_year("year"))))
    crash = tables.load(merge.parts, CRASH).select(SOURCE_FILE, ROW_NO, "report_id", PART)

    for table_type in (CASUALTY, UNITS):
        rows = landing.rows(table_type)
        named = rows.where(F.col(SOURCE_FILE).isin(*files[table_type])).select("report_id")
        touched = merge.keep(different.select("report_id").union(named).distinct(), f"{table_type}-reports")
        used = rows.where(F.col(SOURCE_FILE).isin(*_ranks(after, table_type)))
        parents = merge.keep(match_ids(crash, touched, "left_semi"), f"{table_type}-parents")
        near = _near(used, parents, {"_file": F.col(SOURCE_FILE)})
        merge.replace(table_type, touched, consolidate_child(near, releases, table_type, parents, (PART,)))
    return tables.publish(merge.parts, releases.plan)


def child_changes(tables: VersionedTables, before: int, after: int) -> DataFrame:
    """Each unit and casualty row stored in either of two versions, as ``kept``, ``added`` or ``removed``."""
    old, new = tables.parts(before), tables.parts(after)
    same = {part: folder for part, folder in new.items() if old.get(part) == folder}
    found = []
    for table_type in (UNITS, CASUALTY):
        key = [SOURCE_FILE, ROW_NO, "report_id"]
        kept = tables.load(same, table_type).select(*key, F.lit("kept").alias("change"))
        sides = [
            tables.load({p: f for p, f in parts.items() if p not in same}, table_type).select(*key, F.lit(side).alias("side"))
            for parts, side in ((old, 1), (new, 2))
        ]
        change = F.element_at(F.array(F.lit("removed"), F.lit("added"), F.lit("kept")), F.sum("side").cast("int"))
        moved = sides[0].union(sides[1]).groupBy(*key).agg(change.alias("change"))
        found.append(kept.union(moved).select(F.lit(table_type).alias("table_type"), *key, "change"))
    return found[0].union(found[1])
