"""Merging releases into stored tables against a rebuild, and what a release changes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlake.operators.consolidate import consolidate_child
from crashlake.operators.impact import release_impact
from crashlake.operators.releases import resolve_releases
from crashlake.plans import upsert
from crashlake.plans.layers import Layers
from crashlake.schemas import CASUALTY, CRASH, CRASH_COLUMNS, TABLE_TYPES, UNIT_COLUMNS, UNITS
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace


class Listing(Landing):
    """A landing folder of which only some releases have arrived."""

    hidden = "2024-2025"

    def release_files(self):
        return super().release_files().where(~F.col("file_name").rlike(f"^({self.hidden})_"))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


class Stop(Exception):
    pass


def test_merge_equals_rebuild_after_any_stop_and_writes_nothing_twice(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    tables = upsert.start_versions(Listing(spark, root), Workspace.fresh(spark, "test"))
    before, old = tables.parts(1), {t: rows(tables.table(t)) for t in TABLE_TYPES}
    save, left = Workspace.save, []

    def stopping(self, *args, **kwargs):
        if not left:
            raise Stop
        left.pop()
        return save(self, *args, **kwargs)

    monkeypatch.setattr(Workspace, "save", stopping)
    for writes in (0, 3, 9, 12):
        left[:] = [0] * writes
        with pytest.raises(Stop):
            upsert.merge_release(Landing(spark, root), tables)
        assert tables.latest() == 1
    monkeypatch.undo()

    assert upsert.merge_release(Landing(spark, root), tables) == 2
    full = Layers(Landing(spark, root))
    new = {t: rows(tables.table(t)) for t in TABLE_TYPES}
    assert all(new[t] == rows(full.raw(t)) for t in TABLE_TYPES) and new[CRASH] != old[CRASH]
    after = tables.parts(2)
    assert {part for part in after if before.get(part) == after[part]}, "years that the release doesn't touch keep their files"
    assert upsert.merge_release(Landing(spark, root), tables) == 2 and tables.parts(2) == after

    changes = upsert.child_changes(tables, 1, 2).collect()
    for t in (UNITS, CASUALTY):
        for state, kinds in ((old, ("kept", "removed")), (new, ("kept", "added"))):
            assert {r[1:3] for r in changes if r.table_type == t and r.change in kinds} == {r[:2] for r in state[t]}
        assert len({r[1:3] for r in changes if r.table_type == t}) == sum(r.table_type == t for r in changes)


def test_child_rows_are_shuffled_once_to_match_and_deduplicate_them(spark):
    # Made-up units: two without a report id are the same unit, and one has no crash.
    name = "2021-2024_DATA_SA_Units.csv"
    data = [(name, 1, "1-A", "1"), (name, 2, "1-A", "01"), (name, 3, None, "7"), (name, 4, None, "7.0"), (name, 5, None, "8"), (name, 6, "2-A", "1")]
    units = spark.createDataFrame(data, "source_file string, row_no long, report_id string, unit_no string")
    units = units.select("*", *(F.lit(None).cast("string").alias(c) for c in UNIT_COLUMNS[2:]))
    crash = spark.createDataFrame([("1-A", 2021), (None, 2022)], "report_id string, part int")
    releases = resolve_releases(spark.createDataFrame([(name, "raw")], "file_name string, folder string"), warn=False)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = consolidate_child(units, releases, UNITS, crash, ("part",))
        assert {(r.row_no, r.part) for r in found.collect()} == {(1, 2021), (3, 2022), (5, 2022)}
        plan = found._jdf.queryExecution().sparkPlan().toString(), found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan[0] and "unit_no" not in "".join(line for line in plan[1].splitlines() if "Exchange hashpartitioning" in line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_only_years_and_files_with_named_reports_are_read_whole(spark):
    # Made-up crashes.
    data = [("a", 1, "1-A", "2020"), ("a", 2, "2-A", "2021"), ("a", 3, "3-A", "2021"), ("b", 1, "4-B", "2021"), ("b", 2, None, "2022")]
    crash = spark.createDataFrame(data, "source_file string, row_no long, report_id string, year string")
    near = upsert._near(crash, spark.createDataFrame([("2-A",)], "report_id string"), {"_file": F.col("source_file"), "_year": F.col("year")})
    assert {tuple(r) for r in near.collect()} == {data[1], data[2], data[4]}


def test_order_changes_are_found():
    assert upsert.reordered({"a": 1, "b": 2, "c": 3}, {"a": 2, "b": 1, "c": 3, "d": 4}) == {"a", "b"}
    assert upsert.reordered({"a": 1, "b": 2}, {"b": 1, "c": 2}) == set()


def test_release_impact(spark):
    columns = ["source_file", "row_no", "report_id", "csef_severity", "total_cas", "total_fats"]

    def table(data):
        # Made-up crashes.
        df = spark.createDataFrame(data, ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in columns))
        return df.select("source_file", "row_no", *(F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in CRASH_COLUMNS))

    before = table([
        ("b", 1, "1-A", "2: MI", "1", "0"), ("b", 2, "2-A", "2: MI", "1", None), ("b", 3, "3-A", None, "1", "0"), ("b", 4, "4-A", "1: PDO", "0", "0"),
        ("b", 5, "5-A", "3: SI", "9", "0"), ("a", 9, "5-B", "2: MI", "1", "0"), ("b", 6, None, "2: MI", "1", "0"), ("b", 7, "plain", "2: MI", "1", "0"),
    ])
    after = table([
        ("c", 1, "1-C", "4: Fatal", "1", "1"), ("c", 2, "2-C", "2: MI", "1", "0"), ("c", 3, "3-C", None, "1", "0"), ("c", 5, "5-C", "2: MI", "1", "0"),
        ("c", 6, "6-1-C", "2: MI", "1", "2"), ("c", 7, "plain", "2: MI", "1", "0"),
    ])
    ranks = lambda *files: spark.createDataFrame([(f, i) for i, f in enumerate(files)], "file_name string, file_rank int")
    found = {tuple(r) for r in release_impact(before, ranks("a", "b"), after, ranks("c")).collect()}
    assert found == {
        ("1", "revised", "2: MI", "4: Fatal", 0, 1), ("2", "revised", "2: MI", "2: MI", None, 0),
        ("4", "removed", "1: PDO", None, 0, None), ("6-1", "added", None, "2: MI", None, 2),
    }
