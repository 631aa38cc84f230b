"""Data-quality checks over the raw, staging and mart tables.

Every check returns its violating rows (none means pass).  The 45 declared
instances are listed in ``NOT_NULL``, ``ACCEPTED`` and the instance lists
below. The report needs only how many rows violate each, so it reads a table
once for all checks on rows and once for all checks on keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.bands import AGE_BANDS
from crashlake.functions.text import release_tag

c = F.col

# Declared not-null checks: relation → columns.
NOT_NULL = {
    "stg_crash": ("report_id", "crash_year", "csef_severity", "dui_involved", "drugs_involved",
                  "total_fatalities", "total_casualties"),
    "stg_casualty": ("report_id", "casualty_type", "hospitalised", "thrown_out"),
    "stg_units": ("report_id", "unit_type", "rolled_over", "caught_fire"),
    "mart_crash_severity_trends": ("crash_year", "csef_severity", "total_crashes", "total_fatalities"),
    "mart_high_risk_locations": ("suburb", "lga_name", "total_crashes"),
    "mart_conditions_analysis": ("weather_condition", "road_surface", "total_crashes"),
    "mart_casualty_demographics": ("crash_year", "age_group", "total_casualties"),
    "mart_vehicle_analysis": ("crash_year", "unit_type", "total_units_involved"),
}
# The only check that warns instead of failing the build.
WARN_ONLY = {("not_null", "stg_units", "unit_type")}

# Closed domains: (relation, column) → accepted values.
ACCEPTED = {
    ("stg_crash", "csef_severity"): ("1: PDO", "2: MI", "3: SI", "4: Fatal"),
    ("stg_crash", "day_or_night"): ("Daylight", "Night"),
    ("stg_casualty", "casualty_type"): ("Driver", "Passenger", "Pedestrian", "Rider"),
    ("mart_casualty_demographics", "age_group"): AGE_BANDS,
}

# Child → parent key checks.
RELATIONSHIPS = (("stg_units", "report_id"), ("stg_casualty", "report_id"))
COMPOSITE_KEYS = {
    "stg_units": ("report_id", "unit_number"),
    "stg_casualty": ("report_id", "unit_number", "casualty_number"),
}
RECONCILE = {"stg_crash": "raw_crash", "stg_units": "raw_units", "stg_casualty": "raw_casualty"}
FINGERPRINT = ("year", "month", "day", "time", "suburb")
UNITS_PER_CRASH_RANGE = (1.5, 3.0)

STAGING_RELATIONS = ("stg_crash", "stg_casualty", "stg_units")
MART_RELATIONS = tuple(r for r in NOT_NULL if r.startswith("mart_"))


@dataclass
class Relations:
    """The tables the checks read, by name (raw_*, stg_*, mart_*)."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def has(self, *names: str) -> bool:
        return all(name in self.tables for name in names)


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    """All parts as one table, which is empty when no checked relation exists."""
    return reduce(DataFrame.unionByName, parts) if parts else SparkSession.active().createDataFrame([], schema)


# ---------------------------------------------------------------- checks

def check_not_null(rel: Relations, relations: tuple[str, ...] | None = None) -> DataFrame:
    """Null counts for each declared not-null instance (a row even when 0)."""
    parts = []
    for name in filter(rel.has, relations or tuple(NOT_NULL)):
        cols = NOT_NULL[name]
        counts = rel[name].agg(*[F.count_if(c(k).isNull()).alias(k) for k in cols])
        parts.append(
            counts.unpivot([], list(cols), "column_name", "failures").select(
                F.lit(name).alias("relation"), "column_name", c("failures").cast("long").alias("failures")
            )
        )
    return _union(parts, "relation string, column_name string, failures long")


def check_unique(stg_crash: DataFrame, column: str = "report_id") -> DataFrame:
    """Non-null values of ``column`` held by more than one row."""
    return (
        stg_crash.where(c(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .where(c("n") > 1)
    )


def _accepted(rel: Relations, relation: str, column: str, values: tuple[str, ...]) -> DataFrame:
    return (
        rel[relation].where(c(column).isNotNull() & ~c(column).isin(*values))
        .groupBy(c(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "n")
    )


def check_accepted_values(rel: Relations, instances: dict | None = None) -> DataFrame:
    """Distinct non-null values outside each closed domain, with their row counts."""
    items = (instances or ACCEPTED).items()
    parts = [_accepted(rel, r, k, v) for (r, k), v in items if rel.has(r)]
    return _union(parts, "relation string, column_name string, value string, n long")


def _orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    parents = parent.select(c(key).alias("_parent_key"))
    return child.where(c(key).isNotNull()).join(parents, c(key) == c("_parent_key"), "left_anti")


def check_relationships(rel: Relations) -> DataFrame:
    """Child report ids without a staged crash, with the child rows carrying each."""
    parts = [
        _orphans(rel[r], rel["stg_crash"], k).groupBy(c(k).alias("report_id")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(r).alias("relation"), "report_id", "n")
        for r, k in RELATIONSHIPS if rel.has(r, "stg_crash")
    ]
    return _union(parts, "relation string, report_id string, n long")


def check_composite_key(rel: Relations) -> DataFrame:
    """Key values held by more than one row; null key parts group together."""
    parts = []
    for r, keys in COMPOSITE_KEYS.items():
        if not rel.has(r):
            continue
        dup = rel[r].groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(c("row_count") > 1)
        casualty = c("casualty_number") if "casualty_number" in keys else F.lit(None).cast("int")
        parts.append(dup.select(
            F.lit(r).alias("relation"), "report_id", c("unit_number").cast("int").alias("unit_number"),
            casualty.alias("casualty_number"), "row_count",
        ))
    return _union(parts, "relation string, report_id string, unit_number int, casualty_number int, row_count long")


def _two_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row holding the row counts of two tables, without a cross join."""
    tagged = left.agg(F.count(F.lit(1)).alias("n")).select(F.lit(0).alias("side"), "n").unionByName(
        right.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("side"), "n")
    )
    return tagged.agg(
        F.sum(F.when(c("side") == 0, c("n"))).cast("long").alias("left_count"),
        F.sum(F.when(c("side") == 1, c("n"))).cast("long").alias("right_count"),
    )


def check_counts_reconcile(rel: Relations) -> DataFrame:
    """One row per staging table whose row count differs from its raw table."""
    parts = [
        _two_counts(rel[stg], rel[raw]).where(c("left_count") != c("right_count")).select(
            F.lit(stg).alias("relation"),
            c("left_count").alias("staging_row_count"),
            c("right_count").alias("raw_row_count"),
        )
        for stg, raw in RECONCILE.items() if rel.has(stg, raw)
    ]
    return _union(parts, "relation string, staging_row_count long, raw_row_count long")


def check_single_release(raw_crash: DataFrame) -> DataFrame:
    """Crash fingerprints seen under more than one release tag."""
    return (
        raw_crash.groupBy(*FINGERPRINT)
        .agg(F.count_distinct(release_tag(c("report_id"))).alias("release_count"))
        .where(c("release_count") > 1)
    )


def check_units_per_crash(stg_units: DataFrame, stg_crash: DataFrame,
                          lo: float = UNITS_PER_CRASH_RANGE[0], hi: float = UNITS_PER_CRASH_RANGE[1]) -> DataFrame:
    """One row when units per crash lies outside ``[lo, hi]``; none when inside or undefined."""
    counts = _two_counts(stg_units, stg_crash).select(
        c("left_count").alias("unit_count"), c("right_count").alias("crash_count")
    )
    ratio = F.try_divide(c("unit_count").cast("double"), c("crash_count").cast("double"))
    return counts.select("unit_count", "crash_count", ratio.alias("units_per_crash")).where(
        c("units_per_crash").isNotNull() & ~c("units_per_crash").between(lo, hi)
    )


# ---------------------------------------------------------------- report

REPORT_COLUMNS = ("check_type", "relation", "column_name", "severity", "failures", "status")
REPORT_COLUMNS_SCHEMA = (
    "check_type string, relation string, column_name string, severity string, failures long, status string"
)


_FACT = "array<struct<check_type:string,relation:string,column_name:string,failures:bigint>>"


def _fact(check_type: str, relation: str, column: str | None, failures: Column) -> Column:
    return F.struct(F.lit(check_type).alias("check_type"), F.lit(relation).alias("relation"),
                    F.lit(column).cast("string").alias("column_name"), failures.cast("long").alias("failures"))


def _row_facts(rel: Relations, relations: tuple[str, ...]) -> DataFrame:
    """Null counts, numbers of distinct unaccepted values and row counts, from one aggregate for each relation."""
    parts = []
    for name in filter(rel.has, relations):
        facts = {("not_null", k): F.count_if(c(k).isNull()) for k in NOT_NULL.get(name, ())}
        facts |= {("accepted_values", k): F.count_distinct(F.when(~c(k).isin(*v), c(k))) for (r, k), v in ACCEPTED.items() if r == name}
        facts["rows", None] = F.count(F.lit(1))
        counted = rel[name].agg(*(value.alias(f"fact_{i}") for i, value in enumerate(facts.values())))
        parts.append(counted.select(F.array(*(_fact(t, name, k, c(f"fact_{i}")) for i, (t, k) in enumerate(facts))).alias("facts")))
    return reduce(DataFrame.union, parts)


def _table_checks(rel: Relations) -> DataFrame:
    """Checks on rows of staging tables, and those that compare row counts."""
    raw = tuple(name for name in RECONCILE.values() if rel.has(name))
    # One row for each relation: all of them fit into one array.
    facts = _row_facts(rel, STAGING_RELATIONS + raw).agg(F.flatten(F.collect_list("facts")).alias("facts"))

    def rows(name: str) -> Column:
        return F.element_at(F.filter("facts", lambda x: (x["check_type"] == "rows") & (x["relation"] == name)), 1)["failures"]

    derived = [_fact("counts_reconcile", stg, None, (rows(stg) != rows(name)).cast("int")) for stg, name in RECONCILE.items() if rel.has(stg, name)]
    if rel.has("stg_units", "stg_crash"):
        ratio = F.try_divide(rows("stg_units").cast("double"), rows("stg_crash").cast("double"))
        outside = F.coalesce(~ratio.between(*UNITS_PER_CRASH_RANGE), F.lit(False))
        derived.append(_fact("units_per_crash", "stg_units", None, outside.cast("int")))
    kept = F.filter("facts", lambda x: x["check_type"] != "rows")
    return facts.select(F.inline(F.concat(kept, F.array(*derived).cast(_FACT))))


def _key_checks(rel: Relations) -> DataFrame:
    """Repeated keys and children without a crash, from one pass over the keys of all staging tables."""
    keys = ("report_id", "unit_number", "casualty_number")
    named = {"stg_crash": ("report_id",), **COMPOSITE_KEYS}
    rows = reduce(DataFrame.union, [
        rel[r].select(F.lit(r).alias("relation"), *((c(k) if k in own else F.lit(None)).cast("string").alias(k) for k in keys))
        for r, own in named.items() if rel.has(r)
    ])
    groups = rows.groupBy("relation", *keys).agg(F.count(F.lit(1)).alias("n"))

    def of(r: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(c("relation") == r, value)), F.lit(0))

    repeated = F.when(c("n") > 1, 1).otherwise(0)
    reports = groups.groupBy("report_id").agg(
        *(of(r, repeated).alias(f"{r}_repeated") for r in named), *(of(r, c("n")).alias(f"{r}_rows") for r in named))
    facts = []
    if rel.has("stg_crash"):
        facts.append(("unique", "stg_crash", "report_id", F.when(c("report_id").isNotNull(), c("stg_crash_repeated"))))
        orphan = c("report_id").isNotNull() & (c("stg_crash_rows") == 0)
        facts += [("relationships", r, k, F.when(orphan, c(f"{r}_rows"))) for r, k in RELATIONSHIPS if rel.has(r)]
    facts += [("composite_key", r, None, c(f"{r}_repeated")) for r in COMPOSITE_KEYS if rel.has(r)]
    summed = reports.agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(f"fact_{i}") for i, (*_, value) in enumerate(facts)))
    return summed.select(F.inline(F.array(*(_fact(t, r, k, c(f"fact_{i}")) for i, (t, r, k, _) in enumerate(facts)))))


def _with_status(df: DataFrame) -> DataFrame:
    warn = reduce(
        lambda a, b: a | b,
        [(c("check_type") == t) & (c("relation") == r) & (c("column_name") == k) for t, r, k in WARN_ONLY],
    )
    severity = F.when(warn, F.lit("warn")).otherwise(F.lit("error"))
    return df.select(
        "check_type", "relation", "column_name", severity.alias("severity"), "failures",
        F.when(c("failures") == 0, F.lit("pass")).otherwise(severity).alias("status"),
    )


def staging_checks(rel: Relations) -> DataFrame:
    """The checks that read only raw and staging tables (run before marts are built)."""
    parts = []
    if any(map(rel.has, STAGING_RELATIONS)):
        parts += [_table_checks(rel), _key_checks(rel)]
    if rel.has("raw_crash"):
        overlaps = check_single_release(rel["raw_crash"]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(overlaps.select(F.inline(F.array(_fact("single_release", "consolidate_crash", None, c("n"))))))
    return _with_status(_union(parts, "check_type string, relation string, column_name string, failures long"))


def mart_checks(rel: Relations, marts: tuple[str, ...] = MART_RELATIONS) -> DataFrame:
    """The checks that read the marts (run after marts are built)."""
    return _with_status(_row_facts(rel, marts).select(F.inline("facts")).where("check_type <> 'rows'"))


def quality_report(rel: Relations) -> DataFrame:
    """All 45 checks as ``pass``, ``warn`` or ``error`` with their failure counts."""
    return staging_checks(rel).unionByName(mart_checks(rel))
