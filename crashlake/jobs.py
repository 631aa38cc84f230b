"""Named jobs over a landing folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the landed tables (``release_files``,
``crash_rows``, ``unit_rows``, ``casualty_rows``, ``portal_pages``,
``release_archives``, ``release_csv_lines``, one Parquet table each).  Every
job reads whole tables. What it stores goes to a new folder under the one that
``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.bands import age_band as age_band_expr
from crashlake.functions.bands import parse_month as parse_month_expr
from crashlake.functions.bands import vehicle_age_band as vehicle_age_band_expr
from crashlake.functions.numbers import lenient_int as lenient_int_expr
from crashlake.functions.numbers import round_half_away
from crashlake.functions.text import hospital_name, hospitalised, release_tag as release_tag_expr, yes_flag as yes_flag_expr
from crashlake.operators import cross_reports as X
from crashlake.operators import marts as M
from crashlake.operators import quality as Q
from crashlake.operators import reports as R
from crashlake.operators import sketches
from crashlake.operators.consolidate import keep_owned_years as keep_owned_years_op
from crashlake.operators.consolidate import orphan_rows, row_year, superseded, used_child_rows
from crashlake.operators.releases import list_release_files as list_release_files_op
from crashlake.operators.releases import parse_release_range as parse_release_range_op
from crashlake.operators.releases import warn_missing_types
from crashlake.operators.staging import strict_cast_violations as strict_cast_violations_op
from crashlake.plans import build, dashboard, ingest, recovery
from crashlake.plans.layers import Layers
from crashlake.schemas import CASUALTY, CRASH, FLAG_COLUMNS, LENIENT_COLUMNS, ROW_NO, SOURCE_FILE, SPECS, TABLE_TYPES, UNITS
from crashlake.sources import archives, csv_lines, portal
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace

log = logging.getLogger(__name__)

c = F.col


def layers(spark: SparkSession, root: str) -> Layers:
    return Layers(Landing(spark, root))


# ---------------------------------------------------------------- releases

def list_release_files(spark: SparkSession, root: str) -> DataFrame:
    listed = list_release_files_op(Landing(spark, root).release_files())
    warn_missing_types(listed)
    return listed


def parse_release_range(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).releases.parsed


def resolve_year_owner(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).releases.owners


def release_plan(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).releases.plan


def read_release_rows(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).rows(CRASH)


def keep_owned_years(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return keep_owned_years_op(lay.landing.rows(CRASH), lay.releases, CRASH)


def consolidate_crash(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).raw_crash


def consolidate_units(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).raw_units


def consolidate_casualty(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).raw_casualty


def superseded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Crash rows of parsed files that release resolution drops, with the reason, stored as a quarantine table."""
    lay = layers(spark, root)
    dropped = superseded(lay.landing.rows(CRASH), lay.releases)
    return Workspace.fresh(spark, "quarantine").save(dropped, "superseded_rows")


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Unit and casualty rows the parent filter removes, stored as a quarantine table."""
    lay = layers(spark, root)
    parts = [
        orphan_rows(used_child_rows(lay.landing.rows(t), lay.releases, t), lay.crash_ids).select(
            F.lit(t).alias("table_type"), SOURCE_FILE, ROW_NO, "report_id")
        for t in (UNITS, CASUALTY) if lay.releases.is_used(t)
    ]
    none = spark.createDataFrame([], f"table_type string, {SOURCE_FILE} string, {ROW_NO} long, report_id string")
    return Workspace.fresh(spark, "quarantine").save(reduce(DataFrame.unionByName, parts, none), "orphan_children")


def release_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per year: rows of plain concatenation versus crashes after release resolution."""
    lay = layers(spark, root)
    crash_files = lay.releases.listed.where(c("table_type") == CRASH).select(c("file_name").alias("_file"))
    concat = (
        lay.landing.rows(CRASH).join(crash_files, c(SOURCE_FILE) == c("_file"), "left_semi")
        .select(row_year(c("year")).alias("crash_year")).where(c("crash_year").isNotNull())
        .groupBy("crash_year").agg(F.count(F.lit(1)).alias("concatenated_rows"))
    )
    resolved = (
        lay.raw_crash.select(row_year(c("year")).alias("crash_year")).where(c("crash_year").isNotNull())
        .groupBy("crash_year").agg(F.count(F.lit(1)).alias("resolved_crashes"))
    )
    both = concat.join(resolved, "crash_year", "full")
    cr = F.coalesce(c("concatenated_rows"), F.lit(0)).cast("long")
    rs = F.coalesce(c("resolved_crashes"), F.lit(0)).cast("long")
    excess = round_half_away(F.try_divide((cr - rs).cast("double") * F.lit(100.0), rs.cast("double")), 2)
    return both.select(
        c("crash_year").cast("int").alias("crash_year"), cr.alias("concatenated_rows"),
        rs.alias("resolved_crashes"), excess.alias("excess_pct"),
    )


# ---------------------------------------------------------------- staging

def stg_crash(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_crash


def stg_units(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_units


def stg_casualty(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).stg_casualty


def strict_cast_violations(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    parts = [strict_cast_violations_op(lay.raw(t), t) for t in TABLE_TYPES]
    return reduce(DataFrame.unionByName, parts)


def month_parse_coverage(spark: SparkSession, root: str) -> DataFrame:
    stg = layers(spark, root).stg_crash
    return stg.agg(
        F.count(F.lit(1)).alias("crash_rows"),
        F.count_if(c("crash_month").isNotNull()).alias("months_parsed"),
        F.count_if(c("crash_month").between(1, 12)).alias("months_valid"),
        F.count_distinct(F.when(c("crash_month").isNull(), c("crash_month_name"))).alias("unparsed_texts"),
    )


# ---------------------------------------------------------------- scalar rules over whole tables

def parse_month(spark: SparkSession, root: str) -> DataFrame:
    months = Landing(spark, root).rows(CRASH, drop_empty=False).select(c("month").alias("month_text")).where(
        c("month_text").isNotNull()
    ).distinct()
    return months.select("month_text", parse_month_expr(c("month_text")).alias("crash_month"))


def _distinct_texts(spark: SparkSession, root: str, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    landing = Landing(spark, root)
    parts = []
    for t, cols in columns.items():
        rows = landing.rows(t, drop_empty=False)
        texts = rows.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("column_name"), c(k).alias("text")) for k in cols
        ])).alias("_v")).select("_v.*").where(c("text").isNotNull()).distinct()
        parts.append(texts.select(F.lit(t).alias("table_type"), "column_name", "text"))
    return reduce(DataFrame.unionByName, parts)


def lenient_int(spark: SparkSession, root: str) -> DataFrame:
    texts = _distinct_texts(spark, root, LENIENT_COLUMNS)
    return texts.select("table_type", "column_name", "text", lenient_int_expr(c("text")).alias("value"))


def yes_flag(spark: SparkSession, root: str) -> DataFrame:
    texts = _distinct_texts(spark, root, FLAG_COLUMNS).select("column_name", "text").distinct()
    return texts.select("column_name", "text", yes_flag_expr(c("text")).alias("flag"))


def hospital_fields(spark: SparkSession, root: str) -> DataFrame:
    texts = Landing(spark, root).rows(CASUALTY, drop_empty=False).select(c("hospital").alias("hospital_text")).where(
        c("hospital_text").isNotNull()
    ).distinct()
    return texts.select(
        "hospital_text", hospitalised(c("hospital_text")).alias("hospitalised"),
        hospital_name(c("hospital_text")).alias("hospital_name"),
    )


def age_band(spark: SparkSession, root: str) -> DataFrame:
    ages = layers(spark, root).stg_casualty.select("age").distinct()
    return ages.select("age", age_band_expr(c("age")).alias("age_group"))


def vehicle_age_band(spark: SparkSession, root: str) -> DataFrame:
    years = layers(spark, root).stg_units.select("vehicle_year").distinct()
    return years.select("vehicle_year", vehicle_age_band_expr(c("vehicle_year")).alias("vehicle_age_group"))


def release_tag(spark: SparkSession, root: str) -> DataFrame:
    ids = Landing(spark, root).rows(CRASH, drop_empty=False).select("report_id").where(c("report_id").isNotNull()).distinct()
    return ids.select("report_id", release_tag_expr(c("report_id")).alias("tag"))


# ---------------------------------------------------------------- joins and marts

def casualty_with_crash(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).casualty_with_crash


def units_with_crash(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).units_with_crash


def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build one mart and store it in its documented order; the stored table is returned."""
    return build.store_mart(layers(spark, root), Workspace.fresh(spark, "marts"), name)


def mart_crash_severity_trends(spark: SparkSession, root: str) -> DataFrame:
    return M.ordered(_mart(spark, root, "mart_crash_severity_trends"), "mart_crash_severity_trends")


def mart_high_risk_locations(spark: SparkSession, root: str) -> DataFrame:
    return M.ordered(_mart(spark, root, "mart_high_risk_locations"), "mart_high_risk_locations")


def mart_conditions_analysis(spark: SparkSession, root: str) -> DataFrame:
    return M.ordered(_mart(spark, root, "mart_conditions_analysis"), "mart_conditions_analysis")


def mart_casualty_demographics(spark: SparkSession, root: str) -> DataFrame:
    return M.ordered(_mart(spark, root, "mart_casualty_demographics"), "mart_casualty_demographics")


def mart_vehicle_analysis(spark: SparkSession, root: str) -> DataFrame:
    return M.ordered(_mart(spark, root, "mart_vehicle_analysis"), "mart_vehicle_analysis")


def casualty_demographics_seatbelt_fixed(spark: SparkSession, root: str) -> DataFrame:
    mart = M.mart_casualty_demographics(layers(spark, root).casualty_with_crash, fix_seatbelt=True)
    return M.ordered(mart, "mart_casualty_demographics")


# ---------------------------------------------------------------- reports

def yearly_crash_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.yearly_crash_counts(layers(spark, root).stg_crash)


def rolling_year_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return R.rolling_year_outcomes(layers(spark, root).stg_crash)


def crashes_by_weekday_and_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.crashes_by_weekday_and_hour(layers(spark, root).stg_crash)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    mart = _mart(spark, root, "mart_crash_severity_trends")
    if mart.isEmpty():
        log.warning("no data is loaded: the severity mart is empty")
    return R.kpi_summary(mart)


def available_years(spark: SparkSession, root: str) -> DataFrame:
    return R.available_years(_mart(spark, root, "mart_crash_severity_trends"))


def severity_by_year(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return R.severity_by_year(_mart(spark, root, "mart_crash_severity_trends"), lo, hi)


def severity_trend_long(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return R.severity_trend_long(severity_by_year(spark, root, lo, hi))


def _year_range(spark: SparkSession, root: str, lo: int | None, hi: int | None) -> tuple[int | None, int | None]:
    """The given bounds; a missing one is the first or last year of the severity mart."""
    if lo is None or hi is None:
        mart = layers(spark, root).mart_crash_severity_trends
        years = mart.agg(F.min("crash_year").alias("lo"), F.max("crash_year").alias("hi")).first()
        lo, hi = years.lo if lo is None else lo, years.hi if hi is None else hi
    return lo, hi


def casualties_by_age_and_type(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    years = _year_range(spark, root, lo, hi)
    return R.casualties_by_age_and_type(layers(spark, root).mart_casualty_demographics, *years)


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    return R.top_locations(layers(spark, root).mart_high_risk_locations)


def top_weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    return R.top_weather_conditions(layers(spark, root).mart_conditions_analysis)


def top_vehicle_types(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    years = _year_range(spark, root, lo, hi)
    return R.top_vehicle_types(layers(spark, root).mart_vehicle_analysis, *years)


def casualties_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return X.casualties_by_vehicle(lay.stg_casualty, lay.stg_units)


def location_crash_types(spark: SparkSession, root: str) -> DataFrame:
    return X.location_crash_types(layers(spark, root).stg_crash)


def missing_children_report(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    units = lay.stg_units if lay.has(UNITS) else None
    casualties = lay.stg_casualty if lay.has(CASUALTY) else None
    return X.missing_children_report(lay.stg_crash, units, casualties)


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(layers(spark, root).relations())


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(layers(spark, root).stg_crash)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_values(layers(spark, root).relations())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_relationships(layers(spark, root).relations())


def check_composite_key(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_composite_key(layers(spark, root).relations())


def check_counts_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_counts_reconcile(layers(spark, root).relations())


def check_single_release(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_single_release(layers(spark, root).raw_crash)


def check_units_per_crash(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return Q.check_units_per_crash(lay.stg_units, lay.stg_crash)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 45 checks, over raw tables that are consolidated and stored once.

    The marts are stored only when no staging check has status ``error``, and then their checks read what was stored.
    """
    store = Workspace.fresh(spark, "quality")
    ingest.ingest_releases(Landing(spark, root), store)
    lay = Layers(store=store)
    relations = lay.relations()
    staging = Q.staging_checks(relations).collect()
    if all(check.status != "error" for check in staging):
        relations = Q.Relations(relations.tables | {name: build.store_mart(lay, store, name) for name in Q.MART_RELATIONS})
    return spark.createDataFrame(staging, Q.REPORT_COLUMNS_SCHEMA).unionByName(Q.mart_checks(relations))


# ---------------------------------------------------------------- portal pages and archives

def resource_links(spark: SparkSession, root: str) -> DataFrame:
    return portal.resource_links(Landing(spark, root).portal_pages())


def new_resources(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return portal.new_resources(portal.resource_links(landing.portal_pages()), landing.release_files())


def refresh_portal_resources(
    spark: SparkSession, root: str, landing_dir: str | None = None, fetch: Callable[[dict], bytes] | None = None
) -> DataFrame:
    """The files to fetch: each new linked file once, with the newest page's link.

    With ``fetch``, which gets a row of the result as a dict and returns the file's bytes, the files are also
    fetched into ``landing_dir``, and archives expanded there. A failed one is logged and the others go on.
    """
    landing = Landing(spark, root)
    wanted = portal.files_to_fetch(landing.portal_pages(), landing.release_files())
    if fetch is not None:
        store = Workspace.fresh(spark, "fetch")
        wanted = store.save(wanted, "wanted")
        fetched = store.save(portal.fetch_files(wanted, landing_dir, fetch), "fetched")
        for row in fetched.where("status = 'failed'").toLocalIterator():
            log.warning("%s was not fetched: %s", row.file_name, row.error)
    return wanted


def unzip_archives(spark: SparkSession, root: str) -> DataFrame:
    return archives.unzip_archives(Landing(spark, root).release_archives())


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    headers = archives.normalize_headers(archives.unzip_archives(Landing(spark, root).release_archives()))
    for r in archives.header_collisions(headers).toLocalIterator():
        log.warning("archive %s member %s is invalid: several headers normalise to %s",
                    r.archive_id, r.member, r.column_name)
    return headers


def read_release_csv(spark: SparkSession, root: str) -> DataFrame:
    records = archives.unzip_archives(Landing(spark, root).release_archives())
    return archives.read_release_csv(records, archives.normalize_headers(records))


# ---------------------------------------------------------------- estimates

def approx_distinct_reports_per_release(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate of distinct report ids per release file (HyperLogLog++, 1% error)."""
    return sketches.approx_distinct_per_file(Landing(spark, root).rows(CRASH))


def approx_top_suburbs(spark: SparkSession, root: str) -> DataFrame:
    return sketches.top_suburbs(layers(spark, root).stg_crash)


# ---------------------------------------------------------------- runs that store tables

def ingest_release_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Read release files given as lines of text, and consolidate and store the raw tables.

    Returns every stored raw row with its data texts in the order of its table's columns.
    """
    store = Workspace.fresh(spark, "csv")
    lines = spark.read.parquet(f"{root.rstrip('/')}/release_csv_lines.parquet")
    ingest.ingest_releases(csv_lines.land_release_lines(lines, store), store)
    parts = [
        store.load(SPECS[t].raw_table).select(F.lit(t).alias("table_type"), SOURCE_FILE, ROW_NO, F.array(*SPECS[t].columns).alias("values"))
        for t in TABLE_TYPES if store.exists(SPECS[t].raw_table)
    ]
    none = spark.createDataFrame([], f"table_type string, {SOURCE_FILE} string, {ROW_NO} long, values array<string>")
    return reduce(DataFrame.unionByName, parts, none)


def ingest_releases(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate and store the raw tables in a fresh workspace; one audit row per type."""
    return ingest.ingest_releases(Landing(spark, root), Workspace.fresh(spark, "ingest"))


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then build staging views, checks and stored marts; one row per model."""
    store = Workspace.fresh(spark, "build")
    ingest.ingest_releases(Landing(spark, root), store)
    models, _checks = build.build_models(store)
    return models


def dashboard_refresh(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    store = Workspace.fresh(spark, "dashboard")
    ingest.ingest_releases(Landing(spark, root), store)
    return dashboard.dashboard_refresh(store, lo, hi)


def rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop after Crash is stored, rerun everything, and fingerprint the stored tables."""
    landing = Landing(spark, root)
    store = Workspace.fresh(spark, "rerun")
    stopped = Layers(landing)
    store.save(stopped.raw_crash, "raw_crash")
    recovery.run_all(landing, store)
    return recovery.table_fingerprints(store)
