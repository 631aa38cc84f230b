"""Jobs over the landed tables agree with their reference SQL run by DuckDB."""

import duckdb
import pytest

from crashlake import jobs
from crashlake.operators import consolidate, marts, releases, staging

CASES = {
    "resolve_year_owner": releases.RESOLVE_YEAR_OWNER_SQL,
    "release_plan": releases.RELEASE_PLAN_SQL,
    "consolidate_crash": consolidate.CONSOLIDATED_CRASH_SQL,
    "consolidate_units": consolidate.CONSOLIDATED_UNITS_SQL,
    "consolidate_casualty": consolidate.CONSOLIDATED_CASUALTY_SQL,
    "stg_crash": staging.STAGED_CRASH_SQL,
    "stg_units": staging.STAGED_UNITS_SQL,
    "stg_casualty": staging.STAGED_CASUALTY_SQL,
    "mart_crash_severity_trends": marts.SEVERITY_TRENDS_SQL,
    "mart_high_risk_locations": marts.HIGH_RISK_LOCATIONS_SQL,
    "mart_conditions_analysis": marts.CONDITIONS_ANALYSIS_SQL,
    "mart_casualty_demographics": marts.CASUALTY_DEMOGRAPHICS_SQL,
    "casualty_demographics_seatbelt_fixed": marts.CASUALTY_DEMOGRAPHICS_FIXED_SQL,
    "mart_vehicle_analysis": marts.VEHICLE_ANALYSIS_SQL,
}


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("release_files", "crash_rows", "unit_rows", "casualty_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, landed, name):
    root, con = landed
    expected = sorted((_norm(r) for r in con.sql(CASES[name]).fetchall()), key=repr)
    got = sorted((_norm(r) for r in getattr(jobs, name)(spark, root).collect()), key=repr)
    assert got == expected
