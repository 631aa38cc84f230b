"""Jobs on a landing folder that lacks a table type, or every release."""

import pytest
from pyspark.sql import functions as F

from crashlake import jobs
from crashlake.sources.landing import Landing


@pytest.fixture
def without(monkeypatch):
    """Hide the release files whose names match a pattern."""

    def hide(pattern):
        listing = Landing.release_files
        monkeypatch.setattr(Landing, "release_files", lambda self: listing(self).where(~F.col("file_name").rlike(pattern)))

    return hide


def test_without_crash_files_there_are_no_crashes_but_all_children(spark, data_dir, without):
    root = f"{data_dir}/sf0.001"
    filtered = jobs.consolidate_units(spark, root).count()
    without("Crash")
    assert jobs.consolidate_crash(spark, root).count() == 0
    assert jobs.stg_crash(spark, root).count() == 0
    assert jobs.mart_crash_severity_trends(spark, root).count() == 0
    assert jobs.kpi_summary(spark, root).count() == 0
    assert jobs.orphan_children(spark, root).count() == 0
    assert jobs.consolidate_units(spark, root).count() > filtered
    assert {r.resolved_crashes for r in jobs.release_overlap_report(spark, root).collect()} <= {0}
    assert jobs.missing_children_report(spark, root).count() == 0


@pytest.mark.parametrize("hidden", ["Units", "."])
def test_every_check_is_reported(spark, data_dir, without, hidden):
    without(hidden)
    report = jobs.quality_report(spark, f"{data_dir}/sf0.001").collect()
    assert len(report) == 45
    # No units per crash is outside the accepted range, unless there are no crashes either.
    assert {r.check_type for r in report if r.relation == "stg_units" and r.failures} <= {"units_per_crash"}
    if hidden == ".":
        assert all(r.status == "pass" for r in report)
