"""Quick estimates: distinct report ids per release file and the busiest suburbs.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) whose
sketches merge map-side, so each file costs a few kilobytes of state however
many rows it has.  The busiest suburbs are counted by one grouped aggregate;
suburbs are a bounded domain, so exact counts cost one row per suburb per map
task and meet any error bound in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.schemas import SOURCE_FILE

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_per_file(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(source_file, row_count, approx_reports)`` over read release rows."""
    return rows.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("report_id", rsd).cast("double").alias("approx_reports"),
    )


def top_suburbs(stg_crash: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` suburbs with most staged crashes (ties broken by name)."""
    counts = stg_crash.where(F.col("suburb").isNotNull()).groupBy("suburb").agg(
        F.count(F.lit(1)).cast("double").alias("approx_crashes")
    )
    return counts.orderBy(F.col("approx_crashes").desc(), F.col("suburb").asc()).limit(n)
