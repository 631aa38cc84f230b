"""What a new release changes: crashes compared between two states of the raw crash table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.staging import stg_crash
from crashlake.schemas import ROW_NO, SOURCE_FILE

# A crash counts as revised when one of these differs.
OUTCOMES = ("csef_severity", "total_casualties", "total_fatalities", "total_serious_injuries", "total_minor_injuries")


def crash_id(report_id: Column | str) -> Column:
    """A report id without its release tag, so that the same crash compares across releases."""
    return F.regexp_replace(report_id, r"(?s)-[^-]*\z", "")


def _crashes(raw_crash: DataFrame, ranks: DataFrame) -> DataFrame:
    """The first row of each crash in read order, staged, as one struct of outcomes."""
    files = ranks.select(F.col("file_name").alias("_file"), "file_rank")
    placed = raw_crash.where("report_id is not null").join(files, F.col(SOURCE_FILE) == F.col("_file"), "left")
    first = F.row_number().over(Window.partitionBy(crash_id("report_id")).orderBy("file_rank", ROW_NO))
    rows = placed.withColumn("_place", first).where("_place = 1").select(*raw_crash.columns)
    return stg_crash(rows).select(crash_id("report_id").alias("crash_id"), F.struct(*OUTCOMES).alias("outcome"))


def release_impact(before: DataFrame, before_ranks: DataFrame, after: DataFrame, after_ranks: DataFrame) -> DataFrame:
    """Crashes that are only in one of two raw crash tables, or have other outcomes in the later one.

    Each table comes with the ``file_name`` and ``file_rank`` of its files. Crashes are the same when their ids are equal
    but for the release tag; an id that a table holds more than once counts with its first row in read order. Two nulls are equal.
    """
    old = _crashes(before, before_ranks).withColumnRenamed("outcome", "old")
    new = _crashes(after, after_ranks).withColumnRenamed("outcome", "new")
    revised = reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in OUTCOMES])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(revised, "revised")
    return old.join(new, "crash_id", "full").select(
        "crash_id", change.alias("change"),
        F.col("old.csef_severity").alias("severity_before"), F.col("new.csef_severity").alias("severity_after"),
        F.col("old.total_fatalities").alias("fatalities_before"), F.col("new.total_fatalities").alias("fatalities_after"),
    ).where("change is not null")
