"""Reports that combine the staging tables beyond the five marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.bands import vehicle_age_band
from crashlake.schemas import CASUALTY, UNITS

c = F.col

LOCATION = ("suburb", "lga_name", "postcode")


def casualties_by_vehicle(stg_casualty: DataFrame, stg_units: DataFrame) -> DataFrame:
    """Casualties by the type and age of the vehicle they belonged to, their role and injury.

    A casualty without a matching unit counts under a null unit type; one that
    matches several unit rows counts once for each.
    """
    units = stg_units.select(c("report_id").alias("_report"), c("unit_number").alias("_unit"), "unit_type", "vehicle_year")
    casualties = stg_casualty.select("report_id", "unit_number", "casualty_type", "injury_extent", "hospitalised", "thrown_out")
    linked = casualties.join(units, (c("report_id") == c("_report")) & (c("unit_number") == c("_unit")), "left")
    return linked.withColumn("vehicle_age_group", vehicle_age_band(c("vehicle_year"))).groupBy(
        "unit_type", "vehicle_age_group", "casualty_type", "injury_extent"
    ).agg(
        F.count(F.lit(1)).alias("total_casualties"),
        F.count_if(c("hospitalised")).alias("hospitalised_count"),
        F.count_if(c("thrown_out")).alias("thrown_out_count"),
    )


def location_crash_types(stg_crash: DataFrame) -> DataFrame:
    """The most common crash type of each location; between equal ones the first by text."""
    counts = stg_crash.where(c("suburb").isNotNull() & c("lga_name").isNotNull()).groupBy(*LOCATION, "crash_type").agg(
        F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(c("crash_type").isNotNull(), F.struct((-c("n")).alias("order"), "crash_type")))
    return counts.groupBy(*LOCATION).agg(best.alias("best")).select(
        *LOCATION, c("best.crash_type").alias("crash_type"), F.coalesce(-c("best.order"), F.lit(0)).cast("long").alias("type_crashes"))


def missing_children_report(stg_crash: DataFrame, stg_units: DataFrame | None, stg_casualty: DataFrame | None) -> DataFrame:
    """Per year, how many units and casualties crashes declare and how many of them were found.

    A table type that was never landed has no children: all it should hold is missing.
    """

    def compared(table_type: str, children: DataFrame | None, total: str) -> DataFrame:
        crashes = stg_crash.where(c(total).isNotNull()).select("crash_year", "report_id", c(total).cast("long").alias("declared"))
        if children is None:
            counted = crashes.withColumn("found", F.lit(0).cast("long"))
        else:
            found = children.where(c("report_id").isNotNull()).groupBy("report_id").agg(F.count(F.lit(1)).alias("found"))
            counted = crashes.join(found, "report_id", "left").withColumn("found", F.coalesce("found", F.lit(0)))
        return counted.groupBy("crash_year").agg(
            F.count(F.lit(1)).alias("crashes"), F.sum("declared").alias("declared"), F.sum("found").alias("found"),
            F.count_if(c("found") < c("declared")).alias("short_crashes"),
            F.count_if(c("found") > c("declared")).alias("excess_crashes"),
        ).select("crash_year", F.lit(table_type).alias("table_type"), "crashes", "declared", "found", "short_crashes", "excess_crashes")

    return compared(UNITS, stg_units, "total_units").unionByName(compared(CASUALTY, stg_casualty, "total_casualties"))
