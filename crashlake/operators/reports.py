"""Dashboard reports: filters and re-aggregations of one mart each.

Reports read the stored marts (already aggregated), so they touch kilobytes
to megabytes whatever the size of the raw data.  Year-filtered reports take
an inclusive ``(lo, hi)`` range that defaults to the years present.  Unlike
the marts, reports drop null grouping keys and count null measures as 0.
Top-k reports break ties by their grouping keys so the cut-off is stable.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.numbers import round_half_away
from crashlake.functions.text import trim_white

log = logging.getLogger(__name__)

c = F.col

SEVERITY_TYPES = ("total_fatalities", "total_serious_injuries", "total_minor_injuries")


def _sum0(name: str) -> Column:
    return F.coalesce(F.sum(c(name)), F.lit(0)).cast("long").alias(name)


def available_years(severity_mart: DataFrame) -> DataFrame:
    """Distinct non-null years of the severity mart, ascending."""
    return severity_mart.select("crash_year").where(c("crash_year").isNotNull()).distinct().orderBy("crash_year")


def filter_year_range(mart: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows whose ``crash_year`` lies in ``[lo, hi]``; a missing bound is open; null years never pass."""
    cond = c("crash_year").isNotNull()
    if lo is not None:
        cond = cond & (c("crash_year") >= F.lit(lo))
    if hi is not None:
        cond = cond & (c("crash_year") <= F.lit(hi))
    return mart.where(cond)


def kpi_summary(severity_mart: DataFrame) -> DataFrame:
    """One row of headline totals over all years; no row when the mart is empty."""
    agg = severity_mart.agg(
        F.count(F.lit(1)).alias("_rows"),
        _sum0("total_crashes"),
        _sum0("total_fatalities"),
        _sum0("total_serious_injuries"),
        _sum0("total_casualties"),
        F.min("crash_year").cast("int").alias("first_year"),
        F.max("crash_year").cast("int").alias("last_year"),
    )
    return agg.where(c("_rows") > 0).drop("_rows")


def severity_by_year(severity_mart: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Fatalities, serious and minor injuries per year in range."""
    return (
        filter_year_range(severity_mart, lo, hi)
        .groupBy("crash_year")
        .agg(*[_sum0(s) for s in SEVERITY_TYPES])
        .orderBy("crash_year")
    )


def severity_trend_long(by_year: DataFrame) -> DataFrame:
    """One row per year and outcome: ``(crash_year, severity_type, count)``."""
    return by_year.unpivot("crash_year", list(SEVERITY_TYPES), "severity_type", "count").select(
        "crash_year", "severity_type", c("count").cast("long").alias("count")
    )


def casualties_by_age_and_type(demographics_mart: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Casualties by age band and casualty type for the years in range."""
    return (
        filter_year_range(demographics_mart, lo, hi)
        .where(c("age_group").isNotNull() & c("casualty_type").isNotNull())
        .groupBy("age_group", "casualty_type")
        .agg(_sum0("total_casualties"))
    )


def top_locations(locations_mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` location rows with most crashes; ties go to the smaller location key."""
    return locations_mart.orderBy(
        c("total_crashes").desc_nulls_last(),
        c("suburb").asc_nulls_last(), c("lga_name").asc_nulls_last(), c("postcode").asc_nulls_last(),
    ).limit(n)


def top_weather_conditions(conditions_mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` weather conditions with most crashes, with fatalities and serious injuries."""
    return (
        conditions_mart.where(c("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(_sum0("total_crashes"), _sum0("total_fatalities"), _sum0("total_serious_injuries"))
        .orderBy(c("total_crashes").desc(), c("weather_condition").asc())
        .limit(n)
    )


def top_vehicle_types(vehicle_mart: DataFrame, lo: int | None = None, hi: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` unit types most involved in crashes in the year range."""
    return (
        filter_year_range(vehicle_mart, lo, hi)
        .where(c("unit_type").isNotNull())
        .groupBy("unit_type")
        .agg(_sum0("total_units_involved"), _sum0("total_casualties"), _sum0("rollover_count"), _sum0("fire_count"))
        .orderBy(c("total_units_involved").desc(), c("unit_type").asc())
        .limit(n)
    )


def yearly_crash_counts(stg_crash: DataFrame) -> DataFrame:
    """Crashes and fatalities per year, marking every year that has the fewest crashes.

    The minimum is taken by a window over the per-year aggregate, which holds
    one row per year, so only that small result meets in one partition.
    """
    per_year = stg_crash.where(c("crash_year").isNotNull()).groupBy("crash_year").agg(
        F.count(F.lit(1)).alias("total_crashes"),
        F.sum("total_fatalities").cast("long").alias("total_fatalities"),
    )
    lowest = F.min("total_crashes").over(Window.partitionBy())
    return per_year.select(
        "crash_year", "total_crashes", "total_fatalities",
        (c("total_crashes") == lowest).alias("is_lowest"),
    )


def rolling_year_outcomes(stg_crash: DataFrame) -> DataFrame:
    """Crashes and outcomes of each severity over the twelve months that end with each month.

    Every month from the first to the last crash has a row for every severity. The first eleven have no totals, since
    twelve months are not there yet. ``change_pct`` compares with the same months a year earlier.
    """
    known = stg_crash.where(c("csef_severity").isNotNull() & c("crash_month").between(1, 12) & c("crash_year").isNotNull())
    month = (c("crash_year") * 12 + c("crash_month") - 1).alias("month")
    monthly = known.groupBy("csef_severity", month).agg(F.count(F.lit(1)).alias("total_crashes"), *(_sum0(s) for s in SEVERITY_TYPES))
    # One row for each severity and month: all of them meet in one partition to find the span.
    span = Window.partitionBy()
    spans = monthly.select("csef_severity", F.min("month").over(span).alias("first"), F.max("month").over(span).alias("last")).distinct()
    months = spans.select("csef_severity", "first", F.explode(F.sequence("first", "last")).alias("month"))
    order = Window.partitionBy("csef_severity").orderBy("month")
    year = order.rowsBetween(-11, 0)
    totals = ("total_crashes", *SEVERITY_TYPES)
    rolled = months.join(monthly, ["csef_severity", "month"], "left").select(
        "csef_severity", "month", *(F.when(c("month") >= c("first") + 11, F.coalesce(F.sum(t).over(year), F.lit(0))).alias(t) for t in totals)
    ).withColumn("previous_crashes", F.lag("total_crashes", 12).over(order))
    change = F.try_divide((c("total_crashes") - c("previous_crashes")).cast("double") * 100.0, c("previous_crashes").cast("double"))
    return rolled.select(
        F.floor(c("month") / 12).cast("int").alias("crash_year"), (c("month") % 12 + 1).cast("int").alias("crash_month"), "csef_severity",
        *totals, "previous_crashes", round_half_away(change, 2).alias("change_pct"),
    )


# A date as yyyy-mm-dd or dd/mm/yyyy, one space and hh:mm, which no further digit follows.
_MOMENT = r"^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{2})/([0-9]{2})/([0-9]{4})) ([01][0-9]|2[0-3]):[0-5][0-9](?![0-9])"


def crashes_by_weekday_and_hour(stg_crash: DataFrame) -> DataFrame:
    """Crashes by weekday (1 is Monday) and hour, read from the text of date and time.

    Crashes whose text is missing or holds no real date and time share the row without weekday and hour.
    """
    text = trim_white("crash_date_time")

    def part(*groups: int) -> Column:
        return F.concat_ws("-", *(F.regexp_extract(text, _MOMENT, g) for g in groups))

    date = F.coalesce(part(1, 2, 3).try_cast("date"), part(6, 5, 4).try_cast("date"))
    hour = F.when(date.isNotNull(), F.regexp_extract(text, _MOMENT, 7).try_cast("int"))
    return stg_crash.select((F.weekday(date) + 1).alias("weekday"), hour.alias("hour"), "csef_severity").groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("total_crashes"), F.count_if(c("csef_severity") == "4: Fatal").alias("fatal_crashes"),
        F.count_if(c("csef_severity") == "3: SI").alias("serious_injury_crashes"),
    )
