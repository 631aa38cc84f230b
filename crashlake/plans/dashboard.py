"""Dashboard refresh: load the five marts once and answer every panel for a year range.

The marts are built from the stored raw tables and saved to the workspace;
every panel then reads the stored marts, which are small, so the panels cost
kilobytes of I/O however large the raw data is.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators import reports as R
from crashlake.plans.build import store_mart
from crashlake.plans.layers import MART_NAMES, Layers
from crashlake.sources.store import Workspace

log = logging.getLogger(__name__)


def load_marts(store: Workspace) -> dict[str, DataFrame]:
    """Build the marts from the stored raw tables and store them once."""
    layers = Layers(store=store)
    return {name: store_mart(layers, store, name) for name in MART_NAMES}


def panels(marts: dict[str, DataFrame], lo: int | None = None, hi: int | None = None) -> dict[str, DataFrame]:
    """Every dashboard panel as a DataFrame, year-filtered panels over ``[lo, hi]``."""
    trends = marts["mart_crash_severity_trends"]
    by_year = R.severity_by_year(trends, lo, hi)
    return {
        "kpi_summary": R.kpi_summary(trends),
        "available_years": R.available_years(trends),
        "severity_by_year": by_year,
        "severity_trend_long": R.severity_trend_long(by_year),
        "top_locations": R.top_locations(marts["mart_high_risk_locations"]),
        "top_weather_conditions": R.top_weather_conditions(marts["mart_conditions_analysis"]),
        "casualties_by_age_and_type": R.casualties_by_age_and_type(marts["mart_casualty_demographics"], lo, hi),
        "top_vehicle_types": R.top_vehicle_types(marts["mart_vehicle_analysis"], lo, hi),
    }


def dashboard_refresh(store: Workspace, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """All panels in one long table: ``(panel, row)`` with each row as JSON text."""
    marts = load_marts(store)
    if marts["mart_crash_severity_trends"].limit(1).count() == 0:
        log.warning("no data loaded: the severity mart is empty")
    parts = [
        df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in panels(marts, lo, hi).items()
    ]
    return reduce(DataFrame.unionByName, parts)
