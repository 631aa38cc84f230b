"""Size-checked handling of small tables (listings, release plans, year owners).

A table is broadcast to executors only after its size has been checked here.
Beyond the bound the table stays distributed and joins fall back to a
shuffle, so nothing unbounded ever passes through the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Upper bound on rows of a metadata table kept on the driver and broadcast.
# Release listings hold tens of files and year owners a few hundred rows.
MAX_SMALL_ROWS = 200_000


def collect_small(df: DataFrame, what: str, max_rows: int = MAX_SMALL_ROWS) -> list[Row] | None:
    """Rows of ``df`` if it holds at most ``max_rows`` rows, else ``None``.

    Only ``max_rows + 1`` rows are ever fetched, so the check itself is bounded.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        log.warning("%s holds more than %d rows; keeping it distributed", what, max_rows)
        return None
    return rows


def localize(df: DataFrame, what: str, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """``df`` as a local relation marked for broadcast, when its size allows."""
    rows = collect_small(df, what, max_rows)
    if rows is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
