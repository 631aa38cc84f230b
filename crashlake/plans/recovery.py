"""Restartable runs: ingestion and model building that a stop cannot corrupt.

Every step writes its table with ``overwrite`` into the workspace, Crash
before its children and raw tables before marts, so rerunning from the start
after a stop at any point leaves exactly the tables of an uninterrupted run.
:func:`table_fingerprints` summarises stored tables so two runs can be
compared without collecting them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans.build import build_models
from crashlake.plans.ingest import ingest_releases
from crashlake.plans.layers import MART_NAMES
from crashlake.schemas import SPECS, TABLE_TYPES
from crashlake.sources.landing import Landing
from crashlake.sources.store import Workspace

STORED_TABLES = tuple(SPECS[t].raw_table for t in TABLE_TYPES) + MART_NAMES


def run_all(landing: Landing, store: Workspace) -> DataFrame:
    """Ingest then build; returns the model results."""
    ingest_releases(landing, store)
    models, _checks = build_models(store)
    return models


def table_fingerprints(store: Workspace, tables: tuple[str, ...] = STORED_TABLES) -> DataFrame:
    """``(table_name, row_count, fingerprint)``: an order-independent digest of each stored table.

    Row hashes are summed exactly, so repeated rows count as often as they occur.
    """
    parts = []
    for name in tables:
        if not store.exists(name):
            continue
        df = store.load(name)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(20,0)")).alias("fingerprint"),
        ).select(F.lit(name).alias("table_name"), "row_count", "fingerprint"))
    return reduce(DataFrame.unionByName, parts)
