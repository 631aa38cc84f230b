"""Model building: staging views, staging checks, stored marts, mart checks.

Staging models are exposed as temporary views over the stored raw tables.
Each staging model is evaluated once for its strict casts and row count; the
staging checks then decide which marts may be built.  A mart is skipped when
a staging model it reads failed, or when a staging check with status
``error`` reads a relation the mart reads.  A table type that was never
ingested skips its staging model and the marts that read it.  Marts are stored
(overwrite) in their documented order and the mart checks run on the stored
tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators import marts as M
from crashlake.operators import quality as Q
from crashlake.operators.staging import STAGING, strict_cast_violations
from crashlake.plans.layers import MART_READS, STAGING_NAMES, Layers
from crashlake.sources.store import Workspace

log = logging.getLogger(__name__)

# Relations each staging check reads, beyond the one it names.
CHECK_ALSO_READS = {
    "relationships": {"stg_crash"},
    "counts_reconcile": set(),
    "units_per_crash": {"stg_crash"},
    "single_release": {"raw_crash"},
}
RESULT_SCHEMA = "model string, layer string, status string, row_count long"


def _check_reads(row) -> set[str]:
    reads = {row.relation} | CHECK_ALSO_READS.get(row.check_type, set())
    if row.check_type == "counts_reconcile":
        reads.add(Q.RECONCILE[row.relation])
    if row.check_type == "single_release":
        reads = {"raw_crash"}
    return reads


def store_mart(layers: Layers, store: Workspace, name: str) -> DataFrame:
    """Store one mart in its documented order, replacing earlier content."""
    return store.save(M.ordered(layers.mart(name), name), name)


def build_models(store: Workspace) -> tuple[DataFrame, DataFrame]:
    """Build every model over the raw tables in ``store``.

    Returns ``(models, checks)``: one row per model with its status and row
    count, and the quality report of every check that ran.
    """
    spark = store.spark
    layers = Layers(store=store)
    results = []
    staging_ok = {}
    for table_type, name in STAGING_NAMES.items():
        raw = layers.raw(table_type)
        if not layers.has(table_type):
            staging_ok[name] = False
            results.append((name, "staging", "skipped", None))
            log.warning("staging model %s skipped: no %s rows were ingested", name, table_type)
            continue
        STAGING[table_type](raw).createOrReplaceTempView(name)
        ok = strict_cast_violations(raw, table_type).isEmpty()
        staging_ok[name] = ok
        rows = raw.where(F.col("report_id").isNotNull()).count() if ok else None
        results.append((name, "staging", "success" if ok else "error", rows))
        if not ok:
            log.error("staging model %s failed: a strict cast cannot read a value", name)

    rel = layers.relations(without=frozenset(name for name, ok in staging_ok.items() if not ok))
    staging_checks = Q.staging_checks(rel).collect()
    failing = [r for r in staging_checks if r.status == "error"]
    blocked: set[str] = set()
    for r in failing:
        blocked |= _check_reads(r)
        log.error("staging check %s on %s.%s failed with %d failures", r.check_type, r.relation, r.column_name, r.failures)

    stored = {}
    for name, reads in MART_READS.items():
        if not all(staging_ok[s] for s in reads) or reads & blocked:
            results.append((name, "mart", "skipped", None))
            log.warning("mart %s skipped", name)
            continue
        mart = store_mart(layers, store, name)
        stored[name] = mart
        results.append((name, "mart", "success", mart.count()))

    checks = spark.createDataFrame(staging_checks, Q.REPORT_COLUMNS_SCHEMA)
    if stored:
        mart_rel = Q.Relations({**rel.tables, **stored})
        checks = checks.unionByName(Q.mart_checks(mart_rel, tuple(stored)))
    return spark.createDataFrame(results, RESULT_SCHEMA), checks
