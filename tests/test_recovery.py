"""Fingerprints of stored tables tell tables apart that differ in repeated rows only."""

from crashlake.plans.recovery import table_fingerprints
from crashlake.sources.store import Workspace


def test_fingerprints_ignore_order_but_not_repeats(spark):
    store = Workspace.fresh(spark, "test")
    tables = {"one": [1, 1, 2], "other_order": [2, 1, 1], "other_pair": [2, 3, 3], "empty": []}
    for name, values in tables.items():
        store.save(spark.createDataFrame([(v,) for v in values], "x int").repartition(2), name)
    found = {r.table_name: (r.row_count, r.fingerprint) for r in table_fingerprints(store, (*tables, "absent")).collect()}
    assert found["one"] == found["other_order"] != found["other_pair"]
    assert found["empty"] == (0, None) and set(found) == set(tables)
