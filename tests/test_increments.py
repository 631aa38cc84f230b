"""The severity mart kept current from changes against the mart built from all rows."""

import random
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from crashlake.operators.consolidate import consolidate_crash
from crashlake.operators.marts import mart_crash_severity_trends
from crashlake.operators.releases import resolve_releases
from crashlake.operators.staging import stg_crash
from crashlake.schemas import CRASH, SPECS
from crashlake.sources.landing import read_release_rows
from crashlake.sources.store import Workspace
from crashlake.streaming.increments import MART, _take_over, add_changes, severity_mart, start_severity_increments
from crashlake.streaming.landed import CANDIDATES, start_crash_stream

from tests.test_releases import _listing

A, B = "2021-2024_DATA_SA_Crash.csv", "2024-2025_DATA_SA_Crash.csv"
COLUMNS = ["source_file", "row_no", "report_id", "year", "csef_severity", "dui_involved", "drugs_involved", "total_fats", "total_si", "total_mi", "total_cas"]
# Made-up crashes in batches.
BATCHES = [
    # 1-A is taken over by an earlier row below, which leaves (2023, 4: Fatal) empty; 2-A then takes the only known total away.
    [(A, 8, "1-A", "2023", "4: Fatal", "Y", None, "1", "0", "0", "1"), (A, 9, "2-A", "2022", "2: MI", None, None, "0", None, "3", "3"), (A, 1, "3-A", "2022", "2: MI", None, "Y", None, None, None, None)],
    [(A, 2, "1-A", "2023", "3: SI", None, None, "0", "1", "0", "1"), (A, 3, "2-A", "2022", "2: MI", "Y", None, None, None, None, None)],
    [(A, 4, "4-A", "2024", "2: MI", None, None, "0", "0", "1", "1"), (A, 5, None, "2023", "2: MI", None, None, "0", "0", "1", "1"), (A, 7, "3-A", "2022", "1: PDO", None, None, "9", "9", "9", "9")],
    [(B, 1, "1-A", "2025", "1: PDO", None, None, "0", "0", "0", "0"), (B, 2, "5-B", "2025", None, None, None, "0", "0", "0", "0"), (B, 3, "6-B", " 2024.0", "1: PDO", "y", None, "0", "0", "0", "0")],
]


def table(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in COLUMNS))


def mart_rows(mart):
    return sorted(tuple(r) for r in mart.collect())


def expected(spark, rows):
    raw = consolidate_crash(read_release_rows(table(spark, rows), SPECS[CRASH]), resolve_releases(_listing(spark)))
    return mart_rows(mart_crash_severity_trends(stg_crash(raw)))


def run(spark, store, batches, name):
    """Stream each batch in turn, with a stop after each one; returns the mart after every batch."""
    found = []
    for rows in batches:
        table(spark, rows).coalesce(1).write.mode("append").parquet(store.path("arrivals"))
        query = start_severity_increments(spark, store.path("arrivals"), _listing(spark), store, store.path(name))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        found.append(mart_rows(store.load(MART)))
    return found


def test_mart_fits_all_rows_after_every_batch_and_restart(spark):
    found = run(spark, Workspace.fresh(spark, "test"), BATCHES, "checkpoint")
    arrived = []
    for rows, mart in zip(BATCHES, found):
        arrived += rows
        assert mart == expected(spark, arrived)
    first, second = ({row[:2]: row for row in mart} for mart in found[:2])
    assert (2023, "4: Fatal") in first and (2023, "4: Fatal") not in second
    assert first[2022, "2: MI"][5] == 3 and second[2022, "2: MI"][5] is None


def test_order_of_arrival_does_not_matter(spark):
    rows = [row for batch in BATCHES for row in batch]
    random.Random(2).shuffle(rows)
    assert run(spark, Workspace.fresh(spark, "test"), [rows[:7], rows[7:]], "checkpoint")[-1] == expected(spark, rows)


def test_changes_that_cancel_out_leave_totals_as_they_were(spark):
    crash = '{"crash_year":2020,"csef_severity":"3: SI","dui_crashes":1,"drug_crashes":0,"unreadable":0,"total_fatalities":2}'
    totals = add_changes(None, spark.createDataFrame([(1, crash)] * 3, "sign int, crash string"))
    after = add_changes(totals, spark.createDataFrame([(1, crash), (-1, crash)], "sign int, crash string"))
    assert after.collect() == totals.collect()
    assert severity_mart(totals).first()[:5] == (2020, "3: SI", 3, 6, None)
    gone = add_changes(totals, spark.createDataFrame([(-1, crash)] * 3, "sign int, crash string"))
    assert gone.count() == 0 and gone.where(F.lit(True)).columns == totals.columns


def test_one_state_entry_serves_many_reports():
    state = SimpleNamespace(exists=False)

    def update(value):
        state.exists, state.get = True, value

    def changes(*rows):
        frame = pd.DataFrame(rows, columns=["report_id", "file_rank", "row_no", "crash"])
        return [tuple(r) for out in _take_over((0,), iter([frame]), state) for r in out.itertuples(index=False)]

    state.update = update
    assert changes(("1-A", 1, 5, "x"), ("2-A", 1, 6, "y")) == [(1, "x"), (1, "y")]
    assert changes(("1-A", 1, 5, "x"), ("2-A", 2, 1, "z"), ("3-A", 1, 1, "w")) == [(1, "w")]
    assert changes(("2-A", 1, 2, "v")) == [(1, "v"), (-1, "y")]


def test_small_files_that_wait_are_taken_in_together(spark):
    store = Workspace.fresh(spark, "test")
    for rows in BATCHES:
        table(spark, rows).coalesce(1).write.mode("append").parquet(store.path("arrivals"))
    query = start_crash_stream(spark, store.path("arrivals"), None, store, store.path("checkpoint"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    taken = store.load(CANDIDATES)
    assert [r.batch for r in taken.select("batch").distinct().collect()] == [0]
    assert taken.count() == sum(map(len, BATCHES))
