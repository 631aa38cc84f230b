"""The worked example: consolidation, staging and the severity mart on rows built here."""

import re

from crashlake.operators.consolidate import consolidate_crash
from crashlake.operators.marts import mart_crash_severity_trends
from crashlake.operators.releases import resolve_releases
from crashlake.operators.staging import stg_crash
from crashlake.schemas import CRASH_COLUMNS, SPECS, CRASH
from crashlake.sources.landing import read_release_rows

from tests.test_releases import _listing

A, B = "2021-2024_DATA_SA_Crash.csv", "2024-2025_DATA_SA_Crash.csv"
# Made-up crash rows: (file, row, report_id, year, severity, dui, drugs, fats, si, mi, cas)
ROWS = [
    (A, 0, "2023-1-A", "2023", "2: MI", None, None, "0", "0", "1", "1"),
    (A, 1, "2023-1-A", "2023", "3: SI", None, None, "0", "1", "0", "1"),
    (A, 2, "2024-1-A", "2024", "3: SI", "Y", None, "0", "3", "0", "3"),
    (B, 0, "2024-1-B", "2024", "4: Fatal", "Y", None, "2", "1", "0", "3"),
    (B, 1, "2024-2-B", " 2024", "1: PDO", "y", None, "0", "0", "0", "0"),
    (B, 2, "2024-3-B", "2024.0", "1: PDO", None, "Y", "0", "0", "0", "0"),
    (B, 3, "2024-4-B", "2024", "1: PDO", "N", "N/A", "0", "0", "0", "0"),
    (B, 4, None, None, None, None, None, None, None, None, None),
]


def _crash_rows(spark):
    cols = ["source_file", "row_no", "report_id", "year", "csef_severity", "dui_involved", "drugs_involved",
            "total_fats", "total_si", "total_mi", "total_cas"]
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in cols))
    return read_release_rows(df, SPECS[CRASH])


def test_worked_example(spark):
    rel = resolve_releases(_listing(spark))
    raw = consolidate_crash(_crash_rows(spark), rel)
    assert sorted(r.report_id for r in raw.collect()) == ["2023-1-A", "2024-1-B", "2024-2-B", "2024-3-B", "2024-4-B"]
    kept = {r.report_id: r.csef_severity for r in raw.collect()}
    assert kept["2023-1-A"] == "2: MI"
    assert raw.columns == ["source_file", "row_no", *CRASH_COLUMNS]
    mart = {(r.crash_year, r.csef_severity): r for r in mart_crash_severity_trends(stg_crash(raw)).collect()}
    assert set(mart) == {(2023, "2: MI"), (2024, "1: PDO"), (2024, "4: Fatal")}
    pdo = mart[(2024, "1: PDO")]
    assert (pdo.total_crashes, pdo.dui_crashes, pdo.drug_crashes, pdo.dui_rate_pct, pdo.drug_rate_pct) == (3, 1, 1, 33.33, 33.33)
    fatal = mart[(2024, "4: Fatal")]
    assert (fatal.total_fatalities, fatal.total_serious_injuries, fatal.total_casualties, fatal.dui_rate_pct) == (2, 1, 3, 100.0)


def test_result_does_not_depend_on_partitioning(spark):
    rel = resolve_releases(_listing(spark))
    one = sorted(map(tuple, consolidate_crash(_crash_rows(spark).coalesce(1), rel).collect()), key=repr)
    many = sorted(map(tuple, consolidate_crash(_crash_rows(spark).repartition(7), rel).collect()), key=repr)
    assert one == many


def test_scan_of_whole_crash_rows_is_compiled(spark, scratch_dir, capsys):
    """The JVM interprets methods above 8,000 bytes, which makes a scan of every column several times slower."""
    columns = SPECS[CRASH].columns
    # Made-up rows: one value at the end, only missing-value markers, only nulls.
    rows = [["f", 1, *[None] * (len(columns) - 1), "POL"], ["f", 2, *["NA"] * len(columns)], ["f", 3, *[None] * len(columns)]]
    schema = ", ".join(["source_file string", "row_no long", *(f"`{c}` string" for c in columns)])
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/wide_rows")
    read = read_release_rows(spark.read.parquet(f"{scratch_dir}/wide_rows"), SPECS[CRASH])
    assert [r.row_no for r in read.collect()] == [1]
    read.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
