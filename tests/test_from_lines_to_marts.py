"""Release files given as lines run through to the marts; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from crashlake.operators import cross_reports
from crashlake.operators.consolidate import superseded
from crashlake.operators.releases import resolve_releases
from crashlake.plans.build import build_models
from crashlake.plans.ingest import ingest_releases
from crashlake.sources.csv_lines import csv_fields, land_release_lines
from crashlake.sources.store import Workspace

CRASH_FILE = "2020-2021_DATA_SA_Crash.csv"
CRASH_HEADER = ("REPORT_ID,Year, Month ,Day,Time,Suburb,LGA Name,CSEF Severity,DayNight,Weather Cond,Road Surface,"
                "Total Units,Total Cas,Total Fats,Total SI,Total MI,object_ref")
CRASHES = [
    '2020-1-A,2020,May,1,1:00 am,"SOUTH, PORT",PORT,2: MI,Night,Rain,Sealed,2,1,0,0,1,x',
    "2021-2-A,2021,June,2,2:00 am,HILL,PORT,1: PDO,Daylight,Clear,Sealed,2,0,0,0,0,x",
]
UNITS_LINES = ["unit_no,Report_ID,unit type", "01,2020-1-A,Car", "1,2020-1-A,Van", "2,2020-1-A,Car", "1,2021-2-A,Car", "2,2021-2-A,Bus", "1,lost,Car"]
CASUALTY_LINES = ["report_id,und_unit_number,casualty_number,casualty_type,sex,age", "2020-1-A,1,1,Driver,Male,40"]


def _lines(spark, **files):
    rows = [(f"2020-2021_DATA_SA_{t}.csv", n, x) for t, lines in files.items() for n, x in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _built(spark, **files):
    store = Workspace.fresh(spark, "test")
    ingest_releases(land_release_lines(_lines(spark, **files), store), store)
    models, _ = build_models(store)
    return store, {r.model: (r.status, r.row_count) for r in models.collect()}


@pytest.mark.parametrize("line, fields", [
    ("a,b", ["a", "b"]), ("", [""]), (",", ["", ""]), ('"a,b",""', ["a,b", ""]), ('"say ""x""",1', ['say "x"', "1"]),
    ('5" pipe,2', ['5" pipe', "2"]), ('a,"open', None), ('"a"b,c', None), ("a\r,b", ["a\r", "b"]), ("x" * 200_000, ["x" * 200_000]),
    ('"' + '""' * 50_000 + '"', ['"' * 50_000]),
])
def test_fields_of_a_line(spark, line, fields):
    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(csv_fields(F.col("line"))).first()[0] == fields


def test_files_become_marts(spark):
    odd = ["", ",,,", '2020-9-A,2020,"May', "2020-8-A,2020" + "," * 40]
    store, models = _built(spark, Crash=[CRASH_HEADER, *CRASHES, *odd], Units=UNITS_LINES, Casualty=CASUALTY_LINES)
    crash = {r.report_id: r for r in store.load("raw_crash").collect()}
    assert set(crash) == {"2020-1-A", "2021-2-A"}
    assert (crash["2020-1-A"].suburb, crash["2020-1-A"].month, crash["2020-1-A"].stats_area) == ("SOUTH, PORT", "May", None)
    assert store.load("unreadable_records").count() == 2
    units = store.load("raw_units").select("report_id", "unit_no", "unit_type").collect()
    assert sorted(map(tuple, units)) == [("2020-1-A", "01", "Car"), ("2020-1-A", "2", "Car"), ("2021-2-A", "1", "Car"), ("2021-2-A", "2", "Bus")]
    assert models["stg_crash"] == ("success", 2) and models["stg_units"] == ("success", 4)
    assert {name: status for name, (status, _) in models.items() if status != "success"} == {}
    assert [r.crash_year for r in store.load("mart_crash_severity_trends").collect()] == [2020, 2021]


def test_a_value_that_cannot_be_cast_fails_only_its_models(spark):
    bad = CRASHES[0].replace(",0,0,1,x", ",many,0,1,x")
    _, models = _built(spark, Crash=[CRASH_HEADER, bad], Units=UNITS_LINES)
    assert models["stg_crash"] == ("error", None)
    assert models["stg_units"] == ("success", 2)
    assert models["stg_casualty"] == ("skipped", None)
    assert {status for name, (status, _) in models.items() if name.startswith("mart_")} == {"skipped"}


def test_reasons_of_dropped_rows(spark):
    names = ["2019-2021_DATA_SA_Crash.csv", "2021-2022_DATA_SA_Crash.csv"]
    files = spark.createDataFrame([(x, "") for x in names], "file_name string, folder string")
    years = ["2020", "2021", " 2022 ", "2019.5", "soon", None]
    rows = spark.createDataFrame([(names[0], n, "r", y) for n, y in enumerate(years)], "source_file string, row_no long, report_id string, year string")
    found = {r.row_no: r.reason for r in superseded(rows, resolve_releases(files, warn=False)).collect()}
    assert found == {1: "superseded", 2: "out_of_range", 3: "out_of_range", 4: "no_year", 5: "no_year"}


def test_reports_over_several_tables(spark):
    crash = spark.createDataFrame(
        [("a", 2020, "S", "L", None, "Roll", 2, 1), ("b", 2020, "S", "L", None, "Hit", 1, None), ("c", None, "S", "L", "1", None, 0, 0)],
        "report_id string, crash_year int, suburb string, lga_name string, postcode string, crash_type string, total_units int, total_casualties int")
    units = spark.createDataFrame([("a", 1, "Car", None), ("b", 1, "Bus", None), ("b", 2, "Bus", None)], "report_id string, unit_number int, unit_type string, vehicle_year int")
    hurt = spark.createDataFrame([("a", 1, "Driver", None, True, False), ("a", None, "Driver", None, False, True)],
                                 "report_id string, unit_number int, casualty_type string, injury_extent string, hospitalised boolean, thrown_out boolean")
    by_vehicle = cross_reports.casualties_by_vehicle(hurt, units).collect()
    assert {r.unit_type: (r.total_casualties, r.hospitalised_count, r.thrown_out_count) for r in by_vehicle} == {"Car": (1, 1, 0), None: (1, 0, 1)}
    types = cross_reports.location_crash_types(crash).collect()
    assert {r.postcode: (r.crash_type, r.type_crashes) for r in types} == {None: ("Hit", 1), "1": (None, 0)}
    missing = {(r.crash_year, r.table_type): tuple(r)[2:] for r in cross_reports.missing_children_report(crash, units, hurt).collect()}
    assert missing == {(2020, "Units"): (2, 3, 3, 1, 1), (None, "Units"): (1, 0, 0, 0, 0), (2020, "Casualty"): (1, 1, 2, 0, 1), (None, "Casualty"): (1, 0, 0, 0, 0)}
