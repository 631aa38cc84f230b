"""Each check catches a planted fault in rows built here, and passes clean input."""

from pyspark.sql import functions as F

from crashlake.operators import quality as Q
from crashlake.operators.marts import casualty_with_crash, mart_casualty_demographics, mart_vehicle_analysis, units_with_crash
from crashlake.operators.staging import stg_casualty, stg_crash, stg_units
from crashlake.plans.layers import Layers
from crashlake.schemas import SPECS
from crashlake.sources.landing import Landing


def _crash(spark, rows):
    return spark.createDataFrame(rows, "report_id string, crash_year int, csef_severity string, day_or_night string")


def test_unique_and_accepted_values(spark):
    crash = _crash(spark, [("a", 2020, "1: PDO", "Daylight"), ("a", 2020, "5: Other", None), ("b", 2021, "2: MI", "Night")])
    assert [(r.report_id, r.n) for r in Q.check_unique(crash).collect()] == [("a", 2)]
    rel = Q.Relations({"stg_crash": crash})
    bad = Q.check_accepted_values(rel, {("stg_crash", "csef_severity"): ("1: PDO", "2: MI", "3: SI", "4: Fatal"),
                                        ("stg_crash", "day_or_night"): ("Daylight", "Night")})
    assert [(r.column_name, r.value, r.n) for r in bad.collect()] == [("csef_severity", "5: Other", 1)]


def test_relationships_and_composite_key(spark):
    crash = _crash(spark, [("a", 2020, "1: PDO", "Daylight")])
    units = spark.createDataFrame([("a", 1), ("a", 1), ("z", 1), (None, 2)], "report_id string, unit_number int")
    casualty = spark.createDataFrame([("a", 1, 1)], "report_id string, unit_number int, casualty_number int")
    rel = Q.Relations({"stg_crash": crash, "stg_units": units, "stg_casualty": casualty})
    assert [(r.relation, r.report_id, r.n) for r in Q.check_relationships(rel).collect()] == [("stg_units", "z", 1)]
    dup = Q.check_composite_key(rel).collect()
    assert [(r.relation, r.report_id, r.unit_number, r.casualty_number, r.row_count) for r in dup] == [
        ("stg_units", "a", 1, None, 2)]


def test_counts_reconcile_and_units_per_crash(spark):
    raw = spark.createDataFrame([("a",), (None,)], "report_id string")
    stg = raw.where("report_id is not null")
    rel = Q.Relations({"stg_crash": stg, "raw_crash": raw, "stg_units": stg, "raw_units": stg,
                       "stg_casualty": stg, "raw_casualty": stg})
    rows = Q.check_counts_reconcile(rel).collect()
    assert [(r.relation, r.staging_row_count, r.raw_row_count) for r in rows] == [("stg_crash", 1, 2)]

    def ratio(units, crashes):
        u = spark.range(units).toDF("x")
        c = spark.range(crashes).toDF("x")
        return Q.check_units_per_crash(u, c).count()

    assert [ratio(2, 2), ratio(3, 2), ratio(6, 2), ratio(31, 10), ratio(5, 0)] == [1, 0, 0, 1, 0]


def test_single_release(spark):
    raw = spark.createDataFrame(
        [("2020-1-A", "2020", "May", "1", "1:00 am", "X"), ("2020-9-B", "2020", "May", "1", "1:00 am", "X"),
         ("2020-2-A", "2020", "May", "2", "1:00 am", "X")],
        "report_id string, year string, month string, day string, time string, suburb string")
    rows = Q.check_single_release(raw).collect()
    assert [(r.day, r.release_count) for r in rows] == [("1", 2)]


def test_orphan_casualty_kept_with_null_year_and_dropped_from_vehicles(spark):
    crash = spark.createDataFrame([("a", 2020, "1: PDO", "T", True, False)],
                                  "report_id string, crash_year int, csef_severity string, crash_type string, "
                                  "dui_involved boolean, drugs_involved boolean")
    cas = spark.createDataFrame([("a", "M", "Driver", 30, "Not Worn"), ("z", "F", "Rider", None, "Worn")],
                                "report_id string, sex string, casualty_type string, age int, seat_belt string")
    cas = cas.selectExpr("*", "null as injury_extent", "false as hospitalised", "false as thrown_out")
    mart = mart_casualty_demographics(casualty_with_crash(cas, crash)).collect()
    assert sorted(((r.crash_year, r.age_group, r.no_seatbelt_count) for r in mart), key=repr) == sorted(
        [(2020, "26–39", 0), (None, "Unknown", 0)], key=repr)
    fixed = mart_casualty_demographics(casualty_with_crash(cas, crash), fix_seatbelt=True).collect()
    assert sorted(r.no_seatbelt_count for r in fixed) == [0, 1]
    units = spark.createDataFrame([("a", "Car", 2020, 1, False, False, True), ("z", "Car", 2020, 1, False, False, False),
                                   ("a", None, 2020, 1, False, False, False)],
                                  "report_id string, unit_type string, vehicle_year int, casualties_in_unit int, "
                                  "rolled_over boolean, caught_fire boolean, is_towing boolean")
    rows = mart_vehicle_analysis(units_with_crash(units, crash)).collect()
    assert [(r.total_units_involved, r.dui_involved_units, r.towing_count) for r in rows] == [(1, 1, 1)]


def test_report_counts_what_each_check_finds(spark, data_dir):
    lay = Layers(Landing(spark, f"{data_dir}/sf0.001"))
    raw = {spec.raw_table: lay.raw(table_type) for table_type, spec in SPECS.items()}
    # Made-up faults: every crash twice, half of the units without their crash, a casualty of an unknown type.
    crash = stg_crash(raw["raw_crash"])
    units, casualty = stg_units(raw["raw_units"]), stg_casualty(raw["raw_casualty"])
    rel = Q.Relations({**raw, "stg_crash": crash.union(crash.where("report_id > '2018'")), "stg_units": units.withColumn("report_id", F.when(F.col("unit_number") == 1, F.lit("none")).otherwise(F.col("report_id"))),
                       "stg_casualty": casualty.withColumn("casualty_type", F.when(F.col("casualty_type") == "Rider", "Flyer").otherwise(F.col("casualty_type")))})
    found = {(r.check_type, r.relation, r.column_name): r.failures for r in Q.staging_checks(rel).collect()}
    expected = {("not_null", r.relation, r.column_name): r.failures for r in Q.check_not_null(rel, Q.STAGING_RELATIONS).collect()}
    expected |= dict.fromkeys((k for k in found if k[0] != "not_null"), 0)
    expected["unique", "stg_crash", "report_id"] = Q.check_unique(rel["stg_crash"]).count()
    for r in Q.check_accepted_values(rel, {k: v for k, v in Q.ACCEPTED.items() if k[0] in Q.STAGING_RELATIONS}).collect():
        expected["accepted_values", r.relation, r.column_name] += 1
    for r in Q.check_relationships(rel).collect():
        expected["relationships", r.relation, "report_id"] += r.n
    for r in Q.check_composite_key(rel).collect():
        expected["composite_key", r.relation, None] += 1
    for r in Q.check_counts_reconcile(rel).collect():
        expected["counts_reconcile", r.relation, None] += 1
    expected["single_release", "consolidate_crash", None] = Q.check_single_release(rel["raw_crash"]).count()
    expected["units_per_crash", "stg_units", None] = Q.check_units_per_crash(rel["stg_units"], rel["stg_crash"]).count()
    assert found == expected
    assert {k[0] for k, n in found.items() if n} >= {"unique", "accepted_values", "relationships", "composite_key", "counts_reconcile"}
