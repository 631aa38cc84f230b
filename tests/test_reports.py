"""Report queries on small made-up marts, with ties at the cut-off, nulls and year bounds; expected rows are written out."""

import pytest

from crashlake.operators import reports as R
from crashlake.operators.marts import mart_conditions_analysis, mart_high_risk_locations
from crashlake.sources.portal import new_resources

SEVERITY = "crash_year int, csef_severity string, total_crashes long, total_fatalities long, total_serious_injuries long, total_minor_injuries long, total_casualties long"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def trends(spark):
    return spark.createDataFrame([
        (2021, "4: Fatal", 2, 3, 1, None, 4), (2021, "1: PDO", 9, 0, 0, 0, 0), (2019, "3: SI", 4, None, 5, 2, 7), (2023, "1: PDO", 6, None, None, None, None),
    ], SEVERITY)


def test_headline_totals(spark, trends):
    assert rows(R.kpi_summary(trends)) == [(21, 3, 6, 11, 2019, 2023)]
    assert rows(R.kpi_summary(trends.where("crash_year = 2023"))) == [(6, 0, 0, 0, 2023, 2023)]
    assert rows(R.kpi_summary(trends.limit(0))) == []


def test_years_and_outcomes_by_year(spark, trends):
    with_null = trends.union(spark.createDataFrame([(None, "1: PDO", 5, 5, 5, 5, 5)], SEVERITY))
    assert rows(R.available_years(with_null)) == [(2019,), (2021,), (2023,)]
    assert rows(R.severity_by_year(with_null)) == [(2019, 0, 5, 2), (2021, 3, 1, 0), (2023, 0, 0, 0)]
    assert rows(R.severity_by_year(with_null, 2019, 2021)) == [(2019, 0, 5, 2), (2021, 3, 1, 0)]
    assert rows(R.severity_by_year(with_null, 2022)) == [(2023, 0, 0, 0)]
    assert set(rows(R.severity_trend_long(R.severity_by_year(with_null, None, 2019)))) == {
        (2019, "total_fatalities", 0), (2019, "total_serious_injuries", 5), (2019, "total_minor_injuries", 2)}


def test_casualties_by_age_and_type(spark):
    mart = spark.createDataFrame([
        (2020, "0–15", "Driver", 1), (2021, "0–15", "Driver", 2), (2022, "0–15", "Driver", 4), (2021, "0–15", "driver", 8), (2021, None, "Driver", 16), (2021, "0–15", None, 32),
        (None, "0–15", "Driver", 64), (2021, "Unknown", "Rider", None),
    ], "crash_year int, age_group string, casualty_type string, total_casualties long")
    assert set(rows(R.casualties_by_age_and_type(mart, 2020, 2021))) == {("0–15", "Driver", 3), ("0–15", "driver", 8), ("Unknown", "Rider", 0)}
    assert ("0–15", "Driver", 7) in rows(R.casualties_by_age_and_type(mart))


def test_ties_at_the_cut_off_go_to_the_smaller_key(spark):
    places = [("b", "x", "1", 5), ("b", "x", None, 5), ("b", None, "0", 5), (None, "a", "0", 5), ("a", "z", "9", 5), ("z", "z", "9", 8), ("a", "a", "0", 1)]
    mart = spark.createDataFrame(places, "suburb string, lga_name string, postcode string, total_crashes long").repartition(3)
    assert rows(R.top_locations(mart, 4)) == [("z", "z", "9", 8), ("a", "z", "9", 5), ("b", "x", "1", 5), ("b", "x", None, 5)]
    assert len(rows(R.top_locations(mart))) == 7

    weather = spark.createDataFrame([("Rain", 2, 1, None), ("Rain", 3, None, None), ("rain", 5, 0, 1), ("Fog", 5, 0, 0), (None, 99, 9, 9), ("Hail", 1, 0, 0)],
                                    "weather_condition string, total_crashes long, total_fatalities long, total_serious_injuries long")
    assert rows(R.top_weather_conditions(weather, 2)) == [("Fog", 5, 0, 0), ("Rain", 5, 1, 0)]

    units = spark.createDataFrame([(2020, "Van", 4, 1, 0, 0), (2021, "Van", 4, None, 2, 0), (2021, "Car", 4, 1, 1, 1), (2021, "Bus", 4, 0, 0, 0), (None, "Car", 50, 0, 0, 0), (2021, None, 50, 0, 0, 0)],
                                  "crash_year int, unit_type string, total_units_involved long, total_casualties long, rollover_count long, fire_count long")
    assert rows(R.top_vehicle_types(units, n=2)) == [("Van", 8, 1, 2, 0), ("Bus", 4, 0, 0, 0)]
    assert rows(R.top_vehicle_types(units, 2021, 2021, n=2)) == [("Bus", 4, 0, 0, 0), ("Car", 4, 1, 1, 1)]


def test_every_year_with_the_fewest_crashes_is_marked(spark):
    crashes = spark.createDataFrame([(2020, 1), (2020, None), (2021, None), (2022, None), (2022, 2), (2023, 0), (None, 7)], "crash_year int, total_fatalities int")
    assert sorted(rows(R.yearly_crash_counts(crashes))) == [(2020, 2, 1, False), (2021, 1, None, True), (2022, 2, 2, False), (2023, 1, 0, True)]


CRASH = ("suburb string, lga_name string, postcode string, weather_condition string, road_surface string, moisture_condition string, day_or_night string, speed_limit int, "
         "csef_severity string, total_fatalities int, total_serious_injuries int, total_minor_injuries int, total_casualties int, dui_involved boolean, drugs_involved boolean, longitude double, latitude double")


def test_location_and_condition_marts(spark):
    crashes = spark.createDataFrame([
        ("A", "L", "1", "Fine", "Sealed", "Dry", "Night", 60, "4: Fatal", 1, 0, None, 1, True, False, 1.0000001, -2.0),
        ("A", "L", "1", "Fine", "Sealed", "Dry", "Night", 60, "1: PDO", 0, 0, None, 0, False, False, 2.0, None),
        ("A", "L", "1", "Fine", "Sealed", "Dry", "Night", None, "3: SI", None, 2, None, 2, False, True, None, -3.0),
        ("A", None, "1", "Fine", None, "Dry", "Night", 60, "2: MI", 0, 0, 1, 1, False, False, 5.0, 5.0),
        (None, "L", "1", None, "Sealed", "Dry", "Night", 60, None, 0, 0, 1, 1, False, False, 5.0, 5.0),
    ], CRASH)
    places = {(r.suburb, r.lga_name): r.asDict() for r in mart_high_risk_locations(crashes).collect()}
    assert set(places) == {("A", "L")}
    first = places["A", "L"]
    assert [first[k] for k in ("total_crashes", "total_fatalities", "total_serious_injuries", "total_minor_injuries", "total_casualties")] == [3, 1, 2, None, 3]
    assert [first[k] for k in ("avg_longitude", "avg_latitude", "fatality_rate_pct", "dui_rate_pct")] == [1.5, -2.5, 33.333, 33.33]
    assert [first[k] for k in ("fatal_crashes", "serious_injury_crashes", "minor_injury_crashes", "pdo_crashes")] == [1, 1, 0, 1]
    conditions = {(r.road_surface, r.speed_limit): r.total_crashes for r in mart_conditions_analysis(crashes).collect()}
    assert conditions == {("Sealed", 60): 2, ("Sealed", None): 1}


def test_twelve_months_back_from_every_month(spark):
    # Made-up crashes: one each month of 2020 but May, two in January 2021, and one that is serious.
    data = [(2020, m, "1: PDO", 1, None, 0) for m in range(1, 13) if m != 5] + [(2021, 1, "1: PDO", 0, 1, None)] * 2
    data += [(2021, 2, "3: SI", 0, 2, 0), (2021, None, "1: PDO", 9, 9, 9), (2021, 13, "1: PDO", 9, 9, 9), (2030, 1, None, 9, 9, 9), (None, 1, "1: PDO", 9, 9, 9)]
    data += [(2022, 1, "1: PDO", 0, 0, 0)]
    crashes = spark.createDataFrame(data, "crash_year int, crash_month int, csef_severity string, total_fatalities int, total_serious_injuries int, total_minor_injuries int")
    found = {r[:3]: r[3:] for r in rows(R.rolling_year_outcomes(crashes))}
    assert len(found) == 25 * 2
    assert found[2020, 11, "1: PDO"] == (None,) * 6
    assert found[2020, 12, "1: PDO"] == (11, 11, 0, 0, None, None)
    assert found[2021, 1, "1: PDO"] == (12, 10, 2, 0, None, None)
    assert found[2021, 12, "1: PDO"] == (2, 0, 2, 0, 11, -81.82)
    assert found[2022, 1, "1: PDO"] == (1, 0, 0, 0, 12, -91.67)
    assert found[2022, 1, "3: SI"] == (1, 0, 2, 0, 0, None)
    assert rows(R.rolling_year_outcomes(crashes.limit(0))) == []


def test_weekday_and_hour_are_read_from_text(spark):
    texts = ["2021-03-01 00:59", "  01/03/2021 00:00:59", "2021-03-07 23:59 pm", "2021-02-30 10:00", "2021-03-01 24:00", "2021-03-01 10:60", "2021-3-01 10:00",
             "2021-03-01  10:00", "2021-03-01 10:001", "31/12/2020 08:30x", None, ""]
    crashes = spark.createDataFrame([(t, "4: Fatal" if i % 2 == 0 else "3: SI") for i, t in enumerate(texts)], "crash_date_time string, csef_severity string")
    assert set(rows(R.crashes_by_weekday_and_hour(crashes))) == {(1, 0, 2, 1, 1), (7, 23, 1, 1, 0), (4, 8, 1, 0, 1), (None, None, 8, 4, 4)}


def test_only_links_to_files_that_have_not_landed_are_new(spark):
    links = spark.createDataFrame([(1, "a.csv"), (2, "a.csv"), (1, "A.csv"), (1, "b.zip")], "page_id long, file_name string")
    landed = spark.createDataFrame([("a.csv",), ("b.ZIP",)], "file_name string")
    assert sorted(rows(new_resources(links, landed))) == [(1, "A.csv"), (1, "b.zip")]
