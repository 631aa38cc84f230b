"""Release resolution on a listing built here: ownership, ties, reversed and unparsed names."""

from crashlake.operators.releases import resolve_releases

# Made-up listing of a landing folder.
FILES = ["2019", "2019-2021", "2020-2022", "2021-2024", "2023-2024", "2024-2025", "2023-2019", "1999", "notes"]


def _listing(spark, extra=()):
    names = [f"{p}_DATA_SA_Crash.csv" for p in FILES] + list(extra)
    rows = [(n, "data/raw", 1, None) for n in names]
    return spark.createDataFrame(rows, "file_name string, folder string, byte_size long, modified_at timestamp")


def _plan(spark, extra=()):
    rel = resolve_releases(_listing(spark, extra))
    return {r.file_name.split("_")[0]: (r.status, list(r.owned_years), r.file_rank) for r in rel.plan.collect()}


def test_plan_matches_rules(spark):
    plan = _plan(spark)
    assert plan["2019"] == ("superseded", [], None)
    assert plan["2019-2021"] == ("used", [2019], 1)
    assert plan["2020-2022"] == ("used", [2020], 2)
    assert plan["2021-2024"] == ("used", [2021, 2022, 2023], 3)
    assert plan["2023-2024"] == ("superseded", [], None)
    assert plan["2024-2025"] == ("used", [2024, 2025], 4)
    assert plan["2023-2019"] == ("superseded", [], None)
    assert "1999" not in plan and "notes" not in plan


def test_lookalikes_are_not_release_files(spark):
    plan = _plan(spark, ["2030_DATA_SA_Crash.CSV", "2030_data_sa_crash.csv", "2030_DATA_SA_Crash.csv.part"])
    assert not any(k.startswith("2030") for k in plan)


def test_earlier_ending_file_changes_nothing(spark):
    before, after = _plan(spark), _plan(spark, ["2015-2018_DATA_SA_Crash.csv"])
    assert all(after[k][:2] == before[k][:2] for k in before)
    assert _plan(spark, ["2015-2018_DATA_SA_Crash.csv"])["2015-2018"][0] == "used"
