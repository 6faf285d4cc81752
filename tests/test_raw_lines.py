"""Jobs on raw report lines, counties and forecasts, on small made-up feeds with results worked out by hand."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.config import DEFAULT
from cumulus.plans import counties, outlook
from cumulus.plans import replay as quarantine
from cumulus.plans.merge import read_panel
from cumulus.plans.panel import build_panel, us_early_states, us_feed_states
from cumulus.plans.stored import DAILY
from cumulus.session import fresh_dir
from cumulus.sources.csv_folders import read_report_folder
from cumulus.sources.store import MonthStore
from cumulus.sources.tables import FeedTables

LEGACY = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
MODERN = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key"
US = "Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,FIPS,Incident_Rate,Total_Test_Results"
FILES = {
    "global/02-01-2020.csv": [LEGACY, 'Hubei,Mainland China,x,"1,204",1,0', "Hubei,Mainland China,x,6,0,0", "Hubei,Mainland China,x,-,9,9"],
    "global/02-02-2020.csv": [LEGACY, '"Say ""hi"", x",Mainland China,x, 7,0,""', "Hubei,Mainland China,x,1300,2,0"],
    "global/05-01-2020.csv": [
        MODERN,
        "1,Adams,Ohio,US,x,40.0,-80.0,10,1,,,k1",
        "1,Adams,Ohio,US,x,40.0,-80.0,10.0,1,,,k1",
        "2,Brown,Ohio,US,x,40.5,-80.0,20,2,,,k2",
        ",,Ohio,US,x,,,45,3,,,k3",
        "4,Clay,Utah,US,x,50.0,-80.0,5,0,,,k4",
    ],
    "global/README.md": ["# made up"],
    "us/05-01-2020.csv": [US, "Ohio,US,x,,,100,1,,,,,1000", "Ohio,US,y,,,100,1,,,,,1100", "Utah,US,x,,,7,0,,,,,"],
    "us/05-08-2020.csv": [US, "Ohio,US,x,,,150,1,,,,,1300", "Utah,US,x,,,1.5,0,,,,,90"],
}


@pytest.fixture(scope="module")
def tables(spark):
    out = fresh_dir(spark, "raw")
    files = [(path, path.split("/")[0], lines[0], None) for path, lines in FILES.items()]
    spark.createDataFrame(files, "file_path string, feed string, header string, published_at timestamp_ntz").write.parquet(f"{out}/report_files.parquet")
    lines = [(i, path, line) for path, lines in FILES.items() for i, line in enumerate(lines[1:])]
    spark.createDataFrame(lines, "line_id bigint, file_path string, line string").write.parquet(f"{out}/report_lines.parquet")
    spark.createDataFrame([], "country string, state string").write.parquet(f"{out}/region_stats.parquet")
    return FeedTables.from_lines(spark, out).stored(f"{out}/parsed")


def test_replay_puts_repairable_lines_back_once(spark, tables):
    root = fresh_dir(spark, "replay")
    quarantine.write_stores(tables, DEFAULT, root)
    got = {tuple(r) for r in quarantine.replay_quarantine(spark, tables, DEFAULT, root).collect()}
    first, second = dt.date(2020, 2, 1), dt.date(2020, 2, 2)
    assert got == {
        ("China", "Hubei", first, 6, 0, 0, 1210, 1, 0),
        ("China", 'Say "hi", x', second, None, None, None, 7, 0, 0),
    }
    daily = MonthStore(spark, root).read(DAILY).filter("state = 'Hubei'").select("date", "confirmed").collect()
    assert {tuple(r) for r in daily} == {(first, 1210), (second, 90)}
    kept = {r.line for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert kept == {"Hubei,Mainland China,x,-,9,9", "Utah,US,x,,,1.5,0,,,,,90"}
    before = read_panel(spark, root).count()
    assert quarantine.replay_quarantine(spark, tables, DEFAULT, root).count() == 0
    assert read_panel(spark, root).count() == before


def test_county_rows_against_state_rows(tables):
    got = [tuple(r) for r in counties.county_state_gap(tables).collect()]
    assert got == [("Ohio", dt.date(2020, 5, 1), 2, 30, 45, 15, 3, 3, 0)]


def test_counties_near_each_other_share_an_area(tables):
    got = {r.admin2: (r.new_confirmed, r.n_counties, r.area_confirmed) for r in counties.regional_hotspots(tables).collect()}
    assert got == {"Adams": (10, 2, 30), "Brown": (20, 2, 30), "Clay": (5, 1, 5)}


def test_positivity_uses_complete_days_and_the_larger_test_count(tables):
    got = [tuple(r) for r in outlook.weekly_positivity(tables).orderBy("week_start").collect()]
    assert got == [
        ("Ohio", dt.date(2020, 4, 27), dt.date(2020, 5, 1), None, None, None),
        ("Ohio", dt.date(2020, 5, 4), dt.date(2020, 5, 8), 50, 200, 0.25),
    ]


def test_folders_are_scanned_once_and_keep_wide_headers(spark, tmp_path):
    wide = ",".join([US, *[f"Extra{i}" for i in range(60)]])
    (tmp_path / "05-01-2020.csv").write_text(f"{wide}\nOhio,US,x,,,100,1,2{',' * 64}\n")
    catalogue, lines = read_report_folder(spark, str(tmp_path), "us")
    assert [r.header for r in catalogue.collect()] == [wide]
    assert [(r.province_state, r.confirmed, r.deaths, r.recovered) for r in lines.collect()] == [("Ohio", "100", "1", "2")]
    # The text itself is not needed again: lines come from the copy made in the one pass over it.
    (tmp_path / "05-01-2020.csv").unlink()
    assert lines.count() == 1 and lines._jdf.queryExecution().optimizedPlan().toString().count("Relation [value") == 0


def test_files_outside_the_date_range_are_not_read(spark, tables, tmp_path):
    stored = tables.stored(str(tmp_path / "stored"))
    want = {tuple(r) for r in us_feed_states(tables).collect()}
    unreadable = list((tmp_path / "stored/global_reports.parquet").glob("report_month=2020-05-01/*.parquet"))
    assert unreadable and len(list((tmp_path / "stored/global_reports.parquet").glob("report_month=*"))) == 2
    for path in unreadable:
        path.write_bytes(b"made-up garbage")
    assert us_early_states(stored, DEFAULT).count() == 0
    february = stored.report_files.filter(F.col("file_path").startswith("global/02-"))
    assert build_panel(stored.with_files(february), DEFAULT).count() == 2
    assert {tuple(r) for r in us_feed_states(stored).collect()} == want


def test_tables_without_lines_are_stored_with_their_columns(spark, tables, tmp_path):
    none = replace(tables, us_reports=tables.us_reports.limit(0)).stored(str(tmp_path / "stored"))
    assert none.us_reports.count() == 0 and us_feed_states(none).count() == 0


def test_effects_equal_a_direct_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(30), rng.uniform(1e5, 1e8, 30), rng.uniform(0, 100, 30), rng.uniform(0, 1, 30)])
    y = x @ [500.0, 2e-3, 40.0, -900.0] + rng.normal(0, 1e3, 30)
    rows = [(*map(float, r[1:]), float(v), 3.0, None) for r, v in zip(x, y, strict=True)]
    profile = spark.createDataFrame(rows, "population double, urban_pct double, hdi double, confirmed double, deaths double, recovered double").fillna(0)
    got = {(r.measure, r.term): r for r in outlook.attribute_effects(profile).collect()}
    want, residual = np.linalg.lstsq(x / x.max(0), y, rcond=None)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual[0] / 26)
    for term, value, error in zip(("constant", "population", "urban_pct", "hdi"), want / x.max(0), errors, strict=True):
        assert got["confirmed", term].coefficient == pytest.approx(value, rel=1e-6)
        assert got["confirmed", term].std_error == pytest.approx(error, rel=1e-5)
    assert got["deaths", "constant"].coefficient == pytest.approx(3.0) and got["deaths", "hdi"].r2 is None
    few = outlook.attribute_effects(profile.limit(3)).collect()
    assert len(few) == 12 and {(r.n, r.coefficient) for r in few} == {(3, None)}


def test_forecast_trial_ignores_its_own_period(spark):
    days = spark.range(21).select(F.lit("US").alias("country"), F.lit("Ohio").alias("state"), F.date_add(F.lit("2020-05-01"), F.col("id").cast("int")).alias("date"), F.when(F.col("id") < 7, 10).otherwise(40).cast("bigint").alias("confirmed"))
    got = outlook.case_forecast(days, DEFAULT).groupBy("part", "predicted").agg(F.count("*").alias("n"), F.count("actual").alias("seen")).collect()
    assert {tuple(r) for r in got} == {("backtest", 10.0, 14, 14), ("forecast", 40.0, 14, 0)}


def test_forecast_of_series_that_start_late_or_have_stopped(spark):
    def days(state, first, last, cases):
        return [("US", state, dt.date(2020, 5, 1) + dt.timedelta(d), cases) for d in range(first, last + 1)]

    rows = days("Ohio", 0, 27, 10) + days("Late", 20, 27, 99) + days("Stopped", 0, 12, 5) + days("Falling", 0, 27, -3)
    daily = spark.createDataFrame(rows, "country string, state string, date date, confirmed bigint")
    got = outlook.case_forecast(daily, DEFAULT).groupBy("state", "part").agg(F.count("*").alias("n"), F.min("predicted"), F.max("predicted")).collect()
    assert {tuple(r) for r in got} == {(s, part, 14, v, v) for s, v in (("Ohio", 10.0), ("Stopped", 5.0), ("Falling", 0.0)) for part in ("backtest", "forecast")}
