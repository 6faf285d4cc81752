"""Operator-level tests on small rows built here; all values are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.config import DEFAULT
from cumulus.functions.counts import parse_count
from cumulus.functions.dates import parse_last_update, report_date_from_path
from cumulus.functions.names import normalized_name
from cumulus.operators.cleaning import drop_points
from cumulus.operators.increments import cumulative_to_daily, gap_filled_daily
from cumulus.operators.ordering import ordered_lag
from cumulus.operators.series import doubling_time
from cumulus.operators.stats import correlation_cells, histogram
from cumulus.plans import analysis as A
from cumulus.plans.panel import build_panel, panel_key_check
from cumulus.sources.reports import scan_global_reports
from cumulus.sources.tables import FeedTables

CATALOGUE = "file_path string, feed string, header string, published_at timestamp_ntz"
GLOBAL_LINES = (
    "file_path string, fips bigint, admin2 string, province_state string, country_region string, last_update string, "
    "lat double, long_ double, confirmed string, deaths string, recovered string, active string, combined_key string, "
    "incident_rate double, case_fatality_ratio double"
)
US_LINES = "file_path string, province_state string, country_region string, confirmed string, deaths string, recovered string"
ATTRS = "country string, state string, population bigint, urban_pct double, rural_pct double, hdi double, gdp_ppp_bn double"
LEGACY = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
US_HEADER = "Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active"
T0 = dt.datetime(2020, 1, 1)


def g_line(path, state, country, c, d="0", r="0"):
    return (path, None, None, state, country, "1/22/2020 17:00", None, None, c, d, r, None, None, None, None)


def tables(spark, files, glob, us=(), attrs=()):
    return FeedTables(
        spark.createDataFrame(files, CATALOGUE),
        spark.createDataFrame(list(glob), GLOBAL_LINES),
        spark.createDataFrame(list(us), US_LINES),
        spark.createDataFrame(list(attrs), ATTRS),
    )


@pytest.mark.parametrize(
    "token,value,valid",
    [
        ("12", 12, True), ("12.0", 12, True), ("12.", 12, True), ("-3", -3, True), ("007", 7, True),
        (None, None, True), ("", None, True), ("NA", None, True), ("N/A", None, True), ("n/a", None, True),
        ("NaN", None, True), ("1.5", None, False), (" 12", None, False), ("12 ", None, False),
        ("1,204", None, False), ("-", None, False), ("7e2", None, False), ("+5", None, False), ("abc", None, False),
        ("99999999999999999999", None, False),
    ],
)
def test_parse_count(spark, token, value, valid):
    v, ok = parse_count(F.col("t"))
    row = spark.createDataFrame([(token,)], "t string").select(v.alias("v"), ok.alias("ok")).first()
    assert (row.v, row.ok) == (value, valid)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1/22/2020 17:00", dt.datetime(2020, 1, 22, 17, 0)),
        ("3/22/20 23:45", dt.datetime(2020, 3, 22, 23, 45)),
        ("12/1/20 1:05", dt.datetime(2020, 12, 1, 1, 5)),
        ("2020-03-21T10:00:00", dt.datetime(2020, 3, 21, 10, 0)),
        ("2020-04-12 23:30:05", dt.datetime(2020, 4, 12, 23, 30, 5)),
        ("2020-02-30 10:00:00", None),
        ("yesterday", None),
        ("2020/03/21 10:00", None),
    ],
)
def test_parse_last_update(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_last_update(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "path,expected",
    [
        ("global/01-22-2020.csv", dt.date(2020, 1, 22)),
        ("global/1-2-2020.csv", dt.date(2020, 1, 2)),
        ("us/2-30-2020.csv", None),
        ("global/notes.csv", None),
        ("global/01-22-2020.CSV", None),
    ],
)
def test_report_date_from_path(spark, path, expected):
    assert spark.createDataFrame([(path,)], "p string").select(report_date_from_path(F.col("p"))).first()[0] == expected


def test_unknown_width_fails_naming_the_file(spark):
    files = [("global/01-22-2020.csv", "global", LEGACY + ",Extra", T0)]
    t = tables(spark, files, [g_line("global/01-22-2020.csv", "Hubei", "China", "1")])
    with pytest.raises(PySparkException, match="global/01-22-2020.csv"):
        scan_global_reports(t.report_files, t.global_reports).collect()


def test_undated_report_name_fails_naming_the_file(spark):
    files = [("global/notes.csv", "global", LEGACY, T0)]
    t = tables(spark, files, [g_line("global/notes.csv", "Hubei", "China", "1")])
    with pytest.raises(PySparkException, match="global/notes.csv"):
        scan_global_reports(t.report_files, t.global_reports).collect()


def test_non_report_files_are_ignored(spark):
    files = [("global/01-22-2020.csv", "global", LEGACY, T0), ("global/README.md", "global", "# notes", T0)]
    glob = [g_line("global/01-22-2020.csv", "Hubei", "China", "1"), g_line("global/README.md", "x", "China", "5")]
    t = tables(spark, files, glob)
    assert scan_global_reports(t.report_files, t.global_reports).count() == 1


def test_invalid_tokens_are_left_out_and_not_summed(spark):
    files = [("global/01-22-2020.csv", "global", LEGACY, T0)]
    glob = [g_line("global/01-22-2020.csv", "Hubei", "China", "10"), g_line("global/01-22-2020.csv", "Hubei", "China", "1,204")]
    panel = build_panel(tables(spark, files, glob), DEFAULT).collect()
    assert [(r.state, r.confirmed) for r in panel] == [("Hubei", 10)]


def test_duplicate_key_across_sources(spark):
    files = [
        ("global/04-12-2020.csv", "global", LEGACY, T0),
        ("us/04-12-2020.csv", "us", US_HEADER, T0),
    ]
    # A global-feed US row on a date the US feed also covers is ignored, so collide through China instead.
    glob = [g_line("global/04-12-2020.csv", "Hubei", "China", "3")]
    us = [("us/04-12-2020.csv", "Hubei", "China", "4", "0", "0")]
    t = tables(spark, files, glob, us)
    keys = panel_key_check(t, DEFAULT).collect()
    assert [(k.state, k.n, k.sources) for k in keys] == [("Hubei", 2, ["global", "us"])]
    with pytest.raises(PySparkException, match="Hubei"):
        build_panel(t, DEFAULT).collect()


def _daily(spark, rows):
    return spark.createDataFrame(rows, "country string, state string, date date, confirmed bigint, deaths bigint, recovered bigint")


def test_same_state_name_in_two_countries(spark):
    d = dt.date(2020, 5, 1)
    daily = cumulative_to_daily(_daily(spark, [("US", "Georgia", d, 5, 1, 0), ("Caucasus", "Georgia", d, 7, 2, 0)]))
    attrs = spark.createDataFrame([("US", "Georgia", 10, 50.0, 50.0, 0.9, 1.0)], ATTRS)
    merged = A.state_profile(daily, attrs, DEFAULT).collect()
    assert [(r.state, r.confirmed, r.population) for r in merged] == [("Georgia", 12, 10)]
    apart = {(r.country, r.confirmed, r.population) for r in A.state_totals_by_country(daily, attrs, DEFAULT).collect()}
    assert apart == {("US", 5, 10), ("Caucasus", 7, None)}


def test_absent_bad_point_is_a_no_op(spark):
    df = spark.createDataFrame([("China", dt.date(2020, 1, 1))], "country string, date date")
    assert drop_points(df, DEFAULT.bad_points).count() == 1


def test_correlation_constant_and_sparse_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, None)], "a double, b double, c double")
    cells = {(r.x, r.y): (r.n, r.r) for r in correlation_cells(df, ["a", "b", "c"]).collect()}
    assert cells[("a", "a")] == (3, 1.0)
    assert cells[("a", "b")] == (3, None)
    assert cells[("b", "b")] == (3, None)
    assert cells[("a", "c")] == (1, None)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (None,)], "v double")
    rows = histogram(df, ["v"], 50).collect()
    assert len(rows) == 50
    assert {r.bin: r.n for r in rows if r.n} == {25: 2}
    assert {(r.lo, r.hi) for r in rows} == {(3.5, 4.5)}


def test_histogram_counts_add_up(spark):
    values = [(float(random.Random(i).randint(-50, 50)),) for i in range(200)] + [(None,)]
    rows = histogram(spark.createDataFrame(values, "v double"), ["v"], 50).collect()
    assert sum(r.n for r in rows) == 200


def test_ordered_lag_matches_a_single_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", "d", None]), rng.choice([1, 2, None]), rng.randint(0, 100)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    order = [F.col("k").asc_nulls_first(), F.col("t").asc_nulls_first(), F.col("v").asc()]
    got = ordered_lag(df, order, ["v"], ranges=5).select("pos", "k", "t", "v", "prev_v")
    w = Window.orderBy(*order)
    want = df.select(F.row_number().over(w).alias("pos"), "k", "t", "v", F.lag("v").over(w).alias("prev_v"))

    def sequence(d):
        return sorted((r.pos, r.v, r.prev_v) for r in d.collect())

    assert sequence(got) == sequence(want)


def test_increments_restore_cumulative_values(spark):
    rng = random.Random(3)
    rows, day = [], dt.date(2020, 1, 1)
    for s in ("x", "y"):
        total = 0
        for i in range(40):
            total += rng.randint(-3, 10)
            if rng.random() < 0.8:
                rows.append(("C", s, day + dt.timedelta(days=i), total, 0, 0))
    daily = cumulative_to_daily(_daily(spark, rows))
    w = Window.partitionBy("country", "state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    check = daily.select((F.sum("confirmed").over(w) == F.col("confirmed_cumulative")).alias("ok"))
    assert check.filter(~F.col("ok")).count() == 0


def test_gap_filled_daily_carries_totals(spark):
    d = dt.date(2020, 1, 1)
    panel = _daily(spark, [("C", "s", d, 3, 0, 0), ("C", "s", d + dt.timedelta(days=3), 5, 1, 0)])
    rows = [(r.date, r.filled, r.confirmed, r.confirmed_cumulative) for r in gap_filled_daily(panel).orderBy("date").collect()]
    assert rows == [
        (d, False, 3, 3),
        (d + dt.timedelta(days=1), True, 0, 3),
        (d + dt.timedelta(days=2), True, 0, 3),
        (d + dt.timedelta(days=3), False, 2, 5),
    ]


def test_normalized_name(spark):
    row = spark.createDataFrame([("  Kéla\t",)], "s string").select(normalized_name(F.col("s"))).first()
    assert row[0] == "kéla"


def test_doubling_time_matches_a_search_over_all_earlier_rows(spark):
    rng = random.Random(7)
    rows = []
    start = dt.date(2020, 3, 1)
    for series in range(6):
        day = start
        total = 0
        for _ in range(rng.randint(1, 60)):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 5]))
            move = rng.choice([0, 0, 1, 3, 10, 40, -5, -30])
            total = max(total + move, -3) if series != 5 else rng.choice([0, 4, 8, 2, 16])
            value = None if rng.random() < 0.1 else total
            rows.append(("Testland", f"S{series}", day, value))
    panel = spark.createDataFrame(rows, "country string, state string, date date, confirmed bigint")

    expected = set()
    for country, state, day, c in rows:
        earlier = [d for k, s, d, v in rows if (k, s) == (country, state) and d < day and v is not None
                   and c is not None and c > 0 and 2 * v <= c]
        base = max(earlier) if earlier else None
        expected.add((country, state, day, c, base, (day - base).days if base else None))
    got = {tuple(r) for r in doubling_time(panel).collect()}
    assert got == expected
