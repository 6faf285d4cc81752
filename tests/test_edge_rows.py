"""Rows that once went wrong: constant columns, large orderings, undated files, odd tokens and names. All made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.functions.counts import parse_count
from cumulus.operators.ordering import ordered_lag
from cumulus.operators.stats import correlation_cells, correlation_matrix_wide
from cumulus.plans.audits import late_file_report
from cumulus.plans.merge import files_of_dates
from cumulus.sources import reports
from cumulus.sources.reports import quarantined_lines, report_lines

FILES = "file_path string, feed string, header string, published_at timestamp_ntz"


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(196).select((F.col("id") % 3).alias("g"), F.lit(0.1).alias("flat"), F.rand(1).alias("x")).repartition(4)
    cells = correlation_cells(rows, ["flat", "x"])
    got = {(r.x, r.y): r.r for r in cells.collect()}
    assert got == {("flat", "flat"): None, ("flat", "x"): None, ("x", "flat"): None, ("x", "x"): 1.0}
    assert [tuple(r)[2:] for r in correlation_matrix_wide(cells, ["flat", "x"]).orderBy("pos").collect()] == [(None, None), (None, 1.0)]
    assert {r.r for r in correlation_cells(rows, ["flat", "x"], ["g"]).filter("x != y").collect()} == {None}


def test_positions_of_a_large_order_are_unique(spark):
    rows = spark.range(100_000).select(F.format_string("%06d", (F.col("id") * 7919) % 100_000).alias("name")).repartition(7)
    wrong = ordered_lag(rows, [F.col("name")], ["name"]).filter(
        (F.col("pos") != F.col("name").cast("int") + 1) | ~F.col("prev_name").eqNullSafe(F.when(F.col("pos") > 1, F.format_string("%06d", F.col("pos") - 2)))
    )
    assert wrong.count() == 0


def test_merging_an_undated_report_file_fails_with_its_name(spark):
    files = spark.createDataFrame([("global/notes.csv", "global", "a,b,c,d,e,f", None)], FILES)
    with pytest.raises(Exception, match="global/notes.csv"):
        files_of_dates(files, files).collect()


def test_a_line_break_makes_a_count_unreadable(spark):
    rows = spark.createDataFrame([("12",), ("12.0",), ("12\n",), (" 12",)], "t string")
    assert [r[0] for r in rows.select(parse_count(F.col("t"))[1]).collect()] == [True, True, False, False]


def test_quarantined_county_lines_keep_every_field(spark):
    files = spark.createDataFrame([("global/03-23-2020.csv", "global", "", None)], FILES)
    line = "file_path string, fips bigint, admin2 string, province_state string, confirmed string, deaths string, recovered string"
    lines = spark.createDataFrame([("global/03-23-2020.csv", 7, "A County", "A State", "1.5", "0", "0")], line)
    (row,) = quarantined_lines(report_lines(files, lines, lines.limit(0))).collect()
    assert (row.fips, row.admin2, row.confirmed) == (7, "A County", "1.5") and "1.5" in row.reason


def test_lateness_ignores_clock_changes(spark):
    # On this night clocks in New York go forward by an hour.
    files = spark.createDataFrame([("global/03-07-2020.csv", "global", "", dt.datetime(2020, 3, 9, 0, 30))], FILES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.late_hours for r in late_file_report(files).collect()] == [24.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_repeats_are_told_apart_by_every_column_but_short_rows_are_shuffled(spark):
    files = spark.createDataFrame([("d/03-01-2020.csv", "global", "a,b,c,d,e,f", None)], "file_path string, feed string, header string, published_at timestamp_ntz")
    kinds = {"fips": "bigint", "lat": "double", "long_": "double", "incident_rate": "double", "case_fatality_ratio": "double"}
    columns = ["file_path", *reports.GLOBAL_LINE_COLUMNS]
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    base = {"file_path": "d/03-01-2020.csv", "country_region": "X", "confirmed": "1", "active": "2", "lat": 0.0}
    changes = [{}, {"lat": -0.0}, {"active": "2.0"}, {"admin2": ""}, {"last_update": ""}, {"combined_key": "a"}, {"long_": 0.0}]
    lines = spark.createDataFrame([tuple((base | change).get(c) for c in columns) for change in changes], schema)
    scan = reports.scan_global_reports(files, lines)
    assert scan.count() == 5  # the first three are one line
    shuffled = [row for row in scan._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in row]
    assert shuffled and not any("combined_key" in row.split("],")[0] for row in shuffled)
