"""Versions of the daily table and differences between releases, on made-up feeds and on the test tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cumulus import jobs
from cumulus.config import DEFAULT
from cumulus.plans import history
from cumulus.plans.panel import build_panel, daily_with_cumulative
from cumulus.session import fresh_dir
from cumulus.sources.tables import FeedTables
from tests.conftest import rows_of

START = dt.datetime(2020, 6, 1)


def brute_force(landings):
    """The known increments and totals after every moment, each built anew from all landings until then."""
    tables = {}
    for moment in sorted({row["published_at"] for row in landings}):
        totals = {}
        for row in landings:
            if row["published_at"] <= moment:
                old = totals.get(row["date"], (0, 0, 0))
                totals[row["date"]] = (old[0] + row["confirmed"], old[1] + row["deaths"], old[2] + row["recovered"])
        before, table = (0, 0, 0), {}
        for date in sorted(totals):
            table[date] = (tuple(a - b for a, b in zip(totals[date], before, strict=True)), totals[date])
            before = totals[date]
        tables[moment] = table
    return tables


def test_versions_of_a_series_equal_a_rebuild_at_every_landing():
    rng = random.Random(3)
    for _ in range(200):
        landings = [
            {"country": "US", "state": "Ohio", "source": "us", "date": dt.date(2020, 5, rng.randint(1, 9)), "published_at": START + dt.timedelta(rng.randint(0, 8)),
             "confirmed": rng.randint(0, 2), "deaths": rng.randint(0, 1), "recovered": 0}
            for _ in range(rng.randint(1, 12))
        ]
        versions = history.series_versions(landings)
        wanted = brute_force(landings)
        for moment, table in wanted.items():
            known = [(v[0], v[3:]) for v in versions if v[1] <= moment and (v[2] is None or v[2] > moment)]
            assert len(known) == len(table) and dict(known) == table
        # A period is as long as it can be: the version before it, if it ends where this one starts, is another.
        ends = {(v[0], v[2]): v[3:] for v in versions}
        assert all(ends.get((v[0], v[1])) != v[3:] for v in versions)


def test_the_stored_history_gives_the_table_of_any_moment(spark, data_dir):
    out = fresh_dir(spark, "history")
    versions = jobs.daily_history(spark, data_dir, out_dir=out)
    latest = versions.filter("known_to is null").drop("known_from", "known_to")
    assert rows_of(latest) == rows_of(jobs.daily_with_cumulative(spark, data_dir))
    tables = FeedTables.load(spark, data_dir)
    late = versions.filter("known_to is not null").agg(F.min("known_to"), F.max("known_to")).first()
    for moment in late:
        landed = tables.with_files(tables.report_files.filter(F.col("published_at") <= F.lit(moment)))
        want = daily_with_cumulative(build_panel(landed, DEFAULT), DEFAULT)
        assert rows_of(jobs.daily_known_at(spark, out, moment)) == rows_of(want)


def release(spark, glob, us):
    """A release of two made-up files, from the lines' names and counts."""
    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    files = [("global/05-01-2020.csv", "global", header, START), ("us/05-01-2020.csv", "us", header + ",,,", START)]
    names = "province_state string, country_region string, confirmed string, deaths string, recovered string"
    empty = {c: F.lit(None).cast("string") for c in ("fips", "last_update", "lat", "long_", "active", "combined_key", "incident_rate", "case_fatality_ratio")}
    return FeedTables(
        spark.createDataFrame(files, "file_path string, feed string, header string, published_at timestamp_ntz"),
        spark.createDataFrame([(files[0][0], *row) for row in glob], f"file_path string, admin2 string, {names}").withColumns(empty),
        spark.createDataFrame([(files[1][0], *row) for row in us], f"file_path string, {names}"),
        spark.createDataFrame([], "country string"),
    )


def test_release_changes_names_what_was_added_removed_and_changed(spark):
    old = release(
        spark,
        [("Adams", "Ohio", "US", "5", "1", None), ("", None, "Peru", "7", "0", "0"), (None, "Lima", "Peru", "1", "1", "1"), (None, "Same", "Peru", "2", "NA", "0")],
        [("Ohio", "US", "9", "1", "")],
    )
    new = release(
        spark,
        [("Adams", "Ohio", "US", "5.0", "1", "0"), (None, "", "Peru", "7", "0", "0"), (None, "", "Peru", "1", "0", "0"), (None, "Same", "Peru", "2", "0", "0"), (None, "Same", "Peru", "2", "0", "0")],
        [("Ohio", "US", "9", "1", ""), ("Utah", "US", "x1", "1", "1"), ("Iowa", "US", None, "1", "1")],
    )
    glob, us, day = "global/05-01-2020.csv", "us/05-01-2020.csv", dt.date(2020, 5, 1)
    assert {tuple(r) for r in history.release_changes(old, new).collect()} == {
        (glob, day, "Peru", "", "", "changed", 7, 0, 0, 8, 0, 0),
        (glob, day, "Peru", "Lima", "", "removed", 1, 1, 1, None, None, None),
        (us, day, "US", "Iowa", "", "added", None, None, None, 0, 1, 1),
    }
    assert history.release_changes(old, old).count() == 0
