"""A small hand-checked case covering every layout and both cutovers of the feed splice.

All files below are made up for the test; the expected tables were derived by
hand from the consolidation rules.
"""

import datetime as dt
from pathlib import Path

import pytest

from cumulus.config import DEFAULT, PROFILE_COLUMNS
from cumulus.plans import analysis as A
from cumulus.plans.panel import build_panel, daily_with_cumulative
from cumulus.sources.csv_folders import read_attribute_csv, read_report_folder
from cumulus.sources.tables import FeedTables

GLOBAL = {
    "01-22-2020.csv": """Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered
Hubei,Mainland China,1/22/2020 17:00,10,1,
Hubei,Mainland China,1/22/2020 17:00,10,1,
Hong Kong,Hong Kong,1/22/2020 17:00,,,
Washington,US,1/22/2020 17:00,1,,
Ontario,Canada,1/22/2020 17:00,2,,
""",
    "03-21-2020.csv": """Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude
Hubei,China,2020-03-21T10:00:00,30,3,5,30.9,112.2
Macau,Macau,2020-03-21T10:00:00,2.0,0,1,22.1,113.5
,India,2020-03-21T10:00:00,4,0,0,21.0,78.0
,China,2020-03-21T10:00:00,99,9,9,,
"King County, WA",US,2020-03-21T10:00:00,5,1,0,47.5,-121.8
,US,2020-03-21T10:00:00,2,0,0,,
""",
    "03-22-2020.csv": """FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key
53033,King,Washington,US,3/22/20 23:45,47.5,-121.8,4,1,0,3,"King, Washington, US"
53061,Snohomish,Washington,US,3/22/20 23:45,48.0,-121.7,4,1,0,3,"Snohomish, Washington, US"
,,Guam,US,3/22/20 23:45,13.4,144.8,1,0,0,1,"Guam, US"
,,,US,3/22/20 23:45,,,7,0,0,7,US
,,Hubei,China,3/22/20 23:45,30.9,112.2,28,3,6,19,"Hubei, China"
,,,India,3/22/20 23:45,21.0,78.0,6,1,0,5,India
""",
    "04-11-2020.csv": """FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key
53033,King,Washington,US,2020-04-11 23:00,47.5,-121.8,15,2,0,13,"King, Washington, US"
""",
    "06-10-2020.csv": """FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Rate,Ratio
,,Kerala,India,2020-06-10 23:00,10.8,76.3,7,1,2,4,"Kerala, India",0.1,14.3
,,Unknown,India,2020-06-10 23:00,,,3,0,0,3,"Unknown, India",,0
,,Hubei,China,2020-06-10 23:00,30.9,112.2,40,4,30,6,"Hubei, China",0.2,10
,,Hong Kong,China,2020-06-10 23:00,22.3,114.2,5,0,1,4,"Hong Kong, China",0.1,0
53033,King,Washington,US,2020-06-10 23:00,47.5,-121.8,500,50,0,450,"King, Washington, US",9.9,10
""",
    "README.md": "# made-up notes that the reader must skip\n",
}
US = {
    "04-12-2020.csv": """Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active
Washington,US,2020-04-12 23:00,47.4,-121.5,20,3,,17
Washington,US,2020-04-12 23:30,47.4,-121.5,20,3,,17
Recovered,US,2020-04-12 23:00,,,0,0,9,
""",
    "02-23-2021.csv": """Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active
Washington,US,2021-02-23 23:00,47.4,-121.5,50,5,,45
""",
    "README.md": "# made-up notes that the reader must skip\n",
}
STATS = """Country,State,Population,Urban Population %,Rural Population %,HDI,GDP-PPP in Billions$
China,All,9000,60,40,0.76,90
China,Hong Kong,700,100,0,0.95,5
China,Hubei,5900,60,40,0.77,11
India,Kerala,3500,70,30,0.78,
US,Washington,800,85,15,0.94,6
US,Texas,2900,85,15,0.91,18
"""

EXPECTED_DAILY = """China,Hong Kong,2020-01-22,0,0,0,0,0,0
China,Hong Kong,2020-06-10,5,0,1,5,0,1
China,Hubei,2020-01-22,10,1,0,10,1,0
China,Hubei,2020-03-21,20,2,5,30,3,5
China,Hubei,2020-03-22,-2,0,1,28,3,6
China,Hubei,2020-06-10,12,1,24,40,4,30
China,Macau,2020-03-21,2,0,1,2,0,1
India,All,2020-03-21,4,0,0,4,0,0
India,All,2020-03-22,2,1,0,6,1,0
India,Kerala,2020-06-10,7,1,2,7,1,2
India,Unknown,2020-06-10,3,0,0,3,0,0
US,All,2020-01-22,1,0,0,1,0,0
US,All,2020-03-21,6,1,0,7,1,0
US,Guam,2020-03-22,1,0,0,1,0,0
US,Recovered,2020-04-12,0,0,9,0,0,9
US,Washington,2020-03-22,8,2,0,8,2,0
US,Washington,2020-04-11,7,0,0,15,2,0
US,Washington,2020-04-12,5,1,0,20,3,0
US,Washington,2021-02-23,30,2,0,50,5,0"""

EXPECTED_PROFILE = {
    "Hong Kong": (5, 0, 1, 700, 100.0, 0.0, 0.95),
    "Hubei": (40, 4, 30, 5900, 60.0, 40.0, 0.77),
    "Kerala": (7, 1, 2, 3500, 70.0, 30.0, 0.78),
    "Macau": (2, 0, 1, None, None, None, None),
    "Washington": (50, 5, 0, 800, 85.0, 15.0, 0.94),
}

EXPECTED_SERIES = """China,2020-01-22,10,1,0
China,2020-03-21,22,2,6
China,2020-03-22,-2,0,1
China,2020-06-10,17,1,25
India,2020-03-21,4,0,0
India,2020-03-22,2,1,0
US,2020-01-22,1,0,0
US,2020-03-21,6,1,0
US,2020-03-22,8,2,0
US,2020-04-11,7,0,0
US,2020-04-12,5,1,0"""


def _parse(block):
    out = []
    for line in block.splitlines():
        c = line.split(",")
        out.append((c[0], c[1], dt.date.fromisoformat(c[2]), *[int(x) for x in c[3:]]))
    return sorted(out)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for feed, files in (("global", GLOBAL), ("us", US)):
        (root / feed).mkdir()
        for name, text in files.items():
            (root / feed / name).write_text(text)
    (root / "stats.csv").write_text(STATS)
    g_files, g_lines = read_report_folder(spark, str(root / "global"), "global")
    u_files, u_lines = read_report_folder(spark, str(root / "us"), "us")
    tables = FeedTables(g_files.unionByName(u_files), g_lines, u_lines, read_attribute_csv(spark, str(root / "stats.csv")))
    daily = daily_with_cumulative(build_panel(tables, DEFAULT), DEFAULT).cache()
    return tables, daily


def test_daily(golden):
    _, daily = golden
    assert sorted(tuple(r) for r in daily.collect()) == _parse(EXPECTED_DAILY)


def test_state_profile(golden):
    tables, daily = golden
    profile = A.state_profile(daily, tables.region_stats, DEFAULT)
    assert {r.state: tuple(r)[1:] for r in profile.collect()} == EXPECTED_PROFILE


def test_country_series(golden):
    _, daily = golden
    got = sorted(tuple(r) for r in A.country_series(daily, DEFAULT).collect())
    want = sorted((c[0], c[1], *c[2:]) for c in [(x[0], x[2], *x[3:]) for x in _parse_series()])
    assert got == want


def _parse_series():
    out = []
    for line in EXPECTED_SERIES.splitlines():
        c = line.split(",")
        out.append((c[0], None, dt.date.fromisoformat(c[1]), *[int(x) for x in c[2:]]))
    return out


def test_correlation_cells(golden):
    tables, daily = golden
    cells = {(r.x, r.y): (r.n, r.r) for r in A.profile_correlation(A.state_profile(daily, tables.region_stats, DEFAULT)).collect()}
    assert len(cells) == 49
    assert cells[("confirmed", "deaths")][0] == 5 and cells[("confirmed", "deaths")][1] == pytest.approx(0.992702, abs=1e-6)
    assert cells[("confirmed", "population")][0] == 4
    assert cells[("confirmed", "population")][1] == pytest.approx(0.152758, abs=1e-6)
    assert cells[("urban_pct", "rural_pct")] == (4, pytest.approx(-1.0, abs=1e-9))
    for (x, y), v in cells.items():
        assert cells[(y, x)] == v


def test_adjacent_difference_and_histogram(golden):
    tables, daily = golden
    adjacent = A.adjacent_difference(A.state_profile(daily, tables.region_stats, DEFAULT))
    rows = {r.state: (r.confirmed, r.population) for r in adjacent.collect()}
    assert rows == {"Hong Kong": (None, None), "Hubei": (35, 5200), "Kerala": (-33, -2400), "Macau": (-5, None), "Washington": (48, None)}
    hist = A.profile_histogram(adjacent, DEFAULT).filter("column = 'confirmed'").collect()
    assert len(hist) == 50
    assert {r.bin: r.n for r in hist if r.n} == {0: 1, 17: 1, 41: 1, 49: 1}
    assert {(r.lo, r.hi) for r in hist} == {(-33.0, 48.0)}


def test_profile_columns_order():
    assert PROFILE_COLUMNS == ("confirmed", "deaths", "recovered", "population", "urban_pct", "rural_pct", "hdi")
