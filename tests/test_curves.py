"""Suspect days, phases and county repairs on small made-up series, against hand-worked and brute-force results."""

import datetime as dt
import functools
import math

import numpy as np
import pytest

from cumulus.config import DEFAULT
from cumulus.plans import curves

MONDAY = dt.date(2020, 3, 2)


def test_a_wild_day_is_suspect_and_its_neighbours_are_not(spark):
    values = [10, 12, 9, 11, 10, 900, 10, 13, 8, 11, 10]
    rows = [("X", "A", MONDAY + dt.timedelta(i), v, 0, 0) for i, v in enumerate(values)]
    short = [("Y", "B", MONDAY + dt.timedelta(i), v, 0, 0) for i, v in enumerate([1, 1, 900, 1, 1])]
    denied = [("X", "Unknown", MONDAY, 10**6, 0, 0)]
    daily = spark.createDataFrame(rows + short + denied, "country string, state string, date date, confirmed bigint, deaths bigint, recovered bigint")
    found = {tuple(r) for r in curves.suspect_days(daily, DEFAULT).select("level", "country", "state", "date", "measure", "value", "expected", "spread").collect()}
    day = MONDAY + dt.timedelta(5)
    assert found == {("state", "X", "A", day, "confirmed", 900, 10.0, 1.0), ("country", "X", "All", day, "confirmed", 900, 10.0, 1.0)}


def split_cost(x, y):
    """Cost of the cheapest split, found by trying all of them with fitted lines."""

    @functools.cache
    def best(start):
        if start == len(x):
            return 0.0
        options = []
        for end in range(start + 4, len(x) + 1):
            line = np.polyfit(x[start:end], y[start:end], 1)
            options.append(0.5 + float(((np.polyval(line, x[start:end]) - y[start:end]) ** 2).sum()) + best(end))
        return min(options, default=math.inf)

    return best(0)


def test_phases_are_the_cheapest_split(spark):
    rng = np.random.default_rng(5)
    rows, curve = [], {}
    for n in (1, 5, 6, 9, 14, 40):
        level = np.cumsum(np.repeat(rng.normal(0, 0.8, n // 5 + 1), 5)[:n]) + 5
        cases = np.exp(level + rng.normal(0, 0.2, n)).astype(int) - 3
        weeks = np.cumsum(rng.integers(1, 3, n))  # some weeks are missing
        rows += [("X", f"S{n}", MONDAY + dt.timedelta(7 * int(w)), int(c)) for w, c in zip(weeks, cases, strict=True)]
        curve[f"S{n}"] = (weeks[1:-1].astype(float), np.log1p(np.maximum(cases[1:-1], 0)))
    weekly = spark.createDataFrame(rows, "country string, state string, week_start date, confirmed bigint")
    found = {}
    for r in curves.trend_phases(weekly, DEFAULT).orderBy("state", "phase").collect():
        found.setdefault(r.state, []).append(r)
    assert set(found) == {"S6", "S9", "S14", "S40"} and len(found["S40"]) > 1
    for state, phases in found.items():
        x, y = curve[state]
        cost, at = 0.0, 0
        for number, phase in enumerate(phases, 1):
            a, at = at, at + phase.n_weeks
            line = np.polyfit(x[a:at], y[a:at], 1)
            cost += 0.5 + float(((np.polyval(line, x[a:at]) - y[a:at]) ** 2).sum())
            assert phase.phase == number and phase.n_weeks >= 4 and phase.weekly_growth == pytest.approx(line[0])
            assert (phase.start_week, phase.end_week) == tuple(MONDAY + dt.timedelta(7 * int(x[i])) for i in (a, at - 1))
        assert at == len(x) and cost == pytest.approx(split_cost(x, y))
