"""The shape of epidemic curves: days that don't fit their surroundings, and phases of growth and decline."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import ALL_STATES, MEASURES, PanelConfig
from cumulus.operators.cleaning import drop_names

NEAR_DAYS = 7
FEWEST_NEIGHBOURS = 7
MOST_SPREADS = 10
SHORTEST_PHASE = 4
PHASE_COST = 0.5
PHASES_SCHEMA = "country string, state string, phase int, start_week date, end_week date, n_weeks int, weekly_growth double"


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2.0


def suspect_days(daily: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Increments far from those of the days around them, in every state's and every country's series.

    A day is compared with the median of its neighbours, at most ``NEAR_DAYS`` days away. It is suspect
    if it is off by more than ``MOST_SPREADS`` times their median distance from that median: single wild
    values among the neighbours don't move either. Days with few neighbours aren't judged.
    """
    states = drop_names(daily, "state", cfg.denied_states).select("country", "state", "date", *MEASURES)
    countries = states.groupBy("country", F.lit(ALL_STATES).alias("state"), "date").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    series = states.withColumn("level", F.lit("state")).unionByName(countries.withColumn("level", F.lit("country")))
    keys = ["level", "country", "state"]
    # A window holds at most one row a day, so these lists stay short.
    near = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    around = series.withColumn("around", F.collect_list(F.struct("date", *MEASURES)).over(near))
    others = F.filter("around", lambda day: day["date"] != F.col("date"))
    judged = around.withColumn("around", others).filter(F.size("around") >= FEWEST_NEIGHBOURS)
    by_measure = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"around.{m}").alias("near")) for m in MEASURES]))
    expected = judged.select(*keys, "date", by_measure).withColumn("expected", _median(F.col("near")))
    distances = F.transform("near", lambda value: F.abs(value - F.col("expected")))
    spread = expected.withColumn("spread", F.greatest(_median(distances), F.lit(1.0)))
    return spread.filter(F.abs(F.col("value") - F.col("expected")) > MOST_SPREADS * F.col("spread")).drop("near")


def _best_phases(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, slope) of the cheapest split of a curve into straight lines, of all there are.

    The cheapest split of the first ``end`` points is the cheapest of an earlier ``start`` and one more
    line. Sums up to every point give the error of any line at once.
    """
    x, y = x - x.mean(), y - y.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)
    best, before, slopes = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1)
    best[0] = 0
    for end in range(SHORTEST_PHASE, len(x) + 1):
        starts = np.arange(end - SHORTEST_PHASE + 1)
        sx, sy, xx, xy, yy = sums[:, end, None] - sums[:, starts]
        n = end - starts
        slope = (xy - sx * sy / n) / (xx - sx * sx / n)
        error = np.maximum(yy - sy * sy / n - slope * (xy - sx * sy / n), 0)
        cost = best[starts] + PHASE_COST + error
        at = int(cost.argmin())
        best[end], before[end], slopes[end] = cost[at], at, slope[at]
    phases, end = [], len(x)
    while end > 0:
        phases.append((int(before[end]), end, float(slopes[end])))
        end = before[end]
    return phases[::-1]


def _phases_of(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week_start").iloc[1:-1]
    columns = [field.split()[0] for field in PHASES_SCHEMA.split(", ")]
    if len(weeks) < SHORTEST_PHASE:
        return pd.DataFrame(columns=columns)
    days = pd.to_datetime(weeks["week_start"])
    found = _best_phases(((days - days.iloc[0]).dt.days / 7).to_numpy(), np.log1p(weeks["confirmed"].clip(lower=0).to_numpy(float)))
    start, country, state = weeks["week_start"].tolist(), weeks["country"].iloc[0], weeks["state"].iloc[0]
    return pd.DataFrame([(country, state, i, start[a], start[b - 1], b - a, slope) for i, (a, b, slope) in enumerate(found, 1)], columns=columns)


def trend_phases(weekly: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Phases of steady growth or decline of every state's weekly cases, dated from week to week.

    Growth is steady where the logarithm of the cases follows a straight line. Each further phase must
    lower the squared error by ``PHASE_COST``. A series' first and last week may be partial and are left
    out. One task handles one series, which has a row per week.
    """
    weeks = drop_names(weekly, "state", cfg.denied_states).select("country", "state", "week_start", "confirmed")
    return weeks.groupBy("country", "state").applyInPandas(_phases_of, PHASES_SCHEMA)
