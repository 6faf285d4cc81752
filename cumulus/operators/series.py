"""Per-series time-series operators over the panel and the daily table.

Every window here is partitioned by the series key, whose rows are bounded by
the number of report days, so no group grows with the number of report lines.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import ALL_STATES, MEASURES
from cumulus.functions.dates import week_start
from cumulus.operators.increments import SERIES, series_window


def negative_revisions(daily: DataFrame, keys: Sequence[str] = SERIES, suffix: str = "_cumulative") -> DataFrame:
    """Every (series, date, measure) whose increment is negative, with the totals before and after."""
    w = series_window(keys)
    with_before = daily.select(*keys, "date", *[F.col(m) for m in MEASURES], *[F.col(m + suffix) for m in MEASURES],
                               *[F.lag(m + suffix).over(w).alias(f"_before_{m}") for m in MEASURES])
    entries = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("change"), F.col(f"_before_{m}").alias("before"),
                 F.col(m + suffix).alias("after"))
        for m in MEASURES
    ]))
    return (
        with_before.select(*keys, "date", entries.alias("_e"))
        .select(*keys, "date", "_e.measure", "_e.change", "_e.before", "_e.after")
        .filter(F.col("change") < 0)
    )


def revision_summary(daily: DataFrame, keys: Sequence[str] = SERIES, measure: str = "confirmed") -> DataFrame:
    """Per series: rows, number of downward revisions, total removed and the largest one."""
    down = F.col(measure) < 0
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(down, 1)).alias("n_revisions"),
        F.coalesce(-F.sum(F.when(down, F.col(measure))), F.lit(0)).cast("bigint").alias("total_removed"),
        F.coalesce(F.max(F.when(down, -F.col(measure))), F.lit(0)).cast("bigint").alias("largest"),
    )


def rolling_average(daily: DataFrame, days: int = 7, keys: Sequence[str] = SERIES, measures=("confirmed", "deaths")) -> DataFrame:
    """Trailing ``days``-day average by calendar day (missing days count as 0), and rows in the window."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col("date"))).rangeBetween(-(days - 1), 0)
    return daily.select(
        *keys,
        "date",
        *[(F.coalesce(F.sum(m).over(w), F.lit(0)) / float(days)).alias(f"avg_{m}") for m in measures],
        F.count(F.lit(1)).over(w).cast("int").alias("days_covered"),
    )


def weekly_totals(df: DataFrame, keys: Sequence[str], with_days: bool = False) -> DataFrame:
    """Increments summed per key and week starting Monday."""
    aggs = [F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    if with_days:
        aggs.append(F.count(F.lit(1)).cast("int").alias("n_days"))
    return df.groupBy(*keys, week_start(F.col("date")).alias("week_start")).agg(*aggs)


def peak_day(daily: DataFrame, keys: Sequence[str] = SERIES, measure: str = "confirmed") -> DataFrame:
    """Date of each series' largest increment, the earliest date on ties."""
    best = F.max(F.struct(F.col(measure).alias("v"), (-F.unix_date(F.col("date"))).alias("d")))
    return daily.groupBy(*keys).agg(best.alias("_b")).select(
        *keys,
        F.date_from_unix_date(-F.col("_b.d")).alias("peak_date"),
        F.col("_b.v").alias(f"peak_{measure}"),
    )


def reporting_coverage(panel: DataFrame) -> DataFrame:
    """Per country and date: states reporting (``All`` counted) and whether ``All`` is among them."""
    return panel.groupBy("country", "date").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.bool_or(F.col("state") == ALL_STATES).alias("has_all"),
    )


def stale_runs(daily: DataFrame, min_rows: int = 7, keys: Sequence[str] = SERIES, suffix: str = "_cumulative") -> DataFrame:
    """Maximal runs of at least ``min_rows`` consecutive rows whose confirmed increment is 0."""
    w = series_window(keys)
    flat = F.col("confirmed") == 0
    islands = daily.select(
        *keys, "date", flat.alias("_flat"), F.col("confirmed" + suffix).alias("_value"),
        (F.row_number().over(w) - F.row_number().over(Window.partitionBy(*keys, flat).orderBy("date"))).alias("_island"),
    )
    return (
        islands.filter("_flat")
        .groupBy(*keys, "_island")
        .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"), F.count(F.lit(1)).alias("n_rows"),
             F.min("_value").alias("value"))
        .filter(F.col("n_rows") >= min_rows)
        .select(*keys, "run_start", "run_end", "n_rows", "value")
    )


def state_rank_history(panel: DataFrame) -> DataFrame:
    """Daily rank of each state by cumulative confirmed within its country; ties share the lowest rank."""
    states = panel.filter(F.col("state") != ALL_STATES)
    w = Window.partitionBy("country", "date").orderBy(F.col("confirmed").desc())
    return states.select("country", "state", "date", "confirmed", F.rank().over(w).cast("int").alias("rank"))


def doubling_time(panel: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Days since the latest earlier row whose confirmed total was at most half of this row's.

    Totals can be revised down, so the earlier rows are not sorted by value.
    Runs per series with ``applyInPandas`` (a series holds one row per report
    day) in one ordered pass: a stack keeps the earlier rows no later row has
    matched or undercut, their totals increasing, and each row finds its base
    by binary search on the stack. That is O(n log n) per series and never
    pairs a row with all rows before it. Totals pass through pandas as
    float64, exact below 2**53.
    """

    def base_dates(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        dates = pdf["date"].tolist()
        totals = pdf["confirmed"].to_numpy(dtype=float)
        bases: list = [None] * len(pdf)
        stack_totals: list[float] = []
        stack_dates: list = []
        for i, c in enumerate(totals):
            if np.isnan(c):
                continue
            if c > 0:
                k = bisect.bisect_right(stack_totals, np.floor(c / 2))
                if k:
                    bases[i] = stack_dates[k - 1]
            while stack_totals and stack_totals[-1] >= c:
                stack_totals.pop()
                stack_dates.pop()
            stack_totals.append(c)
            stack_dates.append(dates[i])
        pdf["base_date"] = bases
        pdf["confirmed"] = pd.array(pdf["confirmed"], dtype="Int64")
        return pdf

    schema = ", ".join([f"{k} string" for k in keys] + ["date date", "confirmed bigint", "base_date date"])
    based = panel.select(*keys, "date", "confirmed").groupBy(*keys).applyInPandas(base_dates, schema)
    return based.withColumn("doubling_days", F.datediff(F.col("date"), F.col("base_date")).cast("int"))


def growth_rate(panel: DataFrame, days: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    """Least-squares slope of ln(1 + confirmed) over each series' last ``days`` days."""
    last = F.max("date").over(Window.partitionBy(*keys))
    recent = panel.select(*keys, "date", "confirmed", last.alias("last_date"))
    start = F.date_sub(F.col("last_date"), days - 1)
    points = recent.filter(F.col("date") >= start).select(
        *keys, "last_date",
        F.datediff(F.col("date"), start).cast("double").alias("x"),
        F.ln(F.col("confirmed") + 1.0).alias("y"),
    )
    return points.groupBy(*keys, "last_date").agg(
        F.regr_count("y", "x").cast("int").alias("n_points"),
        F.regr_slope("y", "x").alias("_slope"),
        F.var_pop(F.when(F.col("y").isNotNull(), F.col("x"))).alias("_vx"),
    ).select(
        *keys, "last_date", "n_points",
        F.when((F.col("n_points") >= 3) & (F.col("_vx") > 0), F.col("_slope")).alias("slope"),
    )


def monotone_repair(panel: DataFrame, keys: Sequence[str] = SERIES, measure: str = "confirmed") -> DataFrame:
    """Each series' totals replaced by their closest non-decreasing sequence (isotonic regression).

    Runs per series with ``applyInPandas``: a series holds one row per report
    day, and pooling adjacent violators needs the whole ordered sequence. The
    grouped function refers only to pandas and NumPy, so workers need nothing
    of this package.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        means: list[float] = []
        weights: list[int] = []
        for v in pdf[measure].to_numpy(dtype=float):
            means.append(v)
            weights.append(1)
            while len(means) > 1 and means[-2] > means[-1]:
                w = weights[-2] + weights[-1]
                means[-2:] = [(means[-2] * weights[-2] + means[-1] * weights[-1]) / w]
                weights[-2:] = [w]
        pdf["repaired"] = np.repeat(means, weights)
        return pdf

    schema = ", ".join([f"{k} string" for k in keys] + ["date date", f"{measure} bigint", "repaired double"])
    return panel.select(*keys, "date", measure).groupBy(*keys).applyInPandas(fit, schema)


def restart_jumps(panel: DataFrame) -> DataFrame:
    """Where a country moves from a national ``All`` series to states, and the national total then.

    ``switch_date`` is the first date on which a state series of the country
    starts after its ``All`` series started; ``all_last`` is the ``All``
    series' last total on or before that date.
    """
    firsts = panel.groupBy("country", "state").agg(F.min("date").alias("first_date"))
    national = firsts.filter(F.col("state") == ALL_STATES).select("country", F.col("first_date").alias("all_first"))
    states = firsts.filter(F.col("state") != ALL_STATES)
    both = national.join(states.select("country").distinct(), "country")
    switches = (
        states.join(national, "country")
        .filter(F.col("first_date") > F.col("all_first"))
        .groupBy("country")
        .agg(F.min("first_date").alias("switch_date"))
    )
    countries = both.join(switches, "country", "left")
    all_rows = panel.filter(F.col("state") == ALL_STATES).select("country", "date", "confirmed")
    last = (
        all_rows.join(countries.select("country", "switch_date"), "country")
        .filter(F.col("date") <= F.col("switch_date"))
        .groupBy("country")
        .agg(F.max_by("confirmed", "date").alias("all_last"))
    )
    return countries.join(last, "country", "left").select("country", "switch_date", "all_last")


def increment_quantiles(daily: DataFrame, qs=(0.5, 0.9, 0.99), by: str = "country", measure: str = "confirmed") -> DataFrame:
    """Approximate quantiles of increments per group (rank error about 1/10,000), with exact counts."""
    agg = daily.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(measure, list(qs), 10000).alias("_v"),
    )
    cells = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("_v")[i].alias("value")) for i, q in enumerate(qs)])
    return agg.select(by, "n", F.inline(cells)).select(by, "q", "n", F.col("value").cast("bigint"))


def active_cases(daily: DataFrame, keys: Sequence[str] = SERIES, suffix: str = "_cumulative") -> DataFrame:
    """Cases still open per series and day (confirmed less deaths less recovered), and their change.

    The change is taken from the daily increments, so it needs no window and
    the projection runs in the stage that produced ``daily``.
    """
    return daily.select(
        *keys,
        "date",
        (F.col("confirmed" + suffix) - F.col("deaths" + suffix) - F.col("recovered" + suffix)).alias("active"),
        (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active_change"),
    )


def state_share(daily: DataFrame, measure: str = "confirmed") -> DataFrame:
    """Each state's part of its country's daily increment, over the states of the country.

    National (``All``) series are left out. The share is null when the
    country's total for the day is not positive. The window's groups hold one
    row per state of a country and day, whatever the size of the table.
    """
    states = daily.filter(F.col("state") != ALL_STATES)
    total = F.sum(measure).over(Window.partitionBy("country", "date"))
    return states.select(
        "country", "state", "date", F.col(measure), total.cast("bigint").alias(f"country_{measure}")
    ).withColumn(
        "share",
        F.when(F.col(f"country_{measure}") > 0, F.col(measure) / F.col(f"country_{measure}")),
    )
