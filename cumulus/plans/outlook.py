"""Test positivity, forecasts and regressions on the feeds' state series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import MEASURES, PanelConfig
from cumulus.functions.counts import parse_count
from cumulus.operators.cleaning import drop_names
from cumulus.operators.joins import join_small
from cumulus.sources.catalogue import checked_report_files
from cumulus.sources.tables import FeedTables

HORIZON = 14
LEVEL_DAYS = 7
EFFECT_TERMS = ("population", "urban_pct", "hdi")
EFFECTS_SCHEMA = "measure string, term string, n bigint, coefficient double, std_error double, r2 double"


def weekly_positivity(tables: FeedTables, country: str = "US") -> DataFrame:
    """New cases per new test of each state and week, from the totals of the week's last complete day.

    A day is complete when all of the state's lines can be read and carry both cases and tests. Lines
    repeated within a file count once, with the largest number of tests among them.
    """
    files = checked_report_files(tables.report_files, "us").select("file_path", F.col("report_date").alias("date"))
    lines = tables.us_reports.filter((F.col("country_region") == country) & F.col("province_state").isNotNull())
    counts = [parse_count(F.col(m)) for m in MEASURES]
    readable = counts[0][1] & counts[1][1] & counts[2][1]
    typed = join_small(lines, files, "file_path").select(
        "file_path", "date", F.col("province_state").alias("state"), readable.alias("readable"), "total_test_results",
        *[value.alias(m) for m, (value, _) in zip(MEASURES, counts, strict=True)],
    )
    single = typed.groupBy("file_path", "date", "state", "readable", *MEASURES).agg(F.max("total_test_results").alias("tests"))
    complete = F.every(F.col("readable") & F.col("confirmed").isNotNull() & F.col("tests").isNotNull())
    days = single.groupBy("state", "date").agg(complete.alias("complete"), F.sum("confirmed").alias("confirmed"), F.sum("tests").alias("tests"))
    weeks = (
        days.filter("complete")
        .groupBy("state", F.trunc("date", "week").alias("week_start"))
        .agg(F.max("date").alias("as_of"), *[F.max_by(c, "date").alias(c) for c in ("confirmed", "tests")])
    )
    before = Window.partitionBy("state").orderBy("week_start")
    new = weeks.select("state", "week_start", "as_of", *[(F.col(c) - F.lag(c).over(before)).alias(f"new_{c}") for c in ("confirmed", "tests")])
    return new.withColumn("positivity", F.when(F.col("new_tests") > 0, F.col("new_confirmed") / F.col("new_tests")))


def case_forecast(daily: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Expected new cases per day for the next two weeks, and the same method tried on the last two.

    The forecast is the mean of a series' increments over the week before the period, at least 0: daily
    counts swing with the weekday and with revisions, which a whole week evens out. The trial
    (``part`` 'backtest') uses only rows dated before its period. Series without a row in the week
    before the trial are left out; one that has stopped since keeps its level from then.
    """
    cases = drop_names(daily, "state", cfg.denied_states).select("country", "state", "date", "confirmed")
    last = cases.select(F.max("date").alias("last"))
    recent = cases.crossJoin(F.broadcast(last)).withColumn("ago", F.datediff("last", "date")).filter(F.col("ago") < HORIZON + LEVEL_DAYS)

    def level(least_ago: int):
        mean = F.avg(F.when(F.col("ago").between(least_ago, least_ago + LEVEL_DAYS - 1), F.col("confirmed")))
        return F.when(mean >= 0, mean).when(mean < 0, 0.0)  # null without a row in that week

    seen = F.map_from_entries(F.collect_list(F.struct("date", "confirmed")))  # at most three weeks of days
    series = recent.groupBy("country", "state", "last").agg(level(HORIZON).alias("old"), level(0).alias("new"), seen.alias("seen")).filter("old is not null")
    ahead = series.select("*", F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(HORIZON))).alias("step")).withColumn("date", F.date_add("last", F.col("step")))
    trial = F.col("step") <= 0
    return ahead.select(
        "country", "state", "date",
        F.when(trial, "backtest").otherwise("forecast").alias("part"),
        F.when(trial, F.try_element_at("seen", F.col("date"))).alias("actual"),
        F.when(trial, F.col("old")).otherwise(F.coalesce("new", "old")).alias("predicted"),
    )


def attribute_effects(profile: DataFrame) -> DataFrame:
    """Least-squares effects of population, urban share and development on each measure's state totals.

    Spark sums the products of all columns; only these few sums reach the driver. They are taken about
    the means and in units of the spread, since populations and indices differ by many powers of ten.
    Coefficients are null for under four states or linearly dependent terms.
    """
    columns = [*EFFECT_TERMS, *MEASURES]
    rows = profile.dropna(subset=list(EFFECT_TERMS)).select(*[F.col(c).cast("double").alias(c) for c in columns])
    stats = [f(c).alias(f"{n}_{c}") for c in columns for n, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]
    base = rows.agg(F.count(F.lit(1)).alias("n"), *stats).first()
    n, k = base["n"], len(EFFECT_TERMS)
    spread = {c: (base[f"high_{c}"] or 0.0) - (base[f"low_{c}"] or 0.0) for c in columns}
    solvable = n > k and all(spread[c] > 0 for c in EFFECT_TERMS)
    if solvable:
        scaled = {c: (F.col(c) - base[f"mean_{c}"]) / (spread[c] or 1.0) for c in columns}
        sums = rows.agg(*[F.sum(scaled[a] * scaled[b]) for a in columns for b in columns]).first()
        products = np.array(sums).reshape(len(columns), -1)
        size = np.sqrt(np.diag(products)[:k])
        solvable = np.linalg.eigvalsh(products[:k, :k] / np.outer(size, size))[0] > 1e-12
    if not solvable:
        return rows.sparkSession.createDataFrame([(m, t, n, None, None, None) for m in MEASURES for t in ("constant", *EFFECT_TERMS)], EFFECTS_SCHEMA)
    inverse = np.linalg.inv(products[:k, :k])
    scale = np.array([spread[c] for c in EFFECT_TERMS])
    means = np.array([base[f"mean_{c}"] for c in EFFECT_TERMS]) / scale
    out = []
    for i, measure in enumerate(MEASURES, k):
        slopes = inverse @ products[:k, i]
        residual = max(products[i, i] - slopes @ products[:k, i], 0.0)
        unit, variance = spread[measure] or 1.0, residual / (n - k - 1) if n > k + 1 else None
        factors = np.concatenate([[1 / n + means @ inverse @ means], np.diag(inverse) / scale**2])
        values = np.concatenate([[base[f"mean_{measure}"] - unit * (slopes @ means)], unit * slopes / scale])
        r2 = float(1 - residual / products[i, i]) if spread[measure] > 0 else None
        for term, value, factor in zip(("constant", *EFFECT_TERMS), values, factors, strict=True):
            out.append((measure, term, n, float(value), None if variance is None else float(unit * np.sqrt(variance * factor)), r2))
    return rows.sparkSession.createDataFrame(out, EFFECTS_SCHEMA)
