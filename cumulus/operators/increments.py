"""Running totals to daily increments, and other per-series row pairings.

A series is one key (for example country and state) and its rows ordered by
date. "Previous" always means the previous row of the series, not the previous
calendar day: gaps are not filled, and the first row's increment is its whole
cumulative value. Downward revisions give negative increments, never clamped.

Each operator here is one window over the series key. The series key is
coarser than the grain of the rows, so the window shuffles one row per series
and date, never raw report lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cumulus.config import MEASURES

SERIES = ("country", "state")


def series_window(keys: Sequence[str] = SERIES, order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def cumulative_to_daily(
    df: DataFrame,
    keys: Sequence[str] = SERIES,
    order: str = "date",
    measures: Sequence[str] = MEASURES,
    suffix: str = "_cumulative",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Increments beside the cumulative values: ``m = m - previous m`` (0 before the first row).

    Columns named in ``carried`` are kept.
    """
    w = series_window(keys, order)
    return df.select(
        *keys,
        order,
        *[(F.col(m) - F.lag(m, 1, 0).over(w)).alias(m) for m in measures],
        *[F.col(m).alias(m + suffix) for m in measures],
        *carried,
    )


def previous_snapshot(df: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Each row with the date and counts of the previous row of its series (null for the first)."""
    w = series_window(keys)
    prev_date = F.lag("date").over(w)
    return df.select(
        *keys,
        "date",
        prev_date.alias("prev_date"),
        F.datediff(F.col("date"), prev_date).alias("gap_days"),
        *[F.lag(m).over(w).alias(f"prev_{m}") for m in measures],
    )


def first_observations(df: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per series: first and last date, row count, and the counts on the first date."""
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.min_by(m, "date").alias(m) for m in measures],
    )


def latest_status(df: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per series: latest date, its counts, and days behind the latest date of any series."""
    latest_any = df.select(F.max("date")).scalar()
    per_series = df.groupBy(*keys).agg(F.max("date").alias("as_of"), *[F.max_by(m, "date").alias(m) for m in measures])
    return per_series.select(
        *keys,
        "as_of",
        F.datediff(latest_any, F.col("as_of")).alias("days_since"),
        *measures,
    )


def gap_filled_daily(
    df: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES, suffix: str = "_cumulative"
) -> DataFrame:
    """One row per calendar day from a series' first to last report, totals carried over gaps.

    Each report row is expanded to the days up to the next report of its
    series, so no join against a calendar is needed. A filled day's
    increment is 0; a reported day's increment is its total minus the
    previous report's total.
    """
    w = series_window(keys)
    paired = df.select(
        *keys,
        "date",
        F.lead("date").over(w).alias("_next"),
        *[(F.col(m) - F.lag(m, 1, 0).over(w)).alias(f"_inc_{m}") for m in measures],
        *measures,
    )
    spans = paired.select(
        "*",
        F.explode(F.sequence(F.col("date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date")))).alias("_day"),
    )
    filled = F.col("_day") != F.col("date")
    return spans.select(
        *keys,
        F.col("_day").alias("date"),
        filled.alias("filled"),
        *[F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col(f"_inc_{m}")).alias(m) for m in measures],
        *[F.col(m).alias(m + suffix) for m in measures],
    )
