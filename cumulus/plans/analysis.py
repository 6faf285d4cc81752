"""Analyses of the daily table: state profiles, country series and their statistics.

State totals are sums of daily increments, which equal each series' last
cumulative value. The standard profile groups and joins on the state name
alone, as the original report does, so equal names in two countries merge;
the ``*_by_country`` variants key on (country, state) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import ALL_STATES, MEASURES, PROFILE_ATTRIBUTES, PROFILE_COLUMNS, PanelConfig
from cumulus.operators.cleaning import drop_names, drop_points
from cumulus.operators.increments import cumulative_to_daily
from cumulus.operators.joins import join_small
from cumulus.operators.ordering import ordered_lag
from cumulus.operators.stats import correlation_cells, histogram

PROFILE_ORDER_NULLS_FIRST = ("population", "urban_pct", "rural_pct", "hdi")


def _sum_increments(daily: DataFrame, keys) -> DataFrame:
    return daily.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def state_attributes(attributes: DataFrame) -> DataFrame:
    """Attribute rows of states, national ``All`` rows removed."""
    return attributes.filter(F.col("state") != ALL_STATES)


def state_totals(daily: DataFrame, cfg: PanelConfig, keys=("state",)) -> DataFrame:
    """Increments summed per ``keys`` over all dates, denied names and ``All`` removed."""
    kept = drop_names(daily, "state", cfg.denied_states)
    return drop_names(_sum_increments(kept, keys), "state", [ALL_STATES])


def state_profile(daily: DataFrame, attributes: DataFrame, cfg: PanelConfig) -> DataFrame:
    """State totals left-joined to attributes on the state name alone.

    A state without an attribute row gets null attributes; a state with several
    gets one row per attribute row.
    """
    totals = state_totals(daily, cfg)
    attrs = state_attributes(attributes).select("state", *PROFILE_ATTRIBUTES)
    return join_small(totals, attrs, "state", "left").select("state", *MEASURES, *PROFILE_ATTRIBUTES)


def state_totals_by_country(daily: DataFrame, attributes: DataFrame, cfg: PanelConfig) -> DataFrame:
    """State totals keyed by (country, state), attributes joined on both keys."""
    totals = state_totals(daily, cfg, ("country", "state"))
    attrs = state_attributes(attributes).dropDuplicates(["country", "state"]).select(
        "country", "state", *PROFILE_ATTRIBUTES, "gdp_ppp_bn"
    )
    return join_small(totals, attrs, ["country", "state"], "left").select(
        "country", "state", *MEASURES, *PROFILE_ATTRIBUTES, "gdp_ppp_bn"
    )


def country_series(daily: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Daily increments per (country, date), denied names dropped and known bad points removed.

    ``All`` series stay, so a country switching from national to state
    reporting double-counts its earlier total on the switch date.
    """
    kept = drop_names(daily, "state", cfg.denied_states)
    return drop_points(_sum_increments(kept, ("country", "date")), cfg.bad_points).select("country", "date", *MEASURES)


def deaths_by_country(daily: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Totals per country summed from its state totals (``All`` excluded), with the number of states."""
    totals = state_totals(daily, cfg, ("country", "state"))
    return totals.groupBy("country").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_states")
    )


def urban_rural_split(daily: DataFrame, attributes: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Estimated urban and rural cases and deaths per country from population shares."""
    totals = state_totals(daily, cfg, ("country", "state"))
    attrs = state_attributes(attributes).dropDuplicates(["country", "state"]).select("country", "state", "urban_pct", "rural_pct")
    joined = join_small(totals, attrs, ["country", "state"], "inner")
    areas = F.explode(
        F.array(
            F.struct(F.lit("urban").alias("area"), (F.col("urban_pct") / 100).alias("share")),
            F.struct(F.lit("rural").alias("area"), (F.col("rural_pct") / 100).alias("share")),
        )
    )
    shares = joined.select("country", "confirmed", "deaths", areas.alias("_a")).select(
        "country", "confirmed", "deaths", "_a.area", "_a.share"
    )
    return (
        shares.filter(F.col("share").isNotNull())
        .groupBy("country", "area")
        .agg(
            F.sum(F.col("confirmed") * F.col("share")).alias("confirmed"),
            F.sum(F.col("deaths") * F.col("share")).alias("deaths"),
            F.count(F.lit(1)).alias("n_states"),
        )
    )


def per_capita_rates(by_country: DataFrame) -> DataFrame:
    """Cases and deaths per 100,000 people and deaths per case, for states with a population."""
    return by_country.filter(F.col("population") > 0).select(
        "country",
        "state",
        (F.col("confirmed") * 100000.0 / F.col("population")).alias("confirmed_per_100k"),
        (F.col("deaths") * 100000.0 / F.col("population")).alias("deaths_per_100k"),
        F.when(F.col("confirmed") > 0, F.col("deaths") / F.col("confirmed")).cast("double").alias("fatality"),
    )


def top_states_by_confirmed(by_country: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with most confirmed cases per country, ties by state name."""
    w = Window.partitionBy("country").orderBy(F.col("confirmed").desc(), F.col("state").asc())
    ranked = by_country.select("country", "state", "confirmed", "deaths", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select("country", F.col("rank").cast("int"), "state", "confirmed", "deaths")


def profile_correlation(profile: DataFrame, by=()) -> DataFrame:
    """Correlation cells over the seven profile columns."""
    return correlation_cells(profile, PROFILE_COLUMNS, by)


def adjacent_difference(profile: DataFrame) -> DataFrame:
    """Each profile column minus its value in the previous state, in state-name order.

    Rows of equal state are ordered by the attributes, nulls first. ``pos`` is
    the row's position; differences are null on the first row and next to a
    null.
    """
    order = [F.col("state").asc()] + [F.col(c).asc_nulls_first() for c in PROFILE_ORDER_NULLS_FIRST]
    lagged = ordered_lag(profile, order, PROFILE_COLUMNS)
    return lagged.select(
        "pos",
        "state",
        *[(F.col(c) - F.col(f"prev_{c}")).alias(c) for c in PROFILE_COLUMNS],
    )


def profile_histogram(df: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Equal-width histograms of the seven profile columns."""
    return histogram(df, PROFILE_COLUMNS, cfg.histogram_bins)


def country_level_daily(panel: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Increments of national totals: states (``All`` included) summed per date before differencing."""
    kept = drop_names(panel, "state", cfg.denied_states)
    totals = kept.groupBy("country", "date").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    return cumulative_to_daily(totals, keys=("country",), suffix=cfg.cumulative_suffix)
