"""Consolidating the two feeds into one cumulative panel.

Three regional sources feed the panel:

* ``global``: the global feed for every country but the detail country, with
  aliases recoded and national rows of some countries given state ``All``;
* ``global_us_early``: the detail country's rows of the global feed, only for
  the early window before its own feed exists, and national (state ``All``)
  up to a cutover date;
* ``us``: the detail country's own feed.

Rows with a null country or state are dropped and counts are summed per
(country, state, date), a missing count adding nothing. The sources are never
re-aggregated with each other: a key supplied by two sources is an error,
because it would make increments ambiguous.

``build_panel`` runs all three sources through a single aggregation: the
tagged lines are unioned and summed once per key, and the same aggregation
checks that each key came from one source. That is one shuffle of
pre-aggregated rows instead of one per source plus a key check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.config import ALL_STATES, MEASURES, PanelConfig
from cumulus.functions.names import canonical_country
from cumulus.operators.increments import cumulative_to_daily
from cumulus.operators.rollup import sum_by_keys
from cumulus.sources.reports import quarantined_lines, report_lines, scan_global_reports, scan_us_reports, valid_counts
from cumulus.sources.tables import FeedTables

KEYS = ("country", "state", "date")


def raw_names_for(countries, aliases) -> list[str]:
    """Raw country names whose canonical name is one of ``countries``."""
    kept = set(countries)
    return sorted({c for c in kept if c not in aliases} | {a for a, t in aliases.items() if t in kept})


def repaired_global_rows(scan: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Global scan rows with canonical countries and filled national states: ``file_path, date, country, state, counts``."""
    country = canonical_country(F.col("country_region"), cfg.country_aliases)
    fill = country.isin(*cfg.fill_null_state_countries) & F.col("province_state").isNull()
    state = F.when(fill, F.lit(ALL_STATES)).otherwise(F.col("province_state"))
    return scan.select("file_path", "date", country.alias("country"), state.alias("state"), *MEASURES)


def tag_global_rows(repaired: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Assign each repaired global row to its source in one projection.

    Rows of other countries go to ``global``; detail-country rows inside the
    early window go to ``global_us_early`` with a national state up to the
    cutover; other detail-country rows are dropped.
    """
    detail = F.col("country").eqNullSafe(cfg.detail_country)
    early = F.col("date").between(F.lit(cfg.detail_early_start), F.lit(cfg.detail_early_end))
    national = detail & (F.col("date") <= F.lit(cfg.detail_national_until))
    source = F.when(~detail, F.lit("global")).when(early, F.lit("global_us_early"))
    state = F.when(national, F.lit(ALL_STATES)).otherwise(F.col("state"))
    tagged = repaired.select("file_path", "date", "country", state.alias("state"), *MEASURES, source.alias("source"))
    return tagged.filter(F.col("source").isNotNull())


def _us_rows(us_scan: DataFrame) -> DataFrame:
    return us_scan.select("file_path", "date", F.col("country_region").alias("country"), F.col("province_state").alias("state"), *MEASURES)


def global_feed_states(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """The global feed summed per (country, state, date) for every country but the detail country."""
    lines = tables.global_reports.filter(~F.col("country_region").eqNullSafe(cfg.detail_country))
    rows = tag_global_rows(repaired_global_rows(scan_global_reports(tables.report_files, lines), cfg), cfg)
    return sum_by_keys(rows.filter(F.col("source") == "global"), KEYS).select(*KEYS, *MEASURES)


def us_early_states(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """Detail-country rows of the global feed for the early window, summed per (country, state, date)."""
    days = (cfg.detail_early_end - cfg.detail_early_start).days
    early = tables.of_dates(cfg.detail_early_start + dt.timedelta(day) for day in range(days + 1))
    lines = early.global_reports.filter(F.col("country_region").isin(*raw_names_for([cfg.detail_country], cfg.country_aliases)))
    rows = tag_global_rows(repaired_global_rows(scan_global_reports(tables.report_files, lines), cfg), cfg)
    return sum_by_keys(rows.filter(F.col("source") == "global_us_early"), KEYS).select(*KEYS, *MEASURES)


def us_feed_states(tables: FeedTables) -> DataFrame:
    """The detail country's own feed summed per (country, state, date); no other repair."""
    scan = scan_us_reports(tables.report_files, tables.us_reports)
    return sum_by_keys(_us_rows(scan), KEYS).select(*KEYS, *MEASURES)


def tagged_source_rows(tables: FeedTables, cfg: PanelConfig, countries=None) -> DataFrame:
    """Unaggregated rows of the three sources with a ``source`` tag, null keys dropped.

    When ``countries`` is given, lines are filtered on their raw country name
    before deduplication, which the Parquet scan can apply.
    """
    glob, us = tables.global_reports, tables.us_reports
    if countries is not None:
        glob = glob.filter(F.col("country_region").isin(*raw_names_for(countries, cfg.country_aliases)))
        us = us.filter(F.col("country_region").isin(*countries))
    glob_rows = tag_global_rows(repaired_global_rows(scan_global_reports(tables.report_files, glob), cfg), cfg)
    us_rows = _us_rows(scan_us_reports(tables.report_files, us)).withColumn("source", F.lit("us"))
    rows = glob_rows.unionByName(us_rows)
    if countries is not None:
        rows = rows.filter(F.col("country").isin(*countries))
    return rows.filter(F.col("country").isNotNull() & F.col("state").isNotNull())


def sorted_lines(tables: FeedTables, cfg: PanelConfig, folder: str) -> tuple[FeedTables, DataFrame]:
    """Read both feeds once and store the lines that the panel needs apart from those with unreadable counts.

    Returns the tables to build the panel from, and the quarantined lines with their file and the reason.
    Both read the copies in ``folder``, the file catalogue included, so a file that lands later
    changes neither.
    """
    spark = tables.report_files.sparkSession
    wanted = {"global_reports": raw_names_for(cfg.countries, cfg.country_aliases), "us_reports": list(cfg.countries)}
    tables.report_files.write.parquet(f"{folder}/report_files")
    kept, aside = {"report_files": spark.read.parquet(f"{folder}/report_files")}, {}
    for name, countries in wanted.items():
        lines = getattr(tables, name).withColumn("valid", valid_counts())
        # One folder for all: a write by values of ``valid`` would sort whole lines in memory first.
        lines.filter(~F.col("valid") | F.col("country_region").isin(countries)).write.parquet(f"{folder}/{name}")
        stored = spark.read.schema(lines.schema).parquet(f"{folder}/{name}")
        kept[name], aside[name] = (stored.filter(F.col("valid") == ok).drop("valid") for ok in (True, False))
    return replace(tables, **kept), quarantined_lines(report_lines(kept["report_files"], **aside))


def count_sums() -> list[Column]:
    """The sum of each count, 0 where all are missing."""
    return [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES]


def splice_sources(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """Bag union of the three sources, each summed on its own, tagged by source, all countries."""
    rows = tagged_source_rows(tables, cfg)
    return rows.groupBy("source", *KEYS).agg(*count_sums()).select("source", *KEYS, *MEASURES)


def panel_key_check(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """Panel keys of the kept countries supplied by more than one source row after splicing."""
    spliced = splice_sources(tables, cfg).filter(F.col("country").isin(*cfg.countries))
    return (
        spliced.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("source")).alias("sources"))
        .filter(F.col("n") > 1)
    )


SOURCES = ("global", "global_us_early", "us")


def build_panel(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """One cumulative row per (country, state, date) of the kept countries.

    Raises, naming the key, when a key is supplied by more than one source.
    The check compares the smallest and largest source code of each key
    within the same hash aggregation that sums the counts.
    """
    rows = tagged_source_rows(tables, cfg, countries=cfg.countries)
    code = F.array_position(F.array(*[F.lit(s) for s in SOURCES]), F.col("source")).cast("tinyint")
    coded = rows.withColumn("_code", code)
    agg = coded.groupBy(*KEYS).agg(*count_sums(), F.min("_code").alias("_first"), F.max("_code").alias("_last"))
    names = F.array(*[F.lit(s) for s in SOURCES])
    clash = F.col("_first") != F.col("_last")
    message = F.concat(
        F.lit("panel key supplied by sources "), F.element_at(names, F.col("_first").cast("int")), F.lit(" and "),
        F.element_at(names, F.col("_last").cast("int")), F.lit(": "),
        F.col("country"), F.lit(" / "), F.col("state"), F.lit(" / "), F.col("date").cast("string"),
    )
    return agg.select(
        *KEYS,
        F.when(clash, F.raise_error(message)).otherwise(F.col(MEASURES[0])).alias(MEASURES[0]),
        *MEASURES[1:],
    )


def daily_with_cumulative(panel: DataFrame, cfg: PanelConfig) -> DataFrame:
    """Daily increments of every panel series beside its cumulative values."""
    return cumulative_to_daily(panel, suffix=cfg.cumulative_suffix)
