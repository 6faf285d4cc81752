"""Ready-to-run jobs: each takes a session and the folder holding the feed tables.

The folder holds ``report_files``, ``global_reports``, ``us_reports`` and
``region_stats`` as Parquet. Every job returns a DataFrame; jobs that also
write outputs take an optional ``out_dir`` and otherwise write into a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import DEFAULT, PROFILE_COLUMNS, PanelConfig
from cumulus.operators import increments as I
from cumulus.operators import series as S
from cumulus.operators.stats import correlation_matrix_wide as _wide
from cumulus.plans import analysis as A
from cumulus.plans import audits as U
from cumulus.plans import batch as B
from cumulus.plans import counties as N
from cumulus.plans import curves as V
from cumulus.plans import history as H
from cumulus.plans import merge as M
from cumulus.plans import outlook as O
from cumulus.plans import panel as P
from cumulus.plans import replay as Q
from cumulus.session import fresh_dir
from cumulus.sources import catalogue as C
from cumulus.sources import reports as R
from cumulus.sources import sinks
from cumulus.sources.attributes import scan_attributes as _scan_attributes
from cumulus.sources.tables import FeedTables
from cumulus.streaming import refresh as RS

DAILY_SCHEMA = (
    "country string, state string, date date, confirmed bigint, deaths bigint, recovered bigint, "
    "confirmed_cumulative bigint, deaths_cumulative bigint, recovered_cumulative bigint"
)
PANEL_SCHEMA = "country string, state string, date date, confirmed bigint, deaths bigint, recovered bigint"
WIDE_SCHEMA = "pos int, name string, " + ", ".join(f"{c} double" for c in PROFILE_COLUMNS)
KEYS = ("country", "state", "date")


def _tables(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables.load(spark, data_dir)


def _attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_attributes(_tables(spark, data_dir).region_stats)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


# --- catalogue and scans -------------------------------------------------


def report_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file, whether it is a report file, and the report date its name carries."""
    return C.report_file_dates(_tables(spark, data_dir).report_files)


def layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of each report file recognised from its header; ``ok`` false when none fits."""
    return C.layout_check(_tables(spark, data_dir).report_files)


def layout_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each header width was in use in each feed."""
    return U.layout_drift_summary(_tables(spark, data_dir).report_files)


def missing_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days without a report file in each feed."""
    return U.missing_report_dates(_tables(spark, data_dir).report_files)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that landed late, and how many later-dated files overtook them."""
    return U.late_file_report(_tables(spark, data_dir).report_files)


def feed_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month: files, median and worst landing delay in hours, and late files."""
    return U.feed_landing_delay(_tables(spark, data_dir).report_files)


def scan_global_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed global-feed lines stamped with their report date, repeats within a file removed."""
    t = _tables(spark, data_dir)
    return R.scan_global_reports(t.report_files, t.global_reports)


def scan_us_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-feed state, country and counts stamped with the report date, repeats within a file removed."""
    t = _tables(spark, data_dir)
    return R.scan_us_reports(t.report_files, t.us_reports)


def scan_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional attribute table with declared types, unchanged."""
    return _attributes(spark, data_dir)


def count_token_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid count tokens per file and column; the quarantined lines are written with file and reason."""
    t = _tables(spark, data_dir)
    lines = R.report_lines(t.report_files, t.global_reports, t.us_reports)
    sinks.write_parquet(R.quarantined_lines(lines), _out(spark, out_dir, "quarantine"))
    return R.count_token_validation(lines)


def duplicate_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file: lines read, valid, kept and dropped as repeats."""
    return U.duplicate_row_stats(_tables(spark, data_dir))


def alias_audit(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Raw country names, their canonical country, and where they occur."""
    return U.alias_audit(scan_global_reports(spark, data_dir), cfg)


def last_update_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed-format update texts of both feeds parsed into timestamps."""
    return U.last_update_normalized(_tables(spark, data_dir))


def stale_unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per global report file, lines whose update time is unreadable or over a day old."""
    return U.stale_unit_rows(_tables(spark, data_dir))


def approx_units_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting units per global report file."""
    return U.approx_units_per_day(_tables(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """State names spelled several ways that differ only by case or surrounding white space."""
    return U.name_variants(_tables(spark, data_dir), cfg)


def attribute_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows outside their ranges or inconsistent, one row per broken rule."""
    return U.attribute_validation(_attributes(spark, data_dir))


# --- consolidation -------------------------------------------------------


def global_feed_states(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Global feed per (country, state, date) for every country but the US, keys repaired."""
    return P.global_feed_states(_tables(spark, data_dir), cfg)


def us_early_states(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """US rows of the global feed before the US feed starts, national through the cutover."""
    return P.us_early_states(_tables(spark, data_dir), cfg)


def us_feed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US feed summed per (country, state, date)."""
    return P.us_feed_states(_tables(spark, data_dir))


def splice_sources(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The three regional sources as one tagged bag of state rows."""
    return P.splice_sources(_tables(spark, data_dir), cfg)


def panel_key_check(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Panel keys supplied by more than one source, which would make increments ambiguous."""
    return P.panel_key_check(_tables(spark, data_dir), cfg)


def build_panel(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """The cumulative panel: one row per kept country, state and report date.

    Lines with unreadable counts are written, whole, to ``quarantine`` in ``out_dir``, from the same read.
    """
    out = _out(spark, out_dir, "panel")
    tables, quarantine = P.sorted_lines(_tables(spark, data_dir), cfg, fresh_dir(spark, "lines"))
    sinks.write_parquet(quarantine, f"{out}/quarantine")
    return P.build_panel(tables, cfg)


def _panel(spark: SparkSession, data_dir: str, cfg: PanelConfig) -> DataFrame:
    return P.build_panel(_tables(spark, data_dir), cfg)


def daily_with_cumulative(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily increments of every panel series beside the cumulative values."""
    return P.daily_with_cumulative(_panel(spark, data_dir, cfg), cfg)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-feed state totals against the global feed's US rows for the same dates."""
    t = _tables(spark, data_dir)
    return U.feed_reconciliation(t, P.us_feed_states(t))


def county_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments of every county series of the global feed."""
    return U.county_daily_increments(_tables(spark, data_dir))


def county_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty counties with the most new cases in the last seven days of the global feed."""
    return U.county_hotspots(county_daily_increments(spark, data_dir))


def county_state_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """US county sums against the state-level rows of the same file, from raw report lines."""
    return N.county_state_gap(FeedTables.from_lines(spark, data_dir))


def regional_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases of the last week in and within 100 km of each county."""
    return N.regional_hotspots(_tables(spark, data_dir))


def county_dropout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """US state totals in which counties keep their last known counts on days they are missing."""
    return N.county_dropout_repair(_tables(spark, data_dir))


def incidence_by_county_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths per 100,000 people in small and large US counties."""
    return N.incidence_by_county_size(_tables(spark, data_dir))


def us_test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of new tests that were positive, per US state."""
    return O.weekly_positivity(_tables(spark, data_dir))


# --- series views of the panel -------------------------------------------


def first_observations(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """When each series began reporting, its opening totals, last date and row count."""
    return I.first_observations(_panel(spark, data_dir, cfg)).select(
        "country", "state", "first_date", "last_date", "n_rows", "confirmed", "deaths", "recovered"
    )


def previous_snapshot(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Each panel row paired with the previous row of its series."""
    return I.previous_snapshot(_panel(spark, data_dir, cfg))


def latest_status(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Current totals of every series as of its latest report."""
    return I.latest_status(_panel(spark, data_dir, cfg))


def gap_filled_daily(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Every calendar day of each series, totals carried forward over gaps."""
    return I.gap_filled_daily(_panel(spark, data_dir, cfg), suffix=cfg.cumulative_suffix)


def reporting_coverage(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """States reporting per country and date."""
    return S.reporting_coverage(_panel(spark, data_dir, cfg))


def state_rank_history(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily rank of each state by cumulative confirmed within its country."""
    return S.state_rank_history(_panel(spark, data_dir, cfg))


def doubling_time(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Days each series took to double its confirmed total, per row."""
    return S.doubling_time(_panel(spark, data_dir, cfg))


def growth_rate_14d(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Exponential growth rate of each series over its last fourteen days."""
    return S.growth_rate(_panel(spark, data_dir, cfg), 14)


def monotone_cumulative_repair(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Each series' confirmed totals repaired into the closest non-decreasing sequence."""
    return S.monotone_repair(_panel(spark, data_dir, cfg))


def series_restart_jumps(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Where countries switch from national to state reporting, and the total counted twice."""
    return S.restart_jumps(_panel(spark, data_dir, cfg))


def country_level_daily(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily increments of national totals, without switch-over double counting."""
    return A.country_level_daily(_panel(spark, data_dir, cfg), cfg)


def negative_revisions(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Every day a series' cumulative count went down."""
    return S.negative_revisions(daily_with_cumulative(spark, data_dir, cfg), suffix=cfg.cumulative_suffix)


def revision_summary_by_state(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """How often and by how much each series revised its confirmed total downward."""
    return S.revision_summary(daily_with_cumulative(spark, data_dir, cfg))


def rolling_7day_average(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Seven-day trailing average of new cases and deaths per series."""
    return S.rolling_average(daily_with_cumulative(spark, data_dir, cfg), 7)


def weekly_state_totals(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Weekly increments per series, weeks starting Monday."""
    return S.weekly_totals(daily_with_cumulative(spark, data_dir, cfg), ("country", "state"), with_days=True)


def trend_phases(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Phases of steady growth or decline of every state's weekly cases."""
    return V.trend_phases(weekly_state_totals(spark, data_dir, cfg), cfg)


def suspect_days(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily values that don't fit the days around them, per state and per country."""
    return V.suspect_days(daily_with_cumulative(spark, data_dir, cfg), cfg)


def peak_day_per_state(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The day of each series' largest daily increase in cases."""
    return S.peak_day(daily_with_cumulative(spark, data_dir, cfg))


def stale_series(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Runs of at least seven rows over which a series' confirmed total did not change."""
    return S.stale_runs(daily_with_cumulative(spark, data_dir, cfg), 7, suffix=cfg.cumulative_suffix)


def active_cases(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Open cases (confirmed less deaths less recovered) per series and day, with the daily change."""
    return S.active_cases(daily_with_cumulative(spark, data_dir, cfg), suffix=cfg.cumulative_suffix)


def state_share_of_country(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Each state's share of its country's new cases per day."""
    return S.state_share(daily_with_cumulative(spark, data_dir, cfg))


def approx_increment_quantiles(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per country."""
    return S.increment_quantiles(daily_with_cumulative(spark, data_dir, cfg))


# --- analyses ------------------------------------------------------------


def state_profile(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Total cases per state name over the whole span, joined with the state's attributes."""
    return A.state_profile(daily_with_cumulative(spark, data_dir, cfg), _attributes(spark, data_dir), cfg)


def state_totals_by_country(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """State totals keyed by (country, state), attributes joined on both."""
    return A.state_totals_by_country(daily_with_cumulative(spark, data_dir, cfg), _attributes(spark, data_dir), cfg)


def country_series(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Daily new counts per kept country, cleaned of known bad points."""
    return A.country_series(daily_with_cumulative(spark, data_dir, cfg), cfg)


def weekly_country_totals(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Weekly new counts per country from the cleaned country series."""
    return S.weekly_totals(country_series(spark, data_dir, cfg), ("country",))


def deaths_by_country(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Total deaths, cases and recoveries per country from its state totals."""
    return A.deaths_by_country(daily_with_cumulative(spark, data_dir, cfg), cfg)


def urban_rural_split(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Estimated urban and rural cases and deaths per country."""
    return A.urban_rural_split(daily_with_cumulative(spark, data_dir, cfg), _attributes(spark, data_dir), cfg)


def per_capita_rates(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Cases and deaths per 100,000 people and deaths per case, per state."""
    return A.per_capita_rates(state_totals_by_country(spark, data_dir, cfg))


def top_states_by_confirmed(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Ten states with the most confirmed cases in each kept country."""
    return A.top_states_by_confirmed(state_totals_by_country(spark, data_dir, cfg))


def attribute_coverage(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Reported states without attributes and attribute rows without reports."""
    return U.attribute_coverage(state_totals_by_country(spark, data_dir, cfg), _attributes(spark, data_dir))


def state_name_collisions(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """State names used in more than one country."""
    return U.state_name_collisions(_panel(spark, data_dir, cfg), _attributes(spark, data_dir))


def correlation_cells(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Pearson correlation of every pair of state-profile columns, as heatmap cells."""
    return A.profile_correlation(state_profile(spark, data_dir, cfg))


def correlation_matrix_wide(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """The correlation matrix as a labelled square table, written as one CSV file and read back."""
    path = _out(spark, out_dir, "correlation_matrix")
    sinks.write_single_csv(_wide(correlation_cells(spark, data_dir, cfg), PROFILE_COLUMNS).orderBy("pos"), path)
    return sinks.read_csv_folder(spark, path, WIDE_SCHEMA)


def correlation_by_country(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Correlation cells of state totals and attributes within each kept country."""
    return A.profile_correlation(state_totals_by_country(spark, data_dir, cfg), by=("country",))


def adjacent_difference(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Differences between alphabetically adjacent states in every profile column."""
    return A.adjacent_difference(state_profile(spark, data_dir, cfg))


def difference_histogram(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Fifty equal-width bins per column of the adjacent differences."""
    return A.profile_histogram(adjacent_difference(spark, data_dir, cfg), cfg)


def value_histogram(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Fifty equal-width bins per state-profile column of the values themselves."""
    return A.profile_histogram(state_profile(spark, data_dir, cfg), cfg)


def attribute_effects(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """How population, urban share and development together explain state totals."""
    return O.attribute_effects(state_profile(spark, data_dir, cfg))


def case_forecast(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Expected new cases per state for the next two weeks, with a trial on the last two."""
    return O.case_forecast(daily_with_cumulative(spark, data_dir, cfg), cfg)


# --- exports -------------------------------------------------------------


def export_summary(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Write the daily table as a sorted CSV folder with header; return the rows read back."""
    path = _out(spark, out_dir, "summary")
    sinks.write_csv_folder(daily_with_cumulative(spark, data_dir, cfg), path, KEYS)
    return sinks.read_csv_folder(spark, path, DAILY_SCHEMA)


def write_partitioned_by_country(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Write the daily table as Parquet with one folder per country; return the rows read back."""
    path = _out(spark, out_dir, "daily_by_country")
    sinks.write_parquet(daily_with_cumulative(spark, data_dir, cfg), path, ["country"])
    columns = [f.split()[0] for f in DAILY_SCHEMA.split(", ")]
    return sinks.read_parquet(spark, path, DAILY_SCHEMA).select(*columns)


# --- whole runs, merges and streams --------------------------------------


def end_to_end(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """The whole batch for the kept countries; returns the daily table sorted by key."""
    return B.run_batch(spark, _tables(spark, data_dir), cfg, _out(spark, out_dir, "batch"))


def daily_from_csv_folders(
    spark: SparkSession, global_folder: str, us_folder: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """The daily table straight from two folders of daily report CSV files.

    The folders are read once and stored in ``out_dir`` as the tables that every other job takes.
    Lines with unreadable counts are written, whole, to ``quarantine`` there.
    """
    out = _out(spark, out_dir, "landed")
    t = FeedTables.from_folders(spark, global_folder, us_folder).stored(out)
    sinks.write_parquet(R.quarantined_lines(R.report_lines(t.report_files, t.global_reports, t.us_reports)), f"{out}/quarantine")
    return daily_with_cumulative(spark, out, cfg)


def quarantine_replay(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Store the panel of raw report lines, put repairable quarantined lines back, return the changed rows."""
    root = _out(spark, out_dir, "replay")
    t = FeedTables.from_lines(spark, data_dir).stored(f"{root}/lines")
    Q.write_stores(t, cfg, root)
    return Q.replay_quarantine(spark, t, cfg, root)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a fresh download, held as raw text in ``report_lines``, changes against the feed tables loaded earlier."""
    return H.release_changes(_tables(spark, data_dir), FeedTables.from_lines(spark, data_dir))


def daily_history(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Store every version of the daily table's rows with the period in which each was known; return them all."""
    path = _out(spark, out_dir, "daily_history")
    sinks.write_parquet(H.daily_history(_tables(spark, data_dir), cfg), path)
    return spark.read.parquet(path)


def daily_known_at(spark: SparkSession, history_dir: str, moment: dt.datetime) -> DataFrame:
    """The daily table as it was known at ``moment``, from the folder that ``daily_history`` wrote."""
    return H.known_at(spark.read.parquet(history_dir), moment)


MERGE_CUTOFF = dt.datetime(2020, 12, 1)


def upsert_panel_merge(
    spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None, cutoff: dt.datetime = MERGE_CUTOFF
) -> DataFrame:
    """Store the panel of files landed before ``cutoff``, merge the later files into it, return the result."""
    t = _tables(spark, data_dir)
    path = _out(spark, out_dir, "panel_store")
    landed_before = F.col("published_at") < F.lit(cutoff)
    M.write_panel(spark, t, cfg, path, landed_before)
    M.merge_files(spark, t, cfg, path, t.report_files.filter(~landed_before))
    return M.read_panel(spark, path)


def refresh_from_landing(
    spark: SparkSession, data_dir: str, landing_dir: str, cfg: PanelConfig = DEFAULT, out_dir: str | None = None,
    files_per_batch: int = 200,
) -> RS.RefreshStore:
    """Fold every announcement in ``landing_dir`` into stored tables; returns where they are.

    The line tables are read from ``data_dir``. Rerunning with the same
    ``out_dir`` resumes from the stream's checkpoint.
    """
    where = RS.RefreshStore(_out(spark, out_dir, "refresh"))
    query = RS.start_refresh(spark, landing_dir, _tables(spark, data_dir), cfg, where, files_per_batch)
    query.awaitTermination()
    return where
