"""Checks and monitoring reports over the landed feeds and the attribute table.

These never drop rows from the consolidation; they describe what the scans
keep, repair or reject so that feed problems can be found and fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import ALL_STATES, MEASURES, PanelConfig
from cumulus.functions.counts import parse_count
from cumulus.functions.dates import is_report_file, parse_last_update, report_date_from_path
from cumulus.functions.names import canonical_country, normalized_name
from cumulus.operators.increments import cumulative_to_daily
from cumulus.operators.joins import join_small
from cumulus.operators.rollup import sum_by_keys
from cumulus.sources.catalogue import BOM, header_width, layout_check
from cumulus.sources.reports import scan_global_reports, scan_us_reports
from cumulus.sources.tables import FeedTables


def alias_audit(scan: DataFrame, cfg: PanelConfig) -> DataFrame:
    """How each raw country name maps to a canonical country, with row, file and date counts."""
    return scan.groupBy("country_region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_path").alias("files"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "country_region",
        canonical_country(F.col("country_region"), cfg.country_aliases).alias("canonical"),
        "rows", "files", "first_date", "last_date",
    )


def z(c: str):
    """A count column with 0 in place of null."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def duplicate_row_stats(tables: FeedTables) -> DataFrame:
    """Per report file: lines read, lines with valid counts, lines kept after deduplication, repeats dropped."""
    files = tables.report_files.filter(is_report_file(F.col("file_path"))).select("file_path", "feed")
    valid = F.lit(True)
    for m in MEASURES:
        valid = valid & parse_count(F.col(m))[1]
    raw = (
        tables.global_reports.select("file_path", valid.alias("_ok"))
        .unionByName(tables.us_reports.select("file_path", valid.alias("_ok")))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_ok"), 1)).alias("valid"))
    )
    kept = (
        scan_global_reports(tables.report_files, tables.global_reports).select("file_path")
        .unionByName(scan_us_reports(tables.report_files, tables.us_reports).select("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    joined = files.join(raw, "file_path", "left").join(kept, "file_path", "left")
    return joined.select("file_path", "feed", z("lines").alias("lines"), z("valid").alias("valid"),
                         z("kept").alias("kept"), (z("valid") - z("kept")).alias("dropped"))


def name_variants(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """State names of one country spelled several ways that differ only by case or surrounding white space."""
    glob = scan_global_reports(tables.report_files, tables.global_reports)
    us = scan_us_reports(tables.report_files, tables.us_reports)
    names = glob.select("country_region", "province_state").unionByName(us.select("country_region", "province_state"))
    named = names.select(
        canonical_country(F.col("country_region"), cfg.country_aliases).alias("country"),
        F.col("province_state").alias("state"),
    ).filter(F.col("country").isNotNull() & F.col("state").isNotNull())
    per_spelling = named.groupBy("country", "state").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_spelling.groupBy("country", normalized_name(F.col("state")).alias("norm"))
        .agg(F.array_sort(F.collect_list("state")).alias("spellings"), F.sum("rows").alias("rows"))
        .filter(F.size("spellings") > 1)
        .select("country", "norm", "spellings", F.col("rows").cast("bigint"))
    )


def attribute_coverage(by_country: DataFrame, attributes: DataFrame) -> DataFrame:
    """Full match of reported (country, state) keys against attribute rows, ``All`` excluded."""
    facts = by_country.select("country", "state").distinct().withColumn("has_facts", F.lit(True))
    attrs = (
        attributes.filter(F.col("state") != ALL_STATES).select("country", "state").distinct()
        .withColumn("has_attributes", F.lit(True))
    )
    return facts.join(attrs, ["country", "state"], "full").select(
        "country", "state",
        F.coalesce("has_facts", F.lit(False)).alias("has_facts"),
        F.coalesce("has_attributes", F.lit(False)).alias("has_attributes"),
    )


def state_name_collisions(panel: DataFrame, attributes: DataFrame) -> DataFrame:
    """State names used in more than one country across the panel and the attribute table."""
    names = panel.select("state", "country").unionByName(attributes.select("state", "country"))
    per_pair = names.filter(F.col("state") != ALL_STATES).distinct()
    return (
        per_pair.groupBy("state")
        .agg(F.array_sort(F.collect_list("country")).alias("countries"))
        .filter(F.size("countries") > 1)
    )


def attribute_validation(attributes: DataFrame) -> DataFrame:
    """Attribute rows breaking a range or consistency rule, one row per (country, state, rule)."""
    copies = F.count(F.lit(1)).over(Window.partitionBy("country", "state"))
    pop, urban, rural, hdi = (F.col(c) for c in ("population", "urban_pct", "rural_pct", "hdi"))
    rules = [
        ("population", pop.isNull() | (pop <= 0)),
        ("urban_range", urban.isNull() | (urban < 0) | (urban > 100)),
        ("share_sum", urban.isNull() | rural.isNull() | (F.abs(urban + rural - 100) > 0.01)),
        ("hdi_range", hdi.isNull() | (hdi < 0) | (hdi > 1)),
        ("duplicate", F.col("_copies") > 1),
    ]
    flagged = attributes.select("*", copies.alias("_copies")).select(
        "country", "state",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])).alias("rule"),
    )
    return flagged.filter(F.col("rule").isNotNull()).distinct()


def feed_reconciliation(tables: FeedTables, us_states: DataFrame, since: str = "2020-04-12", country: str = "US") -> DataFrame:
    """US-feed state totals against the global feed's rows of the same country and dates."""
    glob_lines = tables.global_reports.filter(F.col("country_region") == country)
    scan = scan_global_reports(tables.report_files, glob_lines)
    glob = sum_by_keys(
        scan.filter(F.col("date") >= F.lit(since)).select(F.col("province_state").alias("state"), "date", *MEASURES),
        ("state", "date"), ("confirmed", "deaths"),
    ).select("state", "date", F.col("confirmed").alias("global_confirmed"), F.col("deaths").alias("global_deaths"))
    us = us_states.filter((F.col("country") == country) & (F.col("date") >= F.lit(since))).select(
        "state", "date", F.col("confirmed").alias("us_confirmed"), F.col("deaths").alias("us_deaths")
    )
    both = glob.join(us, ["state", "date"], "full")
    return both.select(
        "state", "date",
        "global_confirmed", "us_confirmed", (F.col("us_confirmed") - F.col("global_confirmed")).alias("diff_confirmed"),
        "global_deaths", "us_deaths", (F.col("us_deaths") - F.col("global_deaths")).alias("diff_deaths"),
    )


def last_update_normalized(tables: FeedTables) -> DataFrame:
    """Each distinct update text per feed, parsed to a timestamp, with the lines carrying it."""
    files = tables.report_files.filter(is_report_file(F.col("file_path"))).select("file_path", "feed")
    lines = (
        join_small(tables.global_reports.select("file_path", "last_update"), files.filter(F.col("feed") == "global"), "file_path")
        .unionByName(join_small(tables.us_reports.select("file_path", "last_update"), files.filter(F.col("feed") == "us"), "file_path"))
        .filter(F.col("last_update").isNotNull())
    )
    counted = lines.groupBy("feed", "last_update").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("feed", "last_update", parse_last_update(F.col("last_update")).alias("ts"), "n")


def stale_unit_rows(tables: FeedTables) -> DataFrame:
    """Per global report file: lines, lines with no readable update time, lines updated over a day early."""
    files = (
        tables.report_files.filter(is_report_file(F.col("file_path")) & (F.col("feed") == "global"))
        .select("file_path", report_date_from_path(F.col("file_path")).alias("report_date"))
    )
    lines = join_small(tables.global_reports.select("file_path", "last_update"), files, "file_path")
    ts = parse_last_update(F.col("last_update"))
    return lines.groupBy("file_path", "report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ts.isNull(), 1)).alias("unparsed"),
        F.count(F.when(F.datediff(F.col("report_date"), F.to_date(ts)) > 1, 1)).alias("stale"),
    )


def report_dates(report_files: DataFrame) -> DataFrame:
    files = report_files.filter(is_report_file(F.col("file_path")))
    return files.select("file_path", "feed", "header", "published_at",
                        report_date_from_path(F.col("file_path")).alias("report_date"))


def missing_report_dates(report_files: DataFrame) -> DataFrame:
    """Calendar days between a feed's first and last report date with no report file."""
    dated = report_dates(report_files).filter(F.col("report_date").isNotNull())
    spans = dated.groupBy("feed").agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    days = spans.select("feed", F.explode(F.sequence("lo", "hi")).alias("day"))
    present = dated.select("feed", F.col("report_date").alias("day")).distinct()
    return days.join(present, ["feed", "day"], "left_anti")


def layout_drift_summary(report_files: DataFrame) -> DataFrame:
    """When each header width was in use in each feed, and how many of its headers carried a byte-order mark."""
    dated = report_dates(report_files)
    return dated.groupBy("feed", header_width(F.col("header")).cast("int").alias("width")).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.when(F.col("header").startswith(BOM), 1)).alias("bom_files"),
    )


def landing_delay_hours() -> Column:
    """Hours from the end of a file's report day to its landing (negative when it landed early).

    Taken from the calendar fields, so that clock changes of the session's time zone don't count.
    """
    landed = F.col("published_at")
    days = F.datediff(landed, F.date_add(F.col("report_date"), 1))
    seconds = F.hour(landed) * 3600 + F.minute(landed) * 60 + F.extract(F.lit("SECOND"), landed).cast("double")
    return days * 24 + seconds / 3600


def late_file_report(report_files: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Report files that landed more than a day after their report day ended, and how many
    later-dated files of the same feed had landed before them.

    A later-dated file that landed earlier has a report date no later than its
    own landing day plus the feed's largest lead of report date over landing
    day, so each late file is matched only against the report dates in that
    bounded span, by an equi-join on (feed, report date).
    """
    dated = report_dates(report_files).filter(F.col("report_date").isNotNull())
    files = dated.select("file_path", "feed", "report_date", "published_at", landing_delay_hours().alias("late_hours"))
    lead = dated.groupBy("feed").agg(
        F.max(F.datediff(F.col("report_date"), F.to_date(F.col("published_at")))).alias("_lead")
    )
    late = files.filter(F.col("late_hours") > late_after_hours).join(F.broadcast(lead), "feed")
    first_day = F.date_add(F.col("report_date"), 1)
    last_day = F.date_add(F.to_date(F.col("published_at")), F.greatest(F.col("_lead"), F.lit(0)))
    spans = late.select(
        "file_path", "feed", "published_at",
        F.explode(F.sequence(first_day, F.greatest(first_day, last_day))).alias("_day"),
    )
    others = dated.select("feed", F.col("report_date").alias("_day"), F.col("published_at").alias("_other_at"))
    overtaken = (
        spans.join(others, ["feed", "_day"])
        .filter(F.col("_other_at") < F.col("published_at"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("overtaken"))
    )
    return late.join(overtaken, "file_path", "left").select(
        "file_path", "feed", "report_date", "published_at", "late_hours",
        F.coalesce("overtaken", F.lit(0)).cast("bigint").alias("overtaken"),
    )


def approx_units_per_day(tables: FeedTables, rsd: float = 0.01) -> DataFrame:
    """Per global report file: lines kept and the approximate number of distinct reporting units."""
    scan = scan_global_reports(tables.report_files, tables.global_reports, extra=("admin2",))
    unit = F.struct(*[
        F.struct(F.col(c).isNull().alias("missing"), F.coalesce(F.col(c), F.lit("")).alias("name"))
        for c in ("country_region", "province_state", "admin2")
    ])
    return scan.groupBy("file_path", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(unit, rsd).cast("double").alias("units"),
    )


def county_daily_increments(tables: FeedTables) -> DataFrame:
    """Daily increments of every county series (country, state, county as written) of the global feed."""
    scan = scan_global_reports(tables.report_files, tables.global_reports.filter(F.col("admin2").isNotNull()), extra=("admin2",))
    rows = scan.select(
        F.col("country_region").alias("country"), F.col("province_state").alias("state"), "admin2", "date", *MEASURES
    )
    keys = ("country", "state", "admin2")
    return cumulative_to_daily(sum_by_keys(rows, keys + ("date",)), keys=keys)


def county_hotspots(county_daily: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` county series with the most new cases over the last ``days`` days of the feed."""
    latest = county_daily.select(F.max("date")).scalar()
    recent = county_daily.filter(F.col("date") >= F.date_sub(latest, days - 1))
    sums = recent.groupBy("country", "state", "admin2").agg(F.sum("confirmed").cast("bigint").alias("new_confirmed"))
    top = sums.orderBy(F.col("new_confirmed").desc(), "country", "state", "admin2").limit(k)
    w = Window.orderBy(F.col("new_confirmed").desc(), "country", "state", "admin2")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "state", "admin2", "new_confirmed")


def feed_landing_delay(report_files: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Punctuality of each feed per month of report date: files, median and worst landing delay
    in hours after the report day ended, and files later than ``late_after_hours``.

    The median is exact; a group holds the files of one feed and month, about
    one per report day.
    """
    dated = report_dates(report_files).filter(F.col("report_date").isNotNull())
    delay = landing_delay_hours()
    return dated.groupBy("feed", F.trunc(F.col("report_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.median(delay).alias("median_hours"),
        F.max(delay).alias("worst_hours"),
        F.count(F.when(delay > late_after_hours, 1)).alias("late_files"),
    )
