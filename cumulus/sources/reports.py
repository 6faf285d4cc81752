"""Scans of the two report feeds into typed, per-file deduplicated lines.

The landed tables hold one row per data line with counts still as text. A scan
keeps the lines of catalogued report files of its feed, stamps each line with
the report date from its file name, parses the counts, sets invalid lines
aside and removes repeated lines within each file:

* global feed: lines equal in every column after parsing count once, so two
  units with equal values both count;
* US feed: only state, country and the three counts are kept, and lines equal
  in those count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.config import MEASURES
from cumulus.functions.counts import parse_count
from cumulus.functions.dates import is_report_file
from cumulus.sources.catalogue import checked_report_files
from cumulus.operators.joins import join_small

# Columns of a global-feed line, in landed order (file_path aside).
GLOBAL_LINE_COLUMNS: tuple[str, ...] = (
    "fips",
    "admin2",
    "province_state",
    "country_region",
    "last_update",
    "lat",
    "long_",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "combined_key",
    "incident_rate",
    "case_fatality_ratio",
)

# Columns of a US-feed line that its scan keeps.
US_KEPT_COLUMNS: tuple[str, ...] = ("province_state", "country_region", "confirmed", "deaths", "recovered")

# Month of the report date of a line's file, by which stored line tables are laid out.
REPORT_MONTH = "report_month"

SCAN_COLUMNS: tuple[str, ...] = ("file_path", "date", "province_state", "country_region") + MEASURES


def valid_counts(measures: tuple[str, ...] = MEASURES) -> Column:
    valid = F.lit(True)
    for m in measures:
        valid = valid & parse_count(F.col(m))[1]
    return valid


def _parsed(col: str) -> Column:
    return parse_count(F.col(col))[0].alias(col)


def _dated_lines(report_files: DataFrame, lines: DataFrame, feed: str) -> DataFrame:
    files = checked_report_files(report_files, feed).select("file_path", F.col("report_date").alias("date"))
    return join_small(lines, files, "file_path")


def typed_global_lines(report_files: DataFrame, global_reports: DataFrame) -> DataFrame:
    """Valid global-feed lines with every landed column, counts as bigint.

    ``active`` is only normalised for the comparison (``12.0`` equals ``12``).
    """
    lines = global_reports.filter(valid_counts())
    active_value, active_valid = parse_count(F.col("active"))
    return _dated_lines(report_files, lines, "global").select(
        "file_path",
        "date",
        *[
            _parsed(c)
            if c in MEASURES
            else F.when(active_valid, active_value.cast("string")).otherwise(F.col("active")).alias("active")
            if c == "active"
            else F.col(c)
            for c in GLOBAL_LINE_COLUMNS
        ],
    )


def _digest(lines: DataFrame, columns: list[str]) -> Column:
    """Sixteen bytes that lines equal in ``columns`` share; nulls are equal, and so are 0.0 and -0.0."""
    real = {name for name, kind in lines.dtypes if kind in ("double", "float")}
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in real else F.col(c) for c in columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def scan_global_reports(report_files: DataFrame, global_reports: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Global-feed lines stamped with their report date, counts parsed, repeats within a file removed.

    Returns ``file_path, date, province_state, country_region, confirmed,
    deaths, recovered`` plus any ``extra`` landed columns (such as ``admin2``).
    Names are returned exactly as written. The columns that are not returned are compared by a digest,
    so that removing repeats holds and shuffles short rows.
    """
    lines, kept = typed_global_lines(report_files, global_reports), (*SCAN_COLUMNS, *extra)
    others = _digest(lines, [c for c in lines.columns if c not in kept]).alias("_others")
    return lines.select(*kept, others).dropDuplicates().drop("_others")


def scan_us_reports(report_files: DataFrame, us_reports: DataFrame) -> DataFrame:
    """US-feed state, country and counts stamped with the report date, repeats within a file removed."""
    lines = us_reports.select("file_path", *US_KEPT_COLUMNS).filter(valid_counts())
    typed = _dated_lines(report_files, lines, "us").select(
        "file_path", "date", "province_state", "country_region", *[_parsed(m) for m in MEASURES]
    )
    return typed.dropDuplicates()


def report_lines(report_files: DataFrame, global_reports: DataFrame, us_reports: DataFrame) -> DataFrame:
    """Lines of report files of both feeds, before any check: ``feed, file_path`` and every landed field."""
    files = report_files.filter(is_report_file(F.col("file_path"))).select("file_path", "feed")
    glob = join_small(global_reports, files.filter(F.col("feed") == "global"), "file_path")
    us = join_small(us_reports, files.filter(F.col("feed") == "us"), "file_path")
    return glob.unionByName(us, allowMissingColumns=True).drop(REPORT_MONTH)


def invalid_count_tokens(lines: DataFrame) -> DataFrame:
    """One row per invalid count field of a line: ``feed, file_path, column, token`` plus the line."""
    fields = F.explode(F.array(*[F.struct(F.lit(m).alias("column"), F.col(m).alias("token")) for m in MEASURES]))
    exploded = lines.filter(~valid_counts()).select("*", fields.alias("field")).select("*", "field.column", "field.token").drop("field")
    return exploded.filter(~parse_count(F.col("token"))[1])


def count_token_validation(lines: DataFrame) -> DataFrame:
    """Invalid count tokens per file and column, with the number of lines carrying each."""
    return (
        invalid_count_tokens(lines)
        .groupBy("feed", "file_path", "column", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines left out of every sum, one row per invalid field, with its file and the reason."""
    reason = F.concat(F.lit("invalid "), F.col("column"), F.lit(" count: '"), F.col("token"), F.lit("'"))
    return invalid_count_tokens(lines).select(*lines.columns, reason.alias("reason"))
