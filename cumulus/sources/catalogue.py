"""The catalogue of landed report files: names, report dates and layouts.

A report file is any file whose name ends with ``.csv``; its report date is
only in its name. The layout of a file is recognised from its header line:
the global feed has legacy layouts of 6 or 8 fields and modern layouts of 12
or 14; the US feed has one layout of at least 8 fields. Ingest fails, naming
the file, when a report file's name or header fits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.config import LEGACY_WIDTHS, MODERN_WIDTHS, US_MIN_WIDTH
from cumulus.functions.dates import is_report_file, report_date_from_path

BOM = "﻿"


def header_width(header: Column) -> Column:
    """Number of comma-separated fields of a header, after a leading byte-order mark."""
    return F.size(F.split(F.regexp_replace(header, f"^{BOM}", ""), ",", -1))


def layout_of(feed: Column, width: Column) -> Column:
    return (
        F.when((feed == "global") & width.isin(*LEGACY_WIDTHS), F.lit("legacy"))
        .when((feed == "global") & width.isin(*MODERN_WIDTHS), F.lit("modern"))
        .when((feed == "us") & (width >= US_MIN_WIDTH), F.lit("us"))
        .otherwise(F.lit("unknown"))
    )


def report_file_dates(report_files: DataFrame) -> DataFrame:
    """Every catalogued file, whether it is a report file, and the date its name carries."""
    is_report = is_report_file(F.col("file_path"))
    return report_files.select(
        "file_path",
        "feed",
        is_report.alias("is_report"),
        F.when(is_report, report_date_from_path(F.col("file_path"))).alias("report_date"),
        "published_at",
    )


def layout_check(report_files: DataFrame) -> DataFrame:
    """Layout recognised from each report file's header, with ``ok`` false when none fits."""
    width = header_width(F.col("header"))
    layout = layout_of(F.col("feed"), width)
    return report_files.filter(is_report_file(F.col("file_path"))).select(
        "file_path",
        "feed",
        width.cast("int").alias("width"),
        layout.alias("layout"),
        (layout != "unknown").alias("ok"),
    )


def checked_report_files(report_files: DataFrame, feed: str | None = None) -> DataFrame:
    """Report files of ``feed`` (all feeds when None) ready for ingest.

    Returns ``file_path, feed, report_date, published_at, layout``. Evaluating
    the result raises an error naming the first file whose name carries no
    date or whose header fits no layout of its feed.
    """
    files = report_files.filter(is_report_file(F.col("file_path")))
    if feed is not None:
        files = files.filter(F.col("feed") == feed)
    date = report_date_from_path(F.col("file_path"))
    layout = layout_of(F.col("feed"), header_width(F.col("header")))
    checked_date = (
        F.when(date.isNull(), F.raise_error(F.concat(F.lit("report file name carries no M-D-YYYY date: "), F.col("file_path"))))
        .when(layout == "unknown", F.raise_error(F.concat(F.lit("report file has an unknown header layout: "), F.col("file_path"))))
        .otherwise(date)
    )
    return files.select("file_path", "feed", checked_date.alias("report_date"), "published_at", layout.alias("layout"))
