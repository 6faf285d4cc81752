"""Loading the landed feed tables from a folder of Parquet files.

Line tables stored by this library are laid out by the month of their files' report dates, in the column
``REPORT_MONTH``. Work on some dates then opens the files of their months only. Tables without that column
are read whole, with the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import is_report_file, report_date_from_path
from cumulus.sources.csv_folders import ATTRIBUTE_SCHEMA, parse_report_lines, read_attribute_csv, read_report_folder
from cumulus.sources.reports import REPORT_MONTH
from cumulus.sources.store import clustered, months_of

LINE_TABLES = ("global_reports", "us_reports")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """The tables a consolidation run reads.

    ``report_files`` has one row per landed file (path, feed, raw header line,
    landing time); ``global_reports`` and ``us_reports`` hold the data lines of
    the two feeds with counts still as text; ``region_stats`` holds regional
    attributes.
    """

    report_files: DataFrame
    global_reports: DataFrame
    us_reports: DataFrame
    region_stats: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> FeedTables:
        return cls(
            report_files=read_table(spark, data_dir, "report_files"),
            global_reports=read_table(spark, data_dir, "global_reports"),
            us_reports=read_table(spark, data_dir, "us_reports"),
            region_stats=read_table(spark, data_dir, "region_stats"),
        )

    @classmethod
    def from_lines(cls, spark: SparkSession, data_dir: str) -> FeedTables:
        """The tables of a release that holds the data lines of both feeds as raw text, in ``report_lines``."""
        files, lines = read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "report_lines")
        return cls(
            report_files=files,
            global_reports=parse_report_lines(files, lines, "global"),
            us_reports=parse_report_lines(files, lines, "us"),
            region_stats=read_table(spark, data_dir, "region_stats"),
        )

    @classmethod
    def from_folders(cls, spark: SparkSession, global_folder: str, us_folder: str, attributes: str | None = None) -> FeedTables:
        """The tables read from two folders of daily report files and, if given, the attribute CSV."""
        global_files, global_lines = read_report_folder(spark, global_folder, "global")
        us_files, us_lines = read_report_folder(spark, us_folder, "us")
        regions = read_attribute_csv(spark, attributes) if attributes else spark.createDataFrame([], ATTRIBUTE_SCHEMA)
        return cls(global_files.union(us_files), global_lines, us_lines, regions)

    def stored(self, folder: str) -> FeedTables:
        """Write the tables to ``folder``, from which every job can run, and return the stored ones.

        Raw text is thus split once, however many results are made of it.
        """
        for field in fields(self):
            rows, path = getattr(self, field.name), f"{folder.rstrip('/')}/{field.name}.parquet"
            # An empty table has no months, and without a file its columns would be lost.
            if field.name in LINE_TABLES and not rows.isEmpty():
                month = F.trunc(report_date_from_path(F.col("file_path")), "month")
                clustered(rows.withColumn(REPORT_MONTH, month), REPORT_MONTH).write.partitionBy(REPORT_MONTH).parquet(path)
            else:
                rows.drop(REPORT_MONTH).write.parquet(path)
        return self.load(self.report_files.sparkSession, folder)

    def of_dates(self, dates: Iterable[dt.date]) -> FeedTables:
        """The tables without the lines of months that hold none of ``dates``, where lines are stored by month."""
        months = sorted(months_of(dates))
        by_month = [name for name in LINE_TABLES if REPORT_MONTH in getattr(self, name).columns]
        return replace(self, **{name: getattr(self, name).filter(F.col(REPORT_MONTH).isin(months)) for name in by_month})

    def with_files(self, files: DataFrame) -> FeedTables:
        """The tables restricted to the catalogue rows of ``files``."""
        chosen = replace(self, report_files=files)
        if not any(REPORT_MONTH in getattr(self, name).columns for name in LINE_TABLES):
            return chosen
        month = F.trunc(report_date_from_path(F.col("file_path")), "month").alias("month")
        months = files.filter(is_report_file(F.col("file_path"))).select(month).filter("month is not null").distinct()
        return chosen.of_dates(row.month for row in months.collect())  # one row per calendar month
