"""Merging newly landed report files into a stored panel.

Landed files touch only the report dates they carry, so a merge recomputes the panel rows of exactly those
dates from all files of those dates and upserts them by (country, state, date); months without such a date
are left as they are. Rerunning a merge with the same files gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import PanelConfig
from cumulus.functions.dates import report_date_from_path
from cumulus.operators.joins import join_small
from cumulus.plans.panel import build_panel
from cumulus.plans.stored import PANEL
from cumulus.sources.catalogue import checked_report_files
from cumulus.sources.store import MonthStore
from cumulus.sources.tables import FeedTables


def files_of_dates(report_files: DataFrame, files: DataFrame) -> DataFrame:
    """All catalogued files that carry one of the report dates of ``files``.

    Fails, naming the file, when a report file among ``files`` has no date or an unknown layout.
    """
    dates = checked_report_files(files).select(F.col("report_date").alias("_d")).distinct()
    dated = report_files.withColumn("_d", report_date_from_path(F.col("file_path")))
    return join_small(dated, dates, "_d", "left_semi").drop("_d")


def write_panel(spark: SparkSession, tables: FeedTables, cfg: PanelConfig, root: str, landed: Column) -> None:
    """Store the panel of the catalogued files matching ``landed`` under ``root``."""
    _upsert_panel(spark, tables.with_files(tables.report_files.filter(landed)), cfg, root)


def merge_files(spark: SparkSession, tables: FeedTables, cfg: PanelConfig, root: str, new_files: DataFrame) -> None:
    """Upsert the panel rows of every report date carried by ``new_files`` into the stored panel."""
    _upsert_panel(spark, tables.with_files(files_of_dates(tables.report_files, new_files)), cfg, root)


def _upsert_panel(spark: SparkSession, tables: FeedTables, cfg: PanelConfig, root: str) -> None:
    store = MonthStore(spark, root)
    store.upsert(PANEL, build_panel(tables, cfg))
    store.commit()


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    return MonthStore(spark, root).read(PANEL)
