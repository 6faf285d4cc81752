"""Keeping the panel, daily table and country series current while report files land.

Landed files are announced on a stream: each announcement is a catalogue row
(``file_path, feed, header, published_at``) written to a landing folder, and
the file's data lines are readable in the line tables when it is announced.
Every micro-batch of announcements is folded into tables that are stored by month
of their date and updated by key:

* ``files``: the report files seen so far;
* ``panel``: the rows of every report date the batch carries are recomputed
  from all files of that date seen so far;
* ``daily``: increments change only in those months and on the next row of each
  affected series, so exactly those rows are upserted;
* ``country_series``: the (country, date) groups of the changed daily rows are
  recomputed from the stored daily table.

A file that lands late for an earlier date therefore corrects that date and
the following row of each series it touches. A batch reads the months it touches
and the first and last rows of the others, so its cost doesn't grow with the history.

Progress is kept by Structured Streaming in the checkpoint folder. The tables
switch to a batch's result together, in one step at its end: a batch that stops
before leaves no trace, and one replayed after it gives the same rows. No file is
lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.config import PanelConfig
from cumulus.functions.dates import is_report_file, report_date_from_path
from cumulus.operators.joins import join_small
from cumulus.plans.analysis import country_series
from cumulus.plans.panel import build_panel
from cumulus.plans.stored import DAILY, update_panel
from cumulus.session import shared_dir
from cumulus.sources.catalogue import checked_report_files
from cumulus.sources.reports import quarantined_lines, report_lines
from cumulus.sources.store import MonthStore, Table, months_of
from cumulus.sources.tables import FeedTables

CATALOGUE_SCHEMA = "file_path string, feed string, header string, published_at timestamp_ntz"
FILES = Table("files", f"{CATALOGUE_SCHEMA}, date date", ("file_path",))
COUNTRY_SERIES = Table("country_series", "country string, date date, confirmed bigint, deaths bigint, recovered bigint", ("country", "date"))

# Largest number of file paths pushed into the line scans as a literal list.
PUSHDOWN_PATHS = 1000


@dataclass(frozen=True)
class RefreshStore:
    """Folders of the stored tables and of the stream's own progress."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _lines_of(tables: FeedTables, files: DataFrame) -> FeedTables:
    """Feed tables restricted to ``files``; a short path list is pushed into the Parquet scans."""
    paths = files.select("file_path").distinct()
    listed = paths.limit(PUSHDOWN_PATHS + 1).collect()
    if len(listed) <= PUSHDOWN_PATHS:
        names = [r.file_path for r in listed]
        glob = tables.global_reports.filter(F.col("file_path").isin(names))
        us = tables.us_reports.filter(F.col("file_path").isin(names))
    else:
        glob = join_small(tables.global_reports, paths, "file_path", "left_semi")
        us = join_small(tables.us_reports, paths, "file_path", "left_semi")
    return FeedTables(files, glob, us, tables.region_stats)


def fold_batch(spark: SparkSession, tables: FeedTables, cfg: PanelConfig, where: RefreshStore, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of announced files into the stored tables.

    The batch's report dates and those whose daily rows change are collected to the driver: there are
    at most a few per announced file, and they say which months to read. A report file without a date
    or with an unknown layout stops the stream with an error that names it.
    """
    shared_dir(spark)
    batch = batch.select(*FILES.columns[:-1]).persist()
    try:
        dates = [r[0] for r in checked_report_files(batch).select("report_date").distinct().collect()]
        if not dates:
            return
        store = MonthStore(spark, where.root)
        store.upsert(FILES, batch.filter(is_report_file(F.col("file_path"))).withColumn("date", report_date_from_path(F.col("file_path"))))
        dated = store.read(FILES, months_of(dates)).filter(F.col("date").isin(dates)).drop("date")
        scoped = _lines_of(tables.with_files(dated), dated)

        lines = report_lines(batch, scoped.global_reports, scoped.us_reports)
        quarantine = quarantined_lines(lines).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            where.path("quarantine")
        )

        changed = update_panel(store, build_panel(scoped, cfg), cfg)
        if changed is not None:
            changed_dates = [r[0] for r in changed.select("date").distinct().collect()]
            groups = store.read(DAILY, months_of(changed_dates)).filter(F.col("date").isin(changed_dates))
            store.upsert(COUNTRY_SERIES, country_series(groups, cfg))
        store.commit()
    finally:
        batch.unpersist()


def start_refresh(
    spark: SparkSession,
    landing_dir: str,
    tables: FeedTables,
    cfg: PanelConfig,
    where: RefreshStore,
    files_per_batch: int = 200,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of announcements in ``landing_dir`` folding into the stores under ``where``.

    Announcements are taken oldest first, at most ``files_per_batch`` per
    micro-batch. With ``available_now`` the query processes what has landed
    and stops; otherwise it keeps running.
    """
    announcements = (
        spark.readStream.schema(CATALOGUE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = (
        announcements.writeStream.foreachBatch(lambda df, i: fold_batch(spark, tables, cfg, where, df, i))
        .option("checkpointLocation", where.checkpoint)
        .queryName(f"refresh_{abs(hash(where.root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_daily(spark: SparkSession, where: RefreshStore) -> DataFrame:
    return MonthStore(spark, where.root).read(DAILY)


def stored_country_series(spark: SparkSession, where: RefreshStore) -> DataFrame:
    return MonthStore(spark, where.root).read(COUNTRY_SERIES)
