"""Putting quarantined report lines back once slips in their counts are repaired.

A line is put back when all of its counts can be read after ``repaired_token``. Only the report dates
of such lines are summed again, and only rows that come out different are written to the stored tables,
so a second replay changes nothing. Panel and increments change together or not at all.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.config import MEASURES, PanelConfig
from cumulus.functions.counts import parse_count, repaired_token
from cumulus.operators.joins import join_small
from cumulus.plans.merge import files_of_dates
from cumulus.plans.panel import KEYS, build_panel
from cumulus.plans.stored import PANEL, update_panel
from cumulus.session import shared_dir
from cumulus.sources import sinks
from cumulus.sources.reports import quarantined_lines, report_lines
from cumulus.sources.store import MonthStore
from cumulus.sources.tables import FeedTables


def repairable():
    """True for lines with an unreadable count whose counts can all be read once repaired."""
    broken, mended = F.lit(False), F.lit(True)
    for m in MEASURES:
        broken |= ~parse_count(F.col(m))[1]
        mended &= parse_count(repaired_token(F.col(m)))[1]
    return broken & mended


def repaired_lines(lines: DataFrame) -> DataFrame:
    """The repairable ones of ``lines`` with their counts rewritten, stored since they are few and read often."""
    return lines.filter(repairable()).withColumns({m: repaired_token(F.col(m)) for m in MEASURES}).checkpoint()


def write_stores(tables: FeedTables, cfg: PanelConfig, root: str) -> None:
    """Store the panel and the daily table of ``tables`` under ``root``."""
    spark = tables.report_files.sparkSession
    shared_dir(spark)
    store = MonthStore(spark, root)
    update_panel(store, build_panel(tables, cfg), cfg)
    store.commit()


def replay_quarantine(spark: SparkSession, tables: FeedTables, cfg: PanelConfig, root: str) -> DataFrame:
    """Add repairable lines to the tables stored under ``root``; return the panel rows that this changes.

    ``before_*`` are the stored counts, null for a new row, and ``after_*`` those with the repaired
    lines. Lines that stay aside are written to ``quarantine`` with their file and the reason.
    """
    shared_dir(spark)
    mended = {name: repaired_lines(getattr(tables, name)) for name in ("global_reports", "us_reports")}
    paths = mended["global_reports"].select("file_path").union(mended["us_reports"].select("file_path")).distinct()
    dated = files_of_dates(tables.report_files, join_small(tables.report_files, paths, "file_path", "left_semi"))
    # Their unreadable originals are still among the lines, and are left out as before.
    whole = replace(tables, **{name: getattr(tables, name).unionByName(lines) for name, lines in mended.items()})

    store = MonthStore(spark, root)
    before = store.read(PANEL).select(*KEYS, *[F.col(m).alias(f"before_{m}") for m in MEASURES])
    after = build_panel(whole.with_files(dated), cfg).select(*KEYS, *[F.col(m).alias(f"after_{m}") for m in MEASURES])
    differs = F.lit(False)
    for m in MEASURES:
        differs |= ~F.col(f"before_{m}").eqNullSafe(F.col(f"after_{m}"))
    changed = after.join(before, list(KEYS), "left").filter(differs).checkpoint()
    if update_panel(store, changed.select(*KEYS, *[F.col(f"after_{m}").alias(m) for m in MEASURES]), cfg) is not None:
        store.commit()
    lines = report_lines(tables.report_files, tables.global_reports, tables.us_reports)
    sinks.write_parquet(quarantined_lines(lines.filter(~repairable())), f"{root}/quarantine")
    return changed.select(*KEYS, *[f"before_{m}" for m in MEASURES], *[f"after_{m}" for m in MEASURES])
