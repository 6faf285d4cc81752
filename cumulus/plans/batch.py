"""The whole batch: ingest both feeds once, then derive and write every output.

The feeds are read once: the lines that matter are stored in the run folder, and the panel and the
quarantine both come from this copy. The daily table is written once too and every output is derived
from it. A file that lands during the run changes no output, and a failed later step never re-reads
the feeds.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cumulus.config import PROFILE_COLUMNS, PanelConfig
from cumulus.operators.stats import correlation_matrix_wide
from cumulus.plans import analysis as A
from cumulus.plans.panel import KEYS, build_panel, daily_with_cumulative, sorted_lines
from cumulus.sources import sinks
from cumulus.sources.attributes import scan_attributes
from cumulus.sources.tables import FeedTables


def run_batch(spark: SparkSession, tables: FeedTables, cfg: PanelConfig, out_dir: str, parallel: int = 4) -> DataFrame:
    """Run ingest, increments, analyses and exports into ``out_dir``; return the daily table.

    Writes under ``out_dir``: ``daily`` and ``attributes`` (Parquet, the copies
    every output reads), a folder of this run's lines, ``summary`` (CSV export of the daily table),
    ``state_profile``, ``country_series``, ``adjacent_difference``,
    ``difference_histogram`` and ``quarantine`` (Parquet) and
    ``correlation_matrix`` (one CSV file). Fails naming the file when a report
    file has an unknown layout or an undated name.

    Outputs that do not depend on each other are written by concurrent Spark
    jobs, submitted from ``parallel`` driver threads.
    """
    out = out_dir.rstrip("/")

    def persisted(df: DataFrame, name: str) -> DataFrame:
        sinks.write_parquet(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def profile_outputs(daily: DataFrame, attributes: DataFrame) -> None:
        profile = persisted(A.state_profile(daily, attributes, cfg), "state_profile")
        wide = correlation_matrix_wide(A.profile_correlation(profile), PROFILE_COLUMNS)
        sinks.write_single_csv(wide.orderBy("pos"), f"{out}/correlation_matrix")
        adjacent = persisted(A.adjacent_difference(profile), "adjacent_difference")
        sinks.write_parquet(A.profile_histogram(adjacent, cfg), f"{out}/difference_histogram")

    tables, quarantine = sorted_lines(tables, cfg, f"{out}/lines-{uuid.uuid4().hex}")
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        pending = [pool.submit(sinks.write_parquet, quarantine, f"{out}/quarantine")]
        daily = persisted(daily_with_cumulative(build_panel(tables, cfg), cfg), "daily")
        attributes = persisted(scan_attributes(tables.region_stats), "attributes")
        pending += [
            pool.submit(sinks.write_csv_folder, daily, f"{out}/summary", KEYS),
            pool.submit(sinks.write_parquet, A.country_series(daily, cfg), f"{out}/country_series"),
            pool.submit(profile_outputs, daily, attributes),
        ]
        for job in pending:
            job.result()
    return daily.orderBy(*KEYS)
