"""How published figures change: while report files land, and from one download of the feeds to the next.

The daily table known at a moment is made of the report files landed until then. A file that lands changes the
totals of its own date and the increments of each series' next known row, nothing else. Following the landings
of a series in order therefore gives every version of its rows, without building the table once per landing.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right, insort
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.config import MEASURES, PanelConfig
from cumulus.operators.increments import SERIES
from cumulus.operators.joins import join_small
from cumulus.plans.panel import KEYS, count_sums, tagged_source_rows
from cumulus.sources.reports import scan_global_reports, scan_us_reports
from cumulus.sources.tables import FeedTables

NOTHING = (0,) * len(MEASURES)
UNIT = ("file_path", "date", "country", "state", "admin2")


def series_versions(landings: list[dict]) -> list[tuple]:
    """Every version of the daily rows of one series: ``(date, known_from, known_to, increments, totals)``.

    A landing is what one file adds to the totals of one ``date`` at ``published_at``. Files that land at the
    same moment are one change. Fails, naming the key, when two sources supply the same date.
    """
    totals, sources, current, versions = {}, {}, {}, []
    known: list[dt.date] = []
    for moment, landed in groupby(sorted(landings, key=itemgetter("published_at")), itemgetter("published_at")):
        changed = set()
        for row in landed:
            date = row["date"]
            if date not in totals:
                insort(known, date)
            if sources.setdefault(date, row["source"]) != row["source"]:
                raise ValueError(f"panel key supplied by sources {sources[date]} and {row['source']}: {row['country']} / {row['state']} / {date}")
            totals[date] = tuple(old + row[m] for old, m in zip(totals.get(date, NOTHING), MEASURES, strict=True))
            changed.add(date)
        following = {known[at] for at in (bisect_right(known, date) for date in changed) if at < len(known)}
        for date in changed | following:
            at = bisect_left(known, date)
            before = totals[known[at - 1]] if at else NOTHING
            counts = (tuple(now - then for now, then in zip(totals[date], before, strict=True)), totals[date])
            since, last = current.get(date, (None, None))
            if counts != last:
                if last:
                    versions.append((date, since, moment, *last))
                current[date] = (moment, counts)
    return versions + [(date, since, None, *counts) for date, (since, counts) in current.items()]


def daily_history(tables: FeedTables, cfg: PanelConfig) -> DataFrame:
    """All versions of the daily table's rows, each with the period in which it was the known one.

    ``known_from`` is the landing that brought a version and ``known_to`` the one that replaced it, null for
    rows that still hold. Lines are summed per file and key before they are grouped by series, so a group
    holds one row per report file at most.
    """
    rows = tagged_source_rows(tables, cfg, countries=cfg.countries)
    landed = rows.groupBy("file_path", "source", *KEYS).agg(*count_sums())
    landings = join_small(landed, tables.report_files.select("file_path", "published_at"), "file_path")
    moment = landings.schema["published_at"].dataType.simpleString()
    counts = [*MEASURES, *[m + cfg.cumulative_suffix for m in MEASURES]]

    def versions(group: pa.Table) -> pa.Table:
        found = series_versions(group.to_pylist())
        columns = zip(*[(date, since, until, *new, *total) for date, since, until, new, total in found], strict=True)
        when = group.schema.field("published_at").type
        types = [pa.date32(), when, when, *[pa.int64()] * len(counts)]
        series = [pa.array([group.column(key)[0].as_py()] * len(found), pa.string()) for key in SERIES]
        values = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
        return pa.Table.from_arrays(series + values, [*KEYS, "known_from", "known_to", *counts])

    schema = f"country string, state string, date date, known_from {moment}, known_to {moment}, " + ", ".join(f"{c} bigint" for c in counts)
    return landings.groupBy(*SERIES).applyInArrow(versions, schema)


def known_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The daily table as it was known at ``moment``, from its ``history``."""
    moment = F.lit(moment)
    held = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    return history.filter(held).drop("known_from", "known_to")


def _unit_lines(tables: FeedTables) -> DataFrame:
    """Deduplicated lines of both feeds with the unit each belongs to; missing names are empty."""
    glob = scan_global_reports(tables.report_files, tables.global_reports, extra=("admin2",))
    lines = glob.unionByName(scan_us_reports(tables.report_files, tables.us_reports).withColumn("admin2", F.lit("")))
    named = lines.withColumnsRenamed({"country_region": "country", "province_state": "state"})
    return named.select("file_path", "date", *[F.coalesce(c, F.lit("")).alias(c) for c in UNIT[2:]], *MEASURES)


def release_changes(old: FeedTables, new: FeedTables) -> DataFrame:
    """Units of report files whose counts differ between two releases of the feeds, or that only one has.

    A unit's lines are summed per file. Both releases go through one aggregation, which sums before it
    shuffles. The counts of a release that lacks the unit are null.
    """
    lines = _unit_lines(old).withColumn("is_new", F.lit(False)).unionByName(_unit_lines(new).withColumn("is_new", F.lit(True)))
    releases = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    sums = [F.sum(F.when(own, F.coalesce(m, F.lit(0)))).alias(f"{name}_{m}") for name, own in releases.items() for m in MEASURES]
    first = MEASURES[0]
    change = F.when(F.col(f"old_{first}").isNull(), "added").when(F.col(f"new_{first}").isNull(), "removed").otherwise("changed")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
    compared = lines.groupBy(*UNIT).agg(*sums).filter(~same)
    return compared.select(*UNIT, change.alias("change"), *[f"{name}_{m}" for name in releases for m in MEASURES])
