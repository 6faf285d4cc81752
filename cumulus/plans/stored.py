"""The stored panel and the tables kept beside it, and how increments follow a change of the panel.

The increment of a row depends on the row before it, which may lie months back. Beside the panel the store
therefore keeps the ``edges``: the first and last row of every series in every month. When some months of the
panel change, their rows and the edges of the other months are all it takes to find every changed increment,
including that of the next row after them, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.config import MEASURES, PanelConfig
from cumulus.operators.increments import SERIES, cumulative_to_daily, series_window
from cumulus.plans.panel import KEYS
from cumulus.sources.store import MonthStore, Table

PANEL_SCHEMA = "country string, state string, date date, " + ", ".join(f"{m} bigint" for m in MEASURES)
PANEL = Table("panel", PANEL_SCHEMA, KEYS)
EDGES = Table("edges", f"{PANEL_SCHEMA}, opens boolean", KEYS)
DAILY = Table("daily", PANEL_SCHEMA + "".join(f", {m}_cumulative bigint" for m in MEASURES), KEYS)


def changed_increments(store: MonthStore, months: set[dt.date], cfg: PanelConfig) -> DataFrame:
    """The daily rows of ``months`` of the stored panel, and the next row of each of their series.

    Brings the edges of these months up to date first.
    """
    rows = store.read(PANEL, months)
    month = Window.partitionBy(*SERIES, F.trunc("date", "month"))
    ends = rows.select("*", F.min("date").over(month).alias("first"), F.max("date").over(month).alias("last"))
    store.replace(EDGES, ends.filter("date in (first, last)").withColumn("opens", F.col("date") == F.col("first")))
    others = store.read(EDGES, store.months(EDGES) - months).join(rows.select(*SERIES).distinct(), list(SERIES), "left_semi")
    series = rows.withColumns({"opens": F.lit(False), "inside": F.lit(True)}).unionByName(others.withColumn("inside", F.lit(False)))
    follows = F.col("opens") & F.lag("inside").over(series_window())
    marked = series.withColumn("changed", F.col("inside") | follows)
    return cumulative_to_daily(marked, suffix=cfg.cumulative_suffix, carried=("changed",)).filter("changed").drop("changed")


def update_panel(store: MonthStore, rows: DataFrame, cfg: PanelConfig) -> DataFrame | None:
    """Upsert ``rows`` into the stored panel and the increments they change into the daily table.

    Returns the daily rows written, or None if there was nothing to do. Nothing is visible to others
    before the store's ``commit``.
    """
    months = store.upsert(PANEL, rows)
    if not months:
        return None
    changed = changed_increments(store, months, cfg).checkpoint()
    store.upsert(DAILY, changed)
    return changed
