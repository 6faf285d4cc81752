"""Spark library for cumulative daily report feeds.

Feeds publish one file of running totals per day, with layouts, names and
reporting levels that drift over time. The package reads such feeds, repairs
and deduplicates their lines, splices them into one regional panel, turns
running totals into daily increments and derives profiles, series, statistics
and exports from them, all as DataFrame operators.
"""

from cumulus.config import DEFAULT, PanelConfig

__all__ = ["DEFAULT", "PanelConfig"]
