"""Settings for consolidating cumulative daily report feeds.

Every operator takes its keys, dates and name lists as arguments; this module
only gathers the values of the standard configuration in one frozen object so
a job can pass them around together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Measures carried by every report line, in output order.
MEASURES: tuple[str, ...] = ("confirmed", "deaths", "recovered")

# Attribute columns of the regional attribute table used in state profiles.
PROFILE_ATTRIBUTES: tuple[str, ...] = ("population", "urban_pct", "rural_pct", "hdi")

# The seven state-profile columns, in the order used by correlation and histograms.
PROFILE_COLUMNS: tuple[str, ...] = MEASURES + PROFILE_ATTRIBUTES

# Count tokens read as "missing" rather than rejected.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "NaN")

# Sentinel state name for a national series that is not broken down by state.
ALL_STATES = "All"

# Header widths each global-feed layout may have, and the minimum US-feed width.
LEGACY_WIDTHS: tuple[int, ...] = (6, 8)
MODERN_WIDTHS: tuple[int, ...] = (12, 14)
US_MIN_WIDTH = 8


@dataclass(frozen=True)
class PanelConfig:
    """How the two feeds are spliced into one panel and which rows analyses skip."""

    # Countries kept in the panel.
    countries: tuple[str, ...] = ("US", "China", "India")
    # Raw country names recoded to a canonical country; the state is untouched.
    country_aliases: dict[str, str] = field(
        default_factory=lambda: {"Mainland China": "China", "Hong Kong": "China", "Macau": "China"}
    )
    # Countries whose rows with a null state are national rows (state becomes ALL_STATES).
    fill_null_state_countries: tuple[str, ...] = ("India",)
    # The country whose own feed replaces its rows of the global feed.
    detail_country: str = "US"
    # Dates of the global feed that still supply rows of detail_country, inclusive.
    detail_early_start: dt.date = dt.date(2020, 1, 22)
    detail_early_end: dt.date = dt.date(2020, 4, 11)
    # Through this date every detail_country row of the global feed is national.
    detail_national_until: dt.date = dt.date(2020, 3, 21)
    # Pseudo-regions and placeholders left out of state totals and country series.
    denied_states: tuple[str, ...] = (
        "American Samoa",
        "Dadar Nagar Haveli",
        "Diamond Princess",
        "Grand Princess",
        "Guam",
        "Northern Mariana Islands",
        "Recovered",
        "Unknown",
        "Virgin Islands",
        "Wuhan Evacuee",
    )
    # Known corrupt (country, date) points removed from the country series.
    bad_points: tuple[tuple[str, dt.date], ...] = (
        ("US", dt.date(2021, 2, 23)),
        ("India", dt.date(2020, 6, 10)),
    )
    # Bins of the distribution histograms.
    histogram_bins: int = 50
    # Suffix of the cumulative columns placed beside the daily increments.
    cumulative_suffix: str = "_cumulative"


DEFAULT = PanelConfig()
