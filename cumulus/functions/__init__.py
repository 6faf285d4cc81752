"""Column expressions shared by the sources and operators."""

from cumulus.functions.counts import parse_count
from cumulus.functions.dates import parse_last_update, report_date_from_path, week_start
from cumulus.functions.names import canonical_country, file_name, normalized_name

__all__ = [
    "canonical_country",
    "file_name",
    "normalized_name",
    "parse_count",
    "parse_last_update",
    "report_date_from_path",
    "week_start",
]
