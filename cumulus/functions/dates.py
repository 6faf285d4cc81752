"""Dates carried by file names and update texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumulus.functions.names import file_name

# A report file is named month-day-year, with optional zero padding of month and day.
REPORT_NAME = r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})\.csv\z"

# The update-text forms the feeds use: M/d/yyyy H:mm, M/d/yy H:mm, and ISO with T or a space.
SLASH_FORM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"
ISO_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def is_report_file(path: Column) -> Column:
    """True when the name after the last '/' ends with '.csv' (case-sensitive)."""
    return path.endswith(".csv")


def report_date_from_path(path: Column) -> Column:
    """Report date encoded in a file name ``M-D-YYYY.csv``; null when it does not parse."""
    stem = F.regexp_extract(file_name(path), REPORT_NAME, 1)
    return F.when(stem != "", F.try_to_date(stem, "M-d-yyyy"))


def parse_last_update(text: Column) -> Column:
    """Parse a mixed-format update text into a timestamp without time zone.

    Two-digit years mean 20yy. Texts matching no form, or naming an impossible
    time, give null.
    """

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    year = part(SLASH_FORM, 3)
    slash = F.try_make_timestamp_ntz(
        F.when(year < 100, year + 2000).otherwise(year),
        part(SLASH_FORM, 1),
        part(SLASH_FORM, 2),
        part(SLASH_FORM, 4),
        part(SLASH_FORM, 5),
        F.lit(0),
    )
    iso = F.try_make_timestamp_ntz(
        part(ISO_FORM, 1),
        part(ISO_FORM, 2),
        part(ISO_FORM, 3),
        part(ISO_FORM, 4),
        part(ISO_FORM, 5),
        part(ISO_FORM, 6),
    )
    return F.when(text.rlike(SLASH_FORM), slash).when(text.rlike(ISO_FORM), iso)


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(date, "week")
