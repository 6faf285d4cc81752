"""Reading count tokens written as text.

A count is a whole number, written either plainly (``12``, ``-3``) or with a
zero fraction (``12.0``, ``12.``). A few tokens stand for a missing count.
Anything else (``1.5``, `` 12``, ``1,204``, ``7e2``, ``-``) makes the line
invalid: it is quarantined, never summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumulus.config import MISSING_TOKENS

WHOLE_NUMBER = r"^(-?[0-9]+)(\.0*)?\z"


def parse_count(token: Column, missing: tuple[str, ...] = MISSING_TOKENS) -> tuple[Column, Column]:
    """Return ``(value, valid)`` for a text count.

    ``value`` is a bigint, null for a missing or invalid token. ``valid`` is
    true for missing tokens and whole numbers that fit a bigint.
    """
    is_missing = token.isNull() | token.isin(*missing)
    # Nothing is extracted from a text that isn't a whole number, and no text is no bigint.
    whole = F.regexp_extract(token, WHOLE_NUMBER, 1).try_cast("bigint")
    return F.when(~is_missing, whole), is_missing | whole.isNotNull()


def repaired_token(token: Column) -> Column:
    """A count text without slips of writing: spaces around it and commas between groups of three digits."""
    bare = F.regexp_replace(token, r"^ +| +\z", "")
    return F.when(bare.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+(\.0*)?\z"), F.regexp_replace(bare, ",", "")).otherwise(bare)
