"""Name handling: file names, country aliases and name normalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def canonical_country(country: Column, aliases: Mapping[str, str]) -> Column:
    """Recode aliased country names; other names, and nulls, pass through."""
    by_target: dict[str, list[str]] = {}
    for raw, target in aliases.items():
        by_target.setdefault(target, []).append(raw)
    result = None
    for target, raws in by_target.items():
        cond = country.isin(*raws)
        result = F.when(cond, F.lit(target)) if result is None else result.when(cond, F.lit(target))
    return country if result is None else result.otherwise(country)


def normalized_name(name: Column) -> Column:
    """Name without surrounding white space (Unicode), lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
