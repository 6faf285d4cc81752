"""Key repairs and row filters applied while consolidating feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.names import canonical_country


def canonicalize_countries(df: DataFrame, aliases: Mapping[str, str], col: str = "country") -> DataFrame:
    """Recode aliased country names in ``col``."""
    return df.withColumn(col, canonical_country(F.col(col), aliases))


def fill_null_state(df: DataFrame, countries: Sequence[str], value: str, state: str = "state", country: str = "country") -> DataFrame:
    """Set a null ``state`` to ``value`` for rows of ``countries``."""
    cond = F.col(country).isin(*countries) & F.col(state).isNull()
    return df.withColumn(state, F.when(cond, F.lit(value)).otherwise(F.col(state)))


def drop_names(df: DataFrame, col: str, names: Iterable[str]) -> DataFrame:
    """Remove rows whose ``col`` is exactly one of ``names``; nulls stay."""
    names = list(names)
    return df.filter(~F.col(col).isin(*names) | F.col(col).isNull()) if names else df


def points_predicate(points: Iterable[tuple], cols: Sequence[str]) -> Column:
    """True for rows equal to one of ``points`` on ``cols``."""
    cond = F.lit(False)
    for point in points:
        match = F.lit(True)
        for c, v in zip(cols, point):
            match = match & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | match
    return cond


def drop_points(df: DataFrame, points: Iterable[tuple], cols: Sequence[str] = ("country", "date")) -> DataFrame:
    """Remove rows matching any of a short list of known bad points; absent points are a no-op."""
    return df.filter(~points_predicate(points, cols))
