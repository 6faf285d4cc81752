"""Summing report lines up to a coarser grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.config import MEASURES


def sum_by_keys(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum ``measures`` per ``keys``.

    Rows with a null key are dropped and a missing count adds nothing, so a
    group whose counts are all missing sums to 0. Partial aggregation runs
    before the shuffle, so a hot key sends one row per map task.
    """
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def dedup_lines(df: DataFrame) -> DataFrame:
    """Lines equal in every column count once.

    Include the file (or report date) column in ``df`` so that repeats are
    removed within a file only, and parse values first so that equal counts
    written differently compare equal. Nulls compare equal.
    """
    return df.dropDuplicates()
