"""Correlation matrices and equal-width histograms as small result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_dir


def correlation_cells(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, optionally within groups ``by``.

    One row per ``(by..., x, y)`` with ``n`` = rows where both are non-null
    and ``r`` over those rows; ``r`` is null when ``n < 2`` or either column is
    constant there, never NaN. A column is constant when its smallest value is
    its largest: its variance, merged from partial sums, may differ from zero.

    Rows are unpivoted to the pairs of the upper triangle and aggregated by
    pair; the lower triangle mirrors them.
    """
    columns = list(columns)
    pairs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            a, b = F.col(x).cast("double"), F.col(y).cast("double")
            both = a.isNotNull() & b.isNotNull()
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.when(both, a).alias("a"), F.when(both, b).alias("b")))
    stats = (
        df.select(*by, F.inline(F.array(*pairs)))
        .groupBy(*by, "x", "y")
        .agg(
            F.count("a").alias("n"),
            ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"),
            F.try_divide(F.regr_sxy("a", "b"), F.sqrt(F.regr_sxx("a", "b") * F.regr_syy("a", "b"))).alias("r"),
        )
    )
    r = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")))
    cells = stats.select(*by, "x", "y", "n", F.when(F.col("varies"), r).alias("r"))
    mirrored = F.when(F.col("x") == F.col("y"), F.array(F.struct("x", "y"))).otherwise(
        F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))
    )
    return cells.select(*by, F.inline(mirrored), "n", "r")


def correlation_matrix_wide(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlation cells as a labelled square table: ``pos, name`` and one column per ``y``."""
    columns = list(columns)
    wide = cells.groupBy(F.col("x").alias("_row")).pivot("y", columns).agg(F.first("r"))
    position = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("_row")).cast("int")
    return wide.select(position.alias("pos"), F.col("_row").alias("name"), *[F.col(c).cast("double") for c in columns])


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``(by..., column, value)`` as doubles, nulls skipped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    return df.select(*by, pairs.alias("_kv")).select(*by, "_kv.column", "_kv.value").filter(F.col("value").isNotNull())


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bin counts of each of ``columns``.

    Per column with a value: ``lo``/``hi`` are its minimum and maximum,
    widened by 0.5 each way when equal; bin ``b`` covers
    ``[lo + b*w, lo + (b+1)*w)`` with ``w = (hi - lo) / bins``, and the
    maximum falls in the last bin. Every bin is returned, empty ones with
    ``n = 0``; columns without values give no rows.
    """
    shared_dir(df.sparkSession)
    # Values feed both the per-column ranges and the binning; a checkpoint keeps the
    # second pass from recomputing the plan that produced them.
    values = long_values(df, columns).checkpoint(eager=True)
    ranges = values.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    equal = F.col("lo") == F.col("hi")
    ranges = ranges.select(
        "column",
        F.when(equal, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(equal, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    # One row per column: bounded by len(columns).
    binned = values.join(F.broadcast(ranges), "column")
    b = F.least(F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))), F.lit(bins - 1))
    counts = binned.groupBy("column", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("column", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi")
    return (
        grid.join(counts, ["column", "bin"], "left")
        .select("column", F.col("bin").cast("int"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
