"""Position and previous-row values in one total order over a whole DataFrame.

A window without a partition key runs in a single task. Here the rows are
range-partitioned on the order instead; each range is numbered and lagged on
its own, and the first row of every range takes its predecessor from the last
row of the previous non-empty range, found in a table of one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.session import shared_dir


def ordered_lag(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    pos: str = "pos",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``pos`` (1-based position in ``order``) and ``prev_<v>`` for each of ``values``.

    ``order`` should be total; rows equal in every order column land in the
    same range. The range table has at most ``ranges`` rows, so it is
    broadcast.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # The range partitioner samples its input before the real pass; a checkpoint
    # keeps both passes from recomputing the plan that produced it.
    df = df.checkpoint(eager=True)
    # Every evaluation of a range shuffle samples its own limits. The range of each row is
    # stored with it, so that offsets and rows are counted over the same ranges.
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_range").orderBy(*order)
    numbered = ranged.select(
        "*",
        F.row_number().over(local).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("_range")).alias("_size"),
        *[F.lag(v).over(local).alias(f"_lag_{v}") for v in values],
    )
    lasts = numbered.filter(F.col("_rn") == F.col("_size")).select("_range", "_size", *values)
    across = Window.orderBy("_range")
    offsets = lasts.select(
        "_range",
        F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *[F.lag(v).over(across).alias(f"_carry_{v}") for v in values],
    )
    joined = numbered.join(F.broadcast(offsets), "_range")
    first = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_rn")).cast("bigint").alias(pos),
        *[F.when(first, F.col(f"_carry_{v}")).otherwise(F.col(f"_lag_{v}")).alias(f"prev_{v}") for v in values],
    )
