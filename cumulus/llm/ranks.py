"""Running totals within groups of any size, without one task per group.

Each group is cut into ranges of a uniform hash key. Ranges are summed on their own, the sums of
earlier ranges give every range its offset, and only then are rows ordered inside their range. A
group that holds a third of all rows is thus spread over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def running_total(rows: DataFrame, group: str, key: Column, value: Column, ties: list[Column], name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``key`` (a bigint spread evenly over its range, such as ``xxhash64``) and
    then by ``ties``. Rows equal in all of these are copies, in any order. ``group`` may be null.
    """
    taken = set(rows.columns)
    part, amount, before = (next(c for i in range(len(taken) + 1) if (c := f"_{x}{i}") not in taken) for x in ("part", "amount", "before"))
    shift = 64 - RANGES.bit_length() + 1
    ranged = rows.withColumns({part: F.shiftright(key, shift), amount: value.cast("bigint")})
    sums = ranged.groupBy(F.col(group).alias("g"), F.col(part).alias("p")).agg(F.sum(amount).alias("s"))
    earlier = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("g", "p", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy(group, part).orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    joined = local.join(offsets, local[group].eqNullSafe(offsets["g"]) & (local[part] == offsets["p"]))
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns if c != name], (local[name] + offsets[before]).alias(name))
