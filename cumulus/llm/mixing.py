"""Mixes sources of documents to target weights by whole documents, in random order, with repeats.

Every document gets a random key from its id. In the order of these keys a source is read round and
round until its budget of words is used up: full rounds take every document once, and the last one
takes those that lie before the cut. The words before a document come from distributed running
totals, so no source passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.ranks import running_total
from cumulus.session import shared_dir

WORDS = r"[^\x20\x09-\x0D]+"


def repeating_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources of ``sizes`` the ``weights`` in turn, by code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def source_targets(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """Add the ``target`` of every source (source, source_size, weight).

    Targets add up to ``share`` times all sizes, in proportion to the weights. None exceeds ``most``
    times its source's size; what is cut off goes to the others by weight until none is above. There
    is one row per source, and sources are ordered by how much weight their limit can bear.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(F.coalesce(F.try_divide(limit, "weight"), F.lit(float("inf"))), F.col("source").asc_nulls_last())
    before, everywhere = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", F.when(F.col("weight") > 0, left / weight_left).otherwise(F.lit(0.0)))
    # From the first source that stays under its limit on, all share what is left at the same level.
    under = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(F.try_divide(limit, "weight"), "level"))).over(everywhere)["level"]
    return level.withColumn("target", F.least(limit, F.coalesce(under * F.col("weight"), limit))).drop("level")


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes every document.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source, see ``source_targets``) and ``copies``. Documents are taken whole, so what a source gives
    differs from its target by half a document at most.

    Null and empty texts have no words and are never taken. A null source is a source of its own.
    Null ids are allowed; rows with the same id follow each other and are taken one by one. Other
    columns of ``docs`` are not read.
    """
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")
    # Written once: sizes take a pass over all texts, and everything after needs only these columns.
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(repeating_weights(sizes, weights), share, most).withColumnRenamed("source", "of")
    placed = running_total(rows, "source", F.xxhash64(F.lit("mix"), "id"), F.col("size"), [F.col("id"), F.col("size")], "before")
    joined = placed.join(targets, placed["source"].eqNullSafe(targets["of"]))
    return joined.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", copies_within(F.col("target")).alias("copies"))


def copies_within(target: Column) -> Column:
    """Full rounds of the source, and one more where the document's middle lies before the cut."""
    rounds = F.floor(F.try_divide(target, "source_size"))
    cut = target - rounds * F.col("source_size")
    extra = F.when(F.col("before") + F.col("size") / 2 <= cut, 1).otherwise(0)
    return F.when(F.col("size") > 0, rounds + extra).otherwise(0).cast("int")
