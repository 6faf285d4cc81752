"""Places documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the document's key and its own name, stretched by its
weight, and the smallest draw wins. A child's draw depends on nothing but itself: when a weight
changes, documents move into or out of that child only, and stay where they are inside every subtree
whose weights are the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.ranks import running_total


@dataclass(frozen=True)
class Shard:
    """One shard, the path to it from the top of the tree, and its share of the documents."""

    number: int
    path: tuple[str, ...]
    weight: float = 1.0


def shard_tree(shards: int, regions: int = 3, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards dealt over regions and their racks."""
    return [Shard(n, (f"region {n % regions}", f"rack {n // regions % racks}", f"shard {n}")) for n in range(shards)]


def grown(tree: Sequence[Shard]) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that documents move only into it."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, (f"added region {number}", "rack 0", f"shard {number}"))]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` descends to."""

    def descend(below: list[Shard], depth: int, name: str) -> Column:
        if len(below) == 1:
            return F.lit(below[0].number)
        children: dict[str, list[Shard]] = {}
        for shard in below:
            children.setdefault(shard.path[depth], []).append(shard)
        if len(children) == 1:
            (child, inside), = children.items()
            return descend(inside, depth + 1, f"{name}/{child}")
        # The hash as a number in (0, 1]; its logarithm over the weight is an exponential draw.
        unit = {c: (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{name}/{c}")), 11) + 1) / float(1 << 53) for c in children}
        draws = [F.struct((-F.log(unit[c]) / sum(s.weight for s in inside)).alias("draw"), F.lit(c).alias("child")) for c, inside in children.items()]
        winner = F.least(*draws)["child"]
        cases = [(winner == c, descend(inside, depth + 1, f"{name}/{c}")) for c, inside in children.items()]
        return reduce(lambda rest, case: F.when(*case).otherwise(rest), reversed(cases[:-1]), cases[-1][1])

    return descend([s for s in tree if s.weight > 0], 0, "")


def place_in_shards(docs: DataFrame, tree: Sequence[Shard], id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot``, gapless from 0 within the shard.

    The id and the tree alone decide the shard. Slots follow a hash of the id, so reruns agree. A null
    id is a key like any other. Rows with the same id share a shard in neighbouring slots, in any order. Columns of ``docs`` that are called shard or slot are replaced.
    """
    held = docs.drop("shard", "slot").withColumn("shard", shard_of(F.coalesce(F.col(id).cast("string"), F.lit("")), tree))
    key = F.xxhash64(F.lit("slot"), F.col(id))
    return running_total(held, "shard", key, F.lit(1), [F.col(id)], "slot")
