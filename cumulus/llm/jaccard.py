"""Groups documents whose sets of word shingles are nearly equal, by signatures of partition subsets.

Two sets with a Jaccard similarity of at least ``percent`` differ in a bounded number of elements. The range
of shingle hashes is cut into groups of ``PARTS`` parts, with more than half as many groups as there can be
differences. In some group a linked pair then differs in one element at most, so that all parts but one have
equal contents. Every subset that leaves out one part of a group is a signature, and linked pairs share one.
Small sets allow few differences; for them each part stands alone. Sets are banded by size and the number of
groups follows the band; a set also signs for the next band where partners of that size exist.

An empty subset says little, so there are some groups to spare: a linked pair agrees on more groups than
that. A set signs only as many of them as it has empty subsets, most often none. If a pair agrees on empty
subsets only, both sets have more of them than there are to spare, and so many in common that the first ones
of either set, all but the spare number, must meet. Only these are signed, and few sets have them.

Equal sets are joined first and continue as one. Sets that share a signature meet under one of them, first
with their profiles alone: the numbers of shingles in each of ``PROFILE`` slots. The slots of two sets differ
by no more than the sets do, which rules out most chance meetings. What is left falls into families, and only
now texts are sent, compressed, and each once unless its family needs several blocks. Blocks have a bounded
size, and tasks return only the links that join something new, never all pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import texts, with_columns
from cumulus.llm.components import components
from cumulus.llm.meetings import firsts, shared_signatures
from cumulus.llm.words import mix, run_hashes, word_hashes
from cumulus.session import shared_dir

PARTS = 3
FEW_DIFFERENCES = 8
SPARE_SHARE = 5
BAND_GROWTH = 1.25
PROFILE = 256
BLOCK_PROFILES = 4096
BLOCK_SHINGLES = 200_000


def shingle_set(data: bytes | None, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``shingle`` words, A-Z lower-cased; a shorter text is one run."""
    words = word_hashes((data or b"").lower())
    if not len(words):
        return words
    runs = np.sort(run_hashes(words, min(shingle, len(words))))
    return runs[firsts(runs)]


def _digest(hashes: np.ndarray, seed: int) -> np.uint64:
    """A number that equal sets share."""
    return mix(hashes ^ np.uint64(seed)).sum(dtype=np.uint64)


def _band_edges(percent: int) -> np.ndarray:
    """The smallest set size of each band; no partner of a set lies beyond the next band."""
    growth = max(BAND_GROWTH, 101 / percent)
    return np.unique(np.ceil(growth ** np.arange(0, np.log(2**40) / np.log(growth))).astype(np.int64))


def signatures(hashes: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """The signatures of a set in each band where a partner with ``percent`` similarity can be."""
    size = len(hashes)
    found, mixed = [], mix(hashes)
    for band in {int(np.searchsorted(edges, n, "right")) for n in (size, size * 100 // percent)}:
        largest = int(edges[band]) - 1
        differences = 2 * largest * (100 - percent) // (100 + percent)
        if not size or not differences:
            continue  # only equal sets are linked, and those are joined without signatures
        parts = 1 if differences < FEW_DIFFERENCES else PARTS
        agreeing = differences if parts == 1 else differences // 2
        spare = agreeing // SPARE_SHARE + 2
        groups = agreeing + 1 + spare
        part = ((hashes >> np.uint64(32)) * np.uint64(groups * parts)) >> np.uint64(32)
        starts = firsts(part)
        full = part[starts].astype(np.int64)
        sums, counts = np.zeros(groups * parts, np.uint64), np.zeros(groups * parts, np.int64)
        sums[full] = np.add.reduceat(mixed, starts)
        counts[full] = np.diff(starts, append=size)
        if parts > 1:
            sums, counts = (np.ravel(x.reshape(-1, parts).sum(1, dtype=x.dtype)[:, None] - x.reshape(-1, parts)) for x in (sums, counts))
        name = mix(np.arange(groups * parts, dtype=np.uint64) + np.uint64(band << 32))
        empty, filled = np.flatnonzero(counts == 0), np.flatnonzero(counts)
        filled = filled[filled < (agreeing + 1 + len(empty)) * parts]
        found.append(mix(sums[filled] ^ name[filled]))
        found.append(mix(name[empty[: max(len(empty) - spare, 0)]] + np.uint64(1)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def profile(hashes: np.ndarray) -> bytes:
    """How many elements of a set fall into each slot, 255 at most."""
    return np.minimum(np.bincount((hashes & np.uint64(PROFILE - 1)).astype(np.int64), minlength=PROFILE), 255).astype(np.uint8).tobytes()


def possible_links(profiles: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets that may be similar enough by their profiles.

    What is reached leaves the search, so a family of copies is passed through once rather than pair by pair.
    """
    links, left = [], np.arange(len(sizes))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            a = reached.pop()
            gaps = np.abs(profiles[left] - profiles[a]).sum(1, dtype=np.int64)
            near = gaps * (100 + percent) <= (sizes[left] + sizes[a]) * (100 - percent)
            links += [(a, b) for b in left[near].tolist()]
            reached += left[near].tolist()
            left = left[~near]
    return links


def new_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets``: pairs of positions, smaller first.

    Intersections are counted through the list of sets that hold each element, so sets without a
    common element are never compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner, flat = owner[order], flat[order]
    ends = np.searchsorted(flat, flat, "right")
    place = np.empty(len(flat), np.int64)
    place[order] = np.arange(len(flat))
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links, at = [], 0
    for i, size in enumerate(sizes.tolist()):
        own = place[at : at + size]
        at += size
        later = ends[own] - own - 1  # holders of the same element that come after this set
        total = int(later.sum())
        if not total:
            continue
        skip = np.repeat(own + 1 - (np.cumsum(later) - later), later)
        shared = np.bincount(owner[skip + np.arange(total)], minlength=len(sets))
        for j in np.flatnonzero((shared > 0) & (100 * shared >= percent * (size + sizes - shared))).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def _block_pairs(members: DataFrame, group: str, load: Column, limit: int) -> DataFrame:
    """Deal the rows of each ``group`` to blocks of about ``limit`` and repeat them for every pair of blocks.

    Adds ``x`` and ``y``, the blocks of a pair. A group within the limit is one block, whose rows stay single.
    """
    large = members.groupBy(group).agg(F.ceil(F.sum(load) / limit).cast("int").alias("blocks")).filter("blocks > 1")
    counted = members.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    placed = counted.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    return placed.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}).drop("blocks", "own", "other")


def _forest(links: Callable[[pa.Table], list[tuple[int, int]]]) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow`` that turns the pairs of rows found by ``links`` into pairs of ids."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, found = table.column("id").combine_chunks(), links(table)
        return pa.table({name: ids.take(pa.array([pair[k] for pair in found], pa.int64())) for k, name in enumerate("ab")})

    return run


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-equal texts that each document belongs to.

    Two documents are linked when their sets of ``shingle``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths. Returns ``id``, ``n_shingles`` (the size of the set) and
    ``component_id``, the smallest id that is reachable over links.

    Fewer words than ``shingle`` make one shingle. Null and empty texts have no set and no links.
    Rows with a null id form no links and get a null component. Rows that share an id are one
    document to the links. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    edges = _band_edges(percent)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def measure(batch: pa.RecordBatch) -> Iterator[tuple]:
        for data in texts(batch, "text"):
            found = shingle_set(data, shingle)
            yield len(found), np.array([_digest(found, seed) for seed in (1, 2)]).view(np.int64), profile(found)

    columns = [("n", pa.int64()), ("digest", pa.list_(pa.int64())), ("profile", pa.binary())]
    sized = rows.mapInArrow(with_columns(["id"], columns, measure), f"id {kind}, n bigint, digest array<bigint>, profile binary").checkpoint()

    equal = ["n", F.col("digest")[0].alias("d0"), F.col("digest")[1].alias("d1")]
    real = sized.filter("id is not null and n > 0")
    classes = real.groupBy(*equal).agg(F.min("id").alias("head"), F.first("profile").alias("profile"))

    # Sets go by half of their first digest, so that copies are one member and ids of any type stay out.
    def signed(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for data in texts(batch, "text"):
            found = shingle_set(data, shingle)
            yield int(_digest(found, 1)) >> 32, signatures(found, percent, edges)

    known = classes.select(F.col("head").alias("id"), "n", "profile", F.shiftright("d0", 32).cast("int").alias("member"))
    expected = real.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    met = shared_signatures(rows.filter("id is not null").select("text"), signed, expected)
    # Different sets of one number wouldn't be seen to meet, so they always do.
    alike = known.groupBy("member").count().filter("count > 1").select(F.col("member").alias("hub"), "member")
    members = met.union(alike).checkpoint()

    def by_profile(table: pa.Table) -> list[tuple[int, int]]:
        flat = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.uint8)
        return possible_links(flat.reshape(-1, PROFILE).astype(np.int16), table.column("n").to_numpy(), percent)

    def by_text(table: pa.Table) -> list[tuple[int, int]]:
        return new_links([shingle_set(zlib.decompress(t), shingle) for t in table.column("packed").to_pylist()], percent)

    def pack(batch: pa.RecordBatch) -> Iterator[tuple]:
        return ((zlib.compress(data or b"", 1),) for data in texts(batch, "text"))

    pair = f"a {kind}, b {kind}"
    chances = _block_pairs(members.join(known, "member"), "hub", F.lit(1), BLOCK_PROFILES).groupBy("hub", "x", "y").applyInArrow(_forest(by_profile), pair)
    stars = components(chances)
    families = stars.select(F.col("a").alias("id"), F.col("b").alias("family")).union(stars.select("b", "b").distinct()).join(known.groupBy("id").agg(F.sum("n").alias("n")), "id")
    tasks = _block_pairs(families, "family", F.col("n"), BLOCK_SHINGLES).drop("n")
    packed = rows.mapInArrow(with_columns(["id"], [("packed", pa.binary())], pack), f"id {kind}, packed binary")
    links = tasks.join(packed, "id").groupBy("family", "x", "y").applyInArrow(_forest(by_text), pair)
    groups = components(links)
    grouped = classes.join(groups, classes["head"] == groups["a"], "left").select("n", "d0", "d1", F.coalesce("b", "head").alias("component"))
    return (
        sized.select("id", *equal)
        .join(grouped, ["n", "d0", "d1"], "left")
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    )
