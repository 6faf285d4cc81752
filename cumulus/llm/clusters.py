"""Clusters vectors around centroids, block by block, skipping centroids that no vector of a block can be nearest to.

Vectors are sorted along a Hilbert curve, so that neighbours in the order are close in space, and packed
into blocks that know the least and greatest value of every component. From this box follow the least and
the greatest distance that any vector in it can have to a centroid. A centroid whose least distance exceeds
another's greatest is nearest to none of them; the block's vectors are compared with the others only.

Components are whole numbers and all distances and sums are exact, so the result depends neither on the
blocks nor on how rows are dealt to tasks. How many centroids are skipped depends on the data: many for
vectors in few tight groups, hardly any for vectors spread evenly in many dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_dir

GRID = 256
LARGEST = 1 << 27
CURVE_BITS = 4
BLOCK_VECTORS = 256
EXACT_IN_DOUBLE = 1 << 22  # below this, products of components add up exactly in double precision


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place on a Hilbert curve of each row of ``cells``, whose columns are whole numbers of ``bits`` bits.

    From the highest bit down, each cell's corner decides how the smaller curve inside it is turned:
    where a coordinate's bit is set the first coordinate is mirrored, else the two are swapped. The
    keys compare like the places do.
    """
    at = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(at)):
            upper = (at[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (at[0] ^ at[axis]) & below)
            at[0] ^= np.where(upper, below, swap)
            at[axis] ^= swap
    for axis in range(1, len(at)):
        at[axis] ^= at[axis - 1]
    flips = np.zeros(at.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((at[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    at ^= flips
    planes = (at[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, at.shape[1]).T.astype(np.uint8), axis=1)]


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of and squared distance to the nearest centroid of each vector in the box; ties go to the smaller number."""
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    near = np.flatnonzero(least <= most.min())
    small = max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) < EXACT_IN_DOUBLE
    v, c = (x.astype(np.float64 if small else np.int64) for x in (vectors, centroids[near]))
    squares = (v**2).sum(1)[:, None] - 2 * (v @ c.T) + (c**2).sum(1)
    best = squares.argmin(1)
    return near[best].astype(np.int32), squares[np.arange(len(v)), best].astype(np.int64)


def _blocks(vectors: DataFrame, kind: str, width: int, centroids: np.ndarray) -> DataFrame:
    """``vectors`` (id, vector) in Hilbert order as blocks: ``ids``, and ``box`` and ``vectors`` as packed numbers."""
    floor, ceiling = int(centroids.min()), int(centroids.max()) + 1

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = _components(batch.column("vector"), width)
            cells = (np.clip(flat, floor, ceiling - 1) - floor) * (1 << CURVE_BITS) // (ceiling - floor)
            packed = [row.tobytes() for row in flat.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary()), pa.array(packed, pa.binary())], ["id", "place", "vector"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                rows = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int32).reshape(-1, width)
                box = np.stack([rows.min(0), rows.max(0)])
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([box.tobytes()]), pa.array([rows.tobytes()])], ["ids", "box", "vectors"])

    placed = vectors.mapInArrow(place, f"id {kind}, place binary, vector binary")
    # Many vectors may be equal; their ids keep them from ending up in one task.
    order = ["place", "vector", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, f"ids array<{kind}>, box binary, vectors binary")


def _components(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _assign(blocks: DataFrame, centroids: np.ndarray, schema: str, result: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``result`` yields for each block from ids, vectors, and numbers of and distances to their centroids."""
    width = centroids.shape[1]
    held = blocks.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, box, packed in zip(*(batch.column(c) for c in ("ids", "box", "vectors")), strict=True):
                rows = np.frombuffer(packed.as_py(), np.int32).reshape(-1, width).astype(np.int64)
                low, high = np.frombuffer(box.as_py(), np.int32).reshape(2, width).astype(np.int64)
                yield from result(ids.values, rows, *nearest(rows, low, high, held.value))

    return blocks.mapInArrow(run, schema)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""

    def sums(ids: pa.Array, rows: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, place = np.unique(cluster, return_inverse=True)
        total = np.zeros((len(found), rows.shape[1] + 1), np.int64)
        np.add.at(total, place, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "total"])

    partial = _assign(blocks, centroids, "cluster int, total array<bigint>", sums)
    # Decimal sums can't overflow. There is one value per centroid and component, few enough for the driver.
    columns = [F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"c{k}") for k in range(centroids.shape[1] + 1)]
    moved = centroids.copy()
    for cluster, *total, count in partial.groupBy("cluster").agg(*columns).collect():
        moved[cluster] = [int(t) // int(count) for t in total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, width: int, seed: str = "", id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """K-means over the vectors with ``width`` components, each taken as the whole number below ``GRID`` times its value.

    The ``clusters`` vectors with the smallest SHA-256 of ``seed`` and their id are the first centroids.
    Each of ``rounds`` rounds moves every centroid to the mean of the vectors nearest to it. Returns
    ``id``, ``cluster``, ``distance`` (squared, to the final centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``.

    Vectors that are null, of another width, or hold a null or a non-finite value are left out. With
    fewer vectors than ``clusters`` there are as many centroids as vectors; without any, no rows.
    Repeated rows and null ids count like others. Components beyond ``LARGEST`` count as that, so that
    distances fit a long. Other columns of ``vectors`` are not read.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    limit = F.lit(float(LARGEST))
    component = F.transform("vector", lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * GRID))))
    usable = (F.size("vector") == width) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).filter(usable).withColumn("vector", component)
    draw = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(draw, "id", "vector").limit(clusters).select("vector").collect()
    kind = kept.schema["id"].dataType.simpleString()
    assigned_as = f"id {kind}, cluster int, distance bigint"
    if not first:
        none = f"id {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], none).withColumnRenamed("id", id)
    centroids = np.array([row["vector"] for row in first], np.int64)
    blocks = _blocks(kept, kind, width, centroids).checkpoint()
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def rows(ids: pa.Array, _: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = _assign(blocks, centroids, assigned_as, rows).checkpoint()
    inertia = {row["cluster"]: int(row["total"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
