"""A count-min sketch that tells which of very many hashes may occur more than once.

Each partition counts its own hashes, and the counts are added up cell by cell. A hash falls into one
cell of either row; if it occurs twice, both cells were hit twice. The opposite doesn't hold, so what
the sketch lets through must still be grouped, but nothing repeated is lost.

A bit per cell is kept and broadcast, at most ``2 * MOST_CELLS`` bits or 64 MB. With far more hashes
than cells the sketch lets more through, and grouping does more of the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cumulus.llm.words import mix

MOST_CELLS = 1 << 28
CELLS_PER_ROW = 512
SLICE = 1 << 16
FLUSH = 1 << 22


@dataclass
class Sketch:
    """``bits`` says for each cell of both rows, ``width`` cells each, whether it was hit twice."""

    bits: np.ndarray
    width: int

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may occur more than once."""
        out = np.ones(len(hashes), bool)
        for cells in _cells(hashes, self.width):
            out &= (self.bits[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8)) & 128 > 0
        return out


def _cells(anchors: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each hash in either row of the sketch; the second row follows the first."""
    mixed = mix(anchors)  # the smallest of several hashes is no longer spread evenly
    low, high = mixed & np.uint64(width - 1), (mixed >> np.uint64(32)) & np.uint64(width - 1)
    return [low, high + np.uint64(width)]


def _partition_sketch(anchors: np.ndarray, width: int) -> pa.RecordBatch:
    """The cells hit by some hashes, as one row per slice of the sketch.

    Cells within a slice are sorted and stored as gaps of two bytes, all low bytes first: the high
    bytes are mostly zero and vanish when the shuffle compresses them.
    """
    slices, packed = [], []
    for cells in _cells(anchors, width):
        cells.sort()
        number = cells >> np.uint64(16)
        bounds = np.flatnonzero(np.diff(number, prepend=number[:1] + np.uint64(1), append=number[-1:] + np.uint64(1)))
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            gaps = np.diff((cells[lo:hi] & np.uint64(SLICE - 1)).astype(np.uint16), prepend=np.uint16(0))
            slices.append(int(number[lo]))
            packed.append(gaps.view(np.uint8).reshape(-1, 2).T.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(packed, pa.binary())], ["slice", "cells"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partition sketches that arrive sorted by slice; yield which cells were hit twice or more."""
    current, counts = None, np.zeros(SLICE, np.uint8)

    def bits() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["slice", "cells"])

    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number != current:
                if current is not None:
                    yield bits()
                current = number
                counts[:] = 0
            gaps = np.ascontiguousarray(np.frombuffer(packed.as_py(), np.uint8).reshape(2, -1).T).view(np.uint16).ravel()
            hits = np.bincount(np.cumsum(gaps, dtype=np.int64), minlength=SLICE)
            counts = np.minimum(counts + hits, 2).astype(np.uint8)
    if current is not None:
        yield bits()


def repeated_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Broadcast:
    """The sketch of all that ``hashes`` yields for batches of ``rows``, as a broadcast ``Sketch``."""
    width = SLICE
    while width < min(MOST_CELLS, CELLS_PER_ROW * rows.count()):
        width *= 2

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in hashes(batch):
                held.append(found)
                size += len(held[-1])
                if size >= FLUSH:
                    yield _partition_sketch(np.concatenate(held), width)
                    held, size = [], 0
        if size:
            yield _partition_sketch(np.concatenate(held), width)

    sketches = rows.mapInArrow(count, "slice int, cells binary")
    merged = sketches.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, cells binary")
    bits = np.zeros((2 * width // SLICE, SLICE // 8), np.uint8)
    for row in merged.collect():
        bits[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(Sketch(bits.ravel(), width))
