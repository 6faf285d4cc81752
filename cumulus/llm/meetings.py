"""Finds which members share a signature, when there are far more signatures than rows.

Signatures are cut into slices of their range. A task sorts what it has signed and sends each slice as one
packed row: the gaps between neighbouring signatures, low bytes first so that the high ones, mostly zero,
vanish when the shuffle compresses them, and four bytes for each member. That is about seven bytes a
signature, however many there are, and nothing is broadcast.

Of a signature 32 bits are kept within its slice. Different ones may therefore meet by chance, but none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_SIGNATURES = 1 << 20
MOST_BITS = 24
FLUSH = 1 << 22
HALF = np.uint64(32)


def firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted, non-empty array starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _pack(signatures: np.ndarray, members: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row for each slice, named by the first ``bits`` of its signatures."""
    order = np.argsort(signatures)
    signatures, members = signatures[order], members[order]
    slices = (signatures >> np.uint64(64 - bits)).astype(np.int32)
    rest = (signatures >> np.uint64(32 - bits)).astype(np.uint32)
    starts, packed = firsts(slices), []
    for lo, hi in pairwise([*starts.tolist(), len(slices)]):
        gaps = np.diff(rest[lo:hi], prepend=np.uint32(0))
        packed.append(gaps.view(np.uint8).reshape(-1, 4).T.tobytes() + members[lo:hi].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(slices[starts]), pa.array(packed, pa.binary())], ["slice", "packed"])


def _unpack(packed: bytes) -> np.ndarray:
    """The signatures of a packed row in the high halves, their members in the low ones."""
    gaps, members = np.frombuffer(packed, np.uint8).reshape(2, -1)
    rest = np.cumsum(np.ascontiguousarray(gaps.reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)
    return rest.astype(np.uint64) << HALF | np.frombuffer(members.tobytes(), np.uint32)


def _meet(pieces: list[np.ndarray]) -> pa.RecordBatch:
    """The members of every signature in a slice that several have, each beside the smallest of them."""
    signed = np.sort(np.concatenate(pieces))
    signed = signed[firsts(signed)]
    starts = firsts(signed >> HALF)
    counts = np.diff(starts, append=len(signed))
    members = signed.astype(np.uint32)
    hubs = np.repeat(members[starts], counts)
    met = np.unique((hubs.astype(np.uint64) << HALF | members)[np.repeat(counts > 1, counts)])
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.uint32).view(np.int32)) for x in (met >> HALF, met)], ["hub", "member"])


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the packed rows of each slice, which arrive one slice after another."""
    current, pieces = None, []
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number != current and pieces:
                yield _meet(pieces)
                pieces = []
            current = number
            pieces.append(_unpack(packed.as_py()))
    if pieces:
        yield _meet(pieces)


def shared_signatures(rows: DataFrame, sign: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]], expected: int) -> DataFrame:
    """Which members meet: distinct pairs of ``hub`` and ``member``, both int.

    ``sign`` yields a member, a number of 32 bits, and its signatures for each row of a batch; rows of one
    member count once. Members with a common signature stand beside the same hub, the smallest of them as
    an unsigned number. ``expected`` is roughly the number of signatures and only sets how finely they are cut.
    """
    bits = min(max((expected // SLICE_SIGNATURES).bit_length(), 1), MOST_BITS)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            return _pack(np.concatenate(held), np.repeat(np.array(members, np.uint32), [len(found) for found in held]), bits)

        for batch in batches:
            for member, found in sign(batch):
                if len(found):
                    members.append(member)
                    held.append(found)
                    size += len(found)
                if size >= FLUSH:
                    yield flush()
                    members, held, size = [], [], 0
        if size:
            yield flush()

    packed = rows.mapInArrow(pack, "slice int, packed binary").repartition("slice").sortWithinPartitions("slice")
    return packed.mapInArrow(_meetings, "hub int, member int").distinct()
