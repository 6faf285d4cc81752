"""Small helpers for functions that Spark calls with batches of Arrow rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BATCH_ROWS = 512


def texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes | None]:
    """The UTF-8 bytes of a string column, one text at a time."""
    values = batch.column(column).cast(pa.large_binary() if pa.types.is_large_string(batch.column(column).type) else pa.binary())
    return (v.as_py() for v in values)


def with_columns(kept: list[str], columns: list[tuple[str, pa.DataType]], compute: Callable[[pa.RecordBatch], Iterator[tuple]]) -> Callable:
    """A function for ``mapInArrow`` that returns the ``kept`` columns of every row, then new ``columns``.

    ``compute`` yields one tuple of the new values for each row of a batch. Batches are cut to
    ``BATCH_ROWS`` rows so that long texts don't pile up.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                made = list(zip(*compute(batch), strict=True))
                arrays = [pa.array(v, kind) for v, (_, kind) in zip(made, columns, strict=True)]
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *arrays], [*kept, *(c for c, _ in columns)])

    return run
