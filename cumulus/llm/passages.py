"""Removes passages that occur earlier in the corpus, found by exact windows of words.

A count-min sketch of all windows comes first. Each partition counts its own windows, the counts
are added up cell by cell, and a window whose cells were hit at most once anywhere is unique, so
only the others are shuffled and grouped by their words. A sketch overestimates counts but never
underestimates them: no repeated window is lost, and unique ones that share their cells are
recognised when they are grouped.

Neighbouring windows are counted together: a window counts under the smallest hash among the runs of
half its length inside it. Wherever the same window occurs, it holds the same run at another place,
so counting every such place once still overestimates windows, with a sixth of the entries.

The groups return one row per distinct window, its first occurrence, to the document that holds it.
A window that looked repeated and is no first occurrence is a later copy. Frequent passages
therefore never meet in one task, and what is shuffled back doesn't grow with the number of copies.

"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import BATCH_ROWS, texts, with_columns
from cumulus.llm.sketch import Sketch, repeated_hashes
from cumulus.llm.words import covered_words, run_hashes, word_hashes

WINDOW = 20


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :])


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes that windows count under, one per place; the hash of each window)."""
    runs = run_hashes(words, window // 2)
    inside = window - window // 2 + 1
    if len(runs) < inside:
        return runs[:0], runs[:0]
    lowest = _sliding(np.minimum, runs, inside)
    chosen = _sliding(np.maximum, np.pad(lowest, inside - 1), inside) == runs
    return runs[chosen], lowest


def _maybe_repeated(words: np.ndarray, window: int, sketch: Sketch) -> np.ndarray:
    """Starts of the windows whose estimated count is two or more."""
    lowest = _anchors(words, window)[1]
    changes = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1])[: len(lowest)])
    return np.flatnonzero(np.repeat(sketch.repeated(lowest[changes]), np.diff(changes, append=len(lowest))))


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same document. All windows
    are judged on the texts as given. Returns ``id`` with ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single spaces.

    A null or empty text has no words and an empty ``kept_text``. A null id counts as the smallest.
    Rows that share an id count as one place: what only they share stays in each. Texts shorter than
    the window are kept whole. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketch = repeated_hashes(rows.select("text"), lambda batch: (_anchors(word_hashes(t or b""), window)[0] for t in texts(batch, "text")))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for top in range(0, whole.num_rows, BATCH_ROWS):
                batch, found = whole.slice(top, BATCH_ROWS), []
                for at, data in enumerate(texts(batch, "text")):
                    words = word_hashes(data or b"")
                    starts = _maybe_repeated(words, window, sketch.value)
                    if len(starts):
                        windows = run_hashes(words, window)
                        sums = np.cumsum(words >> np.uint64(16))
                        check = sums[starts + window - 1] - sums[starts]
                        found.append((windows[starts].view(np.int64), check.astype(np.uint32).view(np.int32), np.full(len(starts), at), starts.astype(np.int32)))
                if found:
                    windows, checks, rows_at, starts = (pa.array(np.concatenate(x)) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([windows, checks, batch.column("id").take(rows_at), starts], ["window", "check", "id", "start"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(candidates, f"window bigint, check int, id {kind}, start int")
    # The ordered hash and a sum over the words, 96 bits in all, keep windows of different words apart.
    first = found.groupBy("window", "check").agg(F.min(F.struct("id", "start")).alias("first")).select("first.*")
    firsts = first.groupBy(F.col("id").alias("holder")).agg(F.collect_list("start").alias("firsts"))

    def strip(batch: pa.RecordBatch) -> Iterator[tuple]:
        for data, own in zip(texts(batch, "text"), batch.column("firsts"), strict=True):
            data = data or b""
            seen = _maybe_repeated(word_hashes(data), window, sketch.value)
            later = np.setdiff1d(seen, own.values.to_numpy() if own.is_valid else [])
            words = data.split()
            if not len(later):
                yield len(words), 0, b" ".join(words).decode("utf-8", "replace")
                continue
            gone = covered_words(later, window, len(words))
            kept = b" ".join(w for w, dropped in zip(words, gone.tolist(), strict=True) if not dropped)
            yield len(words), int(gone.sum()), kept.decode("utf-8", "replace")

    joined = rows.join(firsts, rows["id"].eqNullSafe(firsts["holder"]), "left").select("id", "text", "firsts")
    columns = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]
    out = joined.mapInArrow(with_columns(["id"], columns, strip), f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
    return out.select(F.col("id").alias(id), "n_words", "n_removed", "kept_text")
