"""Accepts or rejects documents by statistics of their text, with boosted trees fitted to labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import BATCH_ROWS, texts, with_columns
from cumulus.llm.boosting import Trees, fit_trees
from cumulus.llm.words import WHITE_SPACE, covered_words, run_hashes, word_hashes

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_CHANCE = 0.5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Per statistic, whether more of it may only count for (1) or against (-1) a document, or either (0).
STATISTICS = {"symbols": -1, "repeated_lines": -1, "repeated_words": -1, "distinct_words": 0, "word_length": 0, "capitals": -1, "exclamations": -1, "digits": 0, "punctuation": 0, "words": 0}


def _bytes_in(histogram: np.ndarray, chars: bytes) -> int:
    return int(histogram[np.frombuffer(chars, np.uint8)].sum())


def text_statistics(data: bytes | None) -> tuple[list[int], list[float]]:
    """The values of ``COUNTS`` and of ``STATISTICS`` for one text; null and empty texts give zeros."""
    data = data or b""
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = word_hashes(data)
    n = len(words)
    runs = run_hashes(words, 3)
    _, which, often = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = int(covered_words(np.flatnonzero(often[which] > 1), 3, n).sum())
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    same_lines = len(lines) - len(set(lines))
    chars = len(data) - int(histogram[0x80:0xC0].sum()) - _bytes_in(histogram, WHITE_SPACE)
    symbols = _bytes_in(histogram, SYMBOLS)
    counts = [n, chars, symbols, same_lines, repeated]
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    capitals, digits = int(histogram[65:91].sum()), int(histogram[48:58].sum())
    shares = [symbols * per_word, same_lines / max(len(lines), 1), repeated * per_word, len(np.unique(words)) * per_word, chars * per_word]
    return counts, [*shares, capitals * per_char, int(histogram[33]) * per_word, digits * per_char, _bytes_in(histogram, b".,;:?") * per_word, float(n)]


def fit_rules(sample: DataFrame) -> Trees:
    """Fit trees to a bounded sample of (label 0 or 1, text); statistics are taken on the executors."""
    columns = [("statistics", pa.list_(pa.float64()))]
    measure = with_columns(["label"], columns, lambda batch: ((text_statistics(t)[1],) for t in texts(batch, "text")))
    rows = sample.mapInArrow(measure, "label int, statistics array<double>").toArrow()
    statistics = np.array(rows.column("statistics").to_pylist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(statistics, rows.column("label").to_numpy().astype(float), np.array(list(STATISTICS.values())))


def _verdicts(batch: pa.RecordBatch, text: str, trees: Trees) -> Iterator[tuple]:
    found = [text_statistics(t) for t in texts(batch, text)]
    scores = 1 / (1 + np.exp(-trees.scores(np.array([s for _, s in found]).reshape(-1, len(STATISTICS)))))
    for (counts, _), score in zip(found, scores.tolist(), strict=True):
        failed = counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]
        yield *counts, failed, score, not failed and score >= KEEP_CHANCE


def judge_documents(docs: DataFrame, trees: Trees, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words, or with more than half of their
    words in a three-word window that occurs again in the text. The trees judge the others: ``kept``
    means that their chance of a good label is at least ``KEEP_CHANCE``.

    Null and empty texts have no words and fail. Repeated rows and null ids are judged like any other
    row. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    held = docs.sparkSession.sparkContext.broadcast(trees)
    columns = [*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    judge = with_columns(["id"], columns, lambda batch: _verdicts(batch, "text", held.value))
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id)


def accepted_documents(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns and without a shuffle."""
    held = docs.sparkSession.sparkContext.broadcast(trees)

    def accept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                yield batch.filter(pa.array([verdict[-1] for verdict in _verdicts(batch, text, held.value)], pa.bool_()))

    return docs.mapInArrow(accept, docs.schema)
