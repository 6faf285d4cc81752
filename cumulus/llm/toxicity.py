"""Scores texts for toxicity with two Kneser-Ney models of letters, one per class.

Runs of ``ORDER`` letters are counted over all labelled documents, once for toxic and once for ordinary
ones. Each class then has a model that says how likely a letter is after those before it. Where a run is
rare, a model falls back on shorter runs, and below ``OWN_ORDER`` letters on counts that both classes
share, so what neither class has seen speaks for neither. A text's evidence is the ratio of the likelihoods
that the models give it (log), normalised by its length, and a logistic curve turns that into a chance.

Letters rather than words carry the models because insults come inflected and compounded. Texts are
lower-cased and all that isn't a letter becomes one gap, which leaves ``SYMBOLS ** ORDER`` possible runs:
the models have a fixed size however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import texts, with_columns
from cumulus.llm.labelled import labelled_sample

ORDER = 4
OWN_ORDER = 3
SYMBOLS = 32
DISCOUNT = 0.75
CURVE_SHARE = 4
CURVE_ROWS = 16_000
PENALTY = 0.01
SOME_LETTERS = 200


def _symbol_table() -> np.ndarray:
    """The symbol of every code point: 0 a gap, 1 to 26 the letters a to z, the rest shared by other letters."""
    table = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % (SYMBOLS - 27)
    return table


_SYMBOL = _symbol_table()


def letter_runs(data: bytes | None) -> np.ndarray:
    """The number of every run of ``ORDER`` symbols in a UTF-8 text, in order."""
    codes = np.frombuffer(f" {(data or b'').decode(errors='replace')} ".lower().encode("utf-32-le"), np.uint32)
    symbols = _SYMBOL[np.minimum(codes, len(_SYMBOL) - 1)]
    filled = symbols > 0
    symbols = symbols[filled | np.append(True, filled[:-1])].astype(np.int32)
    count = max(len(symbols) - ORDER + 1, 0)
    runs = np.zeros(count, np.int32)
    for k in range(ORDER):
        runs = runs * SYMBOLS + symbols[k : k + count]
    return runs


def _likelihoods(counts: np.ndarray, order: int) -> np.ndarray:
    """The chance of each run's last symbol after the others, for both classes (the first axis).

    Shorter runs count the different symbols that come before them, not how often they occur.
    """
    if order == 0:
        return np.full((2, 1), 1 / SYMBOLS, np.float32)
    shorter = (counts.reshape(2, SYMBOLS, -1) > 0).sum(1).astype(np.float32)
    if order == OWN_ORDER:
        shorter[:] = shorter.sum(0)
    backoff = _likelihoods(shorter, order - 1)
    after = counts.reshape(2, -1, SYMBOLS)
    seen = after.sum(2, keepdims=True)
    left = np.where(seen > 0, DISCOUNT * (after > 0).sum(2, keepdims=True) / np.maximum(seen, 1), 1)
    own = np.maximum(after - DISCOUNT, 0) / np.maximum(seen, 1)
    below = np.tile(backoff, (1, SYMBOLS)).reshape(after.shape)
    return (own + left * below).reshape(2, -1).astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """``ratios`` says how much more likely each run is in toxic texts (log); ``curve`` turns a text's evidence into a chance."""

    ratios: np.ndarray
    curve: np.ndarray

    def evidence(self, data: bytes | None) -> float:
        """The log-ratio of the likelihoods of a text per letter; a few letters alone prove little."""
        runs = letter_runs(data)
        return float(self.ratios[runs].sum(dtype=np.float64)) / (len(runs) + SOME_LETTERS)

    def chance(self, data: bytes | None) -> float:
        return float(_logistic(self.curve[0] + self.curve[1] * self.evidence(data)))


def _fitted_curve(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and slope of a logistic regression, by Newton's method.

    One ordinary text without letters is added, so that without any labels nothing counts as toxic.
    """
    x, y = np.append(evidence, 0.0), np.append(labels, 0.0)
    scale = np.array([1.0, max(np.sqrt((x**2).mean()), 1e-9)])
    x, weights = np.column_stack([np.ones(len(x)), x]) / scale, np.zeros(2)
    for _ in range(50):
        chance = _logistic(x @ weights)
        slope = x.T @ (chance - y) + PENALTY * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + PENALTY * np.eye(2)
        move = np.linalg.solve(bend, slope)
        weights -= move / max(1.0, np.abs(move).max())
    return weights / scale


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic: Column, id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from all documents of ``docs`` that ``labels`` marks as ``toxic`` (1) or not (0).

    Three in four labelled documents are counted. Of the rest, up to ``CURVE_ROWS`` fit the logistic
    curve, which would be too sure of itself on texts that the models have seen. Labels that are null,
    have no document or disagree about a document are left out.
    """
    marked = labels.select(F.col(id).alias("id"), toxic.cast("int").alias("toxic"))
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "id"), F.lit(CURVE_SHARE)) == 0
    agreed = marked.filter(~for_curve).groupBy("id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).filter("toxic = most")
    # Labels grow with the documents, so they aren't broadcast. Those of one partition fit in memory unsorted.
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(agreed.hint("shuffle_hash"), "id").select("toxic", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SYMBOLS**ORDER), np.int64)
        for batch in batches:
            for label, data in zip(batch.column("toxic").to_pylist(), texts(batch, "text"), strict=True):
                np.add.at(counts[min(max(label, 0), 1)], letter_runs(data), 1)
        runs = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int32()), *map(pa.array, counts[:, runs])], ["run", "ordinary", "toxic"])

    counted = rows.mapInArrow(count, "run int, ordinary bigint, toxic bigint").groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, SYMBOLS**ORDER), np.float32)
    for row, name in enumerate(("ordinary", "toxic")):
        counts[row, counted.column("run").to_numpy()] = counted.column(name).to_numpy()
    ordinary, hostile = _likelihoods(counts, ORDER)
    model = ToxicityModel(np.log(hostile / ordinary), np.zeros(2))

    sample = labelled_sample(docs, labels.filter(F.pmod(F.xxhash64(F.lit("curve"), F.col(id)), F.lit(CURVE_SHARE)) == 0), toxic, id, text, CURVE_ROWS)
    held = docs.sparkSession.sparkContext.broadcast(model)
    measure = with_columns(["label"], [("evidence", pa.float64())], lambda batch: ((held.value.evidence(t),) for t in texts(batch, "text")))
    measured = sample.mapInArrow(measure, "label int, evidence double").toArrow()
    return ToxicityModel(model.ratios, _fitted_curve(measured.column("evidence").to_numpy(), measured.column("label").to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as ``id`` and ``score``, the chance that it is toxic, from its whole text alone.

    Null and empty texts and texts without letters get the curve's value for no evidence. Repeated rows
    and null ids are scored like any other row. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    score = with_columns(["id"], [("score", pa.float64())], lambda batch: ((held.value.chance(t),) for t in texts(batch, "text")))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id)
