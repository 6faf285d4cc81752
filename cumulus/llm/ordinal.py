"""Grades documents with an ordinal regression on their words.

Grades are ordered, such as hostile < junk < good. One weight per hashed feature gives a text a score,
and ordered thresholds cut the scores into grades: the chance of a grade of at most ``k`` is the
logistic function of threshold ``k`` minus the score. All grades share the weights, so a few labels
of one grade still profit from those of the others.

Features are the words of a text, their first letters, which inflected forms of a word share, and, so
that shouting, markup and repetition show in any language, how common each shape of word is in it and
how many of its words differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.arrow import texts, with_columns
from cumulus.llm.words import mix, word_hashes, word_spans

BUCKETS = 1 << 18
STEPS = 150
RATE = 0.05
PENALTY = 1e-5
LEAST_DEPENDENCE = 30.0
STEM = 4
_KIND = np.zeros(256, np.uint64)  # 1 capital, 2 other letter, 3 digit, 0 any other character
_KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[48:58] = 1, 2, 2, 3


def features(data: bytes | None) -> np.ndarray:
    """The distinct hash buckets of a text's words, their stems, word shapes and share of different words."""
    data = data or b""
    lower = data.lower()
    words = np.unique(np.concatenate([word_hashes(lower, letters=True), mix(word_hashes(lower, letters=True, stem=STEM))]))
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.int32)
    chars = np.frombuffer(data, np.uint8)
    last = np.where(_KIND[chars[ends - 1]] > 0, 0, chars[ends - 1]).astype(np.uint64)
    shapes, often = np.unique((_KIND[chars[starts]] * 4 + _KIND[chars[(starts + ends) // 2]]) * 256 + last, return_counts=True)
    rarity = np.ceil(-np.log2(often / len(starts))).astype(np.uint64)
    different = np.uint64(8 * len(np.unique(word_hashes(data))) // len(starts))
    looks = mix(np.append(shapes * 64 + rarity + 1, (1 << 20) + different))
    return np.unique((np.concatenate([words, looks]) & np.uint64(BUCKETS - 1)).astype(np.int32))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Word weights and ascending thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, found: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
        """Maximum likelihood with a small penalty on weights, by Adam steps over the whole sample.

        Only features that depend on the grade beyond chance take part (a chi-square test against
        ``LEAST_DEPENDENCE``). The many others would together drown out the few that tell grades apart.
        """
        n_grades = int(grades.max()) + 1 if len(grades) else 1
        lengths = np.array([len(f) for f in found], np.int64)
        flat = np.concatenate([*found, np.zeros(0, np.int32)])
        seen = np.bincount(np.repeat(grades, lengths) * BUCKETS + flat, minlength=n_grades * BUCKETS).reshape(n_grades, BUCKETS)
        expected = seen.sum(0) * (np.bincount(grades, minlength=n_grades) / max(len(grades), 1))[:, None]
        telling = ((seen - expected) ** 2 / np.maximum(expected, 1e-9)).sum(0) >= LEAST_DEPENDENCE
        found = [f[telling[f]] for f in found]
        shares = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)
        thresholds = np.log(shares[:-1] / (shares[-1] - shares[:-1]))
        weights = np.zeros(BUCKETS)
        lengths = np.array([len(f) for f in found], np.int64)
        flat = np.concatenate([*found, np.zeros(0, np.int32)])
        owner = np.repeat(np.arange(len(found)), lengths)
        state = np.zeros((2, BUCKETS + n_grades - 1))
        for step in range(1, STEPS + 1):
            score = np.bincount(owner, weights[flat], len(found))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
            chance = np.maximum(upper - lower, 1e-9)
            slope = np.bincount(flat, (1 - upper - lower)[owner], BUCKETS) / len(grades) + PENALTY * weights
            up = np.bincount(grades, upper * (1 - upper) / chance, n_grades)[:-1]
            down = np.bincount(grades, lower * (1 - lower) / chance, n_grades)[1:]
            gradient = np.concatenate([slope, (down - up) / len(grades)])
            state[0] = 0.9 * state[0] + 0.1 * gradient
            state[1] = 0.99 * state[1] + 0.01 * gradient**2
            move = RATE * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            weights -= move[:BUCKETS]
            thresholds = np.maximum.accumulate(thresholds - move[BUCKETS:])
        return cls(weights.astype(np.float32), thresholds)

    def tails(self, found: np.ndarray) -> np.ndarray:
        """The chances that a text reaches grade 1, 2 and so on."""
        return 1 - _logistic(self.thresholds - float(self.weights[found].sum()))


def fit_grades(sample: DataFrame) -> OrdinalModel:
    """Fit a model to a bounded sample of (label, text); texts are reduced to features on the executors."""
    columns = [("found", pa.list_(pa.int32()))]
    reduce = with_columns(["label"], columns, lambda batch: ((features(t),) for t in texts(batch, "text")))
    rows = sample.mapInArrow(reduce, "label int, found array<int>").toArrow()
    found = [np.asarray(x.values) for x in rows.column("found")]
    return OrdinalModel.fit(found, rows.column("label").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``expected_grade`` and ``top_chance``, the chance of the highest grade.

    A null or empty text has no words and gets what the thresholds alone give. Repeated rows and null
    ids are graded like any other row. A model fitted to no or one grade gives grade 0 and chance 1.
    Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batch: pa.RecordBatch) -> Iterator[tuple]:
        for data in texts(batch, "text"):
            tails = held.value.tails(features(data))
            yield float(tails.sum()), float(tails[-1]) if len(tails) else 1.0

    columns = [("expected_grade", pa.float64()), ("top_chance", pa.float64())]
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(with_columns(["id"], columns, grade), f"id {kind}, expected_grade double, top_chance double").withColumnRenamed("id", id)
