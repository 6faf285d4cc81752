"""Toxicity scores on made-up texts, judged on documents that were not learned from."""

import random

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm import toxicity


def made_up_texts(seed, n):
    """Texts of random syllables; every fifth also holds invented insults, in changing inflections."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "os", "ru", "pe", "é", "lin"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.choice([20, 60, 400]))]
        if i % 5 == 0:
            for _ in range(len(words) // 15 + 1):
                words[rng.randrange(len(words))] = rng.choice(["Grobzok", "GROBZOKS", "zokgrobben"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = made_up_texts(1, 600)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int").withColumn("toxic", F.lit("another column"))
    labels = docs.select("doc_id", "label").filter("doc_id < 400")
    odd = spark.createDataFrame([(1, 1), (2, None), (None, 1), (10_000, 1)], "doc_id bigint, label int")
    model = toxicity.fit_toxicity(docs.drop("label"), labels.union(odd), F.col("label"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.3) == bool(label) for i, _, label in rows[400:]]
    assert np.mean(right) > 0.97


def test_odd_texts_get_a_score(spark):
    docs = spark.createDataFrame(made_up_texts(2, 200), "doc_id bigint, text string, label int")
    model = toxicity.fit_toxicity(docs, docs, F.col("label"))
    texts = [(1, None), (2, ""), (3, " 12 !?\n"), (4, "文字 😀 ǅ"), (None, "lo"), (None, "lo"), (6, "kalo miter " * 200_000)]
    got = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id bigint, text string"), model).collect()
    assert len(got) == 7 and all(0 <= r.score < 0.3 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2, 3)}) == 1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(made_up_texts(3, 20), "doc_id bigint, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.limit(0), F.col("label"))
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(docs, model).collect())


def test_likelihoods_of_the_last_letter_add_up_to_one():
    counts = np.random.default_rng(1).poisson(0.2, (2, toxicity.SYMBOLS**toxicity.ORDER)).astype(np.float32)
    sums = toxicity._likelihoods(counts, toxicity.ORDER).reshape(2, -1, toxicity.SYMBOLS).sum(2)
    assert np.allclose(sums, 1, atol=1e-4)
