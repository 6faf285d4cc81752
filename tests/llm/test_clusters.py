"""Exact k-means against a plain computation with Python's whole numbers. All vectors are made up."""

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from cumulus.llm import clusters


def plain(rows, k, rounds, width):
    """The expected (id, cluster, distance, cluster inertia, inertia, digest) of every usable row."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(usable, key=lambda r: (hashlib.sha256(f"s{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in usable:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in usable]
    inertia = Counter()
    for _, n, d in found:
        inertia[n] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digests[n]) for i, n, d in found)


@pytest.mark.parametrize(("scale", "spread"), [(1.0, 1.0), (1.0, 0.01), (30_000.0, 0.1)])
def test_clusters_match_a_plain_computation(spark, scale, spread):
    rng = random.Random(3)
    centres = [[rng.uniform(-scale, scale) for _ in range(6)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, spread * scale) for c in rng.choice(centres)]) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(1000, 1400)] + [rows[5], rows[5], (None, rows[7][1])]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [math.nan] * 6), (2004, [-math.inf] + [0.0] * 5), (2005, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<double>, cluster string").repartition(4)
    got = Counter(map(tuple, clusters.cluster_vectors(table, 12, 3, 6, seed="s").collect()))
    assert got == plain(rows + odd, 12, 3, 6)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert Counter(map(tuple, clusters.cluster_vectors(table, 5, 2, 2, seed="s").collect())) == plain(rows, 5, 2, 2)
    assert clusters.cluster_vectors(table.limit(0), 5, 2, 2).count() == 0


def test_far_centroids_are_skipped_without_changing_the_result():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-5000, 5000, (30, 4))
    vectors = centroids[3] + rng.integers(-60, 60, (50, 4))
    want = ((vectors[:, None] - centroids) ** 2).sum(2)
    cluster, distance = clusters.nearest(vectors, vectors.min(0), vectors.max(0), centroids)
    assert (cluster == want.argmin(1)).all() and (distance == want.min(1)).all()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 4), (3, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = clusters.hilbert_keys(cells, bits)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
