"""The Merkle manifest against a plain recursive computation. All documents are made up."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cumulus.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of a list of digests and each one's siblings on the way up, as (left, right) pairs."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, place in zip(paths, places):
            run, slot = runs[place // 8], place % 8
            path.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, places = [sha(*run) for run in runs], [p // 8 for p in places]
    return nodes[0], paths


def expected(rows):
    """What ``rows`` of (tree, order, digest) should give: {row: (subroot, root, proof)}."""
    trees = defaultdict(list)
    for tree, order, leaf in rows:
        trees[tree].append((order is not None, order or 0, leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    low = {t: climb([leaf for *_, leaf in sorted(trees[t])]) for t in names}
    root, upper = climb([low[t][0] for t in names])
    out = {}
    for place, tree in enumerate(names):
        for (known, order, leaf), path in zip(sorted(trees[tree]), low[tree][1]):
            proof = sha(*(a + b for a, b in path + upper[place]))
            out[tree, order if known else None, leaf] = (low[tree][0], root, proof)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, "b": 1, None: 3}, {"en": 1300, "de": 513, "": 65, "É": 64, None: 2, **{f"t{i}": 1 for i in range(9)}}])
def test_roots_and_proofs_match_a_plain_computation(spark, sizes):
    rng = random.Random(1)
    rows = [(tree, rng.randrange(-(10**9), 10**9), sha(str(tree), str(i))) for tree, n in sizes.items() for i in range(n)]
    if len(rows) > 100:
        rows += [("en", 5, sha("one")), ("en", 5, sha("two")), ("en", 5, sha("two")), ("en", None, sha("no id"))]
    table = spark.createDataFrame(rows, "lang string, doc_id bigint, leaf string").withColumn("path", F.lit("replaced")).repartition(5)
    got = manifest.merkle_manifest(table, "lang", "doc_id").select("*", manifest.proof_digest("path").alias("proof"), manifest.folded("leaf", "path").alias("folded")).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        subroot, root, proof = want[r.lang, r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert r.proof == proof or rows.count((r.lang, r.doc_id, r.leaf)) > 1


def test_a_changed_leaf_does_not_fold_to_the_root(spark):
    table = spark.range(30).select(F.lit(None).cast("string").alias("lang"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = manifest.merkle_manifest(table, "lang", "id")
    assert proved.filter(manifest.folded(F.sha2(F.lit("changed"), 256), "path") == F.col("root")).count() == 0


def test_digests_frame_their_values(spark):
    row = spark.createDataFrame([("né", None, 12)], "a string, b string, c bigint").select(manifest.digest_of("a", "b", "c").alias("d")).first()
    assert row.d == sha("3:né", "-", "2:12")


def test_an_empty_table_has_no_roots(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], "lang string, doc_id bigint, leaf string"), "lang", "doc_id").count() == 0
