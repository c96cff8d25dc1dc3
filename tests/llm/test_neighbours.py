"""Nearest vectors against a comparison with all of them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barline.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, query string, leaf string"


def nearest(spark, rows, asks="vec_id % 10 = 0", **kwargs):
    df = spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA).repartition(4)
    found = neighbours.nearest_vectors(df, F.expr(asks), **kwargs).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def plain_nearest(rows, query, k):
    q = dict(rows)[query]
    scores = sorted((-math.fsum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query)
    return [(n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]


@pytest.mark.parametrize("clustered", [False, True])
def test_most_true_neighbours_are_found(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 50)
    monkeypatch.setattr(neighbours, "PACK_BYTES", 4096)  # leaves and queries come in many packs
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 12)) * rng.uniform(0.5, 3, (2000, 1))
    if clustered:
        vectors = rng.normal(size=(20, 12))[np.arange(2000) % 20] * 3 + vectors * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest(spark, rows, k=10)
    assert sorted(got) == list(range(0, 2000, 10))
    hits = 0
    for query, found in got.items():
        true = plain_nearest(rows, query, 10)
        hits += len({i for _, i, _ in true} & {i for _, i, _ in found})
        assert [n for n, *_ in found] == list(range(1, 11)) and query not in [i for _, i, _ in found]
        q = vectors[query]
        assert all(s == pytest.approx(float(vectors[i] @ q), rel=1e-12) for _, i, s in found)
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
    assert hits >= 0.9 * 2000


def test_small_tables_are_searched_whole(spark):
    rows = [(i, [float(i % 7), 1.0, -float(i % 3)]) for i in range(60)]
    got = nearest(spark, rows, k=5)
    assert got == {q: plain_nearest(rows, q, 5) for q in range(0, 60, 10)}
    few = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])]
    assert nearest(spark, few, k=20) == {0: plain_nearest(few, 0, 20)}


def test_many_equal_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(500)] + [(i, [2.0, 1.0 + i]) for i in range(500, 510)]
    got = nearest(spark, rows, asks="vec_id in (0, 3, 499, 505)", k=15)
    assert got == {q: plain_nearest(rows, q, 15) for q in (0, 3, 499, 505)}


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 1.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (None, [5.0, 5.0]), (10, [3.0]), (10, [3.0]), (20, [0.0, -1.0])]
    got = nearest(spark, rows)
    assert got == {0: [(1, 10, 3.0), (2, 20, -1.0)], 10: [(1, 0, 3.0), (2, 20, 0.0)], 20: [(1, 10, 0.0), (2, 0, -1.0)]}
    assert nearest(spark, [(1, None), (2, [0.0])]) == {}


def test_queries_are_not_broadcast_to_the_leaves(spark):
    """Each query travels once for every leaf that it opens, far more than the table of queries holds."""
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(df, F.expr("vec_id % 10 = 0"), k=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join [tree" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
