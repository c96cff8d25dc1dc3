import cProfile
import datetime as dt
import gc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline.models import learners
from barline.operators.indicators import FEATURES

T0 = dt.datetime(2020, 1, 1)


def objective_gradient(x, y, w, b, c):
    z = x @ w + b
    p = 1 / (1 + np.exp(-z))
    return c * (x.T @ (p - y)) + w, c * float(np.sum(p - y))


def learnable(n, seed, shift=0.0):
    """Made-up features where the label depends on two of them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES))) * np.linspace(0.01, 100, len(FEATURES)) + shift
    score = x[:, 0] / 0.01 - x[:, 3] / 31.0 + rng.normal(scale=0.5, size=n)
    return x, (score > 0).astype(int)


def dataset(spark, symbols=("A", "B"), n=300, train=200):
    rows = []
    for k, s in enumerate(symbols):
        x, y = learnable(n, k, shift=k * 3.0)
        for i in range(n):
            rows.append((s, T0 + dt.timedelta(days=i), *map(float, x[i]), int(y[i]),
                         "train" if i < train else "test", 0.01))
    cols = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(
        rows, f"symbol string, ts timestamp, {cols}, Target_Up_1d int, split string, r double")


def test_newton_logistic_is_the_minimiser():
    x, y = learnable(400, 3)
    for c in (1.0, 0.1):
        w, b = learners.fit_logistic(x, y, c)
        gw, gb = objective_gradient(x, y, w, b, c)
        scale = max(1.0, np.max(np.abs(w)))
        assert np.max(np.abs(gw)) < 1e-6 * scale and abs(gb) < 1e-6 * scale


def calls_of(fit):
    profile = cProfile.Profile()
    gc.collect()
    gc.disable()  # its callbacks would count
    try:
        profile.runcall(fit)
    finally:
        gc.enable()
    return sum(entry.callcount for entry in profile.getstats())


def test_forest_grows_by_level_and_not_by_node():
    x, y = learnable(500, 6)
    y[::3] = 1 - y[::3]
    trees, _ = learners.fit_forest(x, y, 100, 6, 42)
    assert calls_of(lambda: learners.fit_forest(x, y, 100, 6, 42)) < 4 * sum(len(t.feature) for t in trees)


def test_forest_splits_send_rows_to_the_leaf_of_their_side():
    x, y = learnable(300, 7)
    trees, _ = learners.fit_forest(x, y, 5, None, 42)

    def leaf(tree, row, node=0):
        while tree.feature[node] >= 0:
            side = tree.left if row[tree.feature[node]] <= tree.threshold[node] else tree.right
            node = side[node]
        return tree.value[node]

    assert all(set(t.value[t.feature < 0]) <= {0.0, 1.0} for t in trees)  # without a depth limit leaves are pure
    assert np.allclose(learners.forest_proba(trees, x), [np.mean([leaf(t, row) for t in trees]) for row in x])


def test_network_steps_are_few_array_operations():
    x, y = learnable(1000, 8)
    epochs = 100
    assert calls_of(lambda: learners.fit_mlp(x / x.std(axis=0), y, max_iter=epochs)) < 20 * epochs * 1000 / 200


def test_networks_trained_together_equal_those_trained_alone():
    data = []
    for k, n in enumerate((450, 90, 450, 1000, 400)):  # equal sizes, less than a batch, whole batches only
        x, y = learnable(n, 20 + k)
        data.append((x / x.std(axis=0), y))
    together = learners.fit_mlps(data, (8, 4), 60)
    for (x, y), network in zip(data, together):
        alone = learners.fit_mlp(x, y, (8, 4), 60)
        assert all(np.allclose(a, b, atol=1e-5) for one, other in zip(network, alone) for a, b in zip(one, other))


def test_more_networks_take_no_more_array_operations():
    x, y = learnable(1000, 9)
    x = x / x.std(axis=0)
    one, many = (calls_of(lambda: learners.fit_mlps([(x, y)] * k, max_iter=50)) for k in (1, 8))
    assert many < 2 * one


def test_forest_is_reproducible():
    x, y = learnable(200, 5)
    t1, i1 = learners.fit_forest(x, y, 10, 6, 42)
    t2, i2 = learners.fit_forest(x, y, 10, 6, 42)
    assert np.array_equal(i1, i2)
    assert np.array_equal(learners.forest_proba(t1, x), learners.forest_proba(t2, x))
