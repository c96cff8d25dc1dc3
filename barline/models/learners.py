"""Small in-task learners for one symbol's training rows (NumPy only).

These run inside grouped Spark tasks: Spark shuffles the prepared dataset by
symbol and calls them once per symbol, so thousands of per-symbol models train
in parallel across executors. A symbol's training set is bounded by the
trading calendar (a few thousand bars), so each fit is small.

* :func:`fit_logistic` minimises ``C * sum(log-loss) + |w|^2 / 2`` (intercept not
  penalised) by Newton's method with a backtracking line search; the objective
  is strictly convex, so the minimiser is unique and found to machine precision.
* :func:`fit_forest` grows Gini CART trees on bootstrap samples with a random
  feature subset per split, thresholds taken from per-feature quantile bins;
  many trees grow together, a level at a time.
* :func:`fit_mlps` trains ReLU networks with a two-way softmax output by Adam on
  mini-batches, with L2 weight decay and a stop when the loss stalls; the networks
  of several symbols take their steps together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# ---------------------------------------------------------------- logistic regression


def _sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def _logloss_sum(z: np.ndarray, y: np.ndarray) -> float:
    # log(1 + exp(z)) - y * z, computed without overflow
    return float(np.sum(np.logaddexp(0.0, z) - y * z))


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0, max_iter: int = 200,
                 tol: float = 1e-12) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of L2 logistic regression on unscaled features.

    Newton steps are taken in standardised coordinates (for conditioning) with
    the penalty transformed accordingly, so the answer is the minimiser in the
    original feature units.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n, d = x.shape
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.hstack([np.ones((n, 1)), (x - mu) / sd])
    # In standardised units w_x = v / sd, so |w_x|^2 = sum(v^2 / sd^2).
    pen = np.concatenate([[0.0], 1.0 / sd ** 2])
    theta = np.zeros(d + 1)

    def objective(t):
        return c * _logloss_sum(z @ t, y) + 0.5 * float(np.sum(pen * t * t))

    f = objective(theta)
    for _ in range(max_iter):
        p = _sigmoid(z @ theta)
        grad = c * (z.T @ (p - y)) + pen * theta
        h = c * (z.T * (p * (1.0 - p))) @ z + np.diag(pen)
        h[0, 0] += 1e-12 * n
        step = np.linalg.solve(h, grad)
        t = 1.0
        while True:
            cand = theta - t * step
            fc = objective(cand)
            if fc <= f - 1e-4 * t * float(grad @ step) or t < 1e-10:
                break
            t *= 0.5
        theta, f_old, f = cand, f, fc
        if np.max(np.abs(t * step)) < tol * (1.0 + np.max(np.abs(theta))) or \
                abs(f_old - f) <= 1e-15 * max(1.0, abs(f)):
            break
    w = theta[1:] / sd
    b = theta[0] - float(np.sum(theta[1:] * mu / sd))
    return w, b


# ---------------------------------------------------------------- random forest


ROWS_TOGETHER = 40_000  # sampled rows of the trees handled at once, so that they stay in the cache


@dataclass
class Tree:
    feature: np.ndarray    # -1 for a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray      # share of class 1 among the node's samples


def _bin_edges(x: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Candidate thresholds per feature: distinct quantiles of the training values."""
    qs = np.linspace(0.0, 1.0, max_bins + 1)[1:-1]
    return [np.unique(np.quantile(x[:, f], qs)) for f in range(x.shape[1])]


def _split_nodes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best Gini split of every node: its gain, which of the node's features, and the edge index.

    ``counts[node, feature, bin, class]`` are the node's rows; a split sends bins ``<= k`` left.
    """
    below = np.cumsum(counts, axis=2, dtype=np.float32)
    neg, pos = below[..., 0], below[..., 1]
    n_left, n = neg + pos, (neg + pos)[:, :1, -1:]
    neg_right, pos_right = neg[..., -1:] - neg, pos[..., -1:] - pos
    # n * gini of a two-class side is 2 * neg * pos / n; an empty side has none of either class
    mixed = neg * pos / np.maximum(n_left, 1) + neg_right * pos_right / np.maximum(n - n_left, 1)
    flat = mixed.reshape(len(mixed), -1)
    best = np.argmin(flat, axis=1)
    whole = (neg[:, 0, -1].astype(float) * pos[:, 0, -1]) / n[:, 0, 0]
    gain = 2.0 * (whole - flat[np.arange(len(flat)), best])
    return gain, best // counts.shape[2], best % counts.shape[2]


def _grow_trees(codes: np.ndarray, edges: list[np.ndarray], y: np.ndarray, n_trees: int, max_depth: int,
                max_features: int, rng: np.random.Generator) -> tuple[list[Tree], np.ndarray]:
    """Trees on bootstrap samples, grown together level by level, and their impurity importances.

    One count over the rows of all open nodes serves the split searches of a whole level. A row that
    a sample holds several times is handled once, with that number as its weight.
    ``codes[f]`` is the bin of each row for feature ``f``.
    """
    d, n = codes.shape
    width = max(len(e) for e in edges) + 1
    cuts = np.zeros((d, width))
    for f, e in enumerate(edges):
        cuts[f, :len(e)] = e
    codes2 = (codes * 2 + y.astype(np.int64)).ravel()  # bin and class of a row in one number
    drawn = np.bincount((rng.integers(0, n, size=(n_trees, n)) + n * np.arange(n_trees)[:, None]).ravel(), minlength=n_trees * n)
    at, rows = np.divmod(np.nonzero(drawn)[0], n)  # open node and number of each sampled row
    weight = drawn[drawn > 0].astype(float)
    tree = np.arange(n_trees)                 # tree of each open node
    importance = np.zeros((n_trees, d))
    levels = []
    for depth in range(max_depth + 1):
        k = len(tree)
        size = np.bincount(at, weights=weight, minlength=k)
        value = np.bincount(at, weights=y[rows] * weight, minlength=k) / size
        feature, threshold = np.full(k, -1), np.zeros(k)
        left, right = np.full(k, -1), np.full(k, -1)
        levels.append((tree, feature, threshold, left, right, value))
        mixed = (value > 0) & (value < 1)
        if depth == max_depth or not mixed.any():
            break
        number = np.cumsum(mixed) - 1
        keep = mixed[at]
        rows, at, weight = rows[keep], number[at[keep]], weight[keep]
        open_nodes = np.nonzero(mixed)[0]
        m = len(open_nodes)
        feats = np.argpartition(rng.random((m, d)), max_features - 1, axis=1)[:, :max_features]
        counts = np.empty((m, max_features, width, 2), dtype=np.int32)
        start, first = at * (2 * width), feats * n
        for j in range(max_features):
            key = codes2.take(first[:, j].take(at) + rows)
            key += start
            counts[:, j] = np.bincount(key, weights=weight, minlength=m * width * 2).reshape(m, width, 2)
        gain, j, cut = _split_nodes(counts)
        f = feats[np.arange(m), j]
        splits = gain > 1e-6 * size[open_nodes]
        if not splits.any():
            break
        done = open_nodes[splits]
        np.add.at(importance, (tree[done], f[splits]), gain[splits])
        feature[done], threshold[done] = f[splits], cuts[f, cut][splits]
        children = 2 * np.arange(len(done))
        left[done], right[done] = children, children + 1
        number = np.cumsum(splits) - 1
        keep = splits[at]
        rows, at, weight = rows[keep], at[keep], weight[keep]
        right_of = codes2.take((f * n).take(at) + rows) > (2 * cut + 1).take(at)
        at = (2 * number).take(at) + right_of
        tree = np.repeat(tree[done], 2)
    return _by_tree(levels, n_trees), importance


def _by_tree(levels: list[tuple[np.ndarray, ...]], n_trees: int) -> list[Tree]:
    """Trees from the nodes of all levels; children are numbered within the next level."""
    starts = np.cumsum([0] + [len(level[0]) for level in levels])
    tree, feature, threshold, left, right, value = (np.concatenate(c) for c in zip(*levels))
    below = np.repeat(starts[1:], np.diff(starts))
    order = np.argsort(tree, kind="stable")
    ends = np.cumsum(np.bincount(tree, minlength=n_trees))
    place = np.empty(len(tree), dtype=int)    # number of each node within its tree
    place[order] = np.arange(len(tree)) - (ends - np.bincount(tree, minlength=n_trees))[tree[order]]
    inner = feature >= 0
    left[inner], right[inner] = place[(left + below)[inner]], place[(right + below)[inner]]
    parts = [np.split(c[order], ends[:-1]) for c in (feature, threshold, left, right, value)]
    return [Tree(*nodes) for nodes in zip(*parts)]


def fit_forest(x: np.ndarray, y: np.ndarray, n_trees: int = 200, max_depth: int | None = 6,
               seed: int = 42, max_bins: int = 64) -> tuple[list[Tree], np.ndarray]:
    """Bootstrap forest of Gini trees; returns the trees and normalised impurity importances.

    Split thresholds are chosen among up to ``max_bins`` quantiles of each
    feature's training values (as MLlib does), which turns every split search
    into a count per bin.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n, d = x.shape
    depth = max_depth if max_depth is not None else n
    max_features = max(1, int(np.sqrt(d)))
    rng = np.random.default_rng(seed)
    edges = _bin_edges(x, max_bins)
    # Bin of every value: the number of thresholds below it, so bin <= k means x <= edge k.
    codes = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(d)])
    trees, per_tree = [], []
    together = max(1, ROWS_TOGETHER // n)
    for start in range(0, n_trees, together):
        grown, imp = _grow_trees(codes, edges, y, min(together, n_trees - start), depth, max_features, rng)
        trees += grown
        per_tree.append(imp / np.maximum(imp.sum(axis=1, keepdims=True), 1e-300))
    importance = np.mean(np.concatenate(per_tree), axis=0)
    total = importance.sum()
    return trees, (importance / total if total > 0 else importance)


def forest_proba(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Mean class-1 share over the leaves that each row falls in; all trees are walked at once."""
    x = np.asarray(x, dtype=float)
    n, d = x.shape
    sizes = np.array([len(t.feature) for t in trees])
    roots = np.cumsum(sizes) - sizes
    feature, threshold, left, right, value = (
        np.concatenate([getattr(t, c) for t in trees]) for c in ("feature", "threshold", "left", "right", "value"))
    shift, me, leaf = np.repeat(roots, sizes), np.arange(len(feature)), feature < 0
    # a leaf leads to itself
    child = np.stack([np.where(leaf, me, left + shift), np.where(leaf, me, right + shift)], axis=1).ravel()
    feature = np.where(leaf, 0, feature)
    flat, total = x.ravel(), np.zeros(n)
    together = max(1, ROWS_TOGETHER // max(1, n))
    for start in range(0, len(trees), together):
        some = roots[start:start + together]
        at, base = np.repeat(some, n), np.tile(np.arange(n) * d, len(some))
        while not leaf[at].all():
            at = child[2 * at + (flat[base + feature[at]] > threshold[at])]
        total += value[at].reshape(len(some), n).sum(axis=0)
    return total / len(trees)


# ---------------------------------------------------------------- neural network


def fit_mlp(x: np.ndarray, y: np.ndarray, hidden: tuple[int, ...] = (32, 16), max_iter: int = 500,
            seed: int = 42) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights ``[(W, b), ...]`` of one network, trained as by :func:`fit_mlps`."""
    return fit_mlps([(x, y)], hidden, max_iter, seed)[0]


def fit_mlps(data: list[tuple[np.ndarray, np.ndarray]], hidden: tuple[int, ...] = (32, 16),
             max_iter: int = 500, seed: int = 42, alpha: float = 1e-4, lr: float = 1e-3,
             batch_size: int = 200, tol: float = 1e-4, n_iter_no_change: int = 10
             ) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Weights ``[(W, b), ...]`` of a ReLU network with a two-class softmax output for each ``(x, y)``.

    The networks know nothing of each other, but take their steps together: the first axis of the
    arrays is the network, so that one array operation serves all. Those with most rows come first,
    which makes the ones with a full batch left a leading slice; smaller last batches are steps of
    their own. Networks with equally many rows draw the same random numbers, so they share them. Rows are columns here, and every layer's input ends in a row of ones, so that a layer with its
    biases is one matrix. All weights of a network live in one flat vector (the matrices are views
    into it). Single precision is ample for it.
    """
    ids = sorted(range(len(data)), key=lambda i: -len(data[i][1]))
    n = np.array([len(data[i][1]) for i in ids])
    xr = [np.column_stack([data[i][0], np.ones(len(data[i][1]))]).astype(np.float32) for i in ids]
    yi = [np.asarray(data[i][1], dtype=np.float32) for i in ids]
    shapes = list(zip([xr[0].shape[1] - 1, *hidden], [*hidden, 2]))
    ends = np.cumsum([(i + 1) * o for i, o in shapes])

    def layers(flat):
        return [part.reshape(*part.shape[:-1], o, i + 1)
                for part, (i, o) in zip(np.split(flat, ends[:-1], axis=-1), shapes)]

    start, decay = np.zeros((2, ends[-1]), dtype=np.float32)
    rngs = {k: np.random.default_rng(seed) for k in n.tolist()}
    for rng in rngs.values():  # all begin with the same weights
        for w, shrink, (fan_in, fan_out) in zip(layers(start), layers(decay), shapes):
            bound = np.sqrt(6.0 / (fan_in + fan_out))
            w[:, :-1] = rng.uniform(-bound, bound, (fan_in, fan_out)).T
            w[:, -1] = rng.uniform(-bound, bound, fan_out)
            shrink[:, :-1] = alpha
    theta = np.tile(start, (len(n), 1))
    # Adam's means are decaying sums times (1 - b), which two factors of each step make up for
    b1, b2, eps = 0.9, 0.999, 1e-8
    count = np.arange(max_iter * -(-int(n[0]) // batch_size) + 1)
    scale = np.sqrt((1 - b2 ** count) / (1 - b2))
    floor = (eps * scale).astype(np.float32)
    rate = (lr * scale * (1 - b1) / np.maximum(1 - b1 ** count, eps)).astype(np.float32)
    sums = np.zeros((2, *theta.shape), dtype=np.float32)  # decaying sums of the gradient and its square
    best, stall, epoch, fitted = np.full(len(n), np.inf), np.zeros(len(n), dtype=int), 0, {}

    def step_of(some, start, k):
        """What a step of ``some`` networks on ``k`` rows each works on."""
        m = some.stop - some.start
        acts = [np.ones((m, h + 1, k), dtype=np.float32) for h in hidden]
        w, g = [part[some] for part in weights], [part[some] for part in grads]
        forward = [(part, act[:, :-1], np.zeros((h, k), dtype=np.float32), act) for part, act, h in zip(w, acts, hidden)]
        backward = [(part, act.swapaxes(1, 2), above[:, :, :-1].swapaxes(1, 2), np.empty((m, h, k), dtype=np.float32),
                     act[:, :-1], np.empty((m, h, k), dtype=bool)) for part, act, above, h in zip(g[1:], acts, w[1:], hidden)]
        out = np.empty((2, m, k), dtype=np.float32)
        fade = np.repeat(np.array([b1, b2], dtype=np.float32), m * ends[-1]).reshape(2, m, ends[-1])
        cols = slice(start, start + k)
        return (forward, backward[::-1], w[-1], g[0], out, out.swapaxes(0, 1), np.empty((m, k), dtype=np.float32), fade,
                decay / np.float32(k), np.float32(1 / k), theta[some], now[:, some], sums[:, some], np.empty_like(theta[some]),
                xs[some, :, cols], ys[some, cols], miss[some, cols], start // batch_size + 1, -(-n[some, None] // batch_size))

    while len(n):
        weights, now = layers(theta), np.zeros_like(sums)
        grads = layers(now[0])
        xs = np.empty((len(n), xr[0].shape[1], n[0]), dtype=np.float32)
        ys, miss = np.empty((2, len(n), n[0]), dtype=np.float32)  # miss: predicted minus true class 1
        steps = [step_of(slice(0, int(np.sum(n >= start + batch_size))), start, batch_size)
                 for start in range(0, n[0] - batch_size + 1, batch_size)]
        alike = {k: slice(int(np.sum(n > k)), int(np.sum(n >= k))) for k in set(n.tolist())}
        steps += [step_of(some, k - k % batch_size, k % batch_size) for k, some in alike.items() if k % batch_size]
        done = np.full(len(n), epoch >= max_iter)
        while not done.any():
            for k, some in alike.items():
                order = rngs[k].permutation(k)
                for g in range(some.start, some.stop):
                    xs[g, :, :k], ys[g, :k] = xr[g].take(order, axis=0).T, yi[g][order]
            for (forward, backward, last, first, out, by_network, off, fade, shrink, share, flat, new, old, tmp,
                 xb, yb, missed, number, per_epoch) in steps:
                inp = xb
                for w, z, zero, act in forward:
                    np.matmul(w, inp, out=z)
                    np.maximum(z, zero, out=z)
                    inp = act
                np.matmul(last, inp, out=by_network)
                # the softmax of two outputs is the sigmoid of their difference
                np.subtract(out[0], out[1], out=off)
                np.minimum(off, 60, out=off)
                np.exp(off, out=off)
                off += 1
                np.reciprocal(off, out=off)
                off -= yb
                missed[:] = off
                np.multiply(off, share, out=out[1])
                np.negative(out[1], out=out[0])
                delta = by_network
                for g, act, w, below, z, active in backward:
                    np.matmul(delta, act, out=g)
                    np.matmul(w, delta, out=below)
                    np.greater(z, 0, out=active)
                    below *= active
                    delta = below
                np.matmul(delta, xb.swapaxes(1, 2), out=first)
                np.multiply(shrink, flat, out=tmp)
                new[0] += tmp
                np.multiply(new[0], new[0], out=new[1])
                old *= fade
                old += new
                step = epoch * per_epoch + number
                np.sqrt(old[1], out=tmp)
                tmp += floor.take(step)
                np.divide(old[0], tmp, out=tmp)
                tmp *= rate.take(step)
                flat -= tmp
            epoch += 1
            sums[np.abs(sums) < 1e-30] = 0  # far below eps; arithmetic on vanishing numbers is slow
            loss = 0.5 * np.sum(decay * theta * theta, axis=1).astype(float) / n
            for k, some in alike.items():
                loss[some] -= np.mean(np.log(np.maximum(1 - np.abs(miss[some, :k]), 1e-12)), axis=1)
            stall = np.where(loss > best - tol, stall + 1, 0)
            best = np.minimum(best, loss)
            done = (stall >= n_iter_no_change) | (epoch >= max_iter)
        for g in np.nonzero(done)[0]:
            fitted[ids[g]] = [(w[:, :-1].T.astype(float), w[:, -1].astype(float)) for w in layers(theta[g])]
        left = np.nonzero(~done)[0]
        ids, xr, yi = ([some[g] for g in left] for some in (ids, xr, yi))
        n, theta, sums, best, stall = n[left], theta[left], sums[:, left], best[left], stall[left]
    return [fitted[i] for i in range(len(data))]


def mlp_proba(params: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Probability of class 1."""
    a = np.asarray(x, dtype=float)
    for i, (w, b) in enumerate(params):
        a = a @ w + b
        if i < len(params) - 1:
            a = np.maximum(a, 0.0)
    a = a - a.max(axis=1, keepdims=True)
    e = np.exp(a)
    return e[:, 1] / e.sum(axis=1)
