"""Linear regression on Spark: moments in one pass, small solves on the driver.

For d features, one aggregation over the rows yields the (d+1)x(d+1) Gram
matrix G = Z'Z (Z with a leading column of ones), Z'y, y'y and n.  Every
squared-error quantity the fits need is a function of those numbers:

* least squares and ridge: solve (G + penalty) w = Z'y;
* lasso and elastic net: cyclic coordinate descent on G / n, exact to
  convergence;
* full-batch gradient descent: w <- w - eta (2/n) (G w - Z'y), no data pass per
  step;
* mean squared error at any w: (y'y - 2 w'Z'y + w'G w) / n.

Only these (d+1)^2 numbers per group reach the driver, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SGD_CHAIN_ROWS = 1_000


@dataclass
class Moments:
    """Sufficient statistics of a least-squares problem with an intercept column."""

    n: int
    gram: np.ndarray      # Z'Z, Z = [1, features]
    zy: np.ndarray        # Z'y
    yy: float             # y'y

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.gram + other.gram, self.zy + other.zy,
                       self.yy + other.yy)

    @property
    def sum_y(self) -> float:
        return float(self.zy[0])

    def sse(self, w: np.ndarray) -> float:
        return float(self.yy - 2.0 * w @ self.zy + w @ self.gram @ w)

    def mse(self, w: np.ndarray) -> float:
        return self.sse(w) / self.n if self.n else float("nan")

    def sst(self) -> float:
        return float(self.yy - self.sum_y ** 2 / self.n) if self.n else float("nan")

    def r2(self, w: np.ndarray) -> float:
        sst = self.sst()
        return 1.0 - self.sse(w) / sst if sst > 0 else float("nan")


def moments(df: DataFrame, features: list[str], label: str, by: str | None = None
            ) -> dict[object, Moments]:
    """Gram moments of ``features`` against ``label``, per value of ``by`` (or overall).

    One aggregation; the output has one row per group of (d+1)(d+2)/2 + d + 3 sums.
    """
    d = len(features)
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i in range(d + 1):
        aggs.append(F.sum(cols[i] * y).alias(f"zy{i}"))
        for j in range(i, d + 1):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"g{i}_{j}"))
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    for r in grouped.collect():
        g = np.zeros((d + 1, d + 1))
        for i in range(d + 1):
            for j in range(i, d + 1):
                g[i, j] = g[j, i] = r[f"g{i}_{j}"] or 0.0
        zy = np.array([r[f"zy{i}"] or 0.0 for i in range(d + 1)])
        out[r[by] if by else None] = Moments(int(r["n"]), g, zy, float(r["yy"] or 0.0))
    return out


def central_moments(df: DataFrame, cols: list[str], by: str) -> dict[object, tuple]:
    """Per group: n, means and population covariance matrix of ``cols``.

    One aggregation of Spark's numerically stable ``avg`` and ``covar_pop``
    (pairwise-merged co-moments), so large offsets such as calendar years do
    not cancel digits away.
    """
    k = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(x[i]).alias(f"m{i}") for i in range(k)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    out = {}
    for r in df.groupBy(by).agg(*aggs).collect():
        mean = np.array([r[f"m{i}"] or 0.0 for i in range(k)])
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
        out[r[by]] = (int(r["n"]), mean, cov)
    return out


def merged_moments(a: tuple, b: tuple) -> tuple:
    """n, means and population covariance of two groups together, from those of each."""
    n = a[0] + b[0]
    mean = (a[0] * a[1] + b[0] * b[1]) / n
    cov = sum(m * (c + np.outer(x - mean, x - mean)) for m, x, c in (a, b)) / n
    return n, mean, cov


def standardized_moments(n: int, mean: np.ndarray, cov: np.ndarray, center: np.ndarray,
                         scale: np.ndarray) -> Moments:
    """Gram moments of [1, z] and y, z = (x - center) / scale, from a group's central moments.

    ``mean`` and ``cov`` cover the features followed by the label (last).
    """
    d = len(center)
    u = (mean[:d] - center) / scale               # mean of z in this group
    czz = cov[:d, :d] / np.outer(scale, scale)    # covariance of z
    czy = cov[:d, d] / scale
    my = mean[d]
    g = np.zeros((d + 1, d + 1))
    g[0, 0] = n
    g[0, 1:] = g[1:, 0] = n * u
    g[1:, 1:] = n * (czz + np.outer(u, u))
    zy = np.concatenate([[n * my], n * (czy + u * my)])
    yy = n * (cov[d, d] + my * my)
    return Moments(n, g, zy, float(yy))


def solve_ols(m: Moments) -> np.ndarray:
    """Least-squares weights [intercept, features...]."""
    w, *_ = np.linalg.lstsq(m.gram, m.zy, rcond=None)
    return w


def solve_ridge(m: Moments, alpha: float) -> np.ndarray:
    """Minimize sum of squares + alpha * |b|^2, the intercept not penalized."""
    if alpha == 0:
        return solve_ols(m)
    p = np.eye(len(m.zy)) * alpha
    p[0, 0] = 0.0
    return np.linalg.solve(m.gram + p, m.zy)


def solve_elastic_net(m: Moments, alpha: float, l1_ratio: float, tol: float = 1e-13,
                      max_sweeps: int = 100_000) -> np.ndarray:
    """Minimize (1/2n)|y - Zw|^2 + alpha r |b|_1 + alpha (1 - r)/2 |b|^2 by coordinate descent.

    The intercept is not penalized.  Works on G / n and Z'y / n only.
    """
    if alpha == 0:
        return solve_ols(m)
    a = m.gram / m.n
    c = m.zy / m.n
    w = np.zeros(len(c))
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(len(c)):
            rho = c[j] - a[j] @ w + a[j, j] * w[j]
            if j == 0:
                new = rho / a[0, 0]
            else:
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (a[j, j] + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w


def gd_path(m: Moments, eta: float, steps: int) -> list[np.ndarray]:
    """Full-batch gradient descent from w = 0: the weights after 0..steps steps."""
    w = np.zeros(len(m.zy))
    path = [w.copy()]
    scale = 2.0 / m.n
    with np.errstate(all="ignore"):
        for _ in range(steps):
            w = w - eta * scale * (m.gram @ w - m.zy)
            path.append(w.copy())
    return path


def minibatch_passes(batches: list[Moments], eta: float, seed: int = 7) -> Iterator[np.ndarray]:
    """Mini-batch gradient descent over fixed batches: the weights after each pass over all.

    Batches come in a new order each time.  A step uses one batch's exact gradient of the mean
    squared error, (2/n_b)(G_b w - Z_b'y_b), and a size that decays as eta / (1 + t / T) with T
    one pass.  The weights of a pass are the mean of its iterates.
    """
    rng = np.random.default_rng(seed)
    batches = [b for b in batches if b.n]
    w = np.zeros(len(batches[0].zy))
    done = 0
    while True:
        total = np.zeros_like(w)
        for i in rng.permutation(len(batches)):
            b = batches[i]
            w = w - eta / (1.0 + done / len(batches)) * (2.0 / b.n) * (b.gram @ w - b.zy)
            done += 1
            total += w
        yield total / len(batches)


def linear_prediction(w: np.ndarray, features: list[str]) -> Column:
    """w[0] + sum_j w[j+1] * feature_j as a Spark expression."""
    expr = F.lit(float(w[0]))
    for coef, f in zip(w[1:], features):
        expr = expr + F.lit(float(coef)) * F.col(f)
    return expr


def sgd_shard(rows: np.ndarray, start: np.ndarray, eta: float, seed: int,
              chain_rows: int = SGD_CHAIN_ROWS) -> np.ndarray:
    """One pass of stochastic gradient descent over the (features..., label) rows of a shard.

    The shuffled rows are dealt into chains of about ``chain_rows`` rows.  Each chain descends from
    ``start`` by one row at a time, all chains at once.  Returns the mean of all iterates.
    """
    n = len(rows)
    chains = max(1, n // chain_rows)
    steps = -(-n // chains)
    place = np.full(steps * chains, -1)
    place[:n] = np.random.default_rng(seed).permutation(n)
    used = (place >= 0).reshape(steps, chains)
    x = np.column_stack([np.ones(n), rows[:, :-1]])[place].reshape(steps, chains, -1)
    y = rows[place, -1].reshape(steps, chains)
    w = np.tile(start, (chains, 1))
    total = np.zeros_like(start)
    for t in range(steps):
        error = ((w * x[t]).sum(axis=1) - y[t]) * used[t]
        w = w - 2.0 * eta * error[:, None] * x[t]
        total += w[used[t]].sum(axis=0)
    return total / n
