"""Fare models checked against NumPy computations on the model rows.

The model rows come from DuckDB (the reference SQL), so the checks do not
reuse any Spark-side moment or solver code.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from conftest import duck
from stratus.operators import regression
from stratus.plans import fares_sql, models

FEATURES = ["distance_km", "passenger_count", "hour", "year"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def data(folder):
    df = duck(folder).execute(fares_sql.FARE_MODEL_ROWS_SQL).df()
    train = df[df.split == "train"]
    mean = train[FEATURES].mean()
    sd = train[FEATURES].std(ddof=0).replace(0, 1.0)
    z = (df[FEATURES] - mean) / sd
    df = df.assign(**{"z_" + f: z[f] for f in FEATURES})
    return df


def _design(df):
    x = df[["z_" + f for f in FEATURES]].to_numpy()
    return np.column_stack([np.ones(len(x)), x]), df.fare_amount.to_numpy()


def _ols(df):
    x, y = _design(df[df.split == "train"])
    return np.linalg.lstsq(x, y, rcond=None)[0]


def _mse(df, w):
    x, y = _design(df)
    return float(np.mean((y - x @ w) ** 2))


def _coefs(frame):
    return np.array([r["coefficient"] for r in frame.collect()])


def test_ols_matches_least_squares(spark, folder, data):
    got = models.ols_fit(spark, folder)
    assert [r["term"] for r in got.collect()] == ["intercept"] + FEATURES
    assert np.allclose(_coefs(got), _ols(data), rtol=1e-8, atol=1e-9)


def test_ridge_matches_closed_form(spark, folder, data):
    x, y = _design(data[data.split == "train"])
    p = np.eye(5) * 10.0
    p[0, 0] = 0
    want = np.linalg.solve(x.T @ x + p, x.T @ y)
    assert np.allclose(_coefs(models.ridge_fit(spark, folder)), want, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("fn,alpha,ratio", [(models.lasso_fit, 0.01, 1.0),
                                            (models.elastic_net_fit, 0.01, 0.5)])
def test_penalized_fit_satisfies_optimality(spark, folder, data, fn, alpha, ratio):
    """Subgradient conditions of (1/2n)|y - Zw|^2 + a r |b|_1 + a (1 - r)/2 |b|^2."""
    w = _coefs(fn(spark, folder))
    x, y = _design(data[data.split == "train"])
    n = len(y)
    grad = x.T @ (y - x @ w) / n
    assert abs(grad[0]) < 1e-8
    for j in range(1, 5):
        g = grad[j] - alpha * (1 - ratio) * w[j]
        if w[j] != 0:
            assert abs(g - alpha * ratio * np.sign(w[j])) < 1e-7
        else:
            assert abs(g) <= alpha * ratio + 1e-9


def test_regression_metrics_and_scoring(spark, folder, data):
    w = _ols(data)
    got = {r["split"]: r for r in models.regression_metrics(spark, folder).collect()}
    for split in ("train", "test"):
        part = data[data.split == split]
        x, y = _design(part)
        e = y - x @ w
        mse = float(np.mean(e ** 2))
        r = got[split]
        assert r["n"] == len(part)
        assert math.isclose(r["mse"], mse, rel_tol=1e-9)
        assert math.isclose(r["rmse"], math.sqrt(mse), rel_tol=1e-9)
        assert math.isclose(r["mae"], float(np.mean(np.abs(e))), rel_tol=1e-9)
        assert math.isclose(r["r2"], 1 - np.sum(e ** 2) / np.sum((y - y.mean()) ** 2),
                            rel_tol=1e-9)
    scored = models.fare_scoring(spark, folder).toPandas().set_index("key")
    x, y = _design(data)
    want = pd.Series(x @ w, index=data.key)
    assert np.allclose(scored.loc[want.index, "prediction"], want, rtol=1e-9)
    train = scored[scored.split == "train"]
    assert abs(train.residual.sum()) < 1e-6 * len(train)


def _gd(df, eta, steps):
    x, y = _design(df[df.split == "train"])
    w = np.zeros(5)
    path = [w]
    with np.errstate(all="ignore"):
        for _ in range(steps):
            w = w - eta * (2 / len(y)) * x.T @ (x @ w - y)
            path.append(w)
    return path


def test_batch_gd_and_loss_curve(spark, folder, data):
    path = _gd(data, 0.05, 200)
    got = models.batch_gd(spark, folder).collect()
    assert np.allclose([r["coefficient"] for r in got], path[-1], rtol=1e-8, atol=1e-9)
    assert math.isclose(got[0]["train_mse"], _mse(data[data.split == "train"], path[-1]),
                        rel_tol=1e-9)
    curve = models.loss_curve(spark, folder).toPandas().sort_values("step")
    assert list(curve.step) == list(range(201))
    train, test = data[data.split == "train"], data[data.split == "test"]
    for k in (0, 1, 10, 100, 200):
        assert math.isclose(curve.train_mse.iloc[k], _mse(train, path[k]), rel_tol=1e-8)
        assert math.isclose(curve.test_mse.iloc[k], _mse(test, path[k]), rel_tol=1e-8)
    assert (np.diff(curve.train_mse) <= 1e-9).all()


def test_gd_sweep(spark, folder, data):
    got = {(r["eta"], r["steps"]): r for r in models.gd_sweep(spark, folder).collect()}
    assert len(got) == 18
    train = data[data.split == "train"]
    start = _mse(train, np.zeros(5))
    for eta in (0.01, 0.1, 1.0):
        path = _gd(data, eta, 1000)
        for steps in (10, 100, 1000):
            r = got[(eta, steps)]
            mse = _mse(train, path[steps])
            if math.isfinite(mse) and mse < 1e300:
                assert math.isclose(r["train_mse"], mse, rel_tol=1e-6)
                assert r["diverged"] == (mse > start)
            else:
                assert r["train_mse"] is None and r["diverged"]


@pytest.mark.parametrize("fn", [models.minibatch_gd, models.parallel_sgd])
def test_stochastic_fits_reach_least_squares(spark, folder, data, fn):
    w = _coefs(fn(spark, folder))
    ols = _ols(data)
    for split in ("train", "test"):
        part = data[data.split == split]
        assert _mse(part, w) <= 1.02 * _mse(part, ols)


def _lasso_cd(x, y, alpha, sweeps=5000):
    """Plain coordinate descent on the data (intercept column 0 not penalized)."""
    n = len(y)
    w = np.zeros(x.shape[1])
    for _ in range(sweeps):
        old = w.copy()
        for j in range(x.shape[1]):
            r = y - x @ w + x[:, j] * w[j]
            rho = x[:, j] @ r / n
            zz = x[:, j] @ x[:, j] / n
            w[j] = rho / zz if j == 0 else np.sign(rho) * max(abs(rho) - alpha, 0) / zz
        if np.max(np.abs(w - old)) < 1e-12:
            break
    return w


def test_cv_alpha_search(spark, folder, data):
    train = data[data.split == "train"].copy()
    train["h"] = [hashlib.md5(f"2:{k}".encode()).hexdigest() for k in train.key]
    train = train.sort_values(["h", "key"]).reset_index(drop=True)
    train["fold"] = np.arange(len(train)) % 5
    got = {(r["model"], r["alpha"]): r for r in models.cv_alpha_search(spark, folder).collect()}
    for model, alpha in [("ridge", 0.0), ("ridge", 10.0), ("ridge", 1000.0),
                         ("lasso", 0.01), ("lasso", 1.0)]:
        mses = []
        for f in range(5):
            fit, held = train[train.fold != f], train[train.fold == f]
            m, s = fit[FEATURES].mean(), fit[FEATURES].std(ddof=0).replace(0, 1.0)
            xf = np.column_stack([np.ones(len(fit)), ((fit[FEATURES] - m) / s).to_numpy()])
            xh = np.column_stack([np.ones(len(held)), ((held[FEATURES] - m) / s).to_numpy()])
            yf, yh = fit.fare_amount.to_numpy(), held.fare_amount.to_numpy()
            if model == "ridge":
                p = np.eye(5) * alpha
                p[0, 0] = 0
                w = np.linalg.solve(xf.T @ xf + p, xf.T @ yf)
            else:
                w = _lasso_cd(xf, yf, alpha)
            mses.append(np.mean((yh - xh @ w) ** 2))
        assert math.isclose(got[(model, alpha)]["mean_mse"], float(np.mean(mses)), rel_tol=1e-7)
    for model in ("ridge", "lasso"):
        rows = [r for r in got.values() if r["model"] == model]
        best = min(rows, key=lambda r: (r["mean_mse"], r["alpha"]))
        assert [r["alpha"] for r in rows if r["best"]] == [best["alpha"]]


def test_residual_groups(spark, folder, data):
    w = _ols(data)
    test = data[data.split == "test"].copy()
    x, y = _design(test)
    test["prediction"] = x @ w
    test["residual"] = y - test.prediction
    test = test.sort_values(["prediction", "key"])
    groups = np.array_split(np.arange(len(test)), 10)
    got = models.residuals(spark, folder).toPandas().sort_values("bin")
    assert list(got.bin) == list(range(1, 11))
    for i, idx in enumerate(groups):
        part = test.iloc[idx]
        r = got.iloc[i]
        assert r.n == len(part)
        assert math.isclose(r.min_prediction, part.prediction.min(), rel_tol=1e-9)
        assert math.isclose(r.max_prediction, part.prediction.max(), rel_tol=1e-9)
        assert math.isclose(r.mean_residual, part.residual.mean(), rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.std_residual, part.residual.std(ddof=0), rel_tol=1e-6)


def test_fit_gap_and_coefficients(spark, folder, data):
    gap = {r["model"]: r for r in models.fit_gap(spark, folder).collect()}
    assert set(gap) == {"ols", "ridge", "lasso", "elastic_net", "batch_gd"}
    w = _ols(data)
    tr = math.sqrt(_mse(data[data.split == "train"], w))
    te = math.sqrt(_mse(data[data.split == "test"], w))
    assert math.isclose(gap["ols"]["train_rmse"], tr, rel_tol=1e-9)
    assert math.isclose(gap["ols"]["gap"], te - tr, rel_tol=1e-6, abs_tol=1e-9)
    report = models.coefficient_report(spark, folder).toPandas()
    ols = report[report.model == "ols"].set_index("feature")
    assert np.allclose(ols.loc[FEATURES, "coefficient"], w[1:], rtol=1e-8)
    assert (ols.change == 0).all()
    for _, part in report.groupby("model"):
        order = sorted(part.itertuples(), key=lambda r: (-abs(r.coefficient), r.feature))
        assert [r.rank for r in order] == [1, 2, 3, 4]


def test_leaderboard_ranks_all_models(spark, folder):
    board = models.model_leaderboard(spark, folder).toPandas()
    assert sorted(board.model) == sorted(models.ALL_MODELS)
    assert list(board["rank"]) == list(range(1, 8))
    assert board.best.sum() == 1 and board.loc[board["rank"] == 1, "best"].all()
    assert (np.diff(board.test_rmse) >= 0).all()


def test_leaderboard_scores_match_plain_evaluation(spark, folder, data):
    test = data[data.split == "test"]
    x, y = _design(test)
    board = models.model_leaderboard(spark, folder).toPandas().set_index("model")
    for name in models.ALL_MODELS:
        w = _coefs(getattr(models, name if hasattr(models, name) else name + "_fit")(spark, folder))
        e = x @ w - y
        want = (np.sqrt(np.mean(e**2)), np.mean(np.abs(e)), 1 - np.sum(e**2) / np.sum((y - y.mean()) ** 2))
        assert np.allclose(board.loc[name, ["test_rmse", "test_mae", "test_r2"]].astype(float), want, rtol=1e-6)


def test_descent_convergence(spark, folder, data):
    got = models.descent_convergence(spark, folder).toPandas()
    assert sorted(zip(got.model, got.epoch)) == [(m, e) for m in ("minibatch_gd", "parallel_sgd") for e in range(11)]
    for column, split in (("train_mse", "train"), ("test_mse", "test")):
        part = data[data.split == split]
        start = got.loc[got.epoch == 0, column]
        assert np.allclose(start, np.mean(part.fare_amount**2), rtol=1e-9)
    least = _mse(data[data.split == "train"], _ols(data))
    assert (got.train_mse >= least * (1 - 1e-9)).all()
    assert (got.train_mse[got.epoch == 10] <= 1.02 * least).all()


def test_sgd_chains_use_every_row_once():
    rows = np.random.default_rng(1).normal(size=(107, 3))
    start = np.array([0.5, -1.0, 2.0])
    one = regression.sgd_shard(rows, start, 1e-9, seed=3, chain_rows=10)
    x = np.column_stack([np.ones(107), rows[:, :2]])
    assert np.allclose(one, start, atol=1e-6)  # hardly any step: the mean stays at the start
    w, total = start.copy(), 0
    for i in np.random.default_rng(3).permutation(107):
        w = w - 0.02 * (x[i] @ w - rows[i, 2]) * x[i]
        total = total + w
    assert np.allclose(regression.sgd_shard(rows, start, 0.01, seed=3), total / 107)


def test_parallel_sgd_repeats_under_other_partitioning(spark, folder):
    first = _coefs(models.parallel_sgd(spark, folder))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _coefs(models.parallel_sgd(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert np.array_equal(first, again)
