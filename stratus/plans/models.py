"""The fare regression study: model table, scaling, seven linear models, evaluation.

Model rows are trips with a positive fare, 1 to 6 passengers and both points
inside the city box.  Features are trip distance (km), passengers, pickup
hour and pickup year; the label is the fare.  The rows are split 80/20 by a
seeded hash of the trip key, features are standardized with training-row
statistics (population deviation), and every model is fitted on training
rows only.

The Spark side reads the trips a handful of times per study: once for the
split cut, once for the training means and deviations and once for the Gram
moments per split (or per fold, per mini-batch).  Fits run on those moments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.geo import trip_distance_km
from stratus.operators import regression as reg
from stratus.operators.ranking import global_positions
from stratus.operators.split import exact_split, order_hash
from stratus.plans import fares
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

FEATURES = ["distance_km", "passenger_count", "hour", "year"]
Z = ["z_" + f for f in FEATURES]
TERMS = ["intercept"] + FEATURES
LABEL = "fare_amount"
SPLIT_SEED = 1
FOLD_SEED = 2
TEST_FRACTION = 0.2

RIDGE_ALPHA = 10.0
LASSO_ALPHA = 0.01
ENET_ALPHA = 0.01
ENET_L1_RATIO = 0.5
GD_ETA = 0.05
GD_STEPS = 200
SWEEP_ETAS = [0.001, 0.01, 0.05, 0.1, 0.5, 1.0]
SWEEP_STEPS = [10, 100, 1000]
CV_FOLDS = 5
CV_RIDGE_ALPHAS = [0.0, 0.1, 1.0, 10.0, 100.0, 1000.0]
CV_LASSO_ALPHAS = [0.0, 0.0001, 0.001, 0.01, 0.1, 1.0]
MINIBATCHES = 64
MINIBATCH_ETA = 0.1
MINIBATCH_EPOCHS = 60
SGD_SHARD_ROWS = 50_000
SGD_PASSES = 4
SGD_ETA = 0.005
CONVERGENCE_EPOCHS = 10
RESIDUAL_GROUPS = 10

_COEF_SCHEMA = "term STRING, coefficient DOUBLE"


# ---------------------------------------------------------------- model table

def usable_trips(trips: DataFrame) -> DataFrame:
    """Trips with a fare, 1 to 6 passengers and both ends in the city."""
    return trips.where((F.col(LABEL) > 0) & F.col("passenger_count").between(1, 6) & fares.inside_city())


def model_rows_from(trips: DataFrame) -> DataFrame:
    """Trips usable for the model, with their features (no split yet)."""
    return usable_trips(trips).select(
        "key", trip_distance_km().alias("distance_km"), "passenger_count",
        F.hour("pickup_datetime").alias("hour"), F.year("pickup_datetime").alias("year"),
        F.col(LABEL))


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_split(model_rows_from(fares.trips(spark, base_dir)), "key", SPLIT_SEED,
                       TEST_FRACTION)


@dataclass
class Scaler:
    """Training means and population deviations (0 replaced by 1) per feature."""

    mean: dict[str, float]
    sd: dict[str, float]

    def exprs(self) -> list[Column]:
        return [((F.col(f) - F.lit(self.mean[f])) / F.lit(self.sd[f])).alias("z_" + f)
                for f in FEATURES]


def fit_scaler(train: DataFrame) -> Scaler:
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    r = train.agg(*aggs).first()
    mean = {f: float(r[f"m_{f}"] or 0.0) for f in FEATURES}
    sd = {f: (float(r[f"s_{f}"]) if r[f"s_{f}"] else 1.0) for f in FEATURES}
    return Scaler(mean, sd)


@dataclass
class FareStudy:
    """Model rows with split and standardized features, and their moments per split."""

    rows: DataFrame
    scaler: Scaler
    train: reg.Moments
    test: reg.Moments
    fits: dict[str, np.ndarray] = field(default_factory=dict)

    def fit(self, name: str) -> np.ndarray:
        if name not in self.fits:
            self.fits[name] = _fit_model(self, name)
        return self.fits[name]


def prepare_from(rows: DataFrame) -> FareStudy:
    """Split rows -> standardized rows and per-split moments, from one aggregation.

    The per-split means and covariances of the features and the label give the
    training scaler (mean, population deviation) and the Gram moments of the
    standardized features in both splits.
    """
    stats = reg.central_moments(rows, FEATURES + [LABEL], by="split")
    d = len(FEATURES)
    if "train" in stats:
        _, mean, cov = stats["train"]
        center = mean[:d]
        scale = np.sqrt(np.clip(np.diag(cov)[:d], 0.0, None))
        scale[scale == 0] = 1.0
    else:
        center, scale = np.zeros(d), np.ones(d)
    scaler = Scaler({f: float(center[i]) for i, f in enumerate(FEATURES)},
                    {f: float(scale[i]) for i, f in enumerate(FEATURES)})
    moments = {k: reg.standardized_moments(n, m, c, center, scale)
               for k, (n, m, c) in stats.items()}
    empty = reg.Moments(0, np.zeros((d + 1, d + 1)), np.zeros(d + 1), 0.0)
    scaled = rows.select("*", *scaler.exprs())
    return FareStudy(scaled, scaler, moments.get("train", empty), moments.get("test", empty))


def prepare(spark: SparkSession, base_dir: str, store: bool = False) -> FareStudy:
    return prepare_rows(model_rows_from(fares.trips(spark, base_dir)), store)


def prepare_rows(features: DataFrame, store: bool = False) -> FareStudy:
    """Split model rows and prepare the study.

    With ``store`` the model rows are first written as a compact table in the
    shared folder, so analyses that make many passes (all seven fits, the
    comparison) read six columns instead of recomputing the trip lineage.
    """
    if store:
        spark = features.sparkSession
        features = stored(spark, features, run_folder(spark, "fare_model_features"))
    return prepare_from(exact_split(features, "key", SPLIT_SEED, TEST_FRACTION))


def _fit_model(study: FareStudy, name: str) -> np.ndarray:
    m = study.train
    if name == "ols":
        return reg.solve_ols(m)
    if name == "ridge":
        return reg.solve_ridge(m, RIDGE_ALPHA)
    if name == "lasso":
        return reg.solve_elastic_net(m, LASSO_ALPHA, 1.0)
    if name == "elastic_net":
        return reg.solve_elastic_net(m, ENET_ALPHA, ENET_L1_RATIO)
    if name == "batch_gd":
        return reg.gd_path(m, GD_ETA, GD_STEPS)[-1]
    if name == "minibatch_gd":
        return _nth(_minibatch_passes(study), MINIBATCH_EPOCHS)
    if name == "parallel_sgd":
        return _nth(_sgd_passes(study), SGD_PASSES)
    raise KeyError(name)


def _coefficients(spark: SparkSession, w: np.ndarray) -> DataFrame:
    return spark.createDataFrame([(t, float(c) + 0.0) for t, c in zip(TERMS, w)], _COEF_SCHEMA)


# ---------------------------------------------------------------- queries

def fare_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regression table with its exact 80/20 split, stored as a table."""
    rows = model_rows(spark, base_dir).select("key", "distance_km", "passenger_count", "hour",
                                              "year", LABEL, "split")
    return stored(spark, rows, run_folder(spark, "fare_model_rows"))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features standardized with training statistics, for training and test rows alike."""
    rows = model_rows(spark, base_dir)
    scaler = fit_scaler(rows.where(F.col("split") == "train"))
    return rows.select("key", "split", *scaler.exprs())


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed-form least squares on the standardized features."""
    return _coefficients(spark, prepare(spark, base_dir).fit("ols"))


def ridge_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-penalized least squares, alpha = 10 on the sum of squares."""
    return _coefficients(spark, prepare(spark, base_dir).fit("ridge"))


def lasso_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L1-penalized least squares, alpha = 0.01 on the mean squared error / 2."""
    return _coefficients(spark, prepare(spark, base_dir).fit("lasso"))


def elastic_net_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed L1 and L2 penalty, alpha = 0.01 and L1 ratio 0.5."""
    return _coefficients(spark, prepare(spark, base_dir).fit("elastic_net"))


def _scored(study: FareStudy, name: str = "ols") -> DataFrame:
    pred = reg.linear_prediction(study.fit(name), Z)
    return study.rows.withColumn("prediction", pred) \
        .withColumn("residual", F.col(LABEL) - F.col("prediction"))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R2, MSE, RMSE and MAE of the least-squares model per split, from the scored rows."""
    s = _scored(prepare(spark, base_dir))
    e = F.col("residual")
    sse = F.sum(e * e)
    sst = F.var_pop(LABEL) * F.count(F.lit(1))
    return (s.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"), (1 - sse / sst).alias("r2"),
                 (sse / F.count(F.lit(1))).alias("mse"), F.avg(F.abs(e)).alias("mae"))
            .select("split", "n", "r2", "mse", F.sqrt("mse").alias("rmse"), "mae"))


def fare_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model trip scored by the least-squares model, with its residual."""
    return _scored(prepare(spark, base_dir)).select("key", "split", LABEL, "prediction",
                                                    "residual")


def _residual_profile(study: FareStudy, name: str = "ols") -> DataFrame:
    """Residuals of one model on test rows by ten equal-count prediction groups."""
    test = _scored(study, name).where(F.col("split") == "test").select("key", "prediction",
                                                                  "residual")
    n = study.test.n
    ranked = global_positions(test, ["prediction", "key"], "pos", n_rows=n)
    q, r = divmod(n, RESIDUAL_GROUPS)
    big = r * (q + 1)
    pos = F.col("pos")
    group = F.when(pos < big, (pos / F.lit(q + 1)).cast("long") + 1) \
        .otherwise(F.lit(r) + ((pos - big) / F.lit(max(q, 1))).cast("long") + 1)
    return (ranked.withColumn("bin", group.cast("int"))
            .groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n"), F.min("prediction").alias("min_prediction"),
                 F.max("prediction").alias("max_prediction"),
                 F.avg("prediction").alias("mean_prediction"),
                 F.avg("residual").alias("mean_residual"),
                 F.stddev_pop("residual").alias("std_residual")))


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual profile of the least-squares model on test rows."""
    return _residual_profile(prepare(spark, base_dir)).orderBy("bin")


def regularized_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual profiles of the ridge, lasso and elastic-net models on test rows.

    Each model has all ten groups; those without a row have n = 0.
    """
    study = prepare(spark, base_dir, store=True)
    names = ["ridge", "lasso", "elastic_net"]
    found = reduce(DataFrame.unionByName, [
        _residual_profile(study, name).withColumn("model", F.lit(name)) for name in names])
    groups = spark.createDataFrame([(m, b + 1) for m in names for b in range(RESIDUAL_GROUPS)],
                                   "model STRING, bin INT")
    return groups.join(found, ["model", "bin"], "left").fillna(0, ["n"])


def fare_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each year: fit on all earlier years, then score that year's trips.

    One aggregation gives the moments of every year; earlier years are added up from those,
    so the trips are read once more only for the errors.
    """
    features = [f for f in FEATURES if f != "year"]
    rows = model_rows_from(fares.trips(spark, base_dir)).where(F.col("year").isNotNull())
    years = reg.central_moments(rows, [*features, LABEL], by="year")
    fits, before = [], None
    for year in sorted(years):
        if before:
            n, mean, cov = before
            sd = np.sqrt(np.clip(np.diag(cov)[:-1], 0.0, None))
            sd[sd == 0] = 1.0
            w = reg.solve_ols(reg.standardized_moments(n, mean, cov, mean[:-1], sd))
            slopes = w[1:] / sd
            fits.append((year, n, float(w[0] - slopes @ mean[:-1]), *slopes.tolist()))
        before = reg.merged_moments(before, years[year]) if before else years[year]
    weights = ["w_" + f for f in features]
    # One row per year.
    known = F.broadcast(spark.createDataFrame(
        fits, "year INT, train_n BIGINT, w0 DOUBLE, " + ", ".join(f"{w} DOUBLE" for w in weights)))
    predicted = sum((F.col(w) * F.col(f) for w, f in zip(weights, features, strict=True)),
                    F.col("w0"))
    e = F.col("_error")
    return (rows.join(known, "year").withColumn("_error", predicted - F.col(LABEL))
            .groupBy("year", "train_n")
            .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
                 F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias")))


# ---------------------------------------------------------------- gradient descent

def batch_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch gradient descent, eta = 0.05, 200 steps, from zero weights."""
    study = prepare(spark, base_dir)
    w = study.fit("batch_gd")
    mse = study.train.mse(w)
    return spark.createDataFrame([(t, float(c), mse) for t, c in zip(TERMS, w)],
                                 "term STRING, coefficient DOUBLE, train_mse DOUBLE")


def loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test MSE after each of 200 gradient-descent steps (step 0 = start)."""
    study = prepare(spark, base_dir)
    path = reg.gd_path(study.train, GD_ETA, GD_STEPS)
    rows = [(k, study.train.mse(w), study.test.mse(w)) for k, w in enumerate(path)]
    return spark.createDataFrame(rows, "step INT, train_mse DOUBLE, test_mse DOUBLE")


def _finite(v: float) -> float | None:
    return v if v is not None and math.isfinite(v) else None


def gd_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent for every learning rate and step count, scored on both splits."""
    study = prepare(spark, base_dir)
    start = study.train.mse(np.zeros(5))
    rows = []
    with np.errstate(all="ignore"):
        for eta in SWEEP_ETAS:
            path = reg.gd_path(study.train, eta, max(SWEEP_STEPS))
            for steps in SWEEP_STEPS:
                w = path[steps]
                tr = study.train.mse(w) if np.all(np.isfinite(w)) else float("nan")
                te = study.test.mse(w) if np.all(np.isfinite(w)) else float("nan")
                diverged = (not math.isfinite(tr)) or tr > start
                rows.append((eta, steps, _finite(tr), _finite(te), diverged))
    return spark.createDataFrame(
        rows, "eta DOUBLE, steps INT, train_mse DOUBLE, test_mse DOUBLE, diverged BOOLEAN")


def _minibatch_passes(study: FareStudy) -> Iterator[np.ndarray]:
    """Weights after each pass of mini-batch descent over 64 hash batches."""
    batch = F.pmod(F.xxhash64("key", F.lit(11)), F.lit(MINIBATCHES))
    train = study.rows.where(F.col("split") == "train").withColumn("_batch", batch)
    per = reg.moments(train, Z, LABEL, by="_batch")
    return reg.minibatch_passes([per[k] for k in sorted(per)], MINIBATCH_ETA)


def _nth(passes: Iterator[np.ndarray], n: int) -> np.ndarray:
    return next(islice(passes, n - 1, None))


def minibatch_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch gradient descent over 64 hash batches of the training rows."""
    return _coefficients(spark, prepare(spark, base_dir).fit("minibatch_gd"))


def _shard_step(start: np.ndarray, done: int):
    """One pass over the rows of a shard, from the weights that all shards share."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf["_shard"].iloc[0])
        # Rows arrive in shuffle order; sorting by key makes a retried task repeat the same fit.
        pdf = pdf.sort_values("key", kind="stable")
        w = reg.sgd_shard(pdf[Z + [LABEL]].to_numpy(float), start, SGD_ETA / (1 + done), seed=1000 * done + shard)
        return pd.DataFrame([[len(pdf), *w]], columns=["n"] + [f"w{i}" for i in range(len(TERMS))])
    return fit


def _sgd_passes(study: FareStudy) -> Iterator[np.ndarray]:
    """Weights after each pass of stochastic descent over all training rows.

    Rows lie in shards of about SGD_SHARD_ROWS.  After each pass the shards' weights are averaged
    by rows in Spark, and every shard goes on from the average; no more than that reaches the driver.
    """
    ship_package(study.rows.sparkSession)
    shards = max(2, math.ceil(study.train.n / SGD_SHARD_ROWS))
    train = study.rows.where(F.col("split") == "train") \
        .withColumn("_shard", F.pmod(F.xxhash64("key", F.lit(5)), F.lit(shards))) \
        .select("_shard", "key", *Z, LABEL)
    schema = "n BIGINT, " + ", ".join(f"w{i} DOUBLE" for i in range(len(TERMS)))
    w = np.zeros(len(TERMS))
    for done in count():
        parts = train.groupBy("_shard").applyInPandas(_shard_step(w, done), schema)
        w = np.array(parts.agg(*[F.sum(F.col(f"w{i}") * F.col("n")) / F.sum("n")
                                 for i in range(len(TERMS))]).first(), float)
        yield w


def parallel_sgd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stochastic gradient descent over every training row, shards averaged."""
    return _coefficients(spark, prepare(spark, base_dir).fit("parallel_sgd"))


def descent_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test error after each pass of mini-batch and stochastic descent (0 = start)."""
    study = prepare(spark, base_dir, store=True)
    rows = []
    for model, passes in (("minibatch_gd", _minibatch_passes), ("parallel_sgd", _sgd_passes)):
        weights = chain([np.zeros(len(TERMS))], islice(passes(study), CONVERGENCE_EPOCHS))
        rows += [(model, epoch, study.train.mse(w), study.test.mse(w)) for epoch, w in enumerate(weights)]
    return spark.createDataFrame(rows, "model STRING, epoch INT, train_mse DOUBLE, test_mse DOUBLE")


# ---------------------------------------------------------------- tuning and comparison

def _fold_moments(study: FareStudy) -> dict[int, reg.Moments]:
    """Per-fold moments of features shifted by the training means (raw, unscaled)."""
    train = study.rows.where(F.col("split") == "train")
    ordered = train.withColumn("_h", order_hash("key", FOLD_SEED))
    ranked = global_positions(ordered, ["_h", "key"], "_pos", n_rows=study.train.n)
    shifted = ranked.select(
        (F.col("_pos") % CV_FOLDS).cast("int").alias("_fold"), F.col(LABEL),
        *[(F.col(f) - F.lit(study.scaler.mean[f])).alias("u_" + f) for f in FEATURES])
    return reg.moments(shifted, ["u_" + f for f in FEATURES], LABEL, by="_fold")


def _standardized(m: reg.Moments, mu: np.ndarray, s: np.ndarray) -> reg.Moments:
    """Moments of z = (u - mu) / s from moments of u (intercept column first)."""
    d = len(mu)
    t = np.zeros((d + 1, d + 1))
    t[0, 0] = 1.0
    t[1:, 0] = -mu / s
    t[1:, 1:] = np.diag(1.0 / s)
    return reg.Moments(m.n, t @ m.gram @ t.T, t @ m.zy, m.yy)


def cv_alpha_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validation of the Ridge and Lasso penalties on training rows."""
    study = prepare(spark, base_dir, store=True)
    folds = _fold_moments(study)
    results = {("ridge", a): [] for a in CV_RIDGE_ALPHAS}
    results.update({("lasso", a): [] for a in CV_LASSO_ALPHAS})
    for f in range(CV_FOLDS):
        held = folds[f]
        rest = None
        for g in range(CV_FOLDS):
            if g != f:
                rest = folds[g] if rest is None else rest + folds[g]
        mu = rest.gram[0, 1:] / rest.n
        cov = rest.gram[1:, 1:] / rest.n - np.outer(mu, mu)
        s = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        s[s == 0] = 1.0
        tr = _standardized(rest, mu, s)
        te = _standardized(held, mu, s)
        for a in CV_RIDGE_ALPHAS:
            results[("ridge", a)].append(te.mse(reg.solve_ridge(tr, a)))
        for a in CV_LASSO_ALPHAS:
            results[("lasso", a)].append(te.mse(reg.solve_elastic_net(tr, a, 1.0)))
    rows = []
    for model, alphas in (("ridge", CV_RIDGE_ALPHAS), ("lasso", CV_LASSO_ALPHAS)):
        means = [(a, float(np.mean(results[(model, a)]))) for a in alphas]
        best = min(means, key=lambda t: (t[1], t[0]))[0]
        rows += [(model, a, m, a == best) for a, m in means]
    return spark.createDataFrame(rows, "model STRING, alpha DOUBLE, mean_mse DOUBLE, "
                                       "best BOOLEAN")


DETERMINISTIC = ["ols", "ridge", "lasso", "elastic_net", "batch_gd"]
ALL_MODELS = DETERMINISTIC + ["minibatch_gd", "parallel_sgd"]


def fit_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training against test RMSE and R2 for each deterministic model."""
    study = prepare(spark, base_dir)
    rows = []
    for name in DETERMINISTIC:
        w = study.fit(name)
        tr, te = math.sqrt(study.train.mse(w)), math.sqrt(study.test.mse(w))
        rows.append((name, tr, te, study.train.r2(w), study.test.r2(w), te - tr))
    return spark.createDataFrame(rows, "model STRING, train_rmse DOUBLE, test_rmse DOUBLE, "
                                       "train_r2 DOUBLE, test_r2 DOUBLE, gap DOUBLE")


def coefficient_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most important predictor per model and coefficient change under regularization."""
    study = prepare(spark, base_dir)
    ols = study.fit("ols")
    rows = []
    for name in ["ols", "ridge", "lasso", "elastic_net"]:
        w = study.fit(name)
        order = sorted(range(len(FEATURES)), key=lambda j: (-abs(w[j + 1]), FEATURES[j]))
        rank = {j: i + 1 for i, j in enumerate(order)}
        rows += [(name, FEATURES[j], float(w[j + 1]), rank[j], float(w[j + 1] - ols[j + 1]))
                 for j in range(len(FEATURES))]
    return spark.createDataFrame(rows, "model STRING, feature STRING, coefficient DOUBLE, "
                                       "rank INT, change DOUBLE")


def _leaderboard(study: FareStudy) -> DataFrame:
    """Train and test RMSE, MAE and R2 of all seven models from one pass over the rows.

    One aggregation per split sums the squared and absolute residuals of every
    model side by side (no row is repeated per model); the 7 x 2 results are
    assembled into a small table.
    """
    y = F.col(LABEL)
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("var_y")]
    for i, name in enumerate(ALL_MODELS):
        e = y - reg.linear_prediction(study.fit(name), Z)
        aggs += [F.sum(e * e).alias(f"sse{i}"), F.sum(F.abs(e)).alias(f"sae{i}")]
    per_split = {r["split"]: r for r in study.rows.groupBy("split").agg(*aggs).collect()}
    rows = []
    for i, name in enumerate(ALL_MODELS):
        vals = [name]
        for sp in ("train", "test"):
            r = per_split.get(sp)
            if r is None or not r["n"]:
                vals += [None, None, None]
                continue
            n, sse = r["n"], r[f"sse{i}"]
            sst = r["var_y"] * n
            vals += [math.sqrt(sse / n), r[f"sae{i}"] / n, 1 - sse / sst if sst > 0 else None]
        rows.append(tuple(vals))
    spark = study.rows.sparkSession
    return spark.createDataFrame(rows, "model STRING, train_rmse DOUBLE, train_mae DOUBLE, "
                                       "train_r2 DOUBLE, test_rmse DOUBLE, test_mae DOUBLE, "
                                       "test_r2 DOUBLE")


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven models ranked on test RMSE, then test MAE; rank 1 is the best."""
    per = _leaderboard(prepare(spark, base_dir, store=True))
    return _ranked(per).select("rank", "model", "test_rmse", "test_mae", "test_r2", "best")


def _ranked(per: DataFrame) -> DataFrame:
    w = Window.orderBy("test_rmse", "test_mae", "model")
    # Seven aggregated rows.
    return per.withColumn("rank", F.row_number().over(w)).withColumn(
        "best", F.col("rank") == 1).orderBy("rank")


def fare_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The study end to end on the cleaned trips: features, split, seven models, best one.

    Starts from the cleaned trip table (multi-invalid and out-of-city trips
    dropped, single bad values imputed), leaves out trips whose own fare was
    imputed, as that is no label to learn or score, builds the model rows and split, fits
    all seven models on training rows and ranks them on test RMSE and MAE.
    """
    trips = fares.cleaned_trips(spark, base_dir).where(
        "imputed is null or imputed <> 'fare_amount'")
    study = prepare_rows(model_rows_from(trips), store=True)
    per = _leaderboard(study)
    return _ranked(per).select("rank", "model", "train_rmse", "test_rmse", "train_mae",
                               "test_mae", "train_r2", "test_r2", "best")
