"""The forecast, back-test and study queries against direct NumPy and pandas computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.plans import feed, models, weather


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_backtest_matches_least_squares(spark, folder):
    rows = models.model_rows(spark, folder).toPandas()
    got = {r["year"]: r for r in models.fare_backtest(spark, folder).collect()}
    years = sorted(rows.year.unique())
    assert sorted(got) == years[1:]

    def design(part):
        return np.column_stack([np.ones(len(part)), part.distance_km, part.passenger_count,
                                part.hour])
    for year in years[1:]:
        past, now = rows[rows.year < year], rows[rows.year == year]
        w = np.linalg.lstsq(design(past), past.fare_amount, rcond=None)[0]
        e = design(now) @ w - now.fare_amount
        r = got[year]
        assert (r["train_n"], r["n"]) == (len(past), len(now))
        assert np.allclose([r["rmse"], r["mae"], r["bias"]],
                           [np.sqrt((e ** 2).mean()), e.abs().mean(), e.mean()], rtol=1e-6)


def test_regularized_residual_groups(spark, folder):
    got = models.regularized_residuals(spark, folder).toPandas()
    assert len(got) == 30
    study = models.prepare(spark, folder)
    assert (got.groupby("model").n.sum() == study.test.n).all()
    rows = study.rows.where("split = 'test'").toPandas()
    for name in ("ridge", "lasso", "elastic_net"):
        w = study.fit(name)
        mean = (rows.fare_amount - w[0] - rows[models.Z].to_numpy() @ w[1:]).mean()
        part = got[got.model == name]
        assert np.isclose((part.n * part.mean_residual).sum() / part.n.sum(), mean)


def test_weather_study_counts_every_kept_report(spark, folder):
    got = weather.weather_study(spark, folder).toPandas()
    assert (got.groupby("climate", dropna=False).size() == 6).all()
    totals = got.groupby("climate", dropna=False).share.sum()
    assert np.allclose(totals, 1)
    labelled = feed.observation_ingest(spark, folder).where(F.col("rain_tomorrow").isNotNull())
    n = labelled.count()
    assert 0 < got.n.sum() <= n - -(-n // 5)
    assert (got.n_rain <= got.n).all()
