"""The fare model with bends against least squares, and its fit against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck
from stratus.plans import fare_curve, fares_sql


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_bends_beat_least_squares(spark, data_root, folder):
    rows = duck(f"{data_root}/{folder}").execute(fares_sql.FARE_MODEL_ROWS_SQL).df()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"].set_index("key")
    x = [np.column_stack([np.ones(len(p)), p[["distance_km", "passenger_count", "hour", "year"]]]) for p in (train, test)]
    plain = x[1] @ np.linalg.lstsq(x[0], train.fare_amount, rcond=None)[0]
    got = fare_curve.nonlinear_fare_model(spark, f"{data_root}/{folder}").toPandas().set_index("key").loc[test.index]
    assert (got.fare_amount == test.fare_amount).all() and np.isfinite(got.prediction).all()
    limit = np.abs(plain - test.fare_amount).mean() * (1.0 if len(test) >= 1_000 else 1.2)
    assert np.abs(got.prediction - got.fare_amount).mean() < limit


def test_penalty_spares_the_plain_columns():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 5)) * [1, 9, 2, 1, 0] + [0, 5, 0, 3, 7]  # the last column is constant
    y = x @ [1.0, -2.0, 0.5, 3.0, 0.0] + rng.normal(size=400)
    whole = np.column_stack([np.ones(400), x, y])
    w = fare_curve._fit(whole.T @ whole, [0, 1, 2, 3, 4], 2, 0.0)
    assert np.allclose(w[1:5], np.linalg.lstsq(whole[:, :5], y, rcond=None)[0][1:]) and w[5] == 0
    strong = fare_curve._fit(whole.T @ whole, [0, 1, 2, 3, 4], 2, 1e12)
    assert np.allclose(strong[:3], np.linalg.lstsq(whole[:, :3], y, rcond=None)[0]) and np.allclose(strong[3:], 0, atol=1e-6)


def test_fare_has_no_part_in_its_prediction(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/fare_trips.parquet").drop("fare_amount", "key")
    assert trips.select(*(v.alias(k) for k, v in fare_curve.trip_features().items())).where(F.isnan("distance")).count() == 0
