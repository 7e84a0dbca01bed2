"""A fare model with bends: least squares on pieces of distance, time and place.

Fares do not grow evenly with distance, they rose at certain dates, and rides to an airport have
prices of their own.  Each such effect is a feature made from the trip alone, so the fit still
needs a single pass over the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.geo import great_circle_km, trip_distance_km
from stratus.operators import regression as reg
from stratus.operators.split import exact_split
from stratus.plans import fares, models
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored, write_table

#: Kilometres at which the price of a further kilometre may change.
DISTANCE_KNOTS = (1.0, 2.0, 4.0, 7.0, 11.0, 16.0, 24.0)
#: Latitude and longitude of the airports inside the city box, and how near a ride must end or start.
AIRPORTS = {"jfk": (40.6413, -73.7781), "lga": (40.7769, -73.8740)}
AIRPORT_KM = 2.5
PLAIN = ("distance", "passengers", "hour", "year")  # least squares has these alone
PENALTY = 200.0  # rows' worth of evidence that a further effect needs
FIRST_YEAR, LAST_YEAR = 2009, 2015


def trip_features() -> dict[str, Column]:
    """Features of a trip by name, none of which needs its fare."""
    distance, when = trip_distance_km(), "pickup_datetime"
    hour, weekday, year = F.hour(when), F.weekday(when), F.year(when)
    found = {"distance": distance, "passengers": F.col("passenger_count"), "hour": hour, "year": year - FIRST_YEAR,
             "straight": great_circle_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
             "rush": (hour.between(16, 19) & (weekday < 5)).cast("int"),
             "night": ((hour >= 20) | (hour < 6)).cast("int"),
             "month": F.month(when)}
    found |= {f"beyond_{km:g}": F.greatest(distance - km, F.lit(0.0)) for km in DISTANCE_KNOTS}
    for y in range(FIRST_YEAR + 1, LAST_YEAR + 1):
        found |= {f"since_{y}": (year >= y).cast("int"), f"distance_since_{y}": F.when(year >= y, distance).otherwise(0.0)}
    for name, (lat, lon) in AIRPORTS.items():
        near = [great_circle_km(f"{end}_latitude", f"{end}_longitude", F.lit(lat), F.lit(lon)) < AIRPORT_KM
                for end in ("pickup", "dropoff")]
        there = near[0] != near[1]
        found |= {name: there.cast("int"), f"distance_{name}": F.when(there, distance).otherwise(0.0)}
    return {k: v.cast("double") for k, v in found.items()}


def _products(columns: list[str]):
    """Sums of the products of all columns (and 1) over the rows of one partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(columns) + 1, len(columns) + 1))
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf)), pdf[columns].to_numpy(float)])
            total += x.T @ x
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})
    return run


def _fit(total: np.ndarray, used: list[int], free: int, penalty: float) -> np.ndarray:
    """Intercept and weights of some columns for the last one, the first ``free`` without penalty."""
    n, mean = total[0, 0], total[0, 1:] / total[0, 0]
    cov = total[1:, 1:] / n - np.outer(mean, mean)
    sd = np.sqrt(np.clip(np.diag(cov)[used], 0.0, None))
    scale = np.where(sd > 1e-6, 1 / np.maximum(sd, 1e-6), 0.0)  # a constant column gets no weight
    ridge = np.diag(np.where(np.arange(len(used)) < free, 0.0, penalty / n))
    w = np.linalg.lstsq(cov[np.ix_(used, used)] * np.outer(scale, scale) + ridge, cov[used, -1] * scale,
                        rcond=1e-10)[0] * scale
    return np.r_[mean[-1] - w @ mean[used], w]


def nonlinear_fare_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares of the test trips as predicted by the model with bends.

    Stores the predictions next to the test errors of this model and of plain least squares.
    """
    ship_package(spark)
    folder = run_folder(spark, "nonlinear_fare_model")
    features, label = trip_features(), models.LABEL
    names = [*PLAIN, *(c for c in features if c not in PLAIN)]
    usable = models.usable_trips(fares.trips(spark, base_dir))
    rows = exact_split(stored(spark, usable.select("key", label, *(features[c].alias(c) for c in names)), f"{folder}/rows"),
                       "key", models.SPLIT_SEED, models.TEST_FRACTION)
    columns = [*names, label]
    total = np.zeros((len(columns) + 1) ** 2)
    sums = rows.where("split = 'train'").select(*columns).mapInPandas(_products(columns), "at INT, value DOUBLE")
    for at, value in sums.groupBy("at").agg(F.sum("value")).collect():  # as many as there are pairs of columns
        total[at] = value
    total = total.reshape(len(columns) + 1, -1)
    predictions = {"bends": F.lit(0.0), "least_squares": F.lit(0.0)}
    if total[0, 0]:
        for model, used in (("bends", names), ("least_squares", list(PLAIN))):
            w = _fit(total, list(range(len(used))), len(PLAIN), PENALTY)
            predictions[model] = reg.linear_prediction(w, used)
    scored = stored(spark, rows.where("split = 'test'").select("key", label, *(v.alias(k) for k, v in predictions.items())),
                    f"{folder}/test")
    errors = scored.unpivot(["key", label], list(predictions), "model", "prediction") \
        .withColumn("error", F.col("prediction") - F.col(label))
    write_table(errors.groupBy("model").agg(F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
                                            F.avg(F.abs("error")).alias("mae")), f"{folder}/scores")
    return scored.select("key", label, F.col("bends").alias("prediction"))
