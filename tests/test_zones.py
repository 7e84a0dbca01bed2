"""Zones of points against a plain test of each polygon (shapes and points are made up)."""

from __future__ import annotations

import math
import random

import pytest

from stratus.operators import zones
from stratus.plans import trip_groups


def _inside(corners, lat, lon) -> bool:
    odd = False
    for (a, b), (c, d) in zip(corners, corners[1:] + corners[:1]):
        if (a > lat) != (c > lat) and lon < (d - b) * (lat - a) / (c - a) + b:
            odd = not odd
    return odd


def _star(rng, lat, lon, size):
    """A polygon with many dents around a centre."""
    return [(lat + size * r * math.sin(t), lon + size * r * math.cos(t))
            for t, r in ((2 * math.pi * i / 24, rng.uniform(0.3, 1)) for i in range(24))]


@pytest.mark.parametrize("size", [0.005, 0.03, 1.0])
def test_zone_of_matches_plain_test(spark, size):
    rng = random.Random(3)
    shapes = {"a": _star(rng, 0.0, 0.0, 0.1), "b": _star(rng, 0.21, 0.01, 0.1),
              "box": [(-0.2, -0.2), (-0.2, 0.2), (-0.15, 0.2), (-0.15, -0.2)]}
    points = [(rng.uniform(-0.35, 0.35), rng.uniform(-0.35, 0.35)) for _ in range(3_000)]
    points += [(-0.175, x / 40) for x in range(-9, 9)] + [(None, 0.0), (0.0, None), (80.0, 170.0)]
    table = spark.createDataFrame(points, "lat double, lon double")
    got = zones.zone_of(table, zones.zone_index(spark, shapes, size), "lat", "lon", "zone", size).collect()
    assert len(got) == len(points)
    for r in got:
        want = None
        if r.lat is not None and r.lon is not None:
            want = next((k for k, v in shapes.items() if _inside(v, r.lat, r.lon)), None)
        assert r.zone == want
    assert len({r.zone for r in got}) == 4


def test_index_has_a_bound(spark):
    with pytest.raises(ValueError):
        zones.zone_index(spark, {"world": [(-90.0, -180.0), (-90.0, 180.0), (90.0, 180.0), (90.0, -180.0)]})


def test_zone_flows_cover_all_city_trips(spark, data_root):
    folder = f"{data_root}/sf0.01"
    trips = trip_groups.fares.geofenced(spark, folder).where("fare_amount > 0").toPandas()

    def zone(lat, lon):
        return next((k for k, v in trip_groups.ZONES.items() if _inside(v, lat, lon)), "elsewhere")

    trips["a"] = [zone(*p) for p in zip(trips.pickup_latitude, trips.pickup_longitude)]
    trips["b"] = [zone(*p) for p in zip(trips.dropoff_latitude, trips.dropoff_longitude)]
    want = trips.groupby(["a", "b"]).fare_amount.agg(["size", "mean"])
    got = {(r.pickup_zone, r.dropoff_zone): r for r in trip_groups.zone_flows(spark, folder).collect()}
    assert got.keys() == set(want.index) and len(got) > 3
    for key, (n, mean) in zip(want.index, want.to_numpy()):
        assert got[key].n == n and math.isclose(got[key].mean_fare, mean, rel_tol=1e-9)
