"""Nearest sites and closest names against all pairs (places and names are made up)."""

from __future__ import annotations

import math
import random

import pytest

from stratus.functions.geo import EARTH_RADIUS_KM
from stratus.operators import nearest
from stratus.operators.close_names import closest_names
from stratus.operators.nearest import nearest_sites
from stratus.session import run_folder


def _km(a, b) -> float:
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(half)))


@pytest.mark.parametrize("leaf", [64, 2])
def test_nearest_sites_match_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(nearest, "LEAF_SITES", leaf)
    rng = random.Random(7)
    globe = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    town = [(-37.8 + rng.gauss(0, 0.01), 144.9 + rng.gauss(0, 0.01)) for _ in range(150)]
    edges = [(90.0, 0.0), (-89.9, 120.0), (0.0, 179.9), (0.0, -179.9), (10.0, 180.0), (10.0, -180.0)]
    sites = [(f"s{i:03}", *x) for i, x in enumerate(globe[:40] + town + edges)]
    sites += [("a first of two", *sites[50][1:]), ("half", 1.0, None), ("nan", float("nan"), 2.0)]
    points = globe + [(89.99, -170.0), (-90.0, 5.0), (0.1, -179.99), (5.0, 179.0), *town[:20], (-37.8, -35.1)]
    got = nearest_sites(spark.createDataFrame([*points, (None, 3.0), points[0]], "lat double, lon double"),
                        spark.createDataFrame(sites, "location string, lat double, lon double"),
                        run_folder(spark, "nearest-test")).collect()
    assert len(got) == len(set(points))
    good = [s for s in sites if s[0] not in ("half", "nan")]
    for r in got:
        km = {name: _km((r.lat, r.lon), (a, b)) for name, a, b in good}
        assert abs(r.distance_km - min(km.values())) < 1e-6 and km[r.nearest] < min(km.values()) + 1e-6
    assert {r.nearest for r in got if (r.lat, r.lon) == sites[50][1:]} <= {"a first of two"}


def test_nearest_without_sites(spark):
    none = spark.createDataFrame([("x", None, 1.0)], "location string, lat double, lon double")
    points = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    assert nearest_sites(points, none, run_folder(spark, "nearest-test")).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_closest_names_match_all_pairs(spark, edits):
    rng = random.Random(edits)
    known = ["", "a", "ab", "zz", "éü", "é日本語"] + ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(80)]
    asked = ["", "b", "éa", "x" * 40, "日本語é"]
    for name in known * 3:
        chars = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(chars))
            chars[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "日"])
        asked.append("".join(chars))
    got = closest_names(spark.createDataFrame([(x,) for x in [*asked, None]], "form string"),
                        spark.createDataFrame([(x, "n" + x) for x in known], "form string, name string"), edits)
    want = {x: min((_edits(x, k), ("n" + k).encode()) for k in known) for x in asked}
    assert {r.form: (r.distance, r.name.encode()) for r in got.collect()} == {
        k: v for k, v in want.items() if v[0] <= edits}
