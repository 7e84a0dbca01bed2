"""Operators on small rows built here, and the approximate analyses within their bounds."""

from __future__ import annotations

import hashlib
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, rows
from stratus.functions.bins import bin_label, right_closed_bin
from stratus.functions.places import lookup_key, place_name
from stratus.functions.values import yes_no_flag
from stratus.operators import density, profile
from stratus.operators.ranking import global_positions
from stratus.operators.split import exact_split, holdout_size
from stratus.plans import fares, weather, weather_sql
from stratus.sources import csv

# Made-up reports sitting on every bin edge and covering each kind of missing value.
EDGE_ROWS = [
    (1, "Albury", 0.0, 8.0, None, "No", "No"),
    (2, "Albury", 0.0, 8.0, None, "No", "No"),
    (3, "Albury", 1.0, 7.0, 7.0, "No", "Yes"),
    (4, "Darwin", 5.0, 0.0, 1.0, "Yes", "Yes"),
    (5, "Darwin", 10.0, None, 9.0, "Yes", "No"),
    (6, "Darwin", 25.0, 8.0, 8.0, "Yes", "Yes"),
    (7, "Darwin", 187.9, 8.0, 8.0, "Yes", "Yes"),
    (8, "Darwin", 188.0, 8.0, 8.0, "Yes", "No"),
    (9, "AliceSprings", None, 1.0, 0.0, None, "No"),
    (10, "AliceSprings", 0.0, 0.0, 0.0, "No", None),
    (11, "MelbourneAirport", 0.2, 4.0, 5.0, "No", "No"),
    (12, "PearceRAAF", 0.0, 2.0, 2.0, "No", "No"),
]
EDGE_SCHEMA = ("record_id BIGINT, location STRING, rainfall DOUBLE, cloud_9am DOUBLE, "
               "cloud_3pm DOUBLE, rain_today STRING, rain_tomorrow STRING")


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def test_copies_ignore_the_id(edge):
    r = profile.duplicate_summary(edge, "record_id").first()
    assert (r["n_rows"], r["n_duplicates"], r["n_groups"]) == (12, 1, 1)
    groups = rows(profile.duplicate_listing(edge, "record_id"))
    assert groups == [(1, 2, [1, 2])]


def test_flags_bins_and_labels(spark, edge):
    labelled = edge.where(F.col("rain_tomorrow").isNotNull())
    assert labelled.count() == 11
    b = right_closed_bin("rainfall")
    got = {r[0]: (r[1], r[2]) for r in labelled.select(
        "record_id", b, bin_label(b)).collect()}
    assert got[1] == (0, "(-inf, 0.0]") and got[3] == (1, "(0.0, 1.0]")
    assert got[4] == (2, "(1.0, 5.0]") and got[5] == (3, "(5.0, 10.0]")
    assert got[6] == (4, "(10.0, 25.0]") and got[7] == (5, "(25.0, 188.0]")
    assert got[8] == (5, "(25.0, 188.0]") and got[9] == (None, None)
    odd = spark.createDataFrame([("Yes",), ("yes",), (" Yes",), ("No ",), ("NA",), (None,),
                                 ("No",)], "v STRING")
    assert [r[0] for r in odd.select(yes_no_flag("v")).collect()] == [1, None, None, None,
                                                                      None, None, 0]
    nan = spark.createDataFrame([(float("nan"),), (200.0,), (-1.0,)], "r DOUBLE")
    assert [r[0] for r in nan.select(right_closed_bin("r")).collect()] == [None, None, 0]


def test_rainfall_trim_on_edge_rows(spark, edge):
    labelled = edge.where(F.col("rain_tomorrow").isNotNull())
    s = profile.numeric_summary(labelled, {"rainfall": F.col("rainfall")},
                                [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).first()
    assert s["n"] == 10
    assert (s["p25"], s["p50"], s["p75"]) == pytest.approx((0.05, 3.0, 21.25))
    kept = weather.trimmed(labelled)
    assert sorted(r[0] for r in kept.select("record_id").collect()) == [1, 2, 3, 4, 5, 6, 7,
                                                                       11, 12]
    counts = {r[0]: r[1] for r in kept.groupBy(right_closed_bin("rainfall")).count().collect()}
    assert [counts.get(i, 0) for i in range(6)] == [3, 2, 1, 1, 1, 1]


def test_place_names(spark):
    names = ["PortMirilubaIsland", "LakeKozulibaAirport", "Dumeleba", "dumeleba", " Dumeleba",
             "PearceRAAF", "A", "", "ÉcoleNormale", "aÉcole"]
    df = spark.createDataFrame([(n,) for n in names], "location STRING")
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "location", place_name("location"), lookup_key("location")).collect()}
    assert got["PortMirilubaIsland"] == ("Port MirilubaIsland",
                                         "Port MirilubaIsland, Australia")
    assert got["LakeKozulibaAirport"][0] == "Lake KozulibaAirport"
    assert got["Dumeleba"][0] == "Dumeleba" and got["dumeleba"][0] == "dumeleba"
    assert got[" Dumeleba"][0] == "  Dumeleba"
    assert got["PearceRAAF"][0] == "Pearce RAAF"
    assert got["A"][0] == "A" and got[""][0] == ""
    assert got["ÉcoleNormale"][0] == "École Normale" and got["aÉcole"][0] == "a École"


def test_value_counts_rank_missing_last(edge):
    labelled = edge.where(F.col("rain_tomorrow").isNotNull())
    got = {(r["variable"], r["value"]): (r["n"], r["rank"])
           for r in profile.value_counts(labelled, ["cloud_9am"]).collect()}
    assert got[("cloud_9am", 8.0)] == (5, 1)
    assert got[("cloud_9am", None)] == (1, 7)
    assert sum(n for n, _ in got.values()) == 11


@pytest.mark.parametrize("n", [0, 1, 2, 5, 9, 10, 11, 997])
def test_exact_split_size_and_membership(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k")
    got = {r[0]: r[1] for r in exact_split(df, "k", 1, 0.2).collect()}
    order = sorted(range(n), key=lambda k: (hashlib.md5(f"1:{k}".encode()).hexdigest(), k))
    k = math.ceil(n / 5)
    assert holdout_size(n, 0.2) == k
    assert {i for i, s in got.items() if s == "test"} == set(order[:k])
    again = {r[0]: r[1] for r in exact_split(df.repartition(7), "k", 1, 0.2).collect()}
    assert again == got


def test_global_positions_with_ties(spark):
    # Many equal leading values: the key breaks the ties.
    data = [(float(i % 3), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(data, "v DOUBLE, key STRING").repartition(5)
    got = {r["key"]: r["position"] for r in global_positions(df, ["v", "key"]).collect()}
    want = {key: i for i, (_, key) in enumerate(sorted(data))}
    assert got == want


def test_density_curve_matches_direct_sum(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(10, 3, 400), 1)
    df = spark.createDataFrame([("a", float(v)) for v in values], "g STRING, v DOUBLE")
    got = density.grouped_kde(df, ["g"], "v").toPandas().sort_values("point")
    n, h = len(values), values.std(ddof=1) * len(values) ** -0.2
    x = values.min() - 3 * h + np.arange(200) * (values.max() - values.min() + 6 * h) / 199
    want = np.exp(-0.5 * ((x[:, None] - values[None, :]) / h) ** 2).sum(1) / (
        n * h * math.sqrt(2 * math.pi))
    assert np.allclose(got.x, x, rtol=1e-12)
    assert np.allclose(got.density, want, rtol=1e-9, atol=1e-15)
    binned = density.grouped_kde(df, ["g"], "v", binned=True).toPandas().sort_values("point")
    assert np.max(np.abs(binned.density.to_numpy() - want)) <= 0.01 * want.max()


def test_binned_density_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = weather.climate_density(spark, folder).toPandas()
    approx = weather.binned_climate_density(spark, folder).toPandas()
    m = exact.merge(approx, on=["variable", "climate", "point"], suffixes=("", "_b"))
    assert len(m) == len(exact) == len(approx)
    assert np.allclose(m.x, m.x_b, rtol=1e-12)
    peak = m.groupby(["variable", "climate"]).density.transform("max")
    assert (np.abs(m.density - m.density_b) <= 0.01 * peak).all()
    want = duck(folder).execute(weather_sql.CLIMATE_DENSITY_SQL).df()
    assert len(want) == len(exact)


def _rank_ok(sorted_vals: np.ndarray, value: float, p: float) -> bool:
    n = len(sorted_vals)
    ranks = np.nonzero(sorted_vals == value)[0] + 1
    return bool(len(ranks)) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_approximate_station_percentiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = weather.approx_station_rainfall_percentiles(spark, folder).toPandas()
    obs = spark.read.parquet(f"{folder}/weather_obs.parquet").select(
        "location", "rainfall").toPandas()
    obs = obs[obs.rainfall.notna()]
    assert set(got.location) == set(obs.location)
    for r in got.itertuples():
        vals = np.sort(obs.loc[obs.location == r.location, "rainfall"].to_numpy())
        assert r.n == len(vals)
        for p, name in zip([0.25, 0.5, 0.75, 0.9, 0.95, 0.99],
                           ["p25", "p50", "p75", "p90", "p95", "p99"]):
            assert _rank_ok(vals, getattr(r, name), p)


def test_approximate_fences(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = fares.approx_iqr_outliers(spark, folder).toPandas().set_index("variable")
    trips = fares.trips(spark, folder).withColumn(
        "distance_km", fares.trip_distance_km()).toPandas()
    for v in fares.OUTLIER_VARIABLES:
        vals = np.sort(trips[v].dropna().to_numpy(dtype=float))
        r = got.loc[v]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.q1, 0.25) and _rank_ok(vals, r.q3, 0.75)
        assert r.n_low == int((vals < r.lower).sum()) and r.n_high == int((vals > r.upper).sum())


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    # Made-up station rows with stray spaces, quotes, commas and missing coordinates.
    data = [(" Dumeleba", 1, "x, y", -35.1234567, 149.7654321, True),
            ("Yemeriba ", 2, 'say "hi"', None, None, False),
            ("", 3, None, 0.0, -0.0, None)]
    schema = "location STRING, n BIGINT, note STRING, lat DOUBLE, lon DOUBLE, ok BOOLEAN"
    df = spark.createDataFrame(data, schema)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/t"
    csv.write_csv(df, path)
    back = rows(csv.read_csv(spark, path, schema))
    assert sorted(back, key=lambda r: r[1]) == [tuple(r) for r in data]


def test_exact_quantiles_refine_like_numpy(spark, monkeypatch):
    from stratus.operators import quantiles
    monkeypatch.setattr(quantiles, "EXACT_ROWS", 50)
    rng = np.random.default_rng(11)
    hot = np.full(700, 3.25)
    spread = rng.normal(0, 1, 900)
    wide = np.array([-1e300, 1e300, 7.5e-300, float("nan")])
    vals = np.concatenate([hot, spread, wide, rng.integers(0, 5, 400).astype(float)])
    df = spark.createDataFrame([(float(v), float(v) * 2 if i % 3 else None)
                                for i, v in enumerate(vals)], "a DOUBLE, b DOUBLE")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = quantiles.exact_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, probs)
    a = vals[~np.isnan(vals)]
    b = np.array([v * 2 for i, v in enumerate(vals) if i % 3 and not np.isnan(v)])
    for name, ref in (("a", a), ("b", b)):
        want = np.quantile(ref, probs, method="linear")
        assert np.allclose(got[name], want, rtol=1e-12, atol=0), name


def test_copies_treat_nan_and_signed_zero_as_equal(spark):
    # Made-up rows: copies that differ only in NaN payload position or the sign of zero.
    data = [(1, float("nan"), 0.0, None, "a"), (2, float("nan"), -0.0, None, "a"),
            (3, 1.5, 0.0, "x", "a"), (4, 1.5, 0.0, "x", "a"), (5, 1.5, 0.0, "x", "a "),
            (6, None, None, None, None), (7, None, None, None, None)]
    df = spark.createDataFrame(data, "id BIGINT, a DOUBLE, b DOUBLE, c STRING, d STRING")
    r = profile.duplicate_summary(df, "id").first()
    assert (r["n_rows"], r["n_duplicates"], r["n_groups"]) == (7, 3, 3)
    groups = sorted(rows(profile.duplicate_listing(df, "id")))
    assert groups == [(1, 2, [1, 2]), (3, 2, [3, 4]), (6, 2, [6, 7])]


def test_exact_quantiles_with_infinite_values(spark, monkeypatch):
    from stratus.operators import quantiles
    monkeypatch.setattr(quantiles, "EXACT_ROWS", 50)
    vals = [-math.inf] * 3 + [float(i) for i in range(1000)] + [math.inf] * 200
    df = spark.createDataFrame([(v,) for v in vals], "a DOUBLE")
    got = quantiles.exact_quantiles(df, {"a": F.col("a")}, [0.0, 0.25, 0.5, 0.9, 1.0])["a"]
    assert got[0] == -math.inf and got[3:] == [math.inf, math.inf]
    assert np.allclose(got[1:3], np.quantile(vals, [0.25, 0.5]))


def test_csv_columns_go_by_header_name(spark, tmp_path):
    # Made-up file whose columns stand in another order than the schema names them.
    (tmp_path / "t.csv").write_text("b,extra,a\n1.5,x,NA\nNA,y,word\n")
    path, schema = str(tmp_path / "t.csv"), "a STRING, b DOUBLE"
    assert rows(csv.read_csv(spark, path, schema)) == [("NA", 1.5), ("word", None)]
    assert rows(csv.read_csv(spark, path, schema, missing_text=True)) == [
        (None, 1.5), ("word", None)]
