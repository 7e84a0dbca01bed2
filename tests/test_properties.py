"""Properties of the exact split and exact positions on generated inputs."""

from __future__ import annotations

import hashlib
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators.ranking import global_positions
from stratus.operators.split import exact_split

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.sets(st.text(min_size=0, max_size=6), max_size=60),
       parts=st.integers(min_value=1, max_value=6), seed=st.integers(min_value=0, max_value=9))
def test_split_is_exact_disjoint_and_partition_free(spark, keys, parts, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k STRING").repartition(parts)
    got = {r[0]: r[1] for r in exact_split(df, "k", seed, 0.2).collect()}
    assert set(got) == set(keys)
    test = {k for k, s in got.items() if s == "test"}
    assert len(test) == math.ceil(len(keys) / 5)
    order = sorted(keys, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))
    assert test == set(order[: len(test)])


@SETTINGS
@given(values=st.lists(st.integers(min_value=-3, max_value=3), max_size=80),
       parts=st.integers(min_value=1, max_value=6))
def test_positions_are_a_permutation_in_order(spark, values, parts):
    data = [(float(v), f"k{i:03d}") for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "v DOUBLE, key STRING").repartition(parts)
    got = {r["key"]: r["position"] for r in global_positions(df, ["v", "key"]).collect()}
    assert got == {key: i for i, (_, key) in enumerate(sorted(data))}
