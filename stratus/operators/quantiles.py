"""Exact quantiles of unbounded-cardinality columns, with bounded memory per task.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value of a
group, which is fine for rounded readings but not for ids, coordinates or
distances at scale.  This operator finds the exact k-th smallest values by
refinement instead:

1. one aggregation gives n, min and max per column;
2. each step splits every unresolved target's current value range into 4,096
   equal-width buckets and counts rows, minimum and maximum per bucket (the
   output has at most targets x 4,096 rows); the bucket holding the target
   rank becomes the new range, tightened to its own minimum and maximum;
3. once a range holds few rows (or a single value) its distinct values are
   counted exactly and the rank is read off.

The bucket or value holding each rank is picked on the executors by a
cumulative window over the aggregated counts, so one row per target reaches
the driver in every step.

A range shrinks at least 4,096-fold per step, so a double column resolves in
a handful of steps; a hot value resolves as soon as its bucket holds only it.
Percentile p is interpolated linearly at 0-based position p * (n - 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.values import nan_to_null

BUCKETS = 4096
# A range with at most this many rows is finished by an exact value count
# (ranked on the executors; one row per target reaches the driver).
EXACT_ROWS = 2_000
SKETCH_SIZE = 2_000
_MERGED_AT_ONCE = 64


def _long(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(c, v) pairs: column index and present (non-NULL, non-NaN) value."""
    structs = [F.struct(F.lit(i).alias("c"), nan_to_null(e.cast("double")).alias("v"))
               for i, e in enumerate(columns.values())]
    return df.select(F.explode(F.array(*structs)).alias("p")).select("p.c", "p.v") \
        .where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float]
                    ) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles ``probs`` of each column expression."""
    spark = df.sparkSession
    names = list(columns)
    long = _long(df, columns)
    # Infinite values are counted apart: a range that held one could not be divided.
    finite = F.when(F.abs("v") < math.inf, F.col("v"))
    first = {r["c"]: r for r in long.groupBy("c").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("v") == -math.inf).alias("n_low"),
        F.count_if(F.col("v") == math.inf).alias("n_high"),
        F.min(finite).alias("lo"), F.max(finite).alias("hi")).collect()}
    # Target ranks: (column index, 0-based rank) -> value once known.
    state: dict[tuple[int, int], dict] = {}
    for ci in range(len(names)):
        r = first.get(ci)
        if r is None or r["n"] == 0:
            continue
        for p in probs:
            pos = p * (r["n"] - 1)
            for k in {math.floor(pos), math.ceil(pos)}:
                if k < r["n_low"]:
                    value = -math.inf
                elif k >= r["n"] - r["n_high"]:
                    value = math.inf
                else:
                    value = r["lo"] if r["lo"] == r["hi"] else None
                state[(ci, k)] = {"lo": r["lo"], "hi": r["hi"], "below": r["n_low"],
                                  "rows": r["n"] - r["n_low"] - r["n_high"], "value": value}
    while True:
        open_ = {key: s for key, s in state.items() if s["value"] is None}
        if not open_:
            break
        small = {key: s for key, s in open_.items() if s["rows"] <= EXACT_ROWS}
        wide = {key: s for key, s in open_.items() if key not in small}
        if small:
            _finish_exact(spark, long, small)
        if wide:
            _refine(spark, long, wide)
    out = {}
    for ci, name in enumerate(names):
        r = first.get(ci)
        if r is None or r["n"] == 0:
            out[name] = [None] * len(probs)
            continue
        vals = []
        for p in probs:
            pos = p * (r["n"] - 1)
            a, b = state[(ci, math.floor(pos))]["value"], state[(ci, math.ceil(pos))]["value"]
            vals.append(_between(a, b, pos - math.floor(pos)))
        out[name] = vals
    return out


def _between(a: float, b: float, share: float) -> float:
    """The point ``share`` of the way from a to b; infinite (or NaN) when a or b is."""
    if a == b:
        return a
    if math.isinf(a) or math.isinf(b):
        return a * (1 - share) + b * share
    return a + share * (b - a)


def _targets(spark, keys_states: dict) -> DataFrame:
    rows = [(i, ci, k, float(s["lo"]), float(s["hi"]), (float(s["hi"]) - float(s["lo"])) / BUCKETS,
             int(s["below"]))
            for i, ((ci, k), s) in enumerate(keys_states.items())]
    return spark.createDataFrame(
        rows, "t INT, c INT, rank BIGINT, lo DOUBLE, hi DOUBLE, w DOUBLE, below BIGINT")


def _holding_rank(counts: DataFrame, order: str) -> DataFrame:
    """Per target, the aggregated row whose cumulative count passes the target rank.

    ``counts`` has one row per (target, bucket or value); the window runs over
    those aggregated rows only, at most BUCKETS or EXACT_ROWS per target.
    """
    w = Window.partitionBy("t").orderBy(order)
    cum = F.col("below") + F.sum("n").over(w)
    return counts.withColumn("_cum", cum).where(
        (F.col("_cum") - F.col("n") <= F.col("rank")) & (F.col("rank") < F.col("_cum")))


def _refine(spark, long: DataFrame, wide: dict) -> None:
    keys = list(wide)
    # One row per open target: bounded by the number of requested quantiles.
    targets = F.broadcast(_targets(spark, {k: wide[k] for k in keys}))
    inside = long.join(targets, "c").where(F.col("v").between(F.col("lo"), F.col("hi")))
    bucket = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int"),
                     F.lit(BUCKETS - 1))
    counts = inside.groupBy("t", "rank", "below", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("vlo"), F.max("v").alias("vhi"))
    for r in _holding_rank(counts, "b").collect():
        s = wide[keys[r["t"]]]
        s.update(lo=r["vlo"], hi=r["vhi"], below=int(r["_cum"] - r["n"]), rows=int(r["n"]))
        if r["vlo"] == r["vhi"]:
            s["value"] = r["vlo"]


def _finish_exact(spark, long: DataFrame, small: dict) -> None:
    keys = list(small)
    targets = F.broadcast(_targets(spark, {k: small[k] for k in keys}))
    inside = long.join(targets, "c").where(F.col("v").between(F.col("lo"), F.col("hi")))
    counts = inside.groupBy("t", "rank", "below", "v").agg(F.count(F.lit(1)).alias("n"))
    for r in _holding_rank(counts, "v").collect():
        small[keys[r["t"]]]["value"] = r["v"]


def sketched_quantiles(df: DataFrame, variables: dict[str, Column], ps: list[float],
                       k: int = SKETCH_SIZE) -> dict[str, tuple[int, list[float] | None]]:
    """Count of non-NULL values and approximate quantiles of each variable, from one pass.

    Each quantile is one of the values, with a rank that is off by about 2.3 / k of all rows.
    Every task makes a small sketch per variable.  Sketches are merged in levels of
    ``_MERGED_AT_ONCE``, so no task meets those of the whole table.
    """
    names = list(variables)
    values = df.select(*(e.cast("double").alias(f"v{i}") for i, e in enumerate(variables.values())),
                       F.spark_partition_id().alias("part"))
    at = range(len(names))
    level = values.groupBy((F.col("part") / _MERGED_AT_ONCE).cast("int").alias("part")).agg(
        *(F.count(f"v{i}").alias(f"n{i}") for i in at),
        *(F.kll_sketch_agg_double(f"v{i}", k).alias(f"s{i}") for i in at))
    totals = [*(F.sum(f"n{i}").alias(f"n{i}") for i in at), *(F.kll_merge_agg_double(f"s{i}").alias(f"s{i}") for i in at)]
    level = level.groupBy((F.col("part") / _MERGED_AT_ONCE).cast("int").alias("part")).agg(*totals)
    wanted = F.array(*map(F.lit, ps))
    found = level.agg(*totals).select(
        *(F.coalesce(f"n{i}", F.lit(0)).alias(f"n{i}") for i in at),
        *(F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", wanted)).alias(f"q{i}") for i in at)).first()
    return {name: (found[f"n{i}"], found[f"q{i}"]) for i, name in enumerate(names)}
