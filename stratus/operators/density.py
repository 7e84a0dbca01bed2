"""Distributions: contingency tables and grouped Gaussian density curves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import shared_dir

GRID_POINTS = 200
# The pre-binned curves snap values to bins of this fraction of the bandwidth;
# each bin is represented by its mean.
BIN_FRACTION = 1.0 / 20.0


def crosstab_both_ways(flags: DataFrame, a: str, b: str, a_given: str, b_given: str) -> DataFrame:
    """Row-normalized 2x2 contingency of two 0/1 columns, in both directions.

    One row per direction, given value and outcome value (8 rows); absent pairs
    count 0 and a given value without rows has a NULL proportion.
    """
    counts = flags.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    spark = flags.sparkSession
    grid = spark.createDataFrame(
        [(d, g, o) for d in (a_given, b_given) for g in (0, 1) for o in (0, 1)],
        "direction STRING, given INT, outcome INT")
    keyed = counts.select(
        F.explode(F.array(
            F.struct(F.lit(a_given).alias("direction"), F.col(a).cast("int").alias("given"),
                     F.col(b).cast("int").alias("outcome"), F.col("n")),
            F.struct(F.lit(b_given).alias("direction"), F.col(b).cast("int").alias("given"),
                     F.col(a).cast("int").alias("outcome"), F.col("n")))).alias("r")
    ).select("r.*")
    # At most 8 aggregated rows on each side.
    out = F.broadcast(grid).join(keyed, ["direction", "given", "outcome"], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    row_total = F.sum("n").over(Window.partitionBy("direction", "given"))
    return out.select(
        "direction", F.col("given").cast("tinyint").alias("given"),
        F.col("outcome").cast("tinyint").alias("outcome"), "n",
        F.try_divide(F.col("n").cast("double"),
                     F.when(row_total > 0, row_total)).alias("proportion")) \
        .orderBy("direction", "given", "outcome")


def _curves(moments: DataFrame, groups: list[str]) -> DataFrame:
    """Bandwidth and grid of each curve from its n, sd, lo and hi; degenerate curves dropped."""
    return (moments
            .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
            .where((F.col("n") >= 2) & (F.col("h") > 0))
            .withColumn("x0", F.col("lo") - 3 * F.col("h"))
            .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h"))
                        / F.lit(GRID_POINTS - 1))
            .select(*groups, "n", "h", "x0", "step"))


def _curve_grid(stats: DataFrame) -> DataFrame:
    """All 200 grid points of every curve: x_i = min - 3h + i * (max - min + 6h) / 199."""
    return stats.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("point")
    ).withColumn("x", F.col("x0") + F.col("point") * F.col("step"))


def grouped_kde(values: DataFrame, groups: list[str], v: str, binned: bool = False,
                weight: str | None = None) -> DataFrame:
    """Gaussian density per group with Scott's bandwidth, each curve normalized on its own.

    ``values`` holds one row per observation (no NULL or NaN in ``v``), or,
    with ``weight``, rows already counted (the exact curves only).  Per
    group: n, h = sample deviation * n^(-1/5); groups with n < 2 or h = 0 are
    skipped.  density_i = sum(exp(-((x_i - v) / h)^2 / 2)) / (n * h * sqrt(2 pi)).

    Observations are first reduced to (group, value, weight) counts.  Each
    weighted value adds to every grid point, however far away, and the terms are
    summed per (group, point) with partial aggregation.  With
    ``binned`` the values are snapped to bins of ``BIN_FRACTION * h`` first,
    which bounds the work by the bin count instead of the distinct values.
    The weighted values are checkpointed (the session's checkpoint folder must
    be shared by the cluster), so the scan and shuffle of the observations
    happen once however many branches read them.
    """
    shared_dir(values.sparkSession)
    if binned:
        if weight:
            raise ValueError("pre-counted values are supported for the exact curves only")
        stats = _curves(values.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("n"), F.stddev_samp(v).alias("sd"),
            F.min(v).alias("lo"), F.max(v).alias("hi")), groups)
        width = F.col("h") * F.lit(BIN_FRACTION)
        # One row per curve: a few dozen rows whatever the data size.
        weighted = (values.join(F.broadcast(stats), groups)
                    .withColumn("_bin", F.floor((F.col(v) - F.col("x0")) / width))
                    .groupBy(*groups, "_bin")
                    .agg(F.count(F.lit(1)).alias("w"), F.avg(v).alias("val"))
                    .checkpoint())
    else:
        # The raw values are read once: the (group, value, weight) counts are
        # checkpointed to the shared folder and the curve statistics, the
        # spreading and the grid all start from them.
        w = F.sum(weight) if weight else F.count(F.lit(1))
        weighted = values.groupBy(*groups, v).agg(w.alias("w")) \
            .withColumnRenamed(v, "val").checkpoint()
        first_pass = weighted.groupBy(*groups).agg(
            F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("val")) / F.sum("w")).alias("mean"),
            F.min("val").alias("lo"), F.max("val").alias("hi"))
        second = weighted.join(F.broadcast(first_pass.select(*groups, "mean")), groups) \
            .groupBy(*groups).agg(F.sum(F.col("w") * (F.col("val") - F.col("mean"))
                                        * (F.col("val") - F.col("mean"))).alias("m2"))
        stats = _curves(first_pass.join(second, groups).withColumn(
            "sd", F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1)))), groups)
    stats_b = F.broadcast(stats)
    spread = weighted.join(stats_b, groups)
    terms = (spread
             .select(*groups, "val", "w", "h", "x0", "step",
                     F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("point"))
             .withColumn("x", F.col("x0") + F.col("point") * F.col("step"))
             .withColumn("t", (F.col("x") - F.col("val")) / F.col("h"))
             .groupBy(*groups, "point")
             .agg(F.sum(F.col("w") * F.exp(-0.5 * F.col("t") * F.col("t"))).alias("ksum")))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    return (_curve_grid(stats).join(terms, groups + ["point"], "left")
            .select(*groups, F.col("point").cast("int").alias("point"), "x",
                    (F.coalesce(F.col("ksum"), F.lit(0.0)) * F.lit(norm)
                     / (F.col("n") * F.col("h"))).alias("density")))
