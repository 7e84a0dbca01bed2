"""Data quality for trips: validity flags, cleaning outcomes, imputation, box-plot fences."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.geo import NYC_BOX, in_box
from stratus.operators.profile import value_summary
from stratus.operators.quantiles import exact_quantiles, sketched_quantiles

FLAGS = ["fare_bad", "passenger_bad", "pickup_bad", "dropoff_bad"]
MAX_PASSENGERS = 6


def validity_flags(trips: DataFrame, box=NYC_BOX) -> DataFrame:
    """Add the four never-NULL flags and n_invalid, the number of true flags."""
    fare = F.col("fare_amount")
    pax = F.col("passenger_count")
    flags = {
        "fare_bad": fare.isNull() | (fare <= 0),
        "passenger_bad": pax.isNull() | (pax < 1) | (pax > MAX_PASSENGERS),
        "pickup_bad": ~in_box("pickup_latitude", "pickup_longitude", box),
        "dropoff_bad": ~in_box("dropoff_latitude", "dropoff_longitude", box),
    }
    out = trips.withColumns({k: F.coalesce(v, F.lit(True)) for k, v in flags.items()})
    n = sum((F.col(k).cast("int") for k in FLAGS), F.lit(0))
    return out.withColumn("n_invalid", n.cast("int"))


def outcome(flagged: DataFrame) -> Column:
    """The cleaning outcome of a flagged trip."""
    return (F.when(F.col("n_invalid") > 1, F.lit("dropped_multi_invalid"))
            .when(F.col("pickup_bad") | F.col("dropoff_bad"), F.lit("dropped_outside_city"))
            .when(F.col("n_invalid") == 1, F.lit("imputed"))
            .otherwise(F.lit("kept")))


OUTCOMES = ["dropped_multi_invalid", "dropped_outside_city", "imputed", "kept"]


def impute_single_invalid(flagged: DataFrame) -> DataFrame:
    """Keep trips with at most one bad value inside the city; replace that value.

    The fare is replaced by the median of valid fares over kept trips (mean of
    the two middle values for an even count); the passenger count by the lower
    median of valid counts over kept trips.  Both medians come from counts per
    value; one fare and at most six passenger counts reach the driver.
    """
    kept = flagged.where((F.col("n_invalid") <= 1) & ~F.col("pickup_bad") & ~F.col("dropoff_bad"))
    fares = value_summary(kept.where(~F.col("fare_bad")), {"fare": F.col("fare_amount")},
                          [0.5]).first()
    fare_med = fares["percentiles"][0] if fares["percentiles"] else None
    counts = sorted(tuple(r) for r in kept.where(~F.col("passenger_bad"))
                    .groupBy("passenger_count").count().collect())
    upto = list(accumulate(n for _, n in counts))
    pax_med = next((value for (value, _), total in zip(counts, upto, strict=True)
                    if 2 * total >= upto[-1]), None)
    return kept.select(
        "key", "pickup_datetime",
        F.when(F.col("passenger_bad"), F.lit(pax_med).cast("bigint"))
        .otherwise(F.col("passenger_count")).alias("passenger_count"),
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        F.when(F.col("fare_bad"), F.lit(fare_med).cast("double"))
        .otherwise(F.col("fare_amount")).alias("fare_amount"),
        F.when(F.col("fare_bad"), F.lit("fare_amount"))
        .when(F.col("passenger_bad"), F.lit("passenger_count")).alias("imputed"))


def box_fences(df: DataFrame, variables: dict[str, Column], approximate: bool = False,
               k: float = 1.5) -> DataFrame:
    """Box-plot fences and outlier counts per variable over its non-NULL values.

    Quartiles are exact (linear at p * (n - 1), by bounded-memory refinement,
    since coordinates and distances have nearly as many distinct values as
    rows) or, if ``approximate``, from mergeable sketches.  The quartiles (two numbers per variable) are
    taken to the driver and the outlier counts come from one more aggregation.
    """
    if approximate:
        found = sketched_quantiles(df, variables, [0.25, 0.75])
        counts = {name: n for name, (n, _) in found.items()}
        quartiles = {name: q for name, (_, q) in found.items()}
    else:
        quartiles = exact_quantiles(df, variables, [0.25, 0.75])
        counts = None
    structs = []
    for name, expr in variables.items():
        v = expr.cast("double")
        q = quartiles[name]
        n = (F.lit(counts[name]) if counts is not None else F.count(v)).cast("bigint")
        if q is None or q[0] is None:
            none = F.lit(None).cast("double")
            structs.append(F.struct(F.lit(name).alias("variable"), n.alias("n"),
                                    *[none.alias(c) for c in ("q1", "q3", "iqr", "lower",
                                                              "upper")],
                                    F.lit(0).cast("bigint").alias("n_low"),
                                    F.lit(0).cast("bigint").alias("n_high")))
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        lo, hi = q1 - k * iqr, q3 + k * iqr
        structs.append(F.struct(
            F.lit(name).alias("variable"), n.alias("n"), F.lit(q1).alias("q1"),
            F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"), F.lit(lo).alias("lower"),
            F.lit(hi).alias("upper"), F.count_if(v < F.lit(lo)).cast("bigint").alias("n_low"),
            F.count_if(v > F.lit(hi)).cast("bigint").alias("n_high")))
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))
