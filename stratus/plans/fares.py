"""Analyses of the metered ride-fare trips: cleaning, geometry, demand and distributions.

Every function takes ``(spark, base_dir)`` and reads ``fare_trips`` under
``base_dir``.  A trip is inside the city when both its points lie in the New
York City box; distances are Manhattan distances in kilometres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.geo import box_predicate, trip_distance_km
from stratus.operators import quality
from stratus.session import run_folder
from stratus.sources.tables import TRIPS, read_table, stored, write_table

HIST_BINS = 20


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRIPS)


def inside_city() -> Column:
    """Filter predicate: both points non-NULL and inside the city box."""
    return (box_predicate("pickup_latitude", "pickup_longitude")
            & box_predicate("dropoff_latitude", "dropoff_longitude"))


def geofenced(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips(spark, base_dir).where(inside_city())


# ---------------------------------------------------------------- cleaning

def validity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing or absurd values of each trip variable, flagged and counted per trip."""
    return quality.validity_flags(trips(spark, base_dir)).select("key", *quality.FLAGS,
                                                                  "n_invalid")


def cleaned_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips kept by the cleaning, single bad values imputed (not stored)."""
    return quality.impute_single_invalid(quality.validity_flags(trips(spark, base_dir)))


def fare_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the trip table and store it: drop multi-invalid and out-of-city trips, impute.

    A report of the kept, imputed and dropped trips is stored next to the table.
    """
    folder = run_folder(spark, "fare_cleaning")
    write_table(cleaning_audit(spark, base_dir), f"{folder}/report")
    return stored(spark, cleaned_trips(spark, base_dir), f"{folder}/trips")


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many trips the cleaning keeps, imputes and drops, and their shares."""
    flagged = quality.validity_flags(trips(spark, base_dir))
    counts = flagged.groupBy(quality.outcome(flagged).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = flagged.sparkSession.createDataFrame([(o,) for o in quality.OUTCOMES],
                                                "outcome STRING")
    out = F.broadcast(grid).join(counts, "outcome", "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    # Four aggregated rows: the total is a window over all of them.
    total = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing))
    return out.select("outcome", "n", F.try_divide(F.col("n").cast("double"), total)
                      .alias("share")).orderBy("outcome")


def trip_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and zero values per trip column."""
    df = trips(spark, base_dir)
    structs = []
    for i, f in enumerate(df.schema.fields, start=1):
        c = F.col(f.name)
        numeric = isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))
        floating = isinstance(f.dataType, T.DoubleType)
        missing = (c.isNull() | F.isnan(c)) if floating else c.isNull()
        zeros = F.count_if(c == 0).cast("bigint") if numeric else F.lit(None).cast("bigint")
        structs.append(F.struct(F.lit(f.name).alias("column"), F.lit(i).alias("position"),
                                F.count_if(missing).cast("bigint").alias("nulls"),
                                zeros.alias("zeros")))
    return (df.agg(F.array(*structs).alias("_rows"), F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline("_rows"), "n_rows"))


# ---------------------------------------------------------------- geometry

def manhattan_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manhattan distance in km from pickup to dropoff for every trip."""
    return trips(spark, base_dir).select("key", trip_distance_km().alias("distance_km"))


def geofence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips that start and end inside the city box, with their distance."""
    return geofenced(spark, base_dir).select("key", trip_distance_km().alias("distance_km"))


OUTLIER_VARIABLES = ["fare_amount", "passenger_count", "pickup_latitude", "pickup_longitude",
                     "dropoff_latitude", "dropoff_longitude", "distance_km"]


def _outlier_inputs() -> dict[str, Column]:
    return {v: (trip_distance_km() if v == "distance_km" else F.col(v))
            for v in OUTLIER_VARIABLES}


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot fences (exact quartiles) and outlier counts for the trip variables."""
    return quality.box_fences(trips(spark, base_dir), _outlier_inputs())


def approx_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot fences from sketched quartiles (rank error about n / 900) and outlier counts."""
    return quality.box_fences(trips(spark, base_dir), _outlier_inputs(), approximate=True)


# ---------------------------------------------------------------- distributions

def _positive_city_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return geofenced(spark, base_dir).where(F.col("fare_amount") > 0) \
        .withColumn("distance_km", trip_distance_km()) \
        .withColumn("hour", F.hour("pickup_datetime"))


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width 20-bin histograms of fare, distance and passengers over city trips."""
    df = _positive_city_trips(spark, base_dir)
    variables = ["fare_amount", "distance_km", "passenger_count"]
    long = df.select(*[F.col(v).cast("double").alias(v) for v in variables]) \
        .unpivot([], variables, "variable", "v").where(F.col("v").isNotNull())
    ranges = long.groupBy("variable").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    # One row per variable.
    ranges = F.broadcast(ranges.withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(HIST_BINS)))

    def edge(b):
        return F.col("lo") + b * F.col("w")

    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    guess = F.when(F.col("w") > 0, F.least(F.greatest(guess, F.lit(1)), F.lit(HIST_BINS))) \
        .otherwise(F.lit(1))
    b = (F.when((F.col("w") > 0) & (guess > 1) & (F.col("v") < edge(guess - 1)), guess - 1)
         .when((F.col("w") > 0) & (guess < HIST_BINS) & (F.col("v") >= edge(guess)), guess + 1)
         .otherwise(guess))
    counts = long.join(ranges, "variable").groupBy("variable", b.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("variable", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(HIST_BINS)))
                         .alias("bin"))
    return (grid.join(counts, ["variable", "bin"], "left")
            .select("variable", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def pair_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation and least-squares line of fare against distance, passengers and hour."""
    df = _positive_city_trips(spark, base_dir)
    structs = []
    y = F.col("fare_amount")
    for x_name in ["distance_km", "passenger_count", "hour"]:
        x = F.col(x_name).cast("double")
        yy = F.when(x.isNotNull(), y)
        var_x = F.var_pop(x)
        slope = F.when(var_x > 0, F.covar_pop(x, yy) / var_x)
        structs.append(F.struct(
            F.lit(x_name).alias("x"), F.count(x).alias("n"),
            F.when(var_x > 0, F.corr(x, yy)).alias("pearson_r"),
            slope.alias("slope"),
            (F.avg(yy) - F.coalesce(slope, F.lit(0.0)) * F.avg(x)).alias("intercept")))
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def fare_distance_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """City trips per cell of 1 km by 1 USD: the fare-against-distance plot at any volume."""
    return (_positive_city_trips(spark, base_dir).where(~F.isnan("fare_amount"))
            .groupBy(F.floor("distance_km").alias("km"), F.floor("fare_amount").alias("usd"))
            .agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- demand

def hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips by weekday (0 = Monday) and hour of pickup, all 168 cells."""
    ts = F.col("pickup_datetime")
    counts = trips(spark, base_dir).groupBy(
        F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    out = F.broadcast(grid).join(counts, ["weekday", "hour"], "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    # 168 aggregated rows: the total is a window over all of them.
    total = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing))
    return out.select("weekday", "hour", "n",
                      F.try_divide(F.col("n").cast("double"), total).alias("share"))


def daily_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per calendar day of pickup, days without trips shown as zero."""
    per_day = trips(spark, base_dir).groupBy(F.to_date("pickup_datetime").alias("date")) \
        .agg(F.count(F.lit(1)).alias("n"))
    days = per_day.agg(F.min("date").alias("a"), F.max("date").alias("b")) \
        .where(F.col("a").isNotNull()) \
        .select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return (days.join(per_day, "date", "left")
            .select("date", F.weekday("date").alias("weekday"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
