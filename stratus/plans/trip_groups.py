"""Trips compared with their like: flows between zones of the city, and fares from similar trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.geo import trip_distance_km
from stratus.operators import quality
from stratus.operators.zones import zone_index, zone_of
from stratus.plans import fares
from stratus.session import run_folder
from stratus.sources.tables import stored, write_table

#: Rough outlines as latitude and longitude of their corners.
ZONES = {
    "Manhattan": [(40.700, -74.020), (40.708, -73.998), (40.711, -73.976), (40.735, -73.972), (40.776, -73.940),
                  (40.797, -73.928), (40.834, -73.934), (40.872, -73.910), (40.879, -73.926), (40.852, -73.948),
                  (40.758, -74.010)],
    "JFK Airport": [(40.666, -73.825), (40.668, -73.786), (40.652, -73.746), (40.620, -73.770), (40.640, -73.825)],
    "LaGuardia Airport": [(40.785, -73.888), (40.785, -73.856), (40.764, -73.854), (40.766, -73.888)],
}
LEAST_SIMILAR = 30


def zone_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance between the zones of the city, 'elsewhere' being the rest of it."""
    index = zone_index(spark, ZONES)
    trips = fares.geofenced(spark, base_dir).where("fare_amount > 0").withColumn("km", trip_distance_km())
    for end in ("pickup", "dropoff"):
        trips = zone_of(trips, index, f"{end}_latitude", f"{end}_longitude", f"{end}_zone").fillna("elsewhere", [f"{end}_zone"])
    return trips.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count("*").alias("n"), F.avg("fare_amount").alias("mean_fare"), F.avg("km").alias("mean_km"))


def similar_trip_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fare for each city trip whose own is missing or absurd, from similar trips.

    Only trips without another bad value are filled.  They take the median fare of trips of the same whole kilometre,
    hour and year; where those are fewer than 30, of the same kilometre and year, then of the same
    kilometre, and else of all.  Stores the result next to the number of trips filled from each level.
    """
    folder = run_folder(spark, "similar_trip_fares")
    flagged = quality.validity_flags(fares.trips(spark, base_dir)).where(
        "not pickup_bad and not dropoff_bad and not passenger_bad").select(
        "key", "fare_amount", "fare_bad", F.floor(trip_distance_km()).alias("km"), F.hour("pickup_datetime").alias("hour"),
        F.year("pickup_datetime").alias("year"))
    levels = {"km, year, hour": ["km", "year", "hour"], "km, year": ["km", "year"], "km": ["km"], "all": []}
    counts = stored(spark, flagged.where("not fare_bad").groupBy("km", "year", "hour", "fare_amount")
                    .agg(F.count("*").alias("n")), f"{folder}/counts")
    gaps = flagged.where("fare_bad").select("key", "km", "year", "hour")
    choices = []
    for i, (level, keys) in enumerate(levels.items()):
        median = F.percentile("fare_amount", F.lit(0.5), F.col("n"))
        found = counts.groupBy(*keys, "fare_amount").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
            F.struct(median.alias("fare_amount"), F.lit(level).alias("level"), F.sum("n").alias("n_similar")).alias(f"_{i}")) \
            .where(F.col(f"_{i}.n_similar") >= (LEAST_SIMILAR if keys else 1))
        gaps = gaps.join(found, keys, "left") if keys else gaps.join(F.broadcast(found), F.lit(True), "left")
        choices.append(F.col(f"_{i}"))
    filled = stored(spark, gaps.select("key", F.coalesce(*choices).alias("_best")).select("key", "_best.*"), f"{folder}/fares")
    write_table(filled.groupBy("level").count(), f"{folder}/levels")
    return filled
