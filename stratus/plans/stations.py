"""Station dimension: distinct stations, names, gazetteer, climate groups, maps.

Station names match exactly as stored: a variant with a stray space or other
case is a station of its own.  Reports are reduced to one row per station
before any lookup, so each join sees a few rows per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.places import lookup_key, place_name
from stratus.operators import enrich
from stratus.session import run_folder
from stratus.sources import csv
from stratus.operators.ranking import global_positions
from stratus.sources.tables import CLIMATE, COORDS, WEATHER, read_table, write_table

LABEL = "rain_tomorrow"


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WEATHER)


def _stations(spark: SparkSession, base_dir: str, labelled: bool = False) -> DataFrame:
    """One row per distinct reported name: first record_id and row counts."""
    return enrich.station_counts(_obs(spark, base_dir).select("location", "record_id", LABEL),
                                 labelled_col=LABEL if labelled else None)


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct station names in first-seen order, with their row counts."""
    return _stations(spark, base_dir).select("location", "first_record_id", "n_rows") \
        .orderBy("first_record_id")


def station_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reports per reported station name, largest first (ties by name)."""
    counts = _obs(spark, base_dir).where(F.col(LABEL).isNotNull()).groupBy("location") \
        .agg(F.count(F.lit(1)).alias("n"))
    ranked = global_positions(counts.withColumn("_order", -F.col("n")), ["_order", "location"])
    return ranked.select("location", "n", (F.col("position") + 1).cast("int").alias("rank")) \
        .orderBy("rank")


def split_place_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name of each reported name, split at its first inner capital."""
    return _obs(spark, base_dir).select("location").distinct() \
        .select("location", place_name("location").alias("place_name"))


def place_lookup_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gazetteer lookup key of each reported name: display name, then the country."""
    return _obs(spark, base_dir).select("location").distinct() \
        .select("location", lookup_key("location").alias("lookup_key"))


def gazetteer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """One coordinate pair per reported name, or NULLs on a miss."""
    names = _obs(spark, base_dir).select("location").distinct()
    return enrich.attach_coordinates(names, read_table(spark, base_dir, COORDS)) \
        .select("location", "lat", "lon")


def unresolved_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported names without coordinates, why, and their row counts."""
    return enrich.unresolved(_stations(spark, base_dir), read_table(spark, base_dir, COORDS)) \
        .select("location", "reason", "n_rows")


GAZETTEER_SCHEMA = ("location STRING, first_record_id BIGINT, place_name STRING, "
                    "lookup_key STRING, lat DOUBLE, lon DOUBLE, resolved BOOLEAN")


def station_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the gazetteer, store it as CSV keyed by the original names, and read it back.

    A report of the unresolved stations, with reasons and row counts, is stored next to it.
    """
    folder = run_folder(spark, "station_gazetteer")
    write_table(unresolved_keys(spark, base_dir), f"{folder}/unresolved")
    stations = _stations(spark, base_dir).select("location", "first_record_id")
    gaz = enrich.gazetteer(stations, read_table(spark, base_dir, COORDS)).select(
        "location", "first_record_id", "place_name", "lookup_key", "lat", "lon", "resolved")
    csv.write_csv(gaz, f"{folder}/stations")
    return csv.read_csv(spark, f"{folder}/stations", GAZETTEER_SCHEMA)


def station_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gazetteer station with its count of labelled reports, matched by name."""
    labelled = _obs(spark, base_dir).where(F.col(LABEL).isNotNull()).select("location")
    coords = read_table(spark, base_dir, COORDS).select("location")
    return enrich.frequency_by_name(coords, labelled)


def station_map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gazetteer station: coordinates, labelled-report frequency and climate."""
    labelled = _obs(spark, base_dir).where(F.col(LABEL).isNotNull()).select("location")
    coords = read_table(spark, base_dir, COORDS).select("location", "lat", "lon")
    with_freq = enrich.frequency_by_name(coords, labelled)
    return enrich.attach_climate(with_freq, read_table(spark, base_dir, CLIMATE)) \
        .select("location", "lat", "lon", "frequency", "climate")


def climate_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reports and distinct names per climate group; unmapped names form NULL."""
    per_station = _obs(spark, base_dir).where(F.col(LABEL).isNotNull()) \
        .groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return (enrich.attach_climate(per_station, read_table(spark, base_dir, CLIMATE))
            .groupBy("climate")
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.count(F.lit(1)).cast("bigint").alias("n_locations")))


def climate_unmapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported names missing from the climate lookup, with all and labelled rows."""
    stations = _stations(spark, base_dir, labelled=True)
    climate = read_table(spark, base_dir, CLIMATE).select("location")
    return stations.join(climate, "location", "left_anti") \
        .select("location", F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_labelled").cast("bigint").alias("n_labelled"))


PAD_DEGREES = 5.0


def geo_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of the located gazetteer stations, padded on each side."""
    c = read_table(spark, base_dir, COORDS).where(F.col("lat").isNotNull()
                                                  & F.col("lon").isNotNull())
    return c.agg((F.min("lon") - PAD_DEGREES).alias("lon_min"),
                 (F.max("lon") + PAD_DEGREES).alias("lon_max"),
                 (F.min("lat") - PAD_DEGREES).alias("lat_min"),
                 (F.max("lat") + PAD_DEGREES).alias("lat_max"),
                 F.count(F.lit(1)).alias("n_points"))
