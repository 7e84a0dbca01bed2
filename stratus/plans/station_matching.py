"""Filling the gaps of the station tables: missing climate groups and misspelt station names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.close_names import closest_names
from stratus.operators.nearest import nearest_sites
from stratus.session import run_folder
from stratus.sources.tables import CLIMATE, COORDS, WEATHER, read_table, stored, write_table


def complete_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The climate lookup with every known station, gaps filled from the nearest listed station.

    Stored as a table, next to a report of the stations that stay without a climate.
    """
    folder = run_folder(spark, "complete_climate")
    coords, climate = (read_table(spark, base_dir, t) for t in (COORDS, CLIMATE))
    gaps = coords.join(climate.select("location"), "location", "left_anti")
    near = nearest_sites(gaps, coords.join(climate.select("location"), "location", "left_semi"), folder)
    given = climate.select(F.col("location").alias("nearest"), F.col("climate"))
    filled = gaps.join(near.join(given, "nearest"), ["lat", "lon"], "left").select(
        "location", "climate", F.when(F.col("nearest").isNull(), "none").otherwise("nearest").alias("source"),
        "nearest", "distance_km")
    listed = climate.select("location", "climate", F.lit("lookup").alias("source"),
                            F.lit(None).cast("string").alias("nearest"),
                            F.lit(None).cast("double").alias("distance_km"))
    complete = stored(spark, listed.unionByName(filled), f"{folder}/climate")
    write_table(complete.where("climate is null").select("location"), f"{folder}/without_climate")
    return complete


def _compared(name: str) -> Column:
    """A name without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def station_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reported name that the gazetteer lacks, the station it was probably meant to be."""
    coords = read_table(spark, base_dir, COORDS).select("location")
    unknown = (read_table(spark, base_dir, WEATHER).groupBy("location").agg(F.count("*").alias("n_rows"))
               .join(coords, "location", "left_anti").withColumn("form", _compared("location")))
    known = coords.select(F.col("location").alias("name"), _compared("location").alias("form"))
    return unknown.join(closest_names(unknown, known), "form", "left").select(
        "location", "n_rows", F.col("name").alias("suggestion"), "distance")
