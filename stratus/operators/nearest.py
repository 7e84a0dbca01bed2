"""Nearest site on the globe for many points, through a tree of cells instead of a cross join.

Sites are unit vectors, so neither the poles nor the date line are special.  Each level of the
tree cuts the cube around the globe into smaller cells and knows the box that the sites of a cell
fill, and one of those sites.  A point enters at the top and goes down into every cell whose box
is not farther away than the nearest known site, which leaves a few cells on every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.geo import great_circle_km
from stratus.functions.values import is_present
from stratus.sources.tables import stored

LEAF_SITES = 64
_BITS = 2  # by which a level divides each axis further
_DEEPEST = 10  # cells of about 12 m
_AXES = ("x", "y", "z")
_SLACK = 1e-12  # of squared chords, for rounding


def _on_globe(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Rows with both coordinates, and their unit vectors."""
    a, b = F.radians(lat), F.radians(lon)
    return df.where(is_present(lat) & is_present(lon)).withColumns(
        {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})


def _cell(level: int) -> Column:
    cells = 1 << (_BITS * level)
    place = [F.least(F.floor((F.col(c) + 1) / 2 * cells), F.lit(cells - 1)).cast("long") for c in _AXES]
    return place[0] + F.shiftleft(place[1], 21) + F.shiftleft(place[2], 42)


def _levels(sites: DataFrame) -> int:
    """Levels after which no cell has many sites."""
    for level in range(1, _DEEPEST):
        most = sites.groupBy(_cell(level)).count().agg(F.max("count")).first()[0] or 0
        if most <= LEAF_SITES:
            return level
    return _DEEPEST


def _worth_a_look(found: DataFrame) -> DataFrame:
    """Drop cells that are farther from their point than the nearest known site."""
    upper = sum(((F.col(c) - F.col(f"one.{c}")) ** 2 for c in _AXES), F.lit(0.0))
    apart = [F.greatest(F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"), F.lit(0.0)) for c in _AXES]
    lower = sum((a ** 2 for a in apart), F.lit(0.0))
    near = found.withColumn("_near", F.min(upper).over(Window.partitionBy("lat", "lon")))
    return near.where(lower <= F.col("_near") + _SLACK).select("lat", "lon", *_AXES, "cell")


def nearest_sites(points: DataFrame, sites: DataFrame, folder: str, name_col: str = "location",
                  lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The nearest site of each different place among the points.

    Returns ``lat``, ``lon``, ``nearest`` (the site's name) and ``distance_km`` along the globe; of
    sites at one distance the smallest name counts.  Places and sites without both coordinates are
    left out, and without any site there are no rows.  Working tables are stored in ``folder``.
    """
    spark = points.sparkSession
    sites = stored(spark, _on_globe(sites.groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
                                    .agg(F.min(name_col).alias("name")), "lat", "lon"), f"{folder}/sites")
    levels = _levels(sites)
    every = F.explode(F.array(*(F.struct(F.lit(i).alias("level"), _cell(i - 1).alias("parent"),
                                         _cell(i).alias("cell")) for i in range(1, levels + 1))))
    boxes = stored(spark, sites.select(*_AXES, every.alias("at")).groupBy("at.level", "at.parent", "at.cell").agg(
        *(F.min(c).alias(f"low_{c}") for c in _AXES), *(F.max(c).alias(f"high_{c}") for c in _AXES),
        F.min(F.struct(*_AXES)).alias("one")), f"{folder}/boxes")
    found = _on_globe(points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon")).distinct(), "lat", "lon") \
        .withColumn("parent", F.lit(0).cast("long"))
    for level in range(1, levels + 1):
        inner = boxes.where(F.col("level") == level).drop("level")
        # The first level has 64 cells at most, so all points can look at it.
        found = _worth_a_look(found.join(F.broadcast(inner) if level == 1 else inner, "parent")) \
            .withColumnRenamed("cell", "parent")
    there = sites.select(_cell(levels).alias("parent"), "name", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    away = great_circle_km("lat", "lon", "_lat", "_lon")
    return (found.join(there, "parent").groupBy("lat", "lon")
            .agg(F.min(F.struct(away.alias("km"), "name")).alias("best"))
            .select("lat", "lon", F.col("best.name").alias("nearest"), F.col("best.km").alias("distance_km")))
