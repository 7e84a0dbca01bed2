"""Which zone of a map points lie in, with a grid of cells that settles most of them at once.

A cell that no border crosses is inside or outside as a whole.  Only points in the other cells are
tested exactly, and only against the borders on their cell's latitudes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_DEGREES = 0.005
MOST_CELLS = 200_000
Border = tuple[float, float, float, float]  # latitude and longitude of one end, then of the other


def _crosses(border: Border, lat: float, lon: float) -> bool:
    """Whether a line from the point to the east meets the border."""
    a, b, c, d = border
    return (a > lat) != (c > lat) and lon < (d - b) * (lat - a) / (c - a) + b


def _cells(corners: Sequence[tuple[float, float]], size: float):
    """(row, column, whole, borders on the row) of every cell that a polygon reaches."""
    borders = [(*a, *b) for a, b in zip(corners, [*corners[1:], corners[0]])]
    rows = range(math.floor(min(a for a, _ in corners) / size), math.floor(max(a for a, _ in corners) / size) + 1)
    first, last = (math.floor(f(b for _, b in corners) / size) for f in (min, max))
    for row in rows:
        # A hair wider than the row, so that no border is missed through rounding.
        low, high = (row - 1e-6) * size, (row + 1 + 1e-6) * size
        here = [x for x in borders if min(x[0], x[2]) <= high and max(x[0], x[2]) >= low]
        crossed = set()
        for a, b, c, d in here:
            ends = [b, d] if a == c else [b + (d - b) * (min(max(lat, min(a, c)), max(a, c)) - a) / (c - a)
                                          for lat in (low, high)]
            crossed |= set(range(math.floor(min(ends) / size - 1e-6), math.floor(max(ends) / size + 1e-6) + 1))
        middle = (row + 0.5) * size
        for column in range(first, last + 1):
            if column in crossed:
                yield row, column, False, here
            elif sum(_crosses(x, middle, (column + 0.5) * size) for x in here) % 2:
                yield row, column, True, []


def zone_index(spark: SparkSession, zones: Mapping[str, Sequence[tuple[float, float]]],
               size: float = CELL_DEGREES) -> DataFrame:
    """The cells of named polygons, given as (latitude, longitude) corners.

    Polygons must not overlap.  The index has at most ``MOST_CELLS`` cells, so that it can be
    broadcast; take larger cells for larger zones.
    """
    rows = []
    for name, corners in zones.items():
        for cell in _cells(corners, size):
            rows.append((name, *cell))
            if len(rows) > MOST_CELLS:
                raise ValueError("too many cells; choose a larger cell size")
    return spark.createDataFrame(rows, "zone STRING, row LONG, column LONG, whole BOOLEAN, borders "
                                 "ARRAY<STRUCT<a: DOUBLE, b: DOUBLE, c: DOUBLE, d: DOUBLE>>")


def _holds(lat: Column, lon: Column):
    """The test of one polygon: a line to the east leaves it an odd number of times."""
    def holds(part: Column) -> Column:
        def meets(x: Column) -> Column:
            east = lon < (x["d"] - x["b"]) * (lat - x["a"]) / (x["c"] - x["a"]) + x["b"]
            return F.when((x["a"] > lat) != (x["c"] > lat), east).otherwise(False)
        return F.size(F.filter(part["borders"], meets)) % 2 == 1
    return holds


def zone_of(points: DataFrame, index: DataFrame, lat: str, lon: str, name: str,
            size: float = CELL_DEGREES) -> DataFrame:
    """Add the column ``name``, the zone that holds each point; NULL outside all and without a point."""
    at = [F.floor(F.col(c) / size).alias(x) for c, x in ((lat, "_row"), (lon, "_column"))]
    whole = index.where("whole").select(F.col("row").alias("_row"), F.col("column").alias("_column"),
                                        F.col("zone").alias("_whole"))
    # Several zones can meet in one cell: all that do are kept together.
    partly = index.where("not whole").groupBy(F.col("row").alias("_row"), F.col("column").alias("_column")).agg(
        F.collect_list(F.struct("zone", "borders")).alias("_partly"))
    found = points.select("*", *at).join(F.broadcast(whole), ["_row", "_column"], "left") \
        .join(F.broadcast(partly), ["_row", "_column"], "left")
    exact = F.get(F.filter("_partly", _holds(F.col(lat), F.col(lon))), F.lit(0))["zone"]
    return found.withColumn(name, F.coalesce("_whole", exact)).drop("_row", "_column", "_whole", "_partly")
