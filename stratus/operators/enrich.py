"""Station lookups: distinct stations, coordinates, climate groups, frequencies.

All matches are exact equi-joins on the station name as stored (case and
spaces count).  Dimension tables are joined without a hint: the planner
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks the
real size at run time; larger dimensions fall back to a shuffle join.  Facts
are aggregated per station before any join with a dimension, so the join sees
one row per station, not one per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.places import lookup_key, place_name


def station_counts(obs: DataFrame, key: str = "location", id_col: str = "record_id",
                   labelled_col: str | None = None) -> DataFrame:
    """One row per distinct station: first id, all rows, and labelled rows if asked."""
    aggs = [F.min(id_col).alias("first_" + id_col), F.count(F.lit(1)).alias("n_rows")]
    if labelled_col:
        aggs.append(F.count(labelled_col).alias("n_labelled"))
    return obs.groupBy(key).agg(*aggs)


def attach_coordinates(stations: DataFrame, coords: DataFrame, key: str = "location") -> DataFrame:
    """Left join with the gazetteer; a miss or a stored NULL gives NULL lat and lon."""
    c = coords.select(key, "lat", "lon")
    both = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return (stations.join(c, key, "left")
            .withColumn("_ok", both)
            .withColumn("lat", F.when(F.col("_ok"), F.col("lat")))
            .withColumn("lon", F.when(F.col("_ok"), F.col("lon")))
            .drop("_ok"))


def attach_climate(df: DataFrame, climate: DataFrame, key: str = "location") -> DataFrame:
    """Left join with the climate lookup; no match gives NULL."""
    return df.join(climate.select(key, "climate"), key, "left")


def gazetteer(stations: DataFrame, coords: DataFrame, key: str = "location") -> DataFrame:
    """Display name, lookup key and coordinates for each station."""
    named = stations.withColumn("place_name", place_name(key)) \
        .withColumn("lookup_key", lookup_key(key))
    return attach_coordinates(named, coords, key).withColumn("resolved", F.col("lat").isNotNull())


def unresolved(stations: DataFrame, coords: DataFrame, key: str = "location") -> DataFrame:
    """Stations without coordinates, with reason 'absent' or 'no_coordinates'."""
    c = coords.select(key, F.lit(True).alias("_listed"),
                      (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("_has"))
    return (stations.join(c, key, "left")
            .where(~F.coalesce(F.col("_has"), F.lit(False)))
            .withColumn("reason", F.when(F.col("_listed").isNull(), F.lit("absent"))
                        .otherwise(F.lit("no_coordinates")))
            .drop("_listed", "_has"))


def frequency_by_name(dim: DataFrame, facts: DataFrame, key: str = "location",
                      name: str = "frequency") -> DataFrame:
    """Each dimension row with its count of fact rows by exact name; 0 when none."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return dim.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0))
                                                    .cast("bigint"))
