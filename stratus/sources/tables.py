"""Reading and writing the Parquet tables the analyses work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEATHER = "weather_obs"
FEED = "obs_feed_lines"
COORDS = "station_coords"
CLIMATE = "station_climate"
TRIPS = "fare_trips"


_MEASURES = ("min_temp DOUBLE, max_temp DOUBLE, rainfall DOUBLE, evaporation DOUBLE, "
             "sunshine DOUBLE, wind_gust_dir STRING, wind_gust_speed DOUBLE, "
             "wind_dir_9am STRING, wind_dir_3pm STRING, wind_speed_9am DOUBLE, "
             "wind_speed_3pm DOUBLE, humidity_9am DOUBLE, humidity_3pm DOUBLE, "
             "pressure_9am DOUBLE, pressure_3pm DOUBLE, cloud_9am DOUBLE, cloud_3pm DOUBLE, "
             "temp_9am DOUBLE, temp_3pm DOUBLE")

# Column names and types of the tables, in stored order.  Reading with a known
# schema skips the footer-reading job that schema inference needs.
SCHEMAS = {
    WEATHER: (f"record_id BIGINT, obs_date DATE, location STRING, {_MEASURES}, "
              "rain_today STRING, rain_tomorrow STRING, ingested_at TIMESTAMP_NTZ"),
    FEED: "file_name STRING, line_no BIGINT, line STRING",
    COORDS: "location STRING, lat DOUBLE, lon DOUBLE",
    CLIMATE: "location STRING, climate STRING",
    TRIPS: ("key STRING, pickup_datetime TIMESTAMP_NTZ, passenger_count BIGINT, "
            "pickup_longitude DOUBLE, pickup_latitude DOUBLE, dropoff_longitude DOUBLE, "
            "dropoff_latitude DOUBLE, fare_amount DOUBLE"),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``, read with its known schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The same table with whatever columns its files have now."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a result as Parquet."""
    df.write.mode(mode).parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table.

    The returned frame reads the written files, so later work starts from the
    stored result instead of recomputing the lineage.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
