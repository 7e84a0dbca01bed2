"""Trip geometry: city box tests and Manhattan distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.values import col

# Mean Earth radius in km (IUGG).
EARTH_RADIUS_KM = 6371.0088

# New York City box: latitude 40.49 to 40.92, longitude -74.27 to -73.68, inclusive.
NYC_BOX = {"lat_min": 40.49, "lat_max": 40.92, "lon_min": -74.27, "lon_max": -73.68}


def box_predicate(lat, lon, box=NYC_BOX) -> Column:
    """Plain range test of a point; NULL for a NULL coordinate.

    Use it in filters: a filter drops NULL rows anyway, and plain comparisons
    reach the Parquet scan as pushed filters (row groups outside the box are
    skipped).
    """
    lat, lon = col(lat), col(lon)
    return (lat.between(box["lat_min"], box["lat_max"])
            & lon.between(box["lon_min"], box["lon_max"]))


def in_box(lat, lon, box=NYC_BOX) -> Column:
    """True inside the box, False outside, never NULL (a NULL coordinate is outside)."""
    return F.coalesce(box_predicate(lat, lon, box), F.lit(False))


def manhattan_km(lat1, lon1, lat2, lon2) -> Column:
    """R * (|dlat| + cos(mean latitude) * |dlon|), angles in radians; NULL if any input is."""
    lat1, lon1, lat2, lon2 = col(lat1), col(lon1), col(lat2), col(lon2)
    dlat = F.abs(F.radians(lat2 - lat1))
    dlon = F.abs(F.radians(lon2 - lon1))
    mean_lat = F.radians((lat1 + lat2) / 2.0)
    return F.lit(EARTH_RADIUS_KM) * (dlat + F.cos(mean_lat) * dlon)


def trip_distance_km() -> Column:
    """Pickup-to-dropoff Manhattan distance of a fare_trips row."""
    return manhattan_km("pickup_latitude", "pickup_longitude",
                        "dropoff_latitude", "dropoff_longitude")


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Shortest way along a spherical Earth (haversine); NULL if any input is."""
    lat1, lon1, lat2, lon2 = (F.radians(col(c)) for c in (lat1, lon1, lat2, lon2))
    half = (F.sin((lat2 - lat1) / 2) ** 2
            + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
