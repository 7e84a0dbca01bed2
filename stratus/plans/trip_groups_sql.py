"""Reference SQL (DuckDB) for the analyses in ``trip_groups``."""

_GOOD = """
  SELECT key, fare_amount, (fare_amount IS NULL OR fare_amount <= 0) AS fare_bad,
    CAST(FLOOR(6371.0088 * (ABS(RADIANS(dropoff_latitude - pickup_latitude))
      + COS(RADIANS((pickup_latitude + dropoff_latitude) / 2))
      * ABS(RADIANS(dropoff_longitude - pickup_longitude)))) AS BIGINT) AS km,
    YEAR(pickup_datetime) AS y, HOUR(pickup_datetime) AS h
  FROM fare_trips WHERE passenger_count BETWEEN 1 AND 6
    AND pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
    AND dropoff_latitude BETWEEN 40.49 AND 40.92 AND dropoff_longitude BETWEEN -74.27 AND -73.68
"""


def _level(keys: str) -> str:
    group = f"{keys}, " if keys else ""
    having = "GROUP BY ALL HAVING COUNT(*) >= 30" if keys else "HAVING COUNT(*) > 0"
    return f"(SELECT {group}MEDIAN(fare_amount) AS m, COUNT(*) AS n FROM trips WHERE NOT fare_bad {having})"


SIMILAR_TRIP_FARES_SQL = f"""
WITH trips AS ({_GOOD})
SELECT t.key, COALESCE(a.m, b.m, c.m, d.m) AS fare_amount,
  CASE WHEN a.n > 0 THEN 'km, year, hour' WHEN b.n > 0 THEN 'km, year' WHEN c.n > 0 THEN 'km'
    WHEN d.n > 0 THEN 'all' END AS level, COALESCE(a.n, b.n, c.n, d.n) AS n_similar
FROM trips t LEFT JOIN {_level('km, y, h')} a USING (km, y, h) LEFT JOIN {_level('km, y')} b USING (km, y)
LEFT JOIN {_level('km')} c USING (km) LEFT JOIN {_level('')} d ON TRUE
WHERE t.fare_bad
"""
