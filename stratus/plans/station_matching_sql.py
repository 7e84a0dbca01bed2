"""Reference SQL (DuckDB) for the analyses in ``station_matching``."""

COMPLETE_CLIMATE_SQL = """
WITH pairs AS (
  SELECT a.location, b.location AS nearest, k.climate,
    2 * 6371.0088 * ASIN(LEAST(1, SQRT(POWER(SIN(RADIANS(b.lat - a.lat) / 2), 2)
      + COS(RADIANS(a.lat)) * COS(RADIANS(b.lat)) * POWER(SIN(RADIANS(b.lon - a.lon) / 2), 2)))) AS km
  FROM station_coords a, station_coords b JOIN station_climate k ON k.location = b.location
  WHERE a.location NOT IN (SELECT location FROM station_climate)),
best AS (SELECT * FROM pairs WHERE km IS NOT NULL
         QUALIFY ROW_NUMBER() OVER (PARTITION BY location ORDER BY km, nearest) = 1)
SELECT location, climate, 'lookup' AS source, NULL AS nearest, NULL::DOUBLE AS distance_km
FROM station_climate
UNION ALL
SELECT c.location, best.climate, IF(best.nearest IS NULL, 'none', 'nearest'), best.nearest, best.km
FROM station_coords c LEFT JOIN best USING (location)
WHERE c.location NOT IN (SELECT location FROM station_climate)
"""

STATION_NAME_SUGGESTIONS_SQL = """
WITH unknown AS (
  SELECT location, COUNT(*) AS n_rows FROM weather_obs
  WHERE location NOT IN (SELECT location FROM station_coords) GROUP BY location),
best AS (
  SELECT u.location, c.location AS suggestion,
    levenshtein(lower(trim(u.location)), lower(trim(c.location))) AS distance
  FROM unknown u, station_coords c
  QUALIFY ROW_NUMBER() OVER (PARTITION BY u.location ORDER BY distance, suggestion) = 1)
SELECT u.location, u.n_rows, IF(distance <= 2, suggestion, NULL) AS suggestion,
  CAST(IF(distance <= 2, distance, NULL) AS INT) AS distance
FROM unknown u LEFT JOIN best USING (location)
"""
