"""Reference SQL (DuckDB dialect) stating what the station analyses return.

Views are named after the tables: ``weather_obs``, ``station_coords``,
``station_climate``.
"""

_PLACE = r"regexp_replace({c}, '(?s)^(.\P{{Lu}}*)(\p{{Lu}})', '\1 \2')"


def _place(c: str) -> str:
    return _PLACE.format(c=c)


DISTINCT_KEYS_SQL = """
SELECT location, MIN(record_id) AS first_record_id, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM weather_obs GROUP BY location ORDER BY first_record_id
"""

STATION_VALUE_COUNTS_SQL = """
SELECT location, CAST(COUNT(*) AS BIGINT) AS n,
  CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, location) AS INTEGER) AS rank
FROM weather_obs WHERE rain_tomorrow IS NOT NULL GROUP BY location
"""

SPLIT_PLACE_NAME_SQL = f"""
SELECT location, {_place('location')} AS place_name FROM (SELECT DISTINCT location FROM weather_obs)
"""

PLACE_LOOKUP_KEY_SQL = f"""
SELECT location, {_place('location')} || ', Australia' AS lookup_key
FROM (SELECT DISTINCT location FROM weather_obs)
"""

GAZETTEER_JOIN_SQL = """
SELECT d.location, CASE WHEN c.lon IS NOT NULL THEN c.lat END AS lat,
  CASE WHEN c.lat IS NOT NULL THEN c.lon END AS lon
FROM (SELECT DISTINCT location FROM weather_obs) d LEFT JOIN station_coords c USING (location)
"""

UNRESOLVED_KEYS_SQL = """
SELECT d.location, CASE WHEN c.location IS NULL THEN 'absent' ELSE 'no_coordinates' END AS reason,
  CAST(d.n_rows AS BIGINT) AS n_rows
FROM (SELECT location, COUNT(*) AS n_rows FROM weather_obs GROUP BY 1) d
LEFT JOIN station_coords c USING (location)
WHERE c.location IS NULL OR c.lat IS NULL OR c.lon IS NULL
"""

STATION_GAZETTEER_SQL = f"""
SELECT d.location, d.first_record_id, {_place('d.location')} AS place_name,
  {_place('d.location')} || ', Australia' AS lookup_key,
  CASE WHEN c.lon IS NOT NULL THEN c.lat END AS lat,
  CASE WHEN c.lat IS NOT NULL THEN c.lon END AS lon,
  (c.lat IS NOT NULL AND c.lon IS NOT NULL) AS resolved
FROM (SELECT location, MIN(record_id) AS first_record_id FROM weather_obs GROUP BY 1) d
LEFT JOIN station_coords c USING (location)
"""

STATION_FREQUENCY_SQL = """
SELECT c.location, CAST(COUNT(w.location) AS BIGINT) AS frequency
FROM station_coords c
LEFT JOIN (SELECT location FROM weather_obs WHERE rain_tomorrow IS NOT NULL) w USING (location)
GROUP BY c.location
"""

STATION_MAP_LAYER_SQL = """
SELECT c.location, c.lat, c.lon, CAST(COALESCE(f.n, 0) AS BIGINT) AS frequency, k.climate
FROM station_coords c
LEFT JOIN (SELECT location, COUNT(*) AS n FROM weather_obs WHERE rain_tomorrow IS NOT NULL
           GROUP BY 1) f USING (location)
LEFT JOIN station_climate k USING (location)
"""

CLIMATE_LOOKUP_SQL = """
SELECT k.climate, CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(DISTINCT w.location) AS BIGINT)
  AS n_locations
FROM weather_obs w LEFT JOIN station_climate k USING (location)
WHERE w.rain_tomorrow IS NOT NULL GROUP BY k.climate
"""

CLIMATE_UNMAPPED_SQL = """
SELECT w.location, CAST(COUNT(*) AS BIGINT) AS n_rows,
  CAST(COUNT(w.rain_tomorrow) AS BIGINT) AS n_labelled
FROM weather_obs w WHERE w.location NOT IN (SELECT location FROM station_climate)
GROUP BY w.location
"""

GEO_EXTENT_SQL = """
SELECT MIN(lon) - 5 AS lon_min, MAX(lon) + 5 AS lon_max, MIN(lat) - 5 AS lat_min,
  MAX(lat) + 5 AS lat_max, CAST(COUNT(*) AS BIGINT) AS n_points
FROM station_coords WHERE lat IS NOT NULL AND lon IS NOT NULL
"""
