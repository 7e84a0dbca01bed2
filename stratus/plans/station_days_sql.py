"""Reference SQL (DuckDB) for the analyses in ``station_days``."""

from stratus.plans.feed_sql import OBSERVATION_INGEST_SQL
from stratus.plans.weather_sql import CURRENT_OBSERVATIONS_SQL, MEASUREMENTS

_CURRENT = f"current AS ({CURRENT_OBSERVATIONS_SQL})"


def _known(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


RAIN_HISTORY_SQL = f"""
WITH {_CURRENT}, days AS (
  SELECT record_id, location, obs_date, {_known('rainfall')} AS mm, {_known('pressure_3pm')} AS hpa,
    CAST(CASE rain_today WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS TINYINT) AS rain
  FROM current)
SELECT d.record_id, d.location, d.obs_date, ANY_VALUE(y.rain) AS rain_yesterday, SUM(w.mm) AS rain_7d,
  CAST(COUNT(w.mm) AS INT) AS days_7d,
  CAST((SELECT MIN(d.obs_date - r.obs_date) FROM days r WHERE r.location = d.location
        AND r.obs_date < d.obs_date AND r.rain = 1) AS INT) AS days_since_rain,
  ANY_VALUE(d.hpa) - ANY_VALUE(y.hpa) AS pressure_change
FROM days d
LEFT JOIN days y ON y.location = d.location AND y.obs_date = d.obs_date - 1
LEFT JOIN days w ON w.location = d.location AND w.obs_date BETWEEN d.obs_date - 7 AND d.obs_date - 1
GROUP BY d.record_id, d.location, d.obs_date
"""


def _imputed(c: str) -> str:
    return f"""COALESCE({_known('r.' + c)}, CASE WHEN s.n_{c} >= 30 THEN s.{c} END,
      CASE WHEN g.n_{c} >= 30 THEN g.{c} END, a.{c}) AS {c}"""


_MEDIANS = ", ".join(f"MEDIAN({_known(c)}) AS {c}, COUNT({_known(c)}) AS n_{c}" for c in MEASUREMENTS)
_FILLED = " + ".join(f"CAST({_known('r.' + c)} IS NULL AND f.{c} IS NOT NULL AS INT)" for c in MEASUREMENTS)
WEATHER_IMPUTATION_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY md5('1:' || CAST(record_id AS VARCHAR)), record_id) AS place,
    COUNT(*) OVER () AS total
  FROM weather_obs WHERE rain_tomorrow IS NOT NULL),
labelled AS (
  SELECT r.*, k.climate, MONTH(obs_date) AS m, IF(place > CEIL(total * 0.2), 'train', 'test') AS split
  FROM ranked r LEFT JOIN station_climate k USING (location)),
train AS (SELECT * FROM labelled WHERE split = 'train'),
station AS (SELECT location, m, {_MEDIANS} FROM train GROUP BY location, m),
region AS (SELECT climate, m, {_MEDIANS} FROM train WHERE climate IS NOT NULL GROUP BY climate, m),
everything AS (SELECT {_MEDIANS} FROM train),
filled AS (
  SELECT r.record_id, {", ".join(map(_imputed, MEASUREMENTS))}
  FROM labelled r LEFT JOIN station s ON s.location = r.location AND s.m = r.m
  LEFT JOIN region g ON g.climate = r.climate AND g.m = r.m, everything a)
SELECT r.record_id, r.split, {", ".join("f." + c for c in MEASUREMENTS)}, {_FILLED} AS n_filled
FROM labelled r JOIN filled f USING (record_id)
"""

CLIMATE_CLASSIFICATION_SQL = f"""
WITH {_CURRENT}, months AS (
  SELECT location, MONTH(obs_date) AS m, AVG(({_known('min_temp')} + {_known('max_temp')}) / 2) AS temp,
    AVG({_known('rainfall')})
      * CASE WHEN m = 2 THEN 28.25e0 WHEN m IN (4, 6, 9, 11) THEN 30e0 ELSE 31e0 END AS rain
  FROM current GROUP BY location, m),
years AS (
  SELECT location, AVG(temp) AS mean_temp, SUM(rain) AS annual_rain, MIN(temp) AS coldest,
    COALESCE(SUM(rain) FILTER (m IN (10, 11, 12, 1, 2, 3)), 0) AS summer
  FROM months GROUP BY location HAVING COUNT(temp) = 12 AND COUNT(rain) = 12)
SELECT s.location, mean_temp, annual_rain, CASE
    WHEN mean_temp IS NULL THEN NULL
    WHEN annual_rain < 20 * mean_temp + CASE WHEN annual_rain = 0 THEN 140
      WHEN summer >= 0.7e0 * annual_rain THEN 280 WHEN summer <= 0.3e0 * annual_rain THEN 0 ELSE 140 END
    THEN 'Arid' WHEN coldest >= 18 THEN 'Tropical' ELSE 'Temperate' END AS climate, k.climate AS listed
FROM (SELECT DISTINCT location FROM weather_obs) s LEFT JOIN years USING (location)
LEFT JOIN station_climate k USING (location)
"""

_SHARED = ["min_temp", "max_temp", "rainfall", "evaporation", "sunshine", "wind_gust_dir", "wind_gust_speed",
           "wind_dir_9am", "wind_dir_3pm", "wind_speed_9am", "wind_speed_3pm", "humidity_9am", "humidity_3pm",
           "pressure_9am", "pressure_3pm", "cloud_9am", "cloud_3pm", "temp_9am", "temp_3pm", "rain_today",
           "rain_tomorrow"]


def _differs(c: str, other: str) -> str:
    left, right = (_known(f"{t}.{c}") if c in MEASUREMENTS else f"{t}.{c}" for t in ("f", other))
    return f"{left} IS DISTINCT FROM {right}"


LOAD_RECONCILIATION_SQL = f"""
WITH {_CURRENT}, feed AS ({OBSERVATION_INGEST_SQL}),
loaded AS (
  SELECT DISTINCT f.file_name, f.line_no FROM feed f JOIN weather_obs o USING (location, obs_date)
  WHERE NOT ({" OR ".join(_differs(c, 'o') for c in _SHARED)}))
SELECT f.file_name, f.line_no,
  CASE WHEN c.record_id IS NULL THEN 'absent' WHEN l.file_name IS NOT NULL THEN 'loaded' ELSE 'changed' END AS status,
  CASE status WHEN 'loaded' THEN []::VARCHAR[] WHEN 'changed' THEN list_filter(
    [{", ".join(f"IF({_differs(c, 'c')}, '{c}', NULL)" for c in _SHARED)}], lambda x: x IS NOT NULL) END AS changed_columns
FROM feed f LEFT JOIN current c USING (location, obs_date) LEFT JOIN loaded l USING (file_name, line_no)
"""
