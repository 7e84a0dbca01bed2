"""Reference SQL (DuckDB dialect) stating what the trip analyses return.

Views are named after the table: ``fare_trips``.  The split uses a global
``ROW_NUMBER``, which is fine for checking small tables but is not how the
Spark jobs compute it.
"""

_BOX = ("{lat} BETWEEN 40.49 AND 40.92 AND {lon} BETWEEN -74.27 AND -73.68")


def _inside(lat: str, lon: str) -> str:
    return "COALESCE(" + _BOX.format(lat=lat, lon=lon) + ", FALSE)"


_CITY = (f"({_inside('pickup_latitude', 'pickup_longitude')} AND "
         f"{_inside('dropoff_latitude', 'dropoff_longitude')})")

_DIST = ("6371.0088 * (ABS(RADIANS(dropoff_latitude - pickup_latitude)) + "
         "COS(RADIANS((pickup_latitude + dropoff_latitude) / 2)) * "
         "ABS(RADIANS(dropoff_longitude - pickup_longitude)))")

_FLAGS = f"""
flagged AS (
  SELECT *,
    COALESCE(fare_amount IS NULL OR fare_amount <= 0, TRUE) AS fare_bad,
    COALESCE(passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6, TRUE)
      AS passenger_bad,
    NOT {_inside('pickup_latitude', 'pickup_longitude')} AS pickup_bad,
    NOT {_inside('dropoff_latitude', 'dropoff_longitude')} AS dropoff_bad
  FROM fare_trips
), counted AS (
  SELECT *, CAST(fare_bad AS INTEGER) + CAST(passenger_bad AS INTEGER)
    + CAST(pickup_bad AS INTEGER) + CAST(dropoff_bad AS INTEGER) AS n_invalid
  FROM flagged
)"""

VALIDITY_FLAGS_SQL = f"""
WITH {_FLAGS}
SELECT key, fare_bad, passenger_bad, pickup_bad, dropoff_bad, n_invalid FROM counted
"""

FARE_CLEANING_SQL = f"""
WITH {_FLAGS}, kept AS (
  SELECT * FROM counted WHERE n_invalid <= 1 AND NOT pickup_bad AND NOT dropoff_bad
), pax AS (
  SELECT passenger_count AS v, ROW_NUMBER() OVER (ORDER BY passenger_count) AS rn,
    COUNT(*) OVER () AS m FROM kept WHERE NOT passenger_bad
), med AS (
  SELECT (SELECT quantile_cont(fare_amount, 0.5) FROM kept WHERE NOT fare_bad) AS fare_med,
    (SELECT v FROM pax WHERE rn = CAST(CEIL(m / 2.0) AS BIGINT)) AS pax_med
)
SELECT key, pickup_datetime,
  CAST(CASE WHEN passenger_bad THEN pax_med ELSE passenger_count END AS BIGINT) AS passenger_count,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  CASE WHEN fare_bad THEN fare_med ELSE fare_amount END AS fare_amount,
  CASE WHEN fare_bad THEN 'fare_amount' WHEN passenger_bad THEN 'passenger_count' END AS imputed
FROM kept, med
"""

CLEANING_AUDIT_SQL = f"""
WITH {_FLAGS}, o AS (
  SELECT CASE WHEN n_invalid > 1 THEN 'dropped_multi_invalid'
              WHEN pickup_bad OR dropoff_bad THEN 'dropped_outside_city'
              WHEN n_invalid = 1 THEN 'imputed' ELSE 'kept' END AS outcome
  FROM counted
), grid AS (
  SELECT * FROM (VALUES ('dropped_multi_invalid'), ('dropped_outside_city'), ('imputed'),
                        ('kept')) g(outcome)
), c AS (SELECT outcome, COUNT(*) AS n FROM o GROUP BY 1)
SELECT g.outcome, CAST(COALESCE(c.n, 0) AS BIGINT) AS n,
  COALESCE(c.n, 0) * 1e0 / (SELECT COUNT(*) FROM fare_trips) AS share
FROM grid g LEFT JOIN c USING (outcome) ORDER BY g.outcome
"""

_COLS = [("key", "text"), ("pickup_datetime", "time"), ("passenger_count", "int"),
         ("pickup_longitude", "double"), ("pickup_latitude", "double"),
         ("dropoff_longitude", "double"), ("dropoff_latitude", "double"),
         ("fare_amount", "double")]


def _missing_profile() -> str:
    parts = []
    for i, (c, kind) in enumerate(_COLS, start=1):
        nulls = (f"COUNT(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if kind == "double"
                 else f"COUNT(*) FILTER (WHERE {c} IS NULL)")
        zeros = (f"CAST(COUNT(*) FILTER (WHERE {c} = 0) AS BIGINT)"
                 if kind in ("double", "int") else "NULL::BIGINT")
        parts.append(f"SELECT '{c}' AS column, {i} AS position, CAST({nulls} AS BIGINT) AS nulls, "
                     f"{zeros} AS zeros, CAST(COUNT(*) AS BIGINT) AS n_rows FROM fare_trips")
    return "\nUNION ALL\n".join(parts)


TRIP_MISSING_PROFILE_SQL = _missing_profile()

MANHATTAN_DISTANCE_SQL = f"SELECT key, {_DIST} AS distance_km FROM fare_trips"

GEOFENCE_SQL = f"SELECT key, {_DIST} AS distance_km FROM fare_trips WHERE {_CITY}"

_OUTLIER_VARS = ["fare_amount", "passenger_count", "pickup_latitude", "pickup_longitude",
                 "dropoff_latitude", "dropoff_longitude", "distance_km"]


def _iqr() -> str:
    parts = []
    for v in _OUTLIER_VARS:
        parts.append(f"""
SELECT '{v}' AS variable, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
  q3 + 1.5 * (q3 - q1) AS upper,
  CAST((SELECT COUNT(*) FROM d WHERE x_{v} < q1 - 1.5 * (q3 - q1)) AS BIGINT) AS n_low,
  CAST((SELECT COUNT(*) FROM d WHERE x_{v} > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_high
FROM (SELECT CAST(COUNT(x_{v}) AS BIGINT) AS n, quantile_cont(x_{v}, 0.25) AS q1,
        quantile_cont(x_{v}, 0.75) AS q3 FROM d)""")
    cols = ", ".join(f"CAST({v if v != 'distance_km' else _DIST} AS DOUBLE) AS x_{v}"
                     for v in _OUTLIER_VARS)
    return f"WITH d AS (SELECT {cols} FROM fare_trips)" + "\nUNION ALL\n".join(parts)


IQR_OUTLIERS_SQL = _iqr()

_POSITIVE_CITY = f"""
pos AS (
  SELECT fare_amount, CAST(passenger_count AS DOUBLE) AS passenger_count,
    {_DIST} AS distance_km, hour(pickup_datetime) AS hour
  FROM fare_trips WHERE {_CITY} AND fare_amount > 0
)"""

HISTOGRAM_SQL = f"""
WITH {_POSITIVE_CITY}, l AS (
  SELECT 'fare_amount' AS variable, fare_amount AS v FROM pos
  UNION ALL SELECT 'distance_km', distance_km FROM pos
  UNION ALL SELECT 'passenger_count', passenger_count FROM pos
), vals AS (SELECT * FROM l WHERE v IS NOT NULL),
r AS (SELECT variable, MIN(v) AS lo, (MAX(v) - MIN(v)) / 20 AS w FROM vals GROUP BY 1),
g AS (
  SELECT vals.variable, v, lo, w,
    CASE WHEN w > 0 THEN LEAST(GREATEST(CAST(FLOOR((v - lo) / w) AS INTEGER) + 1, 1), 20)
         ELSE 1 END AS guess
  FROM vals JOIN r USING (variable)
), b AS (
  SELECT variable, CASE
      WHEN w > 0 AND guess > 1 AND v < lo + (guess - 1) * w THEN guess - 1
      WHEN w > 0 AND guess < 20 AND v >= lo + guess * w THEN guess + 1
      ELSE guess END AS bin
  FROM g
), c AS (SELECT variable, bin, COUNT(*) AS n FROM b GROUP BY ALL)
SELECT r.variable, CAST(k.bin AS INTEGER) AS bin, r.lo + (k.bin - 1) * r.w AS lo,
  r.lo + k.bin * r.w AS hi, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM r, range(1, 21) k(bin) LEFT JOIN c ON c.variable = r.variable AND c.bin = k.bin
"""


def _pair() -> str:
    parts = []
    for x in ["distance_km", "passenger_count", "hour"]:
        parts.append(f"""
SELECT '{x}' AS x, CAST(COUNT(*) AS BIGINT) AS n,
  CASE WHEN var_pop(x) > 0 THEN corr(x, y) END AS pearson_r,
  CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
  AVG(y) - COALESCE(CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END, 0) * AVG(x)
    AS intercept
FROM (SELECT CAST({x} AS DOUBLE) AS x, fare_amount AS y FROM pos WHERE {x} IS NOT NULL)""")
    return f"WITH {_POSITIVE_CITY}" + "\nUNION ALL\n".join(parts)


PAIR_RELATIONSHIP_SQL = _pair()

FARE_DISTANCE_GRID_SQL = f"""
SELECT CAST(floor({_DIST}) AS BIGINT) AS km, CAST(floor(fare_amount) AS BIGINT) AS usd,
  COUNT(*) AS n
FROM fare_trips WHERE {_CITY} AND fare_amount > 0 AND NOT isnan(fare_amount) GROUP BY ALL
"""

HOURLY_DEMAND_SQL = """
WITH c AS (
  SELECT isodow(pickup_datetime) - 1 AS weekday, hour(pickup_datetime) AS hour, COUNT(*) AS n
  FROM fare_trips GROUP BY ALL
), grid AS (SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
            FROM range(7) a(d), range(24) b(h))
SELECT g.weekday, g.hour, CAST(COALESCE(c.n, 0) AS BIGINT) AS n,
  COALESCE(c.n, 0) * 1e0 / (SELECT COUNT(*) FROM fare_trips) AS share
FROM grid g LEFT JOIN c USING (weekday, hour)
"""

DAILY_TRIP_COUNTS_SQL = """
WITH c AS (SELECT CAST(pickup_datetime AS DATE) AS date, COUNT(*) AS n FROM fare_trips GROUP BY 1),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range((SELECT MIN(date) FROM c), (SELECT MAX(date) FROM c) + INTERVAL 1 DAY,
             INTERVAL 1 DAY) t(d)
)
SELECT days.date, CAST(isodow(days.date) - 1 AS INTEGER) AS weekday,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM days LEFT JOIN c USING (date)
"""

_MODEL_ROWS = f"""
m AS (
  SELECT key, {_DIST} AS distance_km, passenger_count, CAST(hour(pickup_datetime) AS INTEGER)
    AS hour, CAST(year(pickup_datetime) AS INTEGER) AS year, fare_amount
  FROM fare_trips
  WHERE fare_amount > 0 AND passenger_count BETWEEN 1 AND 6 AND {_CITY}
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY md5('1:' || key), key) AS _rn, COUNT(*) OVER () AS _n
  FROM m
), rows AS (
  SELECT * EXCLUDE (_rn, _n), CASE WHEN _rn <= CEIL(_n * 0.2) THEN 'test' ELSE 'train' END
    AS split FROM ranked
)"""

FARE_MODEL_ROWS_SQL = f"""
WITH {_MODEL_ROWS}
SELECT key, distance_km, passenger_count, hour, year, fare_amount, split FROM rows
"""

STANDARD_SCALE_SQL = f"""
WITH {_MODEL_ROWS}, s AS (
  SELECT AVG(distance_km) AS m1, COALESCE(NULLIF(stddev_pop(distance_km), 0), 1) AS s1,
    AVG(passenger_count) AS m2, COALESCE(NULLIF(stddev_pop(passenger_count), 0), 1) AS s2,
    AVG(hour) AS m3, COALESCE(NULLIF(stddev_pop(hour), 0), 1) AS s3,
    AVG(year) AS m4, COALESCE(NULLIF(stddev_pop(year), 0), 1) AS s4
  FROM rows WHERE split = 'train'
)
SELECT key, split, (distance_km - m1) / s1 AS z_distance_km,
  (passenger_count - m2) / s2 AS z_passenger_count, (hour - m3) / s3 AS z_hour,
  (year - m4) / s4 AS z_year
FROM rows, s
"""
