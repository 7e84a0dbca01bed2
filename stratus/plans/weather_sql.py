"""Reference SQL (DuckDB dialect) stating what the weather analyses return.

Each constant runs over views named after the tables (``weather_obs``,
``station_climate``) and returns the same columns as the analysis of the
same name.  They use a global ``ROW_NUMBER`` for the split, which is fine for
checking results on small tables but is not how the Spark jobs compute it.
"""

MEASUREMENTS = ["min_temp", "max_temp", "rainfall", "evaporation", "sunshine",
                "wind_gust_speed", "wind_speed_9am", "wind_speed_3pm", "humidity_9am",
                "humidity_3pm", "pressure_9am", "pressure_3pm", "cloud_9am", "cloud_3pm",
                "temp_9am", "temp_3pm"]
CONTINUOUS = [c for c in MEASUREMENTS if c not in ("cloud_9am", "cloud_3pm")]

_SPLIT = """
labelled AS (
  SELECT *, md5('1:' || CAST(record_id AS VARCHAR)) AS _h
  FROM weather_obs WHERE rain_tomorrow IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY _h, record_id) AS _rn, COUNT(*) OVER () AS _total
  FROM labelled
), train AS (
  SELECT * EXCLUDE (_h, _rn, _total) FROM ranked WHERE _rn > CEIL(_total * 0.2)
)"""


def _flag(c: str) -> str:
    return f"CAST(CASE WHEN {c} = 'Yes' THEN 1 WHEN {c} = 'No' THEN 0 END AS TINYINT)"


def _bin(c: str) -> str:
    return (f"CASE WHEN isnan({c}) THEN NULL WHEN {c} <= 0 THEN 0 WHEN {c} <= 1 THEN 1 "
            f"WHEN {c} <= 5 THEN 2 WHEN {c} <= 10 THEN 3 WHEN {c} <= 25 THEN 4 "
            f"WHEN {c} <= 188 THEN 5 END")


_LABELS = ("CASE {b} WHEN 0 THEN '(-inf, 0.0]' WHEN 1 THEN '(0.0, 1.0]' WHEN 2 THEN '(1.0, 5.0]' "
           "WHEN 3 THEN '(5.0, 10.0]' WHEN 4 THEN '(10.0, 25.0]' WHEN 5 THEN '(25.0, 188.0]' END")

RAIN_OUTLOOK_SQL = f"""
WITH {_SPLIT}, kept AS (
  SELECT {_bin('rainfall')} AS bin_id, {_flag('rain_tomorrow')} AS y
  FROM train WHERE NOT isnan(rainfall) AND rainfall < 188
), bins AS (SELECT range::INTEGER AS bin_id FROM range(6)),
per_bin AS (
  SELECT bin_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE y = 1) AS n_rain, COUNT(y) AS n_flagged
  FROM kept GROUP BY bin_id
)
SELECT b.bin_id, {_LABELS.format(b='b.bin_id')} AS label, CAST(COALESCE(n, 0) AS BIGINT) AS n,
  COALESCE(n, 0) * 1e0 / SUM(COALESCE(n, 0)) OVER () AS share,
  CAST(COALESCE(n_rain, 0) AS BIGINT) AS n_rain,
  CASE WHEN n_flagged > 0 THEN n_rain * 1e0 / n_flagged END AS rain_rate
FROM bins b LEFT JOIN per_bin p USING (bin_id) ORDER BY b.bin_id
"""

TRAIN_TEST_SPLIT_SQL = """
WITH labelled AS (
  SELECT record_id, md5('1:' || CAST(record_id AS VARCHAR)) AS _h
  FROM weather_obs WHERE rain_tomorrow IS NOT NULL
), ranked AS (
  SELECT record_id, ROW_NUMBER() OVER (ORDER BY _h, record_id) AS _rn,
         COUNT(*) OVER () AS _total FROM labelled
)
SELECT record_id, CASE WHEN _rn <= CEIL(_total * 0.2) THEN 'test' ELSE 'train' END AS split
FROM ranked
"""

ENCODE_BINARY_SQL = f"""
SELECT record_id, {_flag('rain_today')} AS rain_today, {_flag('rain_tomorrow')} AS rain_tomorrow
FROM weather_obs WHERE rain_tomorrow IS NOT NULL
"""

CUT_BINS_SQL = f"""
WITH {_SPLIT}
SELECT record_id, rainfall, {_bin('rainfall')} AS bin_id,
  {_LABELS.format(b=_bin('rainfall'))} AS label FROM train
"""

_OBS_COLUMNS = ["record_id", "obs_date", "location"] + MEASUREMENTS[:5] + [
    "wind_gust_dir", "wind_gust_speed", "wind_dir_9am", "wind_dir_3pm"] + MEASUREMENTS[6:]

TRAINING_ROWS_EXPORT_SQL = f"""
WITH {_SPLIT}
SELECT {', '.join('t.' + c for c in _OBS_COLUMNS)},
  {_flag('t.rain_today')} AS rain_today, {_flag('t.rain_tomorrow')} AS rain_tomorrow,
  c.climate, {_bin('t.rainfall')} AS bin_id, {_LABELS.format(b=_bin('t.rainfall'))} AS label
FROM train t LEFT JOIN station_climate c ON t.location = c.location
WHERE NOT isnan(t.rainfall) AND t.rainfall < 188
"""

CLIMATE_ENRICHMENT_SQL = """
SELECT w.record_id, w.obs_date, w.location, c.climate
FROM weather_obs w LEFT JOIN station_climate c ON w.location = c.location
WHERE w.rain_tomorrow IS NOT NULL
"""

_CONTENT = [c for c in ["obs_date", "location"] + MEASUREMENTS[:5] + [
    "wind_gust_dir", "wind_gust_speed", "wind_dir_9am", "wind_dir_3pm"] + MEASUREMENTS[6:] + [
    "rain_today", "rain_tomorrow", "ingested_at"]]

DUPLICATE_COUNT_SQL = f"""
WITH g AS (SELECT COUNT(*) AS copies FROM weather_obs GROUP BY {', '.join(_CONTENT)})
SELECT CAST(SUM(copies) AS BIGINT) AS n_rows, CAST(SUM(copies - 1) AS BIGINT) AS n_duplicates,
  CAST(COUNT(*) FILTER (WHERE copies > 1) AS BIGINT) AS n_groups FROM g
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT MIN(record_id) AS first_record_id, CAST(COUNT(*) AS BIGINT) AS copies,
  list_sort(list(record_id)) AS record_ids
FROM weather_obs GROUP BY {', '.join(_CONTENT)} HAVING COUNT(*) > 1
"""


def _numeric_rows(source: str, columns: list[str], pcts: list[float], names: list[str],
                  label: str = "variable", value=lambda c: c) -> str:
    parts = []
    for c in columns:
        v = value(c)
        ps = ", ".join(f"quantile_cont({v}, {p}) AS {n}" for p, n in zip(pcts, names))
        parts.append(
            f"SELECT '{c}' AS {label}, CAST(COUNT({v}) AS BIGINT) AS n, AVG({v}) AS mean, "
            f"stddev_samp({v}) AS std, MIN({v}) AS min, {ps}, MAX({v}) AS max FROM {source}")
    return "\nUNION ALL\n".join(parts)


def _clean(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"


NUMERIC_PERCENTILES_SQL = _numeric_rows(
    "(SELECT * FROM weather_obs WHERE rain_tomorrow IS NOT NULL)", MEASUREMENTS,
    [0.25, 0.5, 0.75, 0.9, 0.95, 0.99], ["p25", "p50", "p75", "p90", "p95", "p99"],
    value=_clean)

RAINFALL_TRIM_REPORT_SQL = f"""
WITH {_SPLIT}, r AS (SELECT {_clean('rainfall')} AS v FROM train)
""" + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, CAST(COUNT(v) AS BIGINT) AS n, AVG(v) AS mean, "
    f"stddev_samp(v) AS std, MIN(v) AS min, "
    + ", ".join(f"quantile_cont(v, {p}) AS {n}" for p, n in zip(
        [0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 0.9999],
        ["p25", "p50", "p75", "p90", "p95", "p99", "p99_9", "p99_99"]))
    + f", MAX(v) AS max FROM r {cond}"
    for stage, cond in [("before", ""), ("after", "WHERE v < 188")])

_TEXT = ["obs_date", "location", "wind_gust_dir", "wind_dir_9am", "wind_dir_3pm", "rain_today",
         "rain_tomorrow"]
_DESCRIBE_NUMERIC = ["record_id"] + MEASUREMENTS


def _describe_sql() -> str:
    parts = []
    order = ["record_id", "obs_date", "location"] + MEASUREMENTS[:5] + [
        "wind_gust_dir", "wind_gust_speed", "wind_dir_9am", "wind_dir_3pm"] + MEASUREMENTS[6:] + [
        "rain_today", "rain_tomorrow"]
    for c in _DESCRIBE_NUMERIC:
        v = _clean(f"CAST({c} AS DOUBLE)")
        parts.append(
            f"SELECT '{c}' AS column, CAST(COUNT({v}) AS BIGINT) AS count, NULL::BIGINT AS unique,"
            f" NULL::VARCHAR AS top, NULL::BIGINT AS freq, AVG({v}) AS mean, "
            f"stddev_samp({v}) AS std, MIN({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, "
            f"MAX({v}) AS max, {order.index(c)} AS _o FROM weather_obs")
    for c in _TEXT:
        v = f"strftime({c}, '%Y-%m-%d')" if c == "obs_date" else c
        parts.append(
            f"SELECT '{c}' AS column, CAST(SUM(n) AS BIGINT) AS count, "
            f"CAST(COUNT(*) AS BIGINT) AS unique, arg_min(v, (-n, v)) AS top, "
            f"CAST(MAX(n) AS BIGINT) AS freq, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, "
            f"NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, "
            f"NULL::DOUBLE AS max, {order.index(c)} AS _o FROM "
            f"(SELECT {v} AS v, COUNT(*) AS n FROM weather_obs WHERE {c} IS NOT NULL GROUP BY 1)")
    return ("SELECT * EXCLUDE (_o) FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) ORDER BY _o")


DESCRIBE_ALL_SQL = _describe_sql()

_ALL = ["record_id", "obs_date", "location"] + MEASUREMENTS[:5] + [
    "wind_gust_dir", "wind_gust_speed", "wind_dir_9am", "wind_dir_3pm"] + MEASUREMENTS[6:] + [
    "rain_today", "rain_tomorrow", "ingested_at"]
_TYPES = {"record_id": "bigint", "obs_date": "date", "ingested_at": "timestamp_ntz"}


def _null_profile_sql() -> str:
    parts = []
    for i, c in enumerate(_ALL, start=1):
        t = _TYPES.get(c, "double" if c in MEASUREMENTS else "string")
        present = f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))" \
            if c in MEASUREMENTS else f"COUNT({c})"
        parts.append(f"SELECT {i} AS position, '{c}' AS column, '{t}' AS type, "
                     f"CAST({present} AS BIGINT) AS non_null, "
                     f"CAST(COUNT(*) - {present} AS BIGINT) AS missing, "
                     f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM weather_obs")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

CLOUD_VALUE_COUNTS_SQL = """
WITH l AS (
  SELECT 'cloud_9am' AS variable, CASE WHEN NOT isnan(cloud_9am) THEN cloud_9am END AS value
  FROM weather_obs WHERE rain_tomorrow IS NOT NULL
  UNION ALL
  SELECT 'cloud_3pm', CASE WHEN NOT isnan(cloud_3pm) THEN cloud_3pm END
  FROM weather_obs WHERE rain_tomorrow IS NOT NULL
), c AS (SELECT variable, value, COUNT(*) AS n FROM l GROUP BY ALL)
SELECT variable, value, CAST(n AS BIGINT) AS n,
  CAST(ROW_NUMBER() OVER (PARTITION BY variable ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER)
    AS rank
FROM c
"""

SELECT_NUMERIC_SQL = """
WITH cols AS (
  SELECT column_name, ROW_NUMBER() OVER () AS ord FROM (DESCRIBE SELECT * FROM weather_obs)
  WHERE column_type IN ('DOUBLE', 'BIGINT') AND column_name <> 'record_id'
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ord) AS INTEGER) AS position, column_name AS column,
  CAST(COUNT(*) OVER () AS INTEGER) AS n_columns FROM cols
"""

RAIN_PERSISTENCE_SQL = f"""
WITH {_SPLIT}, f AS (
  SELECT {_flag('rain_today')} AS t, {_flag('rain_tomorrow')} AS m FROM train
), f2 AS (SELECT * FROM f WHERE t IS NOT NULL AND m IS NOT NULL),
pairs AS (
  SELECT 'tomorrow_given_today' AS direction, t AS given, m AS outcome FROM f2
  UNION ALL SELECT 'today_given_tomorrow', m, t FROM f2
), grid AS (
  SELECT d.direction, CAST(g.v AS TINYINT) AS given, CAST(o.v AS TINYINT) AS outcome
  FROM (VALUES ('tomorrow_given_today'), ('today_given_tomorrow')) d(direction),
       (VALUES (0), (1)) g(v), (VALUES (0), (1)) o(v)
), c AS (SELECT direction, given, outcome, COUNT(*) AS n FROM pairs GROUP BY ALL)
SELECT g.direction, g.given, g.outcome, CAST(COALESCE(c.n, 0) AS BIGINT) AS n,
  COALESCE(c.n, 0) * 1e0 / NULLIF(SUM(COALESCE(c.n, 0)) OVER (PARTITION BY g.direction, g.given), 0)
    AS proportion
FROM grid g LEFT JOIN c USING (direction, given, outcome)
"""

CLIMATE_CLOUD_COUNTS_SQL = f"""
WITH {_SPLIT}, j AS (
  SELECT t.cloud_9am, t.cloud_3pm, c.climate FROM train t
  LEFT JOIN station_climate c ON t.location = c.location
), l AS (
  SELECT 'cloud_9am' AS variable, cloud_9am AS value, climate FROM j
  UNION ALL SELECT 'cloud_3pm', cloud_3pm, climate FROM j
)
SELECT variable, value, climate, CAST(COUNT(*) AS BIGINT) AS n FROM l
WHERE value IS NOT NULL AND NOT isnan(value) AND climate IS NOT NULL GROUP BY ALL
"""

CLIMATE_DENSITY_SQL = f"""
WITH {_SPLIT}, j AS (
  SELECT t.*, c.climate FROM train t JOIN station_climate c ON t.location = c.location
), l AS (
  UNPIVOT (SELECT climate, {', '.join(CONTINUOUS)} FROM j)
  ON {', '.join(CONTINUOUS)} INTO NAME variable VALUE v
), vals AS (SELECT variable, climate, v FROM l WHERE v IS NOT NULL AND NOT isnan(v)),
stats AS (
  SELECT variable, climate, COUNT(*) AS n, stddev_samp(v) * POW(COUNT(*), -0.2) AS h,
    MIN(v) AS lo, MAX(v) AS hi FROM vals GROUP BY ALL
), curves AS (
  SELECT *, lo - 3 * h AS x0, (hi - lo + 6 * h) / 199 AS step FROM stats WHERE n >= 2 AND h > 0
), grid AS (
  SELECT variable, climate, n, h, CAST(i AS INTEGER) AS point, x0 + i * step AS x
  FROM curves, range(200) r(i)
), counts AS (SELECT variable, climate, v, COUNT(*) AS w FROM vals GROUP BY ALL)
SELECT g.variable, g.climate, g.point, g.x,
  SUM(c.w * EXP(-0.5 * ((g.x - c.v) / g.h) * ((g.x - c.v) / g.h))) / (g.n * g.h * SQRT(2 * PI()))
    AS density
FROM grid g JOIN counts c ON g.variable = c.variable AND g.climate = c.climate
GROUP BY g.variable, g.climate, g.point, g.x, g.n, g.h
"""

CURRENT_OBSERVATIONS_SQL = """
SELECT * FROM weather_obs QUALIFY ROW_NUMBER() OVER (
  PARTITION BY location, obs_date ORDER BY ingested_at DESC NULLS LAST, record_id DESC) = 1
"""
