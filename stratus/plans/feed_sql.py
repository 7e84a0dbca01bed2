"""Reference SQL (DuckDB dialect) stating what the feed ingest loads.

The view ``obs_feed_lines`` holds the raw lines.  Fields are split on commas,
trimmed of spaces and unquoted once; a good line has 23 fields, a real
yyyy-mm-dd date and a decimal number or missing token in each numeric field.
One row per (file_name, line_no) with a good line, the smaller line text
winning if a key holds two.
"""

from stratus.sources.csv import MISSING_TOKENS
from stratus.sources.feed import COLUMNS, NUMERIC_COLUMNS

_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _observation_ingest() -> str:
    tokens = _tokens()
    checks = " AND ".join(
        f"(f[{COLUMNS.index(c) + 1}] IN ({tokens}) OR "
        f"regexp_full_match(f[{COLUMNS.index(c) + 1}], '{_DECIMAL}'))"
        for c in NUMERIC_COLUMNS)
    typed = []
    for i, c in enumerate(COLUMNS, start=1):
        if c == "obs_date":
            typed.append(f"CAST(f[{i}] AS DATE) AS {c}")
        elif c in NUMERIC_COLUMNS:
            typed.append(f"CASE WHEN f[{i}] IN ({tokens}) THEN NULL "
                         f"ELSE CAST(f[{i}] AS DOUBLE) END AS {c}")
        else:
            typed.append(f"CASE WHEN f[{i}] IN ({tokens}) THEN NULL ELSE f[{i}] END AS {c}")
    clean = ("CASE WHEN length(trim(x, ' ')) >= 2 AND starts_with(trim(x, ' '), '\"') "
             "AND ends_with(trim(x, ' '), '\"') "
             "THEN substr(trim(x, ' '), 2, length(trim(x, ' ')) - 2) ELSE trim(x, ' ') END")
    return f"""
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM obs_feed_lines WHERE line_no > 1
), t AS (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                 ELSE line END AS txt
  FROM l
), p AS (
  SELECT *, list_transform(string_split(txt, ','), lambda x: {clean}) AS f FROM t
), good AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY file_name, line_no ORDER BY line) AS rn FROM p
  WHERE trim(txt, ' ') <> '' AND len(f) = 23
    AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
    AND {checks}
)
SELECT file_name, line_no, {", ".join(typed)} FROM good WHERE rn = 1
"""


OBSERVATION_INGEST_SQL = _observation_ingest()
FEED_STREAM_INGEST_SQL = OBSERVATION_INGEST_SQL

LIVE_STATION_OUTLOOK_SQL = f"""
WITH loaded AS ({OBSERVATION_INGEST_SQL}), binned AS (
  SELECT location, CAST(CASE WHEN rainfall <= 0 THEN 0 WHEN rainfall <= 1 THEN 1 WHEN rainfall <= 5 THEN 2
      WHEN rainfall <= 10 THEN 3 WHEN rainfall <= 25 THEN 4 ELSE 5 END AS INT) AS bin_id,
    CASE rain_tomorrow WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS flag
  FROM loaded WHERE rain_tomorrow IS NOT NULL AND rainfall < 188)
SELECT location, bin_id, ['(-inf, 0.0]', '(0.0, 1.0]', '(1.0, 5.0]', '(5.0, 10.0]', '(10.0, 25.0]',
    '(25.0, 188.0]'][bin_id + 1] AS label,
  COUNT(*) AS n, COUNT(flag) AS n_known, COUNT(*) FILTER (flag = 1) AS n_rain, AVG(flag) AS rain_rate
FROM binned GROUP BY location, bin_id
"""
