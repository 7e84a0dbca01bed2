"""Parsing the raw CSV station feed into typed daily observations.

Each feed line is one row of ``obs_feed_lines`` (file_name, line_no, line);
line 1 of every file is the header and is skipped.  Parsing is a projection
of built-in expressions (no Python per row): drop one trailing carriage
return, split on commas, trim spaces around each field and remove one pair
of enclosing double quotes.  A good line has exactly 23 fields, a real
yyyy-mm-dd date and only decimal numbers or missing-value tokens in the
numeric fields; any other line is quarantined with a reason.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.sources.csv import MISSING_TOKENS

# Header fields of a station file, in order, and the column each one loads into.
FEED_FIELDS = [
    ("Date", "obs_date"), ("Location", "location"), ("MinTemp", "min_temp"),
    ("MaxTemp", "max_temp"), ("Rainfall", "rainfall"), ("Evaporation", "evaporation"),
    ("Sunshine", "sunshine"), ("WindGustDir", "wind_gust_dir"),
    ("WindGustSpeed", "wind_gust_speed"), ("WindDir9am", "wind_dir_9am"),
    ("WindDir3pm", "wind_dir_3pm"), ("WindSpeed9am", "wind_speed_9am"),
    ("WindSpeed3pm", "wind_speed_3pm"), ("Humidity9am", "humidity_9am"),
    ("Humidity3pm", "humidity_3pm"), ("Pressure9am", "pressure_9am"),
    ("Pressure3pm", "pressure_3pm"), ("Cloud9am", "cloud_9am"), ("Cloud3pm", "cloud_3pm"),
    ("Temp9am", "temp_9am"), ("Temp3pm", "temp_3pm"), ("RainToday", "rain_today"),
    ("RainTomorrow", "rain_tomorrow"),
]
COLUMNS = [c for _, c in FEED_FIELDS]
TEXT_COLUMNS = ["location", "wind_gust_dir", "wind_dir_9am", "wind_dir_3pm", "rain_today",
                "rain_tomorrow"]
NUMERIC_COLUMNS = [c for c in COLUMNS if c not in TEXT_COLUMNS and c != "obs_date"]
N_FIELDS = len(FEED_FIELDS)

FEED_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
OBSERVATION_COLUMNS = ["file_name", "line_no"] + COLUMNS

DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Why a line was not loaded.
EMPTY = "empty"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"


def _clean_field(x: Column) -> Column:
    """A field with spaces trimmed, then one pair of enclosing double quotes removed."""
    t = F.trim(x)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def _missing(f: Column) -> Column:
    return f.isin(*MISSING_TOKENS)


def _field_pattern(content: str) -> str:
    """A raw field whose cleaned value matches ``content`` exactly."""
    return f'[ ]*(?:"(?:{content})"|(?:{content}))[ ]*'


def good_line_pattern() -> str:
    """One regular expression for a good line: 23 fields, a yyyy-mm-dd shaped date,
    and a decimal number or missing token in every numeric field."""
    tokens = "|".join(r"\Q" + t + r"\E" for t in MISSING_TOKENS if t)
    number = _field_pattern(f"{DECIMAL[1:-1]}|{tokens}|")
    date = _field_pattern(ISO_DATE[1:-1])
    parts = []
    for c in COLUMNS:
        if c == "obs_date":
            parts.append(date)
        elif c in NUMERIC_COLUMNS:
            parts.append(number)
        else:
            parts.append("[^,]*")
    return "^" + ",".join(parts) + "$"


GOOD_LINE = good_line_pattern()


def _reason(text: Column) -> Column:
    """Why a line (carriage return already dropped) is bad; NULL for a good line.

    Every test reads the line itself once, so the expression stays cheap
    wherever the optimizer places it.
    """
    first = _clean_field(F.regexp_extract(text, "^([^,]*)", 1))
    real_date = first.rlike(ISO_DATE) & F.try_to_date(first, "yyyy-MM-dd").isNotNull()
    return (F.when(F.trim(text) == "", F.lit(EMPTY))
            .when(F.size(F.split(text, ",", -1)) != N_FIELDS, F.lit(FIELD_COUNT))
            .when(~F.coalesce(real_date, F.lit(False)), F.lit(BAD_DATE))
            .when(~text.rlike(GOOD_LINE), F.lit(BAD_NUMBER)))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Every non-header line with its parsed fields and ``reason`` (NULL when good).

    Output: file_name, line_no, line, reason, then the 23 typed columns (NULL
    on bad lines).  The fields are cleaned once, as one array.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    staged = (feed.where(F.col("line_no") > 1)
              .withColumn("_text", text)
              .withColumn("reason", _reason(F.col("_text")))
              .withColumn("_fields", F.transform(F.split("_text", ",", -1), _clean_field)))
    fields = F.col("_fields")

    def f(name: str) -> Column:
        return F.get(fields, COLUMNS.index(name))

    good = F.col("reason").isNull()
    typed = []
    for c in COLUMNS:
        if c == "obs_date":
            v = F.try_to_date(f(c), "yyyy-MM-dd")
        elif c in NUMERIC_COLUMNS:
            v = F.when(~_missing(f(c)), f(c)).cast("double")
        else:
            v = F.when(~_missing(f(c)), f(c))
        typed.append(F.when(good, v).alias(c))
    return staged.select("file_name", "line_no", "line", "reason", *typed)


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _bare_path(path: str) -> str:
    """A path without scheme and authority: 'file:/a/b' and 'file:///a/b' give '/a/b'."""
    return re.sub(_SCHEME, "", path).rstrip("/")


def lines_from_files(files: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, line) rows from whole-file text rows (``value``, ``path``).

    ``file_name`` is the path relative to ``root``; lines are split on line
    feeds only, so a carriage return stays at the end of its line, and the
    empty piece after a final line feed is not a line.  Each station file is
    one month of one station, so a whole file per row stays small.
    """
    prefix = _bare_path(root) + "/"
    path = F.regexp_replace(F.col("path"), _SCHEME, "")
    rel = F.when(path.startswith(prefix),
                 F.substring(path, F.lit(len(prefix) + 1), F.lit(1 << 30))).otherwise(path)
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)) \
        .otherwise(text)
    return (files.select(rel.alias("file_name"),
                         F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def read_feed_files(spark, folder: str) -> DataFrame:
    """Feed lines of every ``*.csv`` file below ``folder``, numbered from 1 per file."""
    files = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .text(folder, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path")))
    return lines_from_files(files, folder)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with exact re-deliveries collapsed (map-side, so hot copies stay cheap)."""
    return feed.select("file_name", "line_no", "line").distinct()


KEY_TAKEN = "key_taken"


def settle_keys(parsed: DataFrame) -> DataFrame:
    """Give a reason to good lines whose (file_name, line_no) another good line loads.

    The first line by its bytes loads, so the result never depends on order.
    """
    w = Window.partitionBy("file_name", "line_no", F.col("reason").isNull()).orderBy("line")
    later = F.col("reason").isNull() & (F.row_number().over(w) > 1)
    return parsed.withColumn("reason", F.when(later, KEY_TAKEN).otherwise(F.col("reason")))


def good_observations(parsed: DataFrame) -> DataFrame:
    """One typed row per (file_name, line_no) holding a good line.

    Expects lines already collapsed by ``distinct_lines``, so each key holds
    only its distinct variants.  If one key holds two different good lines,
    the smaller line text wins, so the result never depends on order.
    """
    w = Window.partitionBy("file_name", "line_no").orderBy("line")
    return (parsed.where(F.col("reason").isNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(*OBSERVATION_COLUMNS))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Bad lines (of ``distinct_lines``) with file_name, line_no, line and reason."""
    return parsed.where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "line", "reason")
