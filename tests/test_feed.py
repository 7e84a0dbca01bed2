"""Feed parsing against a plain-Python parser, and the streaming ingest across restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest

from conftest import rows
from stratus.compare import diff_rows
from stratus.plans import feed as feed_plan
from stratus.sources import feed
from stratus.sources.csv import MISSING_TOKENS
from stratus.streaming import feed_stream

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _clean(field: str) -> str:
    t = field.strip(" ")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    return t


def _parse(line: str):
    """(reason, values) for one feed line, written directly from the format rules."""
    text = line[:-1] if line.endswith("\r") else line
    if text.strip(" ") == "":
        return "empty", None
    fields = [_clean(f) for f in text.split(",")]
    if len(fields) != 23:
        return "field_count", None
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[0]):
            raise ValueError
        date = dt.date.fromisoformat(fields[0])
    except ValueError:
        return "bad_date", None
    out = [date]
    for name, value in zip(feed.COLUMNS[1:], fields[1:]):
        missing = value in MISSING_TOKENS
        if name in feed.NUMERIC_COLUMNS:
            if not missing and not DECIMAL.fullmatch(value):
                return "bad_number", None
            out.append(None if missing else float(value))
        else:
            out.append(None if missing else value)
    return None, out


def _expected(lines: pd.DataFrame):
    good, bad = {}, set()
    for r in lines.itertuples():
        if r.line_no <= 1:
            continue
        reason, values = _parse(r.line)
        if reason:
            bad.add((r.file_name, r.line_no, r.line, reason))
        else:
            key = (r.file_name, r.line_no)
            if key not in good or r.line < good[key][0]:
                good[key] = (r.line, values)
    return ([(k[0], k[1], *v[1]) for k, v in good.items()], sorted(bad))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_parse_matches_plain_parser(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{path}/obs_feed_lines.parquet")
    want_good, want_bad = _expected(lines.toPandas())
    parsed = feed.parse_lines(feed.distinct_lines(lines))
    assert diff_rows(rows(feed.good_observations(parsed)), want_good) == []
    assert sorted(rows(feed.quarantined(parsed))) == want_bad


def test_edge_lines(spark):
    # Made-up feed lines covering each rule.
    good = "2013-02-28,PearceRAAF,1,2,0.0,NA,,N,3,E,W,4,5,6,7,1000.1,999.9,8,9,10.5,11.5,No,Yes"
    lines = [
        ("f", 1, "Date,Location,..."),
        ("f", 2, good),
        ("f", 3, good + "\r"),
        ("f", 4, good.replace("2013-02-28", "2013-02-30")),
        ("f", 5, good.replace("2013-02-28", "2013-13-01")),
        ("f", 6, ""),
        ("f", 7, good + ",extra"),
        ("f", 8, good.split(",", 5)[0]),
        ("f", 9, good.replace(",1,2,", ", 1 ,\"2\",")),
        ("f", 10, good.replace(",1,2,", ",abc,2,")),
        ("f", 11, good.replace(",PearceRAAF,", ',"PearceRAAF",').replace(",NA,", ",#N/A N/A,")),
        ("f", 12, good + "\r\r"),
        ("f", 2, good),
    ]
    df = spark.createDataFrame(lines, feed.FEED_SCHEMA)
    parsed = feed.parse_lines(feed.distinct_lines(df))
    reasons = {r["line_no"]: r["reason"] for r in feed.quarantined(parsed).collect()}
    assert reasons == {4: "bad_date", 5: "bad_date", 6: "empty", 7: "field_count",
                       8: "field_count", 10: "bad_number"}
    obs = {r["line_no"]: r for r in feed.good_observations(parsed).collect()}
    assert sorted(obs) == [2, 3, 9, 11, 12]
    assert obs[2]["obs_date"] == dt.date(2013, 2, 28)
    assert obs[2]["evaporation"] is None and obs[2]["sunshine"] is None
    assert obs[2]["rain_today"] == "No" and obs[3]["rain_tomorrow"] == "Yes"
    assert obs[9]["min_temp"] == 1.0 and obs[9]["max_temp"] == 2.0
    assert obs[11]["location"] == "PearceRAAF" and obs[11]["evaporation"] is None
    # Only one trailing carriage return is dropped; the text field keeps the other.
    assert obs[12]["rain_tomorrow"] == "Yes\r"


def _write_parts(spark, lines: pd.DataFrame, folder: str, parts: list[slice]) -> None:
    for i, part in enumerate(parts):
        chunk = spark.createDataFrame(lines.iloc[part], feed.FEED_SCHEMA)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_stream_restart_loads_each_line_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/obs_feed_lines.parquet").toPandas()
    lines = lines.sample(frac=1.0, random_state=3).reset_index(drop=True)
    n = len(lines)
    run = tempfile.mkdtemp(prefix="feed-stream-", dir="/tmp")
    source, out, ckpt = f"{run}/in", f"{run}/out", f"{run}/ckpt"
    os.makedirs(source)
    staging = f"{run}/staging"
    _write_parts(spark, lines, staging, [slice(0, n // 3), slice(n // 3, 2 * n // 3),
                                         slice(2 * n // 3, n), slice(0, n // 4)])
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(staging)
                   for f in fs if f.endswith(".parquet"))
    # First run sees two files, the second run (a restart) the rest plus a re-delivery.
    for f in files[:2]:
        os.link(f, f"{source}/{os.path.basename(os.path.dirname(f))}.parquet")
    feed_stream.run_ingest(spark, source, out, ckpt)
    first = feed_stream.observations(spark, out).count()
    for f in files[2:]:
        os.link(f, f"{source}/{os.path.basename(os.path.dirname(f))}.parquet")
    feed_stream.run_ingest(spark, source, out, ckpt)
    got = rows(feed_stream.observations(spark, out))
    want_good, want_bad = _expected(lines)
    assert 0 < first < len(want_good)
    assert diff_rows(got, want_good) == []
    assert sorted(rows(feed_stream.quarantine(spark, out))) == want_bad


def test_observation_ingest_stores_table(spark, data_root):
    df = feed_plan.observation_ingest(spark, f"{data_root}/sf0.001")
    assert df.columns == feed.OBSERVATION_COLUMNS
    keys = [(r["file_name"], r["line_no"]) for r in df.select("file_name", "line_no").collect()]
    assert len(keys) == len(set(keys)) > 0


def _write_station_files(lines: pd.DataFrame, root: str) -> None:
    for name, group in lines.groupby("file_name"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(group.sort_values("line_no").line) + "\n")


def test_csv_files_read_back_as_lines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/obs_feed_lines.parquet").toPandas() \
        .drop_duplicates()
    root = tempfile.mkdtemp(prefix="feed-files-", dir="/tmp")
    _write_station_files(lines, root)
    got = sorted(rows(feed.read_feed_files(spark, root)))
    assert got == sorted(lines[["file_name", "line_no", "line"]].itertuples(index=False,
                                                                             name=None))


def test_stream_from_csv_files(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/obs_feed_lines.parquet").toPandas() \
        .drop_duplicates()
    names = sorted(lines.file_name.unique())
    run = tempfile.mkdtemp(prefix="feed-file-stream-", dir="/tmp")
    root, out, ckpt = f"{run}/in", f"{run}/out", f"{run}/ckpt"
    half = set(names[: len(names) // 2])
    _write_station_files(lines[lines.file_name.isin(half)], root)
    feed_stream.ingest(feed_stream.feed_file_stream(spark, f"{root}/feed/*/*.csv", root), out,
                       ckpt)
    _write_station_files(lines[~lines.file_name.isin(half)], root)
    feed_stream.ingest(feed_stream.feed_file_stream(spark, f"{root}/feed/*/*.csv", root), out,
                       ckpt)
    want_good, want_bad = _expected(lines)
    assert diff_rows(rows(feed_stream.observations(spark, out)), want_good) == []
    assert sorted(rows(feed_stream.quarantine(spark, out))) == want_bad


def test_quarantine_report(spark, data_root):
    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/obs_feed_lines.parquet").toPandas()
    _, bad = _expected(lines)
    want = {}
    for file_name, _, _, reason in bad:
        n, files = want.get(reason, (0, set()))
        want[reason] = (n + 1, files | {file_name})
    # Every other data line is good; only the first line of each key loads.
    rejected = {x[:3] for x in bad}
    good = sorted(set(lines[lines.line_no > 1].itertuples(index=False, name=None)) - rejected)
    later = [b for a, b in zip(good, good[1:]) if a[:2] == b[:2]]
    assert later
    want["key_taken"] = (len(later), {x[0] for x in later})
    got = {r["reason"]: (r["n_lines"], r["n_files"])
           for r in feed_plan.feed_quarantine_report(spark, folder).collect()}
    assert got == {k: (n, len(f)) for k, (n, f) in want.items()}


def test_stream_reads_a_table_of_many_files(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/obs_feed_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/obs_feed_lines.parquet")
    got = feed_stream.feed_stream_ingest(spark, str(tmp_path))
    want = feed_plan.observation_ingest(spark, f"{data_root}/odd")
    assert diff_rows(rows(got), rows(want)) == []
