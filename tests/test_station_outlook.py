"""The live outlook after every stop, against one computation over all lines seen so far."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

from conftest import rows
from stratus.compare import diff_rows
from stratus.plans.feed_sql import LIVE_STATION_OUTLOOK_SQL
from stratus.sources import feed
from stratus.streaming.feed_stream import feed_stream
from stratus.streaming.station_outlook import follow_feed, live_station_outlook, station_outlook


def _outlook(obs_feed_lines: pd.DataFrame) -> list[tuple]:
    con = duckdb.connect()
    con.register("obs_feed_lines", obs_feed_lines)
    return con.execute(LIVE_STATION_OUTLOOK_SQL).fetchall()


def test_outlook_follows_the_feed_across_restarts(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/obs_feed_lines.parquet").toPandas().sample(frac=1.0, random_state=1)
    # Made-up rivals for the same line numbers: other rainfall and labels, before and after the original.
    rivals = lines[lines.line_no > 1].head(60).copy()
    rivals["line"] = [",".join([*f[:4], str(i % 40), *f[5:-1], "Yes"]) for i, f in
                      enumerate(rivals.line.str.rstrip("\r").str.split(","))]
    half = len(lines) // 2
    parts = [pd.concat([lines[:half], rivals[30:]]), lines[half - 50:], pd.concat([rivals, lines[:200]])]
    source = tmp_path / "in"
    source.mkdir()
    seen = []
    for i, part in enumerate(parts):
        spark.createDataFrame(part, feed.FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        file, = (f for f in os.listdir(tmp_path / f"part{i}") if f.endswith(".parquet"))
        os.link(tmp_path / f"part{i}" / file, source / f"{i}.parquet")
        seen.append(part)
        follow_feed(feed_stream(spark, str(source)), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        got = rows(station_outlook(spark, str(tmp_path / "out")))
        assert diff_rows(got, _outlook(pd.concat(seen))) == [] and len(got) > 20


def test_outlook_of_the_whole_table(spark, data_root):
    table = f"{data_root}/odd"
    want = _outlook(spark.read.parquet(f"{table}/obs_feed_lines.parquet").toPandas())
    assert diff_rows(rows(live_station_outlook(spark, table)), want) == []
