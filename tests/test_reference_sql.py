"""Each analysis with a reference SQL statement returns what DuckDB returns."""

from __future__ import annotations

import os

import pytest

from conftest import duck, rows
from stratus.compare import diff_rows
from stratus.plans import (fares, fares_sql, feed, feed_sql, models, station_days,
                           station_days_sql, station_matching, station_matching_sql, stations,
                           stations_sql, trip_groups, trip_groups_sql, weather, weather_sql)
from stratus.streaming import feed_stream


def _pairs():
    out = []
    for modules, sql_module in (((weather,), weather_sql), ((stations,), stations_sql),
                                ((station_matching,), station_matching_sql),
                                ((station_days,), station_days_sql),
                                ((trip_groups,), trip_groups_sql),
                                ((fares, models), fares_sql),
                                ((feed, feed_stream), feed_sql)):
        for name in dir(sql_module):
            if name.endswith("_SQL") and name.isupper():
                query = name[:-4].lower()
                fn = next((getattr(m, query) for m in modules if hasattr(m, query)), None)
                if fn is not None and fn.__module__ in {m.__name__ for m in modules}:
                    out.append((query, fn, getattr(sql_module, name)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb(spark, data_root, folder, name, fn, sql):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = fn(spark, path)
    cur = duck(path).execute(sql)
    want = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    assert diff_rows(rows(df), want) == []
