"""Each station's chance of rain tomorrow by today's rainfall, kept up to date with the raw feed.

A feed line may arrive again, or a better line may take its place later.  The stream therefore
remembers, file by file, which line counts at each line number.  A batch stores only how the
counts of stations and rainfall bins change, what replaced lines take back included, and the
outlook is the sum of all changes.  A batch that is repeated after a failure starts from the same
memory and overwrites what it had stored.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stratus.functions.bins import RAIN_EDGES, bin_label, right_closed_bin
from stratus.functions.values import is_present, yes_no_flag
from stratus.plans.weather import RAIN_CUTOFF_MM
from stratus.session import run_folder, ship_package
from stratus.sources import feed
from stratus.streaming.feed_stream import feed_table_stream

CHANGES = "location STRING, bin_id INT, n BIGINT, n_known BIGINT, n_rain BIGINT"


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """How the new lines of one file (a month of a station) change the counts."""
    counted = json.loads(state.get[0]) if state.exists else {}
    change: Counter = Counter()
    for pdf in batches:
        for number, line, location, bin_id, flag in pdf[["line_no", "line", "location", "bin_id", "flag"]] \
                .astype(object).where(pdf.notna(), None).itertuples(index=False):
            old = counted.get(str(number))
            if old and old[0] <= line:
                continue
            new = [line, location, None if bin_id is None else int(bin_id), None if flag is None else int(flag)]
            for sign, entry in ((1, new), (-1, old)):
                if entry and entry[2] is not None:
                    change[entry[1], entry[2], entry[3]] += sign
            counted[str(number)] = new
    state.update((json.dumps(counted),))
    rows = [(where, bin_id, n, n * (flag is not None), n * (flag == 1))
            for (where, bin_id, flag), n in change.items() if n]
    yield pd.DataFrame(rows, columns=["location", "bin_id", "n", "n_known", "n_rain"])


def follow_feed(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Bring the stored changes up to date with a streaming frame of feed lines, then stop.

    Call again with the same folders when more lines have arrived or after a failure.
    """
    ship_package(lines.sparkSession)
    counts = F.col("rain_tomorrow").isNotNull() & is_present("rainfall") & (F.col("rainfall") < RAIN_CUTOFF_MM)
    good = feed.parse_lines(lines).where("reason is null").select(
        "file_name", "line_no", "line", "location",
        F.when(counts, right_closed_bin("rainfall", RAIN_EDGES)).alias("bin_id"),
        yes_no_flag("rain_tomorrow").alias("flag"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("location", "bin_id").agg(*(F.sum(c).alias(c) for c in ("n", "n_known", "n_rain"))) \
            .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    changes = good.groupBy("file_name").applyInPandasWithState(
        _changes, CHANGES, "counted STRING", "update", GroupStateTimeout.NoTimeout)
    changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def station_outlook(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outlook from all changes stored so far: one row per station and rainfall bin with reports."""
    totals = (spark.read.schema(CHANGES).parquet(out_dir).groupBy("location", "bin_id")
              .agg(*(F.sum(c).alias(c) for c in ("n", "n_known", "n_rain"))).where("n > 0"))
    return totals.select("location", "bin_id", bin_label(F.col("bin_id")).alias("label"), "n", "n_known", "n_rain",
                         F.try_divide("n_rain", "n_known").alias("rain_rate"))


def live_station_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow the feed table to its present end and return the outlook."""
    run = run_folder(spark, "station_outlook")
    follow_feed(feed_table_stream(spark, base_dir), f"{run}/changes", f"{run}/checkpoint")
    return station_outlook(spark, f"{run}/changes")
