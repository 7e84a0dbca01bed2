"""Loading the raw station feed: typed observations plus a quarantine of bad lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import run_folder
from stratus.sources import feed
from stratus.sources.tables import FEED, read_table, stored, write_table


def load_feed(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse feed lines, store observations and quarantine under ``out_dir``.

    Returns the stored observation table; the quarantine (file_name, line_no,
    line, reason) is written next to it.  A file delivered twice loads once.
    """
    # Both tables come from the same parsed lines: parse once, write twice.
    parsed = feed.settle_keys(feed.parse_lines(feed.distinct_lines(lines))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(feed.quarantined(parsed), f"{out_dir}/quarantine")
        return stored(spark, feed.good_observations(parsed), f"{out_dir}/observations")
    finally:
        parsed.unpersist()


def observation_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the raw CSV feed lines into typed daily observations, quarantining bad lines."""
    return load_feed(spark, read_table(spark, base_dir, FEED),
                     run_folder(spark, "observation_ingest"))


def feed_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why feed lines were rejected: distinct bad lines and files per reason."""
    bad = feed.quarantined(feed.settle_keys(feed.parse_lines(feed.distinct_lines(
        read_table(spark, base_dir, FEED)))))
    return (bad.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("file_name").alias("n_files"))
            .orderBy("reason"))
