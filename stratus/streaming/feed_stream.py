"""Incremental ingest of the raw station feed with Structured Streaming.

Lines arrive as Parquet files in any order and batch size.  Each micro-batch is parsed with the
same expressions as the batch load and written by one ``foreachBatch`` sink under its batch id
with overwrite, so a batch replayed after a failure replaces its own partial output instead of
adding to it.  The query keeps no state.

The stored good lines form an append-only log in which a line delivered again stands again.
``observations`` resolves it with the batch rule (one row per (file_name, line_no), the smallest
good line if a key ever held two), so at any point the result equals the batch parse of the lines
seen so far.  The checkpoint (offsets) lives in the folder the caller names, which must be shared
by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import run_folder
from stratus.sources import feed
from stratus.sources.tables import FEED


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1,
                file_pattern: str | None = None) -> DataFrame:
    """A streaming frame of feed lines read from the Parquet files in folder ``source``.

    ``file_pattern`` (a glob on file names) restricts which files count as feed files.
    """
    reader = spark.readStream.schema(feed.FEED_SCHEMA).option(
        "maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def feed_file_stream(spark: SparkSession, files_glob: str, root: str,
                     max_files_per_trigger: int = 100) -> DataFrame:
    """A streaming frame of feed lines from raw station CSV files.

    ``files_glob`` names the files (for example ``<root>/feed/*/*.csv``); each
    file is read whole and split into numbered lines, ``file_name`` relative
    to ``root``.
    """
    files = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
             .text(files_glob, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path")))
    return feed.lines_from_files(files, root)


def _writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["file_name", "line_no", "line"]).persist()
        try:
            good = rows.where(F.col("reason").isNull()).select("line", *feed.OBSERVATION_COLUMNS)
            bad = rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                                 "reason")
            good.write.mode("overwrite").parquet(f"{out_dir}/observations/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            rows.unpersist()
    return write


def run_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
               max_files_per_trigger: int = 1000, file_pattern: str | None = None) -> None:
    """Process every line available in the Parquet files under ``source`` and stop.

    Call again with the same ``out_dir`` and ``checkpoint`` after new files
    arrive, or after a failure: only unprocessed files are read and no line
    is lost or loaded twice.
    """
    ingest(feed_stream(spark, source, max_files_per_trigger, file_pattern), out_dir, checkpoint)


def ingest(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run the ingest over a streaming frame of feed lines until no input is left.

    The query keeps no state: every batch is appended, and lines that arrive
    again are resolved by their key when the tables are read.
    """
    query = (feed.parse_lines(lines)
             .writeStream.foreachBatch(_writer(out_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The observation table loaded so far: one row per (file_name, line_no)."""
    log = spark.read.schema(_observation_schema(spark)).parquet(f"{out_dir}/observations")
    return feed.good_observations(log.withColumn("reason", F.lit(None).cast("string")))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct lines that did not load so far, with their reasons."""
    bad = spark.read.schema("file_name STRING, line_no BIGINT, line STRING, reason STRING") \
        .parquet(f"{out_dir}/quarantine").select("file_name", "line_no", "line", "reason")
    good = (spark.read.schema(_observation_schema(spark)).parquet(f"{out_dir}/observations")
            .select("file_name", "line_no", "line", F.lit(None).cast("string").alias("reason")))
    return bad.distinct().unionByName(feed.quarantined(feed.settle_keys(good.distinct())))


def _observation_schema(spark: SparkSession):
    empty = spark.createDataFrame([], feed.FEED_SCHEMA)
    return feed.parse_lines(empty).select("line", *feed.OBSERVATION_COLUMNS).schema


def feed_table_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The stored feed table as a streaming frame."""
    table = f"{base_dir.rstrip('/')}/{FEED}.parquet"
    files = spark.read.schema(feed.FEED_SCHEMA).parquet(table).inputFiles()
    if [x.rsplit("/", 1)[-1] for x in files] == [f"{FEED}.parquet"]:
        # A stream cannot start from a single file, only from the folder that holds it.
        return feed_stream(spark, base_dir, max_files_per_trigger, f"{FEED}.parquet")
    return feed_stream(spark, table, max_files_per_trigger)


def feed_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the feed table as a stream into a fresh output folder; return the loaded rows."""
    run = run_folder(spark, "feed_stream_ingest")
    ingest(feed_table_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    return observations(spark, f"{run}/out")
