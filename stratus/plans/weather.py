"""Analyses of the daily weather reports: preparation, profiles, distributions.

Every function takes ``(spark, base_dir)``, reads the tables stored under
``base_dir`` and returns a DataFrame.  The shared preparation follows the
study's order: rows without a next-day label are dropped first (any string
counts as a label), the Yes/No flags are encoded after that drop, the
labelled rows are split 80/20 by a seeded hash, and the 188 mm rainfall
cutoff applies to training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.bins import RAIN_EDGES, bin_label, bin_table, right_closed_bin
from stratus.functions.values import is_present, nan_to_null, yes_no_flag
from stratus.operators import density, profile
from stratus.operators.enrich import attach_climate
from stratus.operators.split import exact_split
from stratus.plans.feed import observation_ingest
from stratus.session import run_folder
from stratus.sources.tables import CLIMATE, WEATHER, as_stored, read_table, stored, write_table

# The 16 measurement columns of a weather report, in table order.
MEASUREMENTS = ["min_temp", "max_temp", "rainfall", "evaporation", "sunshine",
                "wind_gust_speed", "wind_speed_9am", "wind_speed_3pm", "humidity_9am",
                "humidity_3pm", "pressure_9am", "pressure_3pm", "cloud_9am", "cloud_3pm",
                "temp_9am", "temp_3pm"]
CLOUD = ["cloud_9am", "cloud_3pm"]
CONTINUOUS = [c for c in MEASUREMENTS if c not in CLOUD]

TARGET = "rain_tomorrow"
SPLIT_SEED = 1
TEST_FRACTION = 0.2
RAIN_CUTOFF_MM = 188.0


# ---------------------------------------------------------------- preparation

def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WEATHER)


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports that carry a next-day label (any string, odd spellings included)."""
    return observations(spark, base_dir).where(F.col(TARGET).isNotNull())


def with_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reports with a ``split`` column: exact seeded 80/20 on record_id."""
    return exact_split(labelled(spark, base_dir), "record_id", SPLIT_SEED, TEST_FRACTION)


def training(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_split(spark, base_dir).where(F.col("split") == "train").drop("split")


def trimmed(df: DataFrame, cutoff: float = RAIN_CUTOFF_MM) -> DataFrame:
    """Rows whose rainfall is a number below the cutoff; NULL and NaN are dropped."""
    return df.where(is_present("rainfall") & (F.col("rainfall") < F.lit(cutoff)))


def with_climate(spark: SparkSession, base_dir: str, df: DataFrame) -> DataFrame:
    return attach_climate(df, read_table(spark, base_dir, CLIMATE))


# ---------------------------------------------------------------- flagship

def rain_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the chance of rain tomorrow changes with today's rainfall.

    Per right-closed rainfall bin of the trimmed training reports: rows, share
    of all kept rows, rainy next days and the next-day rain rate.  All six bins
    appear, empty ones with n = 0.
    """
    kept = trimmed(training(spark, base_dir))
    per_bin = (kept.select(right_closed_bin("rainfall", RAIN_EDGES).alias("bin_id"),
                           yes_no_flag(TARGET).alias("y"))
               .groupBy("bin_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("y") == 1).alias("n_rain"),
                    F.count("y").alias("n_flagged")))
    bins = F.broadcast(bin_table(spark).select("bin_id", "label"))
    out = bins.join(per_bin, "bin_id", "left").select(
        "bin_id", "label",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("n_rain"), F.lit(0)).cast("bigint").alias("n_rain"),
        F.col("n_flagged"))
    # Six aggregated rows: the total is a window over all of them.
    total = F.sum("n").over(Window.rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing))
    return out.withColumn("total", total) \
        .select("bin_id", "label", "n",
                F.try_divide(F.col("n").cast("double"), F.col("total")).alias("share"),
                "n_rain",
                F.try_divide(F.col("n_rain").cast("double"), F.col("n_flagged")).alias("rain_rate")) \
        .orderBy("bin_id")


# ---------------------------------------------------------------- preparation steps

def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split assignment of every labelled report, stored as a table."""
    split = with_split(spark, base_dir).select("record_id", "split")
    return stored(spark, split, run_folder(spark, "train_test_split"))


def encode_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yes/No rain flags of labelled reports as 0/1; other spellings become NULL."""
    return labelled(spark, base_dir).select(
        "record_id", yes_no_flag("rain_today").alias("rain_today"),
        yes_no_flag(TARGET).alias("rain_tomorrow"))


def cut_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right-closed rainfall bin and its ordered label for every training report."""
    b = right_closed_bin("rainfall", RAIN_EDGES)
    return training(spark, base_dir).select("record_id", "rainfall", b.alias("bin_id"),
                                            bin_label(b).alias("label"))


def training_rows_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared training table: flags encoded, climate attached, trimmed, binned."""
    kept = with_climate(spark, base_dir, trimmed(training(spark, base_dir)))
    cols = [c for c in observations(spark, base_dir).columns if c != "ingested_at"]
    b = right_closed_bin("rainfall", RAIN_EDGES)
    out = kept.select(
        *[yes_no_flag(c).alias(c) if c in ("rain_today", TARGET) else F.col(c) for c in cols],
        "climate", b.alias("bin_id"), bin_label(b).alias("label"))
    return stored(spark, out, run_folder(spark, "training_rows"))


def climate_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled report with its climate group, stored as a table."""
    rows = labelled(spark, base_dir).select("record_id", "obs_date", "location")
    out = with_climate(spark, base_dir, rows).select("record_id", "obs_date", "location",
                                                      "climate")
    return stored(spark, out, run_folder(spark, "climate_enrichment"))


def latest_reports(obs: DataFrame, *columns: str) -> DataFrame:
    """The latest report of every station and day, with all or some of its columns."""
    return obs.groupBy("location", "obs_date").agg(F.max_by(
        F.struct(*(columns or obs.columns)), F.struct("ingested_at", "record_id")).alias("report")) \
        .select("report.*")


def current_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest report of every station and day, whole as stored.

    Stations send old days again, sometimes corrected.  The superseded reports are stored
    next to the result, each with the record_id that replaced it.
    """
    folder = run_folder(spark, "current_observations")
    obs = observations(spark, base_dir)
    day = Window.partitionBy("location", "obs_date").orderBy(F.desc("ingested_at"),
                                                             F.desc("record_id"))
    ranked = obs.select("location", "obs_date", "ingested_at", "record_id").select(
        "record_id", F.first("record_id").over(day).alias("replaced_by"),
        F.row_number().over(day).alias("_rank"))
    write_table(ranked.where("_rank > 1").drop("_rank"), f"{folder}/superseded")
    return stored(spark, latest_reports(obs), f"{folder}/current")


def weather_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw feed lines to the next-day rain rate per climate and rainfall bin.

    Loads the feed (bad lines go to quarantine), drops unlabelled reports, splits off the test
    reports, trims rainfall and attaches the climate.  Each climate has all six bins.
    """
    reports = observation_ingest(spark, base_dir).where(F.col(TARGET).isNotNull()) \
        .withColumn("_line", F.concat_ws(":", "file_name", F.col("line_no").cast("string")))
    train = exact_split(reports, "_line", SPLIT_SEED, TEST_FRACTION).where("split = 'train'")
    kept = with_climate(spark, base_dir, trimmed(train)).select(
        "climate", right_closed_bin("rainfall", RAIN_EDGES).alias("bin_id"),
        yes_no_flag(TARGET).alias("y"))
    bins = []
    for i in range(len(RAIN_EDGES) - 1):
        here = F.col("bin_id") == i
        bins.append(F.struct(
            F.lit(i).alias("bin_id"), bin_label(F.lit(i)).alias("label"),
            F.count_if(here).alias("n"), F.count_if(here & (F.col("y") == 1)).alias("n_rain"),
            F.count(F.when(here, F.col("y"))).alias("n_flagged")))
    per_climate = kept.groupBy("climate").agg(F.count("bin_id").alias("total"),
                                              F.array(*bins).alias("bins"))
    return per_climate.select("climate", "total", F.inline("bins")).select(
        "climate", "bin_id", "label", "n", F.try_divide("n", "total").alias("share"), "n_rain",
        F.try_divide("n_rain", "n_flagged").alias("rain_rate"))


# ---------------------------------------------------------------- profiles

def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports repeating an earlier report in every column but record_id; nothing removed."""
    return profile.duplicate_summary(observations(spark, base_dir), "record_id")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group of fully repeated reports: smallest record_id, size and all ids."""
    return profile.duplicate_listing(observations(spark, base_dir), "record_id")


DESCRIBE_PERCENTILES = [0.25, 0.5, 0.75]


def describe_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of every column but ingested_at: statistics for numbers, top value for text."""
    obs = observations(spark, base_dir)
    cols = [c for c in obs.columns if c != "ingested_at"]
    numeric = profile.numeric_columns(obs.select(*cols))
    text = [c for c in cols if c not in numeric]
    nums = profile.numeric_summary(obs, {c: F.col(c) for c in numeric}, DESCRIBE_PERCENTILES,
                                   ["p25", "p50", "p75"], label="column",
                                   unbounded=("record_id",))
    texts = profile.text_summary(obs.withColumn("obs_date", F.date_format("obs_date",
                                                                          "yyyy-MM-dd")), text)
    null_long, null_str, null_dbl = (F.lit(None).cast(t) for t in ("bigint", "string", "double"))
    a = nums.select("column", F.col("n").cast("bigint").alias("count"), null_long.alias("unique"),
                    null_str.alias("top"), null_long.alias("freq"), "mean", "std", "min", "p25",
                    "p50", "p75", "max")
    b = texts.select("column", "count", "unique", "top", "freq",
                     *[null_dbl.alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75",
                                                   "max")])
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return a.unionByName(b).withColumn("_o", order[F.col("column")]).orderBy("_o").drop("_o")


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: position, type, present and missing values (NaN counts as missing)."""
    return profile.missing_profile(as_stored(spark, base_dir, WEATHER))


def cloud_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cloud-cover value frequencies among labelled reports, missing as its own group."""
    return profile.value_counts(labelled(spark, base_dir), CLOUD, missing_group=True) \
        .select("variable", "value", F.col("n").cast("bigint").alias("n"),
                F.col("rank").cast("int").alias("rank"))


def select_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 64-bit numeric measurement columns once the rain flags are encoded."""
    obs = as_stored(spark, base_dir, WEATHER)
    encoded = obs.select(*[yes_no_flag(c).alias(c) if c in ("rain_today", TARGET) else F.col(c)
                           for c in obs.columns])
    names = profile.numeric_columns(encoded, exclude=("record_id",))
    rows = [(i, c, len(names)) for i, c in enumerate(names, start=1)]
    return spark.createDataFrame(rows, "position INT, column STRING, n_columns INT")


TAIL_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
TAIL_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99"]


def numeric_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tail-percentile summary of each measurement over labelled reports."""
    df = labelled(spark, base_dir)
    return profile.numeric_summary(df, {c: F.col(c) for c in MEASUREMENTS}, TAIL_PERCENTILES,
                                   TAIL_NAMES).withColumn("n", F.col("n").cast("bigint"))


TRIM_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 0.9999]
TRIM_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99", "p99_9", "p99_99"]


def rainfall_trim_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rainfall summary of training reports before and after the 188 mm cutoff."""
    rain = nan_to_null(F.col("rainfall"))
    stages = {"before": rain, "after": F.when(rain < F.lit(RAIN_CUTOFF_MM), rain)}
    return profile.numeric_summary(training(spark, base_dir), stages, TRIM_PERCENTILES,
                                   TRIM_NAMES, label="stage") \
        .withColumn("n", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- distributions

def rain_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-normalized contingency of rain today and rain tomorrow, both directions."""
    flags = training(spark, base_dir).select(yes_no_flag("rain_today").alias("t"),
                                             yes_no_flag(TARGET).alias("m")) \
        .where(F.col("t").isNotNull() & F.col("m").isNotNull())
    return density.crosstab_both_ways(flags, "t", "m", "tomorrow_given_today",
                                      "today_given_tomorrow")


def _per_station_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(location, variable, value, n) counts of the present values of ``columns``.

    Reports are counted per station before the climate lookup, so the join
    sees a few rows per station and value even if the lookup is too large to
    broadcast and one station sends a large share of all reports.
    """
    long = rows.select("location", *columns).unpivot(["location"], columns, "variable", "value")
    return (long.where(is_present("value"))
            .groupBy("location", "variable", "value").agg(F.count(F.lit(1)).alias("n")))


def climate_cloud_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training reports per cloud value and climate group, morning and afternoon."""
    counts = _per_station_counts(training(spark, base_dir), CLOUD)
    return (with_climate(spark, base_dir, counts)
            .where(F.col("climate").isNotNull())
            .groupBy("variable", "value", "climate")
            .agg(F.sum("n").cast("bigint").alias("n")))


def climate_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact Gaussian density curve of each continuous measurement per climate group."""
    counts = _per_station_counts(training(spark, base_dir), CONTINUOUS)
    weighted = with_climate(spark, base_dir, counts).where(F.col("climate").isNotNull()) \
        .select("variable", "climate", F.col("value").alias("v"), "n")
    return density.grouped_kde(weighted, ["variable", "climate"], "v", weight="n")


def binned_climate_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density curves from values pre-binned at a fraction of the bandwidth.

    Meant for continuous, high-volume values: each report is binned where it
    is read (the climate lookup is a map-side join), so no per-value table is
    built.
    """
    rows = with_climate(spark, base_dir, training(spark, base_dir))
    values = (rows.select("climate", *CONTINUOUS)
              .unpivot(["climate"], CONTINUOUS, "variable", "v")
              .where(F.col("climate").isNotNull() & is_present("v")))
    return density.grouped_kde(values, ["variable", "climate"], "v", binned=True)


def approx_station_rainfall_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rainfall percentiles per station as stored, over all reports."""
    rain = observations(spark, base_dir).where(is_present("rainfall"))
    pct = F.percentile_approx("rainfall", TAIL_PERCENTILES, APPROX_ACCURACY)
    return rain.groupBy("location").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p")).select(
        "location", "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(TAIL_NAMES)])


# Sketch accuracy of the approximate percentiles: rank error at most n / 2000.
APPROX_ACCURACY = 2000
