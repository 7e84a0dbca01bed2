"""Reports seen together with others of their station: history, gaps, climate, and the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.values import is_present, nan_to_null, yes_no_flag
from stratus.plans.feed import observation_ingest
from stratus.plans.weather import MEASUREMENTS, latest_reports, observations, with_climate, with_split
from stratus.session import run_folder
from stratus.sources.tables import CLIMATE, read_table, stored, write_table

LEAST_FOR_MEDIAN = 30
#: Columns that a feed line and a loaded report share besides station and day.
COMPARED = ["min_temp", "max_temp", "rainfall", "evaporation", "sunshine", "wind_gust_dir",
            "wind_gust_speed", "wind_dir_9am", "wind_dir_3pm", "wind_speed_9am", "wind_speed_3pm",
            "humidity_9am", "humidity_3pm", "pressure_9am", "pressure_3pm", "cloud_9am", "cloud_3pm",
            "temp_9am", "temp_3pm", "rain_today", "rain_tomorrow"]


def rain_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the days before tell about each station-day: rain, dry spell and change of pressure.

    Uses the latest report of each station and day.  Days are calendar days, so a missing day is
    never replaced by an older one.  Stores the result next to a report of how often it rains by
    whether it rained the day before.
    """
    days = latest_reports(observations(spark, base_dir), "record_id", "location", "obs_date", "rain_today",
                          "rainfall", "pressure_3pm").withColumns({
        "_day": F.unix_date("obs_date"), "_rain": yes_no_flag("rain_today"),
        "_mm": nan_to_null("rainfall"), "_hpa": nan_to_null("pressure_3pm")})
    # A station has one row a day here, so a window never holds more than the days on record.
    station = Window.partitionBy("location").orderBy("_day")
    day_before, week_before = station.rangeBetween(-1, -1), station.rangeBetween(-7, -1)
    rainy = F.max(F.when(F.col("_rain") == 1, F.col("_day"))).over(
        station.rowsBetween(Window.unboundedPreceding, -1))
    history = days.select(
        "record_id", "location", "obs_date", F.max("_rain").over(day_before).alias("rain_yesterday"),
        F.sum("_mm").over(week_before).alias("rain_7d"),
        F.count("_mm").over(week_before).cast("int").alias("days_7d"),
        (F.col("_day") - rainy).alias("days_since_rain"),
        (F.col("_hpa") - F.max("_hpa").over(day_before)).alias("pressure_change"), "_rain")
    folder = run_folder(spark, "rain_history")
    history = stored(spark, history, f"{folder}/days")
    write_table(history.where("_rain is not null").groupBy("rain_yesterday")
                .agg(F.count("*").alias("n"), F.avg("_rain").alias("rainy_share")), f"{folder}/persistence")
    return history.drop("_rain")


def _medians(counts: DataFrame, *keys: str, least: int = LEAST_FOR_MEDIAN) -> DataFrame:
    """One row per group with the median of each measurement that has enough values there."""
    each = (counts.groupBy(*keys, "variable", "value").agg(F.sum("n").alias("n"))
            .groupBy(*keys, "variable").agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("median"),
                                            F.sum("n").alias("total")).where(F.col("total") >= least))
    return each.groupBy(*keys).agg(*(F.max(F.when(F.col("variable") == c, F.col("median"))).alias(c)
                                     for c in MEASUREMENTS))


def weather_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reports with their missing measurements filled from comparable training reports.

    A gap takes the median of the same station and month; where that has fewer than 30 values, of
    the same climate and month, and else of all training reports.  Stores the filled table and
    how many values were filled per measurement.
    """
    folder = run_folder(spark, "weather_imputation")
    rows = with_climate(spark, base_dir, with_split(spark, base_dir)).select(
        "record_id", "split", "location", "climate", F.month("obs_date").alias("month"), *MEASUREMENTS)
    rows = stored(spark, rows, f"{folder}/labelled")
    train = rows.where("split = 'train'")
    # The few large groups are counted per value first, so that no task meets all their rows.
    counts = stored(spark, train.unpivot(["climate", "month"], MEASUREMENTS, "variable", "value")
                    .where(is_present("value")).groupBy("climate", "month", "variable", "value")
                    .agg(F.count("*").alias("n")), f"{folder}/counts")
    own = {c: nan_to_null(c) for c in MEASUREMENTS}
    of_station = train.groupBy("location", "month").agg(*(
        F.when(F.count(v) >= LEAST_FOR_MEDIAN, F.percentile(v, F.lit(0.5))).alias(c) for c, v in own.items()))
    groups = {"station": ("location", "month"), "region": ("climate", "month"), "all": ()}
    for name, keys in groups.items():
        found = of_station if name == "station" else _medians(counts, *keys, least=LEAST_FOR_MEDIAN if keys else 1)
        found = found.select(*keys, F.struct(*MEASUREMENTS).alias(f"_{name}"))
        if keys:
            rows = rows.join(found, list(keys), "left")
        else:  # one row
            rows = rows.join(F.broadcast(found), F.lit(True), "left")
    filled, names = [], []
    for c in MEASUREMENTS:
        known = F.coalesce(*(F.col(f"_{name}.{c}") for name in groups))
        filled.append(F.when(is_present(c), F.col(c)).otherwise(known).alias(c))
        names.append(F.when(~is_present(c) & known.isNotNull(), F.lit(c)))
    table = stored(spark, rows.select("record_id", "split", *filled, F.array_compact(F.array(*names)).alias("filled")),
                   f"{folder}/observations")
    write_table(table.select(F.explode("filled").alias("measurement")).groupBy("measurement")
                .agg(F.count("*").alias("n_filled")), f"{folder}/filled")
    return table.select("record_id", "split", *MEASUREMENTS, F.size("filled").alias("n_filled"))


def climate_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's climate from its own weather by Köppen's thresholds, beside the listed one.

    Stores the result next to a report of the stations where both differ.
    """
    reports = latest_reports(observations(spark, base_dir), "location", "obs_date", "min_temp", "max_temp", "rainfall")
    month = F.month("obs_date")
    length = F.when(F.col("month") == 2, 28.25).when(F.col("month").isin(4, 6, 9, 11), 30.0).otherwise(31.0)
    months = reports.groupBy("location", month.alias("month")).agg(
        F.avg((nan_to_null("min_temp") + nan_to_null("max_temp")) / 2).alias("temp"),
        F.avg(nan_to_null("rainfall")).alias("rain")).withColumn("rain", F.col("rain") * length)
    summer = F.when(F.col("month").isin(10, 11, 12, 1, 2, 3), F.col("rain")).otherwise(0.0)
    years = months.groupBy("location").agg(
        F.avg("temp").alias("mean_temp"), F.sum("rain").alias("annual_rain"), F.min("temp").alias("coldest"),
        F.sum(summer).alias("summer"), ((F.count("temp") == 12) & (F.count("rain") == 12)).alias("whole"))
    rain = F.col("annual_rain")
    extra = (F.when(rain == 0, 140).when(F.col("summer") >= 0.7 * rain, 280)
             .when(F.col("summer") <= 0.3 * rain, 0).otherwise(140))
    climate = (F.when(rain < 20 * F.col("mean_temp") + extra, "Arid").when(F.col("coldest") >= 18, "Tropical")
               .otherwise("Temperate"))
    found = years.select("location", *(F.when(F.col("whole"), c).alias(name) for name, c in (
        ("mean_temp", F.col("mean_temp")), ("annual_rain", rain), ("climate", climate))))
    folder = run_folder(spark, "climate_classification")
    listed = read_table(spark, base_dir, CLIMATE).select("location", F.col("climate").alias("listed"))
    table = stored(spark, found.join(listed, "location", "left"), f"{folder}/stations")
    write_table(table.where("climate <> listed"), f"{folder}/differences")
    return table


def _content() -> Column:
    """The compared values of a row, missing ones alike."""
    return F.struct(*(nan_to_null(c).alias(c) if c in MEASUREMENTS else F.col(c) for c in COMPARED))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rows of the raw feed are in the loaded table unchanged, changed, or not at all.

    A changed row names the columns in which it differs from the latest report of its day.
    """
    feed = observation_ingest(spark, base_dir).select("file_name", "line_no", "location", "obs_date",
                                                      _content().alias("sent"))
    day = ["location", "obs_date"]
    loaded = observations(spark, base_dir).select(*day, "ingested_at", "record_id", _content().alias("report"))
    same = loaded.select(*day, F.col("report").alias("sent"), F.lit(True).alias("same")).distinct()
    latest = loaded.groupBy(*day).agg(F.max_by("report", F.struct("ingested_at", "record_id")).alias("latest"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in COMPARED)))
    found = feed.join(same, [*day, "sent"], "left").join(latest, day, "left")
    status = F.when(F.col("latest").isNull(), "absent").when(F.col("same"), "loaded").otherwise("changed")
    return found.withColumn("status", status).select(
        "file_name", "line_no", "status",
        F.when(F.col("status") == "changed", differing).when(F.col("status") == "loaded", F.array().cast("array<string>"))
        .alias("changed_columns"))
