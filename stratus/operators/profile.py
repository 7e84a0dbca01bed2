"""Table profiling: copies, column summaries, value counts and missing values.

Every profile is one or two aggregations whatever the number of columns: wide
single-pass aggregates for numeric statistics, and ``unpivot`` into
(column, value) pairs for per-value counts, so the scan count never grows with
the column count.  Partial (map-side) aggregation absorbs hot groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.values import is_present, nan_to_null
from stratus.operators.quantiles import exact_quantiles


def _present(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return is_present(F.col(c))
    return F.col(c).isNotNull()


# ---------------------------------------------------------------- copies

def _copy_groups(df: DataFrame, id_col: str, *aggregates: Column) -> DataFrame:
    """One row per distinct row content (every column except ``id_col``) with its aggregates.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, and compares text exactly.
    Copies are combined before the one shuffle, so a large group is no hot key.
    """
    return df.groupBy(*[c for c in df.columns if c != id_col]).agg(*aggregates)


def duplicate_summary(df: DataFrame, id_col: str) -> DataFrame:
    """One row: n_rows, n_duplicates (sum of size - 1 over copy groups), n_groups (size > 1)."""
    groups = _copy_groups(df, id_col, F.count(F.lit(1)).alias("copies"))
    totals = {"n_rows": F.sum("copies"), "n_duplicates": F.sum(F.col("copies") - 1),
              "n_groups": F.count_if(F.col("copies") > 1)}
    return groups.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k)
                        for k, v in totals.items()])


def duplicate_listing(df: DataFrame, id_col: str) -> DataFrame:
    """One row per copy group of two or more rows: first id, size, all ids ascending."""
    return (_copy_groups(df, id_col, F.min(id_col).alias("first_" + id_col),
                         F.count(F.lit(1)).cast("bigint").alias("copies"),
                         F.sort_array(F.collect_list(id_col)).alias(id_col + "s"))
            .where(F.col("copies") > 1)
            .select("first_" + id_col, "copies", id_col + "s"))


# ---------------------------------------------------------------- numeric summaries

def value_summary(df: DataFrame, variables: dict[str, Column], percentiles: list[float],
                  label: str = "variable") -> DataFrame:
    """n, mean, std, min, max and percentiles of each variable, all from one count per value.

    Percentiles are exact, linearly interpolated at 0-based position p * (n - 1).  Meant for
    readings in fixed steps: they have few values, however many rows and tasks there are.
    """
    pairs = [F.struct(F.lit(name).alias(label), nan_to_null(expr.cast("double")).alias("_value"))
             for name, expr in variables.items()]
    counts = (df.select(F.inline(F.array(*pairs))).where(F.col("_value").isNotNull())
              .groupBy(label, "_value").agg(F.count(F.lit(1)).alias("_n")))
    # Distances from the smallest value keep the squares of large, close readings exact.
    above = F.col("_value") - F.min("_value").over(Window.partitionBy(label))
    n, first, second = F.sum("_n"), F.sum(F.col("_above") * F.col("_n")), F.sum(F.col("_above") ** 2 * F.col("_n"))
    found = counts.withColumn("_above", above).groupBy(label).agg(
        n.alias("_total"), (F.min("_value") + first / n).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(second - first * first / n, F.lit(0.0)) / F.greatest(n - 1, F.lit(1)))).alias("std"),
        F.min("_value").alias("min"), F.max("_value").alias("max"),
        F.percentile("_value", percentiles, F.col("_n")).alias("percentiles"))
    names = df.sparkSession.createDataFrame([(name,) for name in variables], f"`{label}` STRING")
    return names.join(found, label, "left").withColumn("n", F.coalesce("_total", F.lit(0))).drop("_total")


def row_summary(df: DataFrame, variables: dict[str, Column], percentiles: list[float],
                label: str = "variable") -> DataFrame:
    """The same columns for variables with any number of values, in bounded memory."""
    structs = []
    for name, expr in variables.items():
        v = nan_to_null(expr.cast("double"))
        structs.append(F.struct(F.lit(name).alias(label), F.count(v).alias("n"), F.avg(v).alias("mean"),
                                F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")))
    refined = df.sparkSession.createDataFrame(list(exact_quantiles(df, variables, percentiles).items()),
                                              f"`{label}` STRING, percentiles ARRAY<DOUBLE>")
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows")).join(refined, label, "left")


def numeric_summary(df: DataFrame, variables: dict[str, Column], percentiles: list[float],
                    names: list[str], label: str = "variable", with_std: bool = True,
                    unbounded: tuple[str, ...] = ()) -> DataFrame:
    """One row per named expression: n, mean, std, min, percentiles..., max.

    ``variables`` maps a row label to a numeric expression; NULL and NaN are
    missing.  All figures come from one count of rows per value; variables named
    in ``unbounded`` (ids, continuous values) are summarized from their rows.
    """
    few = {k: v for k, v in variables.items() if k not in unbounded}
    parts = [make(df, some, percentiles, label) for make, some in (
        (value_summary, few), (row_summary, {k: variables[k] for k in unbounded})) if some]
    spread = [F.col("percentiles")[i].alias(name) for i, name in enumerate(names)]
    return reduce(DataFrame.unionByName, parts).select(
        label, "n", "mean", *(["std"] if with_std else []), "min", *spread, "max")


# ---------------------------------------------------------------- value counts

def value_counts(df: DataFrame, columns: list[str], missing_group: bool = True) -> DataFrame:
    """(variable, value, n, rank) per distinct value of each column.

    NULL and NaN form one group whose value is NULL (dropped when
    ``missing_group`` is False).  Rank 1 is the largest count, ties by value
    ascending with the missing group last.
    """
    long = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]) \
        .unpivot([], columns, "variable", "value")
    if not missing_group:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    # Aggregated rows only: one small group per variable.
    w = Window.partitionBy("variable").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def text_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: count, unique, top (ties to the smallest value), freq."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], columns, "column", "value")
    # Missing values stay a group of their own, so a column without any value keeps its row.
    counts = long.groupBy("column", "value").agg(F.count("value").alias("n"))
    known = F.col("value").isNotNull()
    return counts.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count("value").cast("bigint").alias("unique"),
        F.min_by("value", F.when(known, F.struct(-F.col("n"), F.col("value")))).alias("top"),
        F.max(F.when(known, F.col("n"))).cast("bigint").alias("freq"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: position, column, type, non_null, missing, n_rows (NaN is missing)."""
    structs = []
    for i, f in enumerate(df.schema.fields, start=1):
        present = F.count_if(_present(df, f.name)).cast("bigint")
        structs.append(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                                F.lit(f.dataType.simpleString()).alias("type"),
                                present.alias("non_null")))
    return (df.agg(F.array(*structs).alias("_rows"), F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline("_rows"), "n_rows")
            .withColumn("missing", F.col("n_rows") - F.col("non_null"))
            .select("position", "column", "type", "non_null", "missing", "n_rows"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of 64-bit numeric (DOUBLE, BIGINT) columns in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.LongType)) and f.name not in exclude]
