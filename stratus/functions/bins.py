"""Right-closed value bins with ordered labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.values import col

# Rainfall bin edges in mm; bins are (lo, hi], so a dry day (0 mm) has a bin of its own.
RAIN_EDGES = [-math.inf, 0.0, 1.0, 5.0, 10.0, 25.0, 188.0]
# The labels of those bins, in bin order, as interval text.
RAIN_LABELS = ["(-inf, 0.0]", "(0.0, 1.0]", "(1.0, 5.0]", "(5.0, 10.0]",
               "(10.0, 25.0]", "(25.0, 188.0]"]


def right_closed_bin(c, edges=RAIN_EDGES) -> Column:
    """0-based bin id of ``c`` in the bins (edges[i], edges[i+1]]; NULL outside, NULL or NaN."""
    c = col(c)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (c <= F.lit(hi)) if math.isinf(lo) else ((c > F.lit(lo)) & (c <= F.lit(hi)))
        cond = cond & ~F.isnan(c)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def bin_label(bin_id, labels=RAIN_LABELS) -> Column:
    """The label of a bin id; NULL for a NULL id."""
    b = col(bin_id)
    expr = None
    for i, text in enumerate(labels):
        expr = F.when(b == F.lit(i), F.lit(text)) if expr is None else \
            expr.when(b == F.lit(i), F.lit(text))
    return expr


def bin_table(spark: SparkSession, edges=RAIN_EDGES, labels=RAIN_LABELS) -> DataFrame:
    """One row per bin: bin_id, lo, hi, label. A fixed, tiny table."""
    rows = [(i, float(edges[i]), float(edges[i + 1]), labels[i]) for i in range(len(edges) - 1)]
    return spark.createDataFrame(rows, "bin_id INT, lo DOUBLE, hi DOUBLE, label STRING")
