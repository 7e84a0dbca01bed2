"""Exact 0-based positions of rows in a total order, without a one-task sort.

The rows are range-partitioned on the order columns (a hot leading value is
spread across partitions by the later columns), sorted inside each partition
and numbered there.  The numbered rows are checkpointed to the shared folder so
that the partition counts and the final numbering see the very same
partitioning, even if an executor is lost in between.  A small aggregate gives
each partition's offset; a join with that bounded table turns local numbers
into global positions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import shared_dir

_PART = "_pos_part"
_SEQ = "_pos_seq"

# Target rows per range partition.
ROWS_PER_PARTITION = 2_000_000


def global_positions(df: DataFrame, order_cols: list[str], pos_col: str = "position",
                     n_rows: int | None = None) -> DataFrame:
    """Add ``pos_col``: each row's 0-based position in ``order_cols`` order.

    The order columns must define a total order (end them with a unique key).
    """
    spark = df.sparkSession
    shared_dir(spark)
    if n_rows is None:
        n_rows = df.count()
    parts = max(1, math.ceil(n_rows / ROWS_PER_PARTITION))
    numbered = (df.repartitionByRange(parts, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_SEQ, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index within the partition in the lower 33 bits.
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_n").over(Window.orderBy(_PART).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per range partition: bounded by n_rows / ROWS_PER_PARTITION.
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(pos_col, F.col("_offset") + local)
            .drop(_PART, _SEQ, "_offset"))
