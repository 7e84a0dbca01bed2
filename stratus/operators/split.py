"""Exact, seeded, partition-independent train/test splits.

Rows are ordered by the lower-case hex MD5 of ``'<seed>:' || key`` (ties by the
key) and the first ``ceil(fraction * n)`` rows form the test part.  Membership
depends only on the key and on ``n``, never on partitioning or run.

No global sort is needed.  One aggregation counts rows per hash prefix
(map-side combined, so its output is bounded by the number of prefixes).  The
prefix holding the cut rank is refined with longer prefixes until it holds few
rows; only those rows are ranked, which yields the single threshold row.  Every
row is then compared with the threshold in a narrow projection, so the full
table is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.functions.values import col

_HASH = "_split_hash"

# Hex digits added per refinement step: 16**3 = 4096 prefixes per step.
_DIGITS_PER_STEP = 3
# A prefix with at most this many rows is ranked directly.
_RANK_LIMIT = 200_000


def order_hash(key, seed: int | str) -> Column:
    """Lower-case hex MD5 of '<seed>:' || key, the key written as text."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def holdout_size(n: int, fraction: float) -> int:
    """ceil(fraction * n), computed exactly (0.2 is taken as 1/5, not its binary value)."""
    f = Fraction(str(fraction))
    return -((-n * f.numerator) // f.denominator)


@dataclass
class SplitCut:
    """Where the split falls: n rows, k test rows, and the k-th row's (hash, key)."""

    n: int
    k: int
    hash_value: str | None
    key_value: object


def find_cut(df: DataFrame, key: str, seed: int | str, fraction: float) -> SplitCut:
    """Locate the k-th row (k = ceil(fraction * n)) in (hash, key) order."""
    hashed = df.select(order_hash(key, seed).alias(_HASH), F.col(key))
    prefix_len = _DIGITS_PER_STEP
    chosen = ""
    below = 0          # rows in prefixes strictly before the chosen one
    n = None
    k = None
    scope = hashed
    while True:
        # At most 16**3 rows per step: sorted here rather than by a Spark sort.
        counts = sorted(scope.groupBy(F.substring(_HASH, 1, prefix_len).alias("p"))
                        .count().collect(), key=lambda r: r["p"])
        if n is None:
            n = sum(r["count"] for r in counts)
            k = holdout_size(n, fraction)
            if k == 0:
                return SplitCut(n, 0, None, None)
        running = below
        for r in counts:
            if running + r["count"] >= k:
                chosen, size = r["p"], r["count"]
                break
            running += r["count"]
        below = running
        scope = hashed.where(F.col(_HASH).startswith(chosen))
        if size <= _RANK_LIMIT or prefix_len >= 32:
            break
        prefix_len = min(32, prefix_len + _DIGITS_PER_STEP)
    rank_in = k - below
    w = Window.orderBy(F.col(_HASH), F.col(key))
    row = (scope.withColumn("_rn", F.row_number().over(w))
           .where(F.col("_rn") == rank_in).select(_HASH, key).first())
    return SplitCut(n, k, row[_HASH], row[key])


def assign_split(df: DataFrame, key: str, cut: SplitCut, seed: int | str,
                 split_col: str = "split", test: str = "test", train: str = "train") -> DataFrame:
    """Add ``split_col``: ``test`` for rows at or before the cut, else ``train``."""
    if cut.k == 0:
        return df.withColumn(split_col, F.lit(train))
    h = order_hash(key, seed)
    is_test = (h < F.lit(cut.hash_value)) | (
        (h == F.lit(cut.hash_value)) & (F.col(key) <= F.lit(cut.key_value)))
    return df.withColumn(split_col, F.when(is_test, F.lit(test)).otherwise(F.lit(train)))


def exact_split(df: DataFrame, key: str, seed: int | str = 1, fraction: float = 0.2,
                split_col: str = "split") -> DataFrame:
    """Seeded, shuffled, unstratified split with exactly ceil(fraction * n) test rows.

    ``key`` must be unique.  Runs the small counting jobs now; the returned
    frame assigns the split lazily.
    """
    cut = find_cut(df, key, seed, fraction)
    return assign_split(df, key, cut, seed, split_col)
