"""Column expressions for flags, missing values and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no_flag(c) -> Column:
    """Exactly 'Yes' -> 1, exactly 'No' -> 0, anything else (NULL included) -> NULL."""
    c = col(c)
    return F.when(c == F.lit("Yes"), F.lit(1)).when(c == F.lit("No"), F.lit(0)).cast("tinyint")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_present(c) -> Column:
    """True when the value is neither NULL nor NaN (never NULL itself)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)
