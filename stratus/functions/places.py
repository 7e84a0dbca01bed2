"""Station names: display names and gazetteer lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.values import col

# One space goes before the first upper-case letter found at or after the
# second character; later capitals stay.  'PearceRAAF' -> 'Pearce RAAF'.
FIRST_INNER_CAPITAL = r"(?s)^(.\P{Lu}*)(\p{Lu})"

COUNTRY_SUFFIX = ", Australia"


def place_name(c) -> Column:
    """CamelCase station name -> display name, split at its first inner capital."""
    return F.regexp_replace(col(c), FIRST_INNER_CAPITAL, "$1 $2")


def lookup_key(c, suffix: str = COUNTRY_SUFFIX) -> Column:
    """Gazetteer query text: the display name followed by the country."""
    return F.concat(place_name(c), F.lit(suffix))
