"""Names that differ from a known one by a few characters, found without comparing all pairs.

Cut a known name into one part more than there are edits allowed: at least one part survives any
such edits, moved by no more characters than there are edits.  Names therefore meet over equal
parts, and only those that meet are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(size: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of part ``i`` of a name with ``size`` characters."""
    start = F.floor(size * i / parts).cast("int")
    return start, F.floor(size * (i + 1) / parts).cast("int") - start


def closest_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """The closest known name of each name, if at most ``edits`` edits lie between them.

    Both tables have the column ``form``, which is compared; ``known`` also has ``name``.  An edit
    inserts, deletes or replaces one character.  Returns ``form``, ``name`` and ``distance`` for the
    forms that have one; of equally close names the smallest counts.
    """
    parts = edits + 1
    known = known.where("form is not null").groupBy(F.col("form").alias("other")).agg(F.min("name").alias("name"))
    size = F.length("other")
    kept = []
    for i in range(parts):
        start, length = _part(size, i, parts)
        kept.append(F.struct(F.lit(i).alias("i"), F.substring("other", start + 1, length).alias("part")))
    known = known.select("other", "name", size.alias("size"), F.explode(F.array(*kept)).alias("at")) \
        .select("other", "name", "size", "at.*")

    own = F.length("form")
    asked = names.select("form").where("form is not null").distinct().withColumn(
        "size", F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)))
    places = []
    for i in range(parts):
        start, length = _part(F.col("size"), i, parts)
        for shift in range(-edits, edits + 1):
            inside = (start + shift >= 0) & (start + shift + length <= own)
            places.append(F.when(inside, F.struct(
                F.lit(i).alias("i"), F.substring("form", start + shift + 1, length).alias("part"))))
    asked = asked.select("form", "size", F.explode(F.array_distinct(F.array_compact(F.array(*places)))).alias("at")) \
        .select("form", "size", "at.*")
    met = asked.join(known, ["size", "i", "part"]).select("form", "other", "name").distinct()
    return (met.withColumn("distance", F.levenshtein("form", "other", edits)).where("distance >= 0")
            .groupBy("form").agg(F.min(F.struct("distance", "name")).alias("best"))
            .select("form", "best.name", "best.distance"))
