"""Runs of lines that repeat an earlier document.

Suffixes of the documents' line sequences are grouped by prefix doubling: suffixes that start
with the same 2k lines are those whose first k lines and whose next k lines are the same.  Each
group is an interval of the suffix array with a common prefix of at least that length, and is
named by its first suffix.  The doubling stops at the length of run that is asked for, as longer
runs are unions of runs of that length.  Lines that occur once end every run and leave the
search at the start, and so does each suffix as soon as nothing else starts like it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

MIN_LINES = 2
_PLACE = ["id", "digest", "line"]


def _named(suffixes: DataFrame, *content: str) -> DataFrame:
    """Suffixes with equal content get the place of the first; those without an equal go."""
    groups = (suffixes.groupBy(*content)
              .agg(F.min(F.struct(*_PLACE)).alias("_first"),
                   F.max(F.struct(*_PLACE)).alias("_last")).where("_first < _last"))
    return suffixes.join(groups, list(content)).select(*_PLACE, F.col("_first").alias("name"))


def _extended(suffixes: DataFrame, by: int) -> DataFrame:
    """Join each suffix with the one that starts ``by`` lines later."""
    later = suffixes.select("id", "digest", (F.col("line") - by).alias("line"),
                            F.col("name").alias("next"))
    return _named(suffixes.join(later, _PLACE), "name", "next")


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def repeated_line_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_lines: int = MIN_LINES) -> DataFrame:
    """Places where ``min_lines`` lines stand that already stand earlier.

    Returns ``id``, ``digest`` (a hash of the text, for ids that repeat), ``line`` (number of the
    first line, blank lines not counted) and ``name``, the place of the first copy.  Lines are
    compared without white space around them.  Earlier means a smaller id, then a smaller line, and
    within a document a place at least ``min_lines`` lines before, so that first copies stay whole.
    """
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                     F.posexplode(_lines(F.col(text_col))).alias("line", "content"))
             .select(*_PLACE, F.xxhash64("content").alias("high"),
                     F.xxhash64(F.lit(1), "content").alias("low")))
    found = stored(docs.sparkSession, _named(lines, "high", "low").distinct(),
                   run_folder(docs.sparkSession, "line-runs"))
    length = 1
    while length < min_lines:
        step = min(length, min_lines - length)  # the last step may overlap
        found = _extended(found, step)
        length += step
    # A run that overlaps its own first copy is no later copy.
    own = (F.col("id") == F.col("name.id")) & (F.col("digest") == F.col("name.digest"))
    return found.where(~own | (F.col("line") - F.col("name.line") >= min_lines))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_lines: int = MIN_LINES) -> DataFrame:
    """Delete the later copies of every run of at least ``min_lines`` equal lines.

    Returns the columns of ``docs`` and ``lines_removed``.  Every maximal repeated run goes as a
    whole, from all documents but the first that holds it, and within a document from all
    places but the first.  Other lines, blank ones included, stay as they are, so a text whose
    lines are all copies may become empty.  A null text or id is left alone.  Rows with the same
    id and text count as one document.
    """
    ship_package(docs.sparkSession)
    starts = (repeated_line_runs(docs, id_col, text_col, min_lines).groupBy("id", "digest")
              .agg(F.collect_list("line").alias("_starts")))  # at most one for each of its lines

    @F.pandas_udf("text string, removed int")
    def without(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for value, first in zip(text, starts, strict=True):
            if first is None:
                out.append((value, 0))
                continue
            gone = {i for a in first for i in range(a, a + min_lines)}
            kept, number = [], -1
            for line in value.split("\n"):
                number += bool(line.strip(" "))
                if not line.strip(" ") or number not in gone:
                    kept.append(line)
            out.append(("\n".join(kept) if any(x.strip(" ") for x in kept) else "", len(gone)))
        return pd.DataFrame(out, columns=["text", "removed"])

    without = without.asNondeterministic()  # a filter on the result would run it twice
    names = docs.columns
    plain = docs.select(*(F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(names)))
    own_id, own_text = (f"_c{names.index(c)}" for c in (id_col, text_col))
    new = (plain.join(starts, (plain[own_id] == starts["id"])
                      & (F.xxhash64(plain[own_text]) == starts["digest"]), "left")
           .withColumn("_new", without(F.col(own_text), F.col("_starts")))
           .withColumn(own_text, F.col("_new.text")))
    return new.select(*(F.col(f"_c{i}").alias(c) for i, c in enumerate(names) if c != "lines_removed"),
                      F.col("_new.removed").alias("lines_removed"))
