"""How document filters interact: what each removes, repeats or alone would catch, in every order.

What a filter removes depends on the filters before it.  Documents are first counted by the set of
filters they fail, so that all orders follow from a few numbers for each part of the corpus.  One
matrix holds 0 where a set contains a filter and infinity elsewhere, and another the position of
each filter in each order.  Their product with minimum for sum and sum for product is the step at
which an order removes the documents of a set.  That step says which counts go where.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

MOST_FILTERS = 7  # 5,040 orders
_SPACE = r"[\x20\x09-\x0D]+"
_PARTS = 64  # parts whose rows are made at once


def removal_effects(n_filters: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """All orders of the filters, and what each order and step counts of each set of failures.

    The sets are numbered by their bits.  An effect has a row for each set and a column for each
    order and step; the counts of the sets times an effect are that effect's counts.
    """
    orders = np.array(list(permutations(range(n_filters))))
    position = np.argsort(orders, axis=1)
    fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1).astype(bool)
    mask = np.where(fails, 0.0, np.inf)
    removed_at = (mask[:, None, :] + position[None, :, :]).min(axis=2)
    step = np.arange(n_filters)
    removed = removed_at[:, :, None] == step
    failing = fails[:, orders]
    by_filter = np.stack([(removed_at == position[:, f]).sum(axis=1) for f in range(n_filters)], axis=1)
    effects = {"kept": removed_at[:, :, None] > step,
               "removed": removed,
               "redundant": failing & (removed_at[:, :, None] < step),
               "unique_fails": failing & (fails.sum(axis=1) == 1)[:, None, None],
               "shapley": by_filter[:, orders]}
    return orders, {k: v.reshape(1 << n_filters, -1).astype(np.int64) for k, v in effects.items()}


def audit_filters(counts: DataFrame, names: str, weights: tuple[str, ...] = ()) -> DataFrame:
    """Effects of filters in all their orders, from documents counted by the filters they fail.

    ``names`` has one letter for each filter.  ``counts`` has the columns ``part``, ``failed`` (bit i
    is set if filter i fails), ``n`` and those of ``weights``, which count documents of interest; a
    part may have several rows for one set.

    Returns a row for each part, ``filter_order`` and ``step`` from 1: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails``
    (failing its filter alone), ``shapley`` (what its filter removes, summed over all orders) and
    ``<weight>_lost``, the part of ``removed`` that a weight counts.
    """
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    ship_package(counts.sparkSession)
    n = len(names)
    values = ("n", *weights)
    sets = (counts.groupBy("part", "failed").agg(*(F.sum(c).cast("long").alias(c) for c in values))
            .groupBy("part").agg(F.collect_list(F.struct("failed", *values)).alias("sets")))  # 2^n at most
    columns = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{w}_lost" for w in weights)]

    def run(batches):
        orders, effects = removal_effects(n)
        order_names = pa.array(["".join(names[f] for f in order) for order in orders for _ in range(n)])
        steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
        for batch in (b.slice(at, _PARTS) for b in batches for at in range(0, b.num_rows, _PARTS)):
            lists = batch.column("sets")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            cells = lists.flatten()
            held = {c: np.zeros((len(lists), 1 << n), np.int64) for c in values}
            for c in values:
                held[c][row, cells.field("failed").to_numpy()] = cells.field(c).to_numpy()
            found = [held["n"] @ effects[c] for c in columns[:5]]
            found += [held[w] @ effects["removed"] for w in weights]
            part = batch.column("part").take(pa.array(np.repeat(np.arange(len(lists)), len(steps))))
            yield pa.RecordBatch.from_arrays(
                [part, pa.concat_arrays([order_names] * len(lists)), pa.array(np.tile(steps, len(lists))),
                 *(pa.array(x.ravel()) for x in found)], ["part", "filter_order", "step", *columns])

    return sets.mapInArrow(run, "part string, filter_order string, step int, "
                           + ", ".join(f"{c} long" for c in columns))


def _quality_failures(text: Column, words: Column) -> list[Column]:
    """Too few words, too few different words, too many capitals, and odd signs."""
    return [F.size(words) < 50,
            100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
            text.rlike("[#$%&*|]")]


def count_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Documents of each part by the filters they fail, in the form that ``audit_filters`` takes.

    Filters, in the order of their bits: fewer than 50 words; different words under 65 % of all;
    A-Z over 5 % of the characters; any of ``#$%&*|``; text that a document with a smaller id also
    has, wherever that one is.  A null text counts as empty, a null part as the empty string.  Ids
    should be unique: of rows with the same text and id all but one count as copies, and a null
    id counts as the largest.  ``labels`` (the id, ``quality``, ``toxic``) may cover some documents;
    ``good`` and ``toxic`` count those with a 1 in any of their rows.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    known = (labels.select(F.col(id_col).alias("id"), *(
        F.coalesce(F.col(c) == 1, F.lit(False)).cast("int").alias(name)
        for c, name in (("quality", "good"), ("toxic", "toxic"))))
        .groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic")))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    bits = [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(_quality_failures(F.col("text"), F.col("words")))]
    copy = 1 << len(bits)
    rows = split.select("id", "part", sum(bits[1:], bits[0]).alias("failed"), F.sha2("text", 256).alias("content"))
    rows = stored(spark, rows.join(known, "id", "left").fillna(0, ["good", "toxic"]),
                  run_folder(spark, "filter-audit"))
    # All rows count as copies at first; then the first document of each text is counted back.
    # Equal texts fail the same other filters, so no document has to be joined with its copies.
    values = ("n", "good", "toxic")
    every = (rows.groupBy("part", (F.col("failed") + copy).alias("failed"))
             .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
    first = (rows.groupBy("content").agg(F.min(F.struct(
        F.col("id").isNull().alias("last"), "id", "part", "failed", F.lit(1).alias("n"), "good", "toxic"))
        .alias("first")).select("first.*"))
    moved = first.select("part", F.explode(F.array(
        F.struct("failed", *values),
        F.struct((F.col("failed") + copy).alias("failed"), *((-F.col(c)).alias(c) for c in values))))
        .alias("to")).select("part", "to.*")
    return every.unionByName(moved).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in values))
