"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import run_folder
from stratus.sources.tables import stored


def _linked_to_least(edges: DataFrame, ahead: bool) -> DataFrame:
    """Point neighbours at the least node around them; every component stays whole."""
    if ahead:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), "m")
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = (edges.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", "m"),
                                           F.struct(F.col("b").alias("a"), "m"))).alias("e"))
                 .select("e.a", "e.m"))
    return moved.where("a > m").select("a", F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of an edge table ``(a, b)`` of longs.

    The component is the smallest node reachable.  Edges are rewired towards the smallest node
    around them until every component is a star, which takes about as many rounds as the
    logarithm of its size.  Each round is a few joins and a stored table; nothing but two
    sums reaches the driver.  Loops and edges with a null are left out.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    edges = stored(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/edges")
    before = None
    for turn in range(10_000):
        edges = stored(spark, _linked_to_least(_linked_to_least(edges, True), False),
                       f"{folder}/{turn}")
        after = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                      .first())
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))


def local_components(size: int, a: np.ndarray, b: np.ndarray,
                     labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest index reachable from each of ``size`` nodes; ``labels`` holds earlier links.

    Earlier links are known by their labels alone, so new links join whole groups: each end
    stands for the smallest index of its group.
    """
    if labels is not None:
        a, b = labels[a], labels[b]
    roots = np.arange(size)
    while len(a):
        least = np.minimum(roots[a], roots[b])
        new = roots.copy()
        for place in (a, b, roots[a], roots[b]):
            np.minimum.at(new, place, least)
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    return roots if labels is None else roots[labels]
