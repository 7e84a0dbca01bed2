"""Near-duplicate embeddings by cross-polytope hashing.

Each vector is turned by random sign flips and fast Hadamard transforms.  Its hash is the axis
it then lies nearest to, and a few such hashes name a bucket, more of them the more vectors there
are.  A vector enters its own bucket and
those of the next-nearest axes, in several independent tables.  Vectors that meet in a bucket
are compared by their exact cosine, and each pair counts only in the first bucket it shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components, local_components
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

MEETINGS = 32  # with unrelated vectors, for each vector
MOST_AXES = 5
BLOCK_VECTORS = 4096


def hadamard(values: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = values.shape
    step = 1
    while step < width:
        pairs = values.reshape(n, -1, 2, step)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                          axis=2).reshape(n, width)
        step *= 2
    return values / np.sqrt(width)


def bucket_codes(vectors: np.ndarray, tables: int, probes: int, axes: int = 2, seed: int = 7) -> np.ndarray:
    """Bucket numbers, ``tables`` x ``probes`` for each vector; the first probe is its own."""
    width = _padded_width(vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    codes = np.empty((len(vectors), tables, probes), np.int64)
    rows = np.arange(len(vectors))[:, None]
    for table in range(tables):
        best, loss = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for _ in range(axes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
            height = turned[rows, near]
            axis, height = near * 2 + (height < 0), np.abs(height)
            # The probes are the combinations of axes that lose the least height.
            lost = (loss[:, :, None] + (height[:, :1] - height)[:, None, :]).reshape(len(vectors), -1)
            code = (best[:, :, None] * 2 * width + axis[:, None, :]).reshape(len(vectors), -1)
            least = np.argsort(lost, axis=1, kind="stable")[:, :probes]
            best, loss = code[rows, least], lost[rows, least]
        codes[:, table] = np.resize(best, (len(vectors), probes)) if best.shape[1] < probes else best
    return codes


def _padded_width(width: int) -> int:
    return 1 << max(1, (width - 1).bit_length())


def hash_plan(rows: int, width: int) -> tuple[int, int, int]:
    """Tables, probes and axes that find the links of so many vectors.

    A further axis multiplies the buckets, so that a vector meets few unrelated ones however many
    there are.  Further tables and probes make up for the links it would lose.
    """
    axes = 2
    while axes < MOST_AXES:
        tables, probes = 4 * axes, axes + 1
        if rows * tables * probes**2 <= MEETINGS * (2 * _padded_width(width)) ** axes:
            break
        axes += 1
    return 4 * axes, axes + 1, axes


def _usable(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and values of the vectors that have a direction."""
    places, vectors = [], []
    for i, vector in enumerate(column.to_pylist()):
        if vector and None not in vector:
            vector = np.array(vector, np.float64)
            largest = np.abs(vector).max()
            if 0 < largest < np.inf:
                places.append(i)
                vectors.append(vector / largest)
    return np.array(places, np.int64), vectors


def _buckets(tables: int, probes: int, axes: int):
    names = ["label", "width", "id", "copies", "vector", "codes"]

    def run(batches):
        for batch in batches:
            places, vectors = _usable(batch.column("vector"))
            widths = np.array([len(x) for x in vectors], np.int64)
            for width in np.unique(widths):
                of = np.flatnonzero(widths == width)
                rows = batch.take(pa.array(places[of]))
                codes = bucket_codes(np.stack([vectors[i] for i in of]), tables, probes, axes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("label"), pa.array(np.full(len(of), width, np.int32)),
                     rows.column("id"), rows.column("copies"),
                     pa.array([vectors[i].tobytes() for i in of], pa.binary()),
                     pa.array(list(codes.reshape(len(of), -1)), pa.list_(pa.int64()))], names)
    return run


def _meet(threshold: float, probes: int):
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        own, table = rows["own"].to_numpy(), rows["bucket_table"][0].as_py()
        bucket, blocks = rows["bucket"][0].as_py(), (rows["x"][0].as_py(), rows["y"][0].as_py())
        vectors = np.stack([np.frombuffer(x) for x in rows["vector"].to_pylist()])
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = np.stack(rows["codes"].to_numpy()).reshape(len(ids), -1, probes)
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for first in range(0, len(ids), 512):
            part = slice(first, first + 512)
            a, b = np.nonzero(vectors[part] @ vectors.T >= threshold - 1e-9)
            a = a + first
            keep = a < b
            if blocks[0] != blocks[1]:
                keep &= own[a] != own[b]  # pairs inside a block meet elsewhere
            a, b = a[keep], b[keep]
            for at in range(0, len(a), 100_000):
                x, y = a[at:at + 100_000], b[at:at + 100_000]
                keep = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= threshold
                for earlier in range(table):
                    keep &= ~(codes[x, earlier, :, None] == codes[y, earlier, None, :]).any((1, 2))
                shared = (codes[x, table, :, None] == codes[y, table, None, :]).any(axis=2)
                keep &= np.where(shared, codes[x, table], np.iinfo(np.int64).max).min(1) == bucket
                x, y = x[keep], y[keep]
                links += np.bincount(x, copies[y], len(ids)).astype(np.int64)
                links += np.bincount(y, copies[x], len(ids)).astype(np.int64)
                labels = local_components(len(ids), x, y, labels)
        seen = links > 0
        return pa.table([ids[seen], links[seen], ids[labels[seen]]], schema=schema)
    return run


def similar_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label", threshold: float = 0.93,
                       plan: tuple[int, int, int] | None = None, block_vectors: int = BLOCK_VECTORS
                       ) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Returns one row per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept``, whether that is the
    vector itself.  A null label, and a vector that is null, empty, zero or holds a null or
    non-finite component, links with nothing; nor do vectors of different length.  Equal
    vectors stand for one another in the search.  Ids must be unique; other columns are not
    looked at.

    ``plan`` gives the tables, probes and axes of the hashes; by default they follow from the
    number and length of the vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>")
                          .alias("vector"), F.col(label_col).alias("label"))
    hashed = ["label", "vector"]
    groups = (rows.where("label is not null and vector is not null").groupBy(*hashed)
              .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    size = rows.agg(F.count("vector"), F.max(F.size("vector"))).first()
    tables, probes, axes = plan or hash_plan(size[0], size[1] or 1)
    kind = rows.schema["label"].dataType.simpleString()
    found = stored(spark, groups.mapInArrow(_buckets(tables, probes, axes), (
        f"label {kind}, width int, id long, copies long, vector binary, codes array<long>")),
        run_folder(spark, "embeddings"))
    met = found.select("*", F.posexplode("codes").alias("bucket_table", "bucket")).withColumn(
        "bucket_table", F.floor(F.col("bucket_table") / probes).cast("int"))
    key = ["label", "width", "bucket_table", "bucket"]
    sizes = (met.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
             .select(*key, F.ceil(F.col("_n") / block_vectors).alias("_blocks")))
    dealt = (met.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("id"), "_blocks"))
             .withColumn("_with", F.explode(F.expr("sequence(0, _blocks - 1)")))
             .withColumn("x", F.least("own", "_with")).withColumn("y", F.greatest("own", "_with")))
    links = stored(spark, dealt.groupBy(*key, "x", "y").applyInArrow(
        _meet(threshold, probes), "id long, links long, least long"),
        run_folder(spark, "embedding-links"))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    first = (found.select("id", "copies", "label", "vector").join(totals, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("id").alias("first_id"), "copies", "links", "component"))
    copies = (rows.join(groups.select("label", "vector", F.col("id").alias("first_id")), hashed, "left")
              .select("id", "first_id"))
    component = F.coalesce("component", F.when(F.col("copies").isNotNull(), F.col("first_id")), "id")
    return (copies.join(first, "first_id", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0)))
                    .alias("n_links"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))
