"""Sampling of documents towards target shares of sources, languages and topics.

Tokens are summed per cell of source, language and topic.  Iterative proportional fitting
scales the cells in turn until their sums meet the target shares of all three.  What a cell
gained or lost against the corpus is the chance of its documents to be drawn.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm import wordarrays as wa
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

OTHER = "(other)"
TEMPER = 0.7  # a power below one lifts the shares of small groups
DRIVER_CELLS = 100_000
TOPICS = 8
_WIDTH = 512
_ROWS = 4_096  # texts whose vectors are held at once
_SCALE = 1 << 14


def rake(cells: np.ndarray, targets: list[np.ndarray], budget: float, rounds: int = 500,
         tolerance: float = 1e-6) -> np.ndarray:
    """Tokens to draw from each cell so that the sums along each axis have the target shares.

    No cell gives more than it holds.  Where that makes the targets unreachable, the groups
    that run short give all they have and the rest comes as close as the rounds allow.
    Targets of groups without any tokens are left out, and the others share their part.
    """
    fitted = cells * (min(budget, cells.sum()) / max(cells.sum(), 1e-300))
    whole = fitted.sum()
    for _ in range(rounds):
        before = fitted
        for axis, target in enumerate(targets):
            now = fitted.sum(axis=tuple(i for i in range(cells.ndim) if i != axis))
            goal = np.where(now > 0, target, 0)
            goal = goal * whole / max(goal.sum(), 1e-300)
            factor = np.divide(goal, now, out=np.zeros_like(now), where=now > 0)
            shape = [-1 if i == axis else 1 for i in range(cells.ndim)]
            fitted = np.minimum(fitted * factor.reshape(shape), cells)
        if np.abs(fitted - before).max(initial=0) <= tolerance * max(whole, 1e-300):
            break
    return fitted


def unused_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, with underscores before those that a table already has."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        found.append(name)
    return found


def _vectors(column: pa.Array) -> pa.Array:
    """Unit vectors of the texts' word counts, by kinds of words, as 16-bit whole numbers."""
    parts = [np.zeros((0, _WIDTH), np.int16)]
    for words in wa.word_blocks(column):
        kind = (wa.word_hashes(words) >> np.uint64(55)).astype(np.int64)
        for at in range(0, words.n_texts, _ROWS):  # a block can hold any number of empty texts
            last = min(at + _ROWS, words.n_texts)
            a, b = words.word_from[at], words.word_to[last - 1]
            size = (words.word_to - words.word_from)[at:last]
            cells = np.repeat(np.arange(last - at), size) * _WIDTH + kind[a:b]
            rows = np.sqrt(np.bincount(cells, minlength=(last - at) * _WIDTH)).reshape(-1, _WIDTH)
            rows *= _SCALE / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
            parts.append(np.rint(rows).astype(np.int16))
    rows = np.concatenate(parts)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (_WIDTH * 2)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def word_kinds(text: Column) -> Column:
    """How often a text has each kind of word, which is all that topics are learnt from."""
    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return _vectors(texts)

    return counted.asNondeterministic()(text)  # keeps the planner from running it twice


def _unit_rows(column: pa.Array):
    """(whole numbers, unit vectors) for some texts at a time."""
    for at in range(0, len(column), _ROWS):
        rows = np.frombuffer(b"".join(column.slice(at, _ROWS).to_pylist()), np.int16).reshape(-1, _WIDTH)
        yield rows, rows.astype(np.float32) / np.float32(_SCALE)


def _next_start(centres: np.ndarray):
    """The text of a partition that wins the draw for the next starting centre.

    The chance of a text grows steeply with its distance from the centres so far, so that a topic
    without one wins over many texts near a centre.  The draw depends on the words alone, so
    copies of a text have one chance together.
    """
    def run(batches):
        best = (np.inf, b"")
        odd = wa.mixed(np.arange(1, _WIDTH // 4 + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for whole, rows in _unit_rows(batch.column("words")):
                total = (whole.view(np.uint64) * odd).sum(axis=1, dtype=np.uint64)
                drawn = (wa.mixed(total ^ np.uint64(len(centres) << 48)) >> np.uint64(11)) / 2.0**53
                away = 1 - (rows @ centres.T).max(axis=1, initial=0)
                fit = (away > 1e-3) & (drawn > 0) & whole.any(axis=1)
                if fit.any():
                    key = np.where(fit, -np.log(np.where(fit, drawn, 1)) / np.where(fit, away, 1) ** 3,
                                   np.inf)
                    best = min(best, (float(key.min()), rows[key.argmin()].tobytes()))
        if best[1]:
            yield pa.RecordBatch.from_pydict({"key": [best[0]], "row": [best[1]]})
    return run


def _topic_sums(centres: np.ndarray):
    """Sums of the vectors next to each centre; whole numbers add up alike in any order."""
    def run(batches):
        sums = np.zeros(centres.shape, np.int64)
        for batch in batches:
            for whole, rows in _unit_rows(batch.column("words")):
                near = (rows @ centres.T).argmax(axis=1)
                member = (near == np.arange(len(centres))[:, None]).astype(np.float64)
                sums += (member @ whole.astype(np.float64)).astype(np.int64)
        topic, kind = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(topic), pa.array(kind), pa.array(sums[topic, kind])], ["topic", "kind", "n"])
    return run


def learn_topics(docs: DataFrame, words_col: str, topics: int = TOPICS,
                 rounds: int = 25) -> np.ndarray:
    """Topic centres of all documents, by spherical k-means on their ``word_kinds``.

    Every step reads the column again, so it should be stored.  Only centres reach the driver.
    Centres that still move after so many ``rounds`` are taken as they are.
    """
    ship_package(docs.sparkSession)
    words = docs.select(F.col(words_col).alias("words"))
    centres = np.zeros((0, _WIDTH), np.float32)
    while len(centres) < topics:
        start = words.mapInArrow(_next_start(centres), "key double, row binary")
        first = start.orderBy("key", "row").first()
        if first is None:  # no more different texts
            break
        centres = np.concatenate([centres, np.frombuffer(first.row, np.float32)[None]])
    if not len(centres):
        return np.zeros((1, _WIDTH), np.float32)
    for _ in range(rounds):
        sums = np.zeros(centres.shape)
        found = words.mapInArrow(_topic_sums(centres), "topic long, kind long, n long")
        for topic, kind, n in found.groupBy("topic", "kind").agg(F.sum("n")).collect():
            sums[topic, kind] = n
        sums = np.where(sums.any(axis=1, keepdims=True), sums, centres)
        new = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
        if (new == centres).all():
            break
        centres = new
    return centres


def topic_of(words: Column, centres: np.ndarray) -> Column:
    """Number of the nearest topic, as text, from ``word_kinds``."""
    @F.arrow_udf("string")
    def nearest(column: pa.Array) -> pa.Array:
        near = [(rows @ centres.T).argmax(axis=1) for _, rows in _unit_rows(column)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *near])).cast(pa.string())

    return nearest.asNondeterministic()(words)  # keeps the planner from running it twice


def _rake_table(cells: DataFrame, goals: list[DataFrame], share: float, folder: str,
                rounds: int = 500, tolerance: float = 1e-6) -> DataFrame:
    """``rake`` for a table of cells of any size; each round is stored.

    ``cells`` has a column for each grouping and ``_tokens``, and ``goals`` has the target
    ``_goal`` of each value of a grouping.  Returns the cells with ``_fitted``.
    """
    spark = cells.sparkSession
    names = [c for c in cells.columns if c != "_tokens"]
    whole = share * (cells.agg(F.sum("_tokens")).first()[0] or 0.0)
    fitted = cells.withColumn("_fitted", F.col("_tokens") * share)
    for turn in range(rounds):
        new = fitted.withColumn("_before", F.col("_fitted"))
        for name, goal in zip(names, goals, strict=True):
            now = (new.groupBy(name).agg(F.sum("_fitted").alias("_now")).where("_now > 0")
                   .join(goal, name))
            total = now.agg(F.greatest(F.sum("_goal"), F.lit(1e-300)).alias("_total"))
            factor = now.crossJoin(F.broadcast(total)).select(
                name, (F.col("_goal") / F.col("_total") * whole / F.col("_now")).alias("_factor"))
            new = (new.join(factor, name, "left").withColumn("_fitted", F.least(
                F.col("_fitted") * F.coalesce("_factor", F.lit(0.0)), "_tokens")).drop("_factor"))
        # Two places take turns, as a round reads only the one before.
        new = stored(spark, new, f"{folder}/{turn % 2}")
        moved = new.agg(F.max(F.abs(F.col("_fitted") - F.col("_before")))).first()[0] or 0.0
        fitted = new.drop("_before")
        if moved <= tolerance * max(whole, 1e-300):
            break
    return fitted


def _rake_here(cells: DataFrame, goals: list[DataFrame], share: float) -> DataFrame:
    """``rake`` for a table of few cells, with the columns of ``_rake_table``."""
    names = [c for c in cells.columns if c != "_tokens"]
    known = [dict(goal.select(name, "_goal").collect())
             for name, goal in zip(names, goals, strict=True)]
    place = [{value: i for i, value in enumerate(x)} for x in known]
    rows = cells.select(*names, "_tokens").collect()
    tokens = np.zeros([len(x) for x in known])
    at = [tuple(p[v] for p, v in zip(place, row)) for row in rows]
    for i, row in zip(at, rows, strict=True):
        tokens[i] = row[-1]
    fitted = rake(tokens, [np.array(list(x.values()), float) for x in known], share * tokens.sum())
    return cells.sparkSession.createDataFrame(
        [(*row, float(fitted[i])) for i, row in zip(at, rows, strict=True)],
        cells.select(*names, "_tokens").schema.add("_fitted", "double"))


def mix_documents(docs: DataFrame, groups: Mapping[str, Column], tokens: Column,
                  targets: Mapping[str, Mapping[str, float]] | None = None,
                  id_col: str = "doc_id", share: float = 0.7, seed: int = 1,
                  driver_cells: int = DRIVER_CELLS) -> DataFrame:
    """Draw documents so that expected tokens have target shares in every grouping at once.

    ``groups`` names the groupings (source, language, topic) and ``tokens`` is the weight of a
    document.  ``targets`` gives shares by grouping and value; without it every value has its
    own share of the corpus, tempered.  Nulls form one group, together with values that given
    targets leave out.  About ``share`` of all tokens are drawn, and no document twice.  Each
    document is drawn on its own by a hash of its id, so a repeated run draws the same ones.
    Documents without any token are not drawn.  Rows that share an id are drawn together if they
    are of the same combination, and so are those with a null id.

    Up to ``driver_cells`` combinations of values are fitted on the driver, and more in Spark.

    Returns the columns of ``docs`` and ``inclusion_probability`` for the drawn documents.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "raking")
    weight, chosen, *names = unused_names(docs, "_tokens", "_chance", *(f"_g{i}" for i in range(len(groups))))
    given = [(targets or {}).get(group) for group in groups]
    marked = docs.withColumns({
        weight: F.coalesce(tokens.cast("double"), F.lit(0.0)),
        **{n: F.coalesce(c.cast("string"), F.lit(OTHER)) for n, c in zip(names, groups.values())}})
    marked = marked.withColumns({
        n: F.when(F.col(n).isin(list(known)), F.col(n)).otherwise(OTHER)
        for n, known in zip(names, given) if known is not None})
    cells = stored(spark, marked.groupBy(*names).agg(F.sum(weight).alias("_tokens"))
                   .where("_tokens > 0"), f"{folder}/cells")
    goals, size = [], 1
    for name, known in zip(names, given, strict=True):
        if known is None:
            goal = cells.groupBy(name).agg(F.pow(F.sum("_tokens"), F.lit(TEMPER)).alias("_goal"))
        else:
            goal = spark.createDataFrame(list({OTHER: 0.0, **known}.items()),
                                         f"{name} string, _goal double")
        goals.append(stored(spark, goal, f"{folder}/goals{name}"))
        size *= goals[-1].count()
    few = size <= driver_cells
    fitted = _rake_here(cells, goals, share) if few else _rake_table(cells, goals, share, folder)
    chance = fitted.where("_fitted > 0").select(
        *names, (F.col("_fitted") / F.col("_tokens")).alias(chosen))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 40)) / float(1 << 40)
    return (marked.join(F.broadcast(chance) if few else chance, names)
            .where(draw < F.col(chosen))
            .select(*(c for c in docs.columns if c != "inclusion_probability"),
                    F.col(chosen).alias("inclusion_probability")))
