"""Documents linked by the Jaccard similarity of their word n-grams.

Two documents link when their sets of distinct word n-grams overlap enough.  The join uses
prefixes of the sets, rarest n-grams first: two linked documents must share an n-gram inside
the first part of both.  A document whose first part promises many candidates reads on: with
``m - 1`` more n-grams in the prefix, ``m`` of them must be shared.  A pair is verified on the
whole sets once it shares as many prefix n-grams as the less demanding of the two asks for.

* Equal sets are recognised by a 128-bit hash first and stand for one another, so a group of
  thousands of copies takes part once.
* How rare an n-gram is gets counted exactly over all documents, for the share of n-grams
  with the smallest hashes.  Those come first in every prefix.
* Documents that share a rare n-gram and are of like size meet in one task, which compares
  them with array arithmetic and returns only the smallest partner found.  A meeting with more
  than ``block_docs`` documents is split into blocks, and every pair of blocks is a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import wordarrays as wa
from stratus.llm.components import connected_components, local_components
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

SHARD_BYTES = 8 << 20
MOST_MATCHES = 8
BLOCK_DOCS = 4096
_VERIFY_COST = 20.0
_STEP = 1 << 20  # pairs looked at in one array operation
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_OTHER = np.uint64(0x9E3779B97F4A7C15)
_KNOWN = "shard int, high long, low long, first_id long, grams binary, counts binary"


def _sets(column: pa.Array, n: int):
    """(first row, set hashes, n-grams, set bounds) per block; n-grams are distinct and sorted."""
    for words in wa.word_blocks(column):
        values = wa.word_hashes(words, _LOWER[words.data])
        length = words.word_to - words.word_from
        count = np.where(length >= n, length - n + 1, np.minimum(length, 1))
        row = np.repeat(np.arange(words.n_texts), count)
        start = np.arange(len(row)) + np.repeat(words.word_from - np.cumsum(count) + count, count)
        grams = wa.range_hash(values, start, np.minimum(start + n, words.word_to[row]))
        order = np.lexsort((grams, row))
        row, grams = row[order], grams[order]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
        row, grams = row[first], grams[first]
        bounds = np.searchsorted(row, np.arange(words.n_texts + 1))
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(wa.mixed(grams ^ x), dtype=np.uint64)])
                for x in (np.uint64(0), _OTHER)]
        high, low = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
        yield words.first_row, high, low, grams, bounds


def _signatures(n: int):
    def run(batches):
        for batch in batches:
            at = 0
            for _, high, low, _, bounds in _sets(batch.column("text"), n):
                rows = batch.slice(at, len(high))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("shard"), pa.array(np.diff(bounds)),
                     pa.array(high), pa.array(low)], ["id", "shard", "n_grams", "high", "low"])
                at += len(high)
    return run


def _firsts(docs: pa.Table, copies: pa.Table, n: int):
    """Like ``_sets`` for a shard, with the ids and without sets that stand for no one."""
    ids = docs["id"].combine_chunks()
    known = {(h, low): first for h, low, first in zip(
        *(copies[c].to_pylist() for c in ("high", "low", "first_id")), strict=True)}
    for at, high, low, grams, bounds in _sets(docs["text"].combine_chunks(), n):
        own = ids.slice(at, len(high)).to_numpy(zero_copy_only=False)
        first = np.array([known.get(key, doc) == doc for key, doc
                          in zip(zip(high.tolist(), low.tolist()), own.tolist())], bool)
        first &= np.diff(bounds) > 0
        yield own, first, grams, bounds


def _counted(grams: np.ndarray, share: float) -> np.ndarray:
    return grams <= np.uint64(min(int(share * 2**64), 2**64 - 1))


def _gram_lists(n: int, share: float, parts: int):
    """The n-grams of each shard that are counted, dealt by their value into ``parts``."""
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("grams", pa.binary()),
                        ("counts", pa.binary())])

    def run(docs: pa.Table, copies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        found = [np.zeros(0, np.uint64)]
        for _, first, grams, bounds in _firsts(docs, copies, n):
            found.append(grams[np.repeat(first, np.diff(bounds)) & _counted(grams, share)])
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        part = (grams % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        names, at = np.unique(part[order], return_index=True)
        grams, counts = (np.split(x[order], at[1:]) for x in (grams, counts.astype(np.int64)))
        wa.release_memory()
        return pa.table([pa.array(names), pa.array(np.full(len(names), docs["shard"][0].as_py(),
                                                           np.int32)),
                         pa.array([x.tobytes() for x in grams[:len(names)]], pa.binary()),
                         pa.array([x.tobytes() for x in counts[:len(names)]], pa.binary())],
                        schema=schema)
    return run


def _add_up(lists: pa.Table) -> pa.Table:
    """For each shard, how many documents hold those of its n-grams that others hold too."""
    grams = [np.frombuffer(x, np.uint64) for x in lists["grams"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.int64) for x in lists["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)[place]
    ends = np.cumsum([len(x) for x in grams])[:-1]
    shared = [(x[t > 1], t[t > 1]) for x, t in zip(grams, np.split(total, ends), strict=True)]
    empty = pa.nulls(len(grams), pa.int64())
    return pa.table([lists["shard"], empty, empty, empty,
                     pa.array([x.tobytes() for x, _ in shared], pa.binary()),
                     pa.array([t.tobytes() for _, t in shared], pa.binary())],
                    names=["shard", "high", "low", "first_id", "grams", "counts"])


def _prefixes(n: int, share: float, percent: int):
    """Documents that share a prefix n-gram with another, with their sets in prefix order."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("matches", pa.int32()),
                        ("shared", pa.list_(pa.int64())), ("grams", pa.binary())])

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        out: list[tuple] = []
        lists = known.filter(known["grams"].is_valid())
        grams = np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(x, np.uint64) for x in lists["grams"].to_pylist()])
        held = np.concatenate([np.zeros(0, np.int64)] + [
            np.frombuffer(x, np.int64) for x in lists["counts"].to_pylist()])
        order = np.argsort(grams)
        grams, held = np.append(grams[order], np.uint64(2**64 - 1)), np.append(held[order], 0)
        copies = known.filter(known["high"].is_valid())
        for own, first, mine, bounds in _firsts(docs, copies, n) if docs.num_rows else ():
            at = np.searchsorted(grams, mine)
            count = np.where(grams[at] == mine, held[at], 1)
            count[~_counted(mine, share)] = 1 << 40  # not counted: after all that are
            row = np.repeat(np.arange(len(own)), np.diff(bounds))
            order = np.lexsort((mine, count, row))
            mine, count = mine[order], count[order]
            for i in np.flatnonzero(first):
                size = int(bounds[i + 1] - bounds[i])
                base = size - -(-percent * size // 100) + 1
                # Within its own set a document asks for no more matches than a link needs.
                of = count[bounds[i]:min(bounds[i] + base + MOST_MATCHES - 1, bounds[i + 1])]
                if of[:base].max() == 1:
                    continue
                # Documents with m matches are at most the sum of the counts over m.
                cost = np.cumsum(np.minimum(of, 1 << 20) - 1.0)[base - 1:]
                need = np.arange(1, len(cost) + 1)
                matches = int(np.argmin(cost + _VERIFY_COST * cost / need)) + 1
                whole = mine[bounds[i]:bounds[i + 1]]
                out.append((int(own[i]), size, matches,
                            whole[:base][of[:base] > 1].view(np.int64), whole.tobytes()))
        return pa.table([pa.array(x, t.type) for x, t in zip(zip(*out), schema)],
                        schema=schema) if out else schema.empty_table()
    return run


def _compare(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(docs: pa.Table) -> pa.Table:
        """Link each document of a meeting to the smallest one it is connected with."""
        ids = docs["id"].to_numpy()
        order = np.argsort(ids)
        docs, ids = docs.take(pa.array(order)), ids[order]
        size, need = docs["size"].to_numpy(), docs["matches"].to_numpy()
        guest = docs["guest"].to_numpy()  # two guests meet in the band they come from
        if guest.all():
            return schema.empty_table()
        sets = [np.frombuffer(x, np.uint64) for x in docs["grams"].to_pylist()]
        base = size - -(-percent * size // 100)
        prefix = [x[:b + m] for x, b, m in zip(sets, base, need, strict=True)]
        labels = np.arange(len(ids))
        for first, near in _overlaps(prefix, None):
            pairs = near >= np.minimum(need[first:first + len(near), None], need[None, :])
            pairs &= np.arange(len(ids))[None, :] < np.arange(first, first + len(near))[:, None]
            pairs &= ~(guest[first:first + len(near), None] & guest[None, :])
            rows = np.flatnonzero(pairs.any(axis=1))
            if not len(rows):
                continue
            cols = np.flatnonzero(pairs.any(axis=0))
            for at, common in _overlaps([sets[first + r] for r in rows], [sets[c] for c in cols]):
                a, b = size[first + rows[at:at + len(common)], None], size[None, cols]
                linked = 100 * common >= percent * (a + b - common)
                linked &= pairs[np.ix_(rows[at:at + len(common)], cols)]
                x, y = np.nonzero(linked)
                labels = local_components(len(ids), first + rows[at + x], cols[y], labels)
        moved = labels != np.arange(len(ids))
        return pa.table([ids[moved], ids[labels[moved]]], schema=schema)
    return run


def _overlaps(left: list[np.ndarray], right: list[np.ndarray] | None, rows: int = 256):
    """Sizes of the intersections of all ``left`` with all ``right`` sets, some rows at a time."""
    both = left if right is None else left + right
    owner = np.repeat(np.arange(len(both)), [len(x) for x in both])
    _, gram, total = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    keep = total[gram] > 1
    owner, gram = owner[keep], np.unique(gram[keep], return_inverse=True)[1]
    begin = 0 if right is None else len(left)
    width = len(both) - begin
    inside = owner >= begin
    column, of = owner[inside] - begin, gram[inside]
    order = np.argsort(of, kind="stable")
    column, of = column[order], of[order]
    n_grams = int(gram.max()) + 1 if len(gram) else 0
    start = np.searchsorted(of, np.arange(n_grams + 1))
    spread = np.diff(start)
    hot = np.flatnonzero(spread > max(16, width // 16))  # these go through a matrix product
    dense = np.zeros((width, len(hot)), np.float32)
    for j, g in enumerate(hot):
        dense[column[start[g]:start[g + 1]], j] = 1
    place = np.full(n_grams, -1)
    place[hot] = np.arange(len(hot))
    for first in range(0, len(left), rows):
        last = min(first + rows, len(left))
        a, b = np.searchsorted(owner, (first, last))
        row, mine = owner[a:b] - first, gram[a:b]
        is_hot = place[mine] >= 0
        block = np.zeros((last - first, len(hot)), np.float32)
        block[row[is_hot], place[mine[is_hot]]] = 1
        common = np.rint(block @ dense.T).astype(np.int64)
        row, mine = row[~is_hot], mine[~is_hot]
        n = spread[mine]
        upto = np.cumsum(n)
        flat = common.ravel()
        cuts = np.searchsorted(upto, np.arange(_STEP, n.sum(), _STEP))
        cuts = np.unique([0, *cuts, len(n)])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            many, total = n[a:b], int(n[a:b].sum())
            at = np.repeat(start[mine[a:b]] - np.cumsum(many) + many, many) + np.arange(total)
            flat += np.bincount(np.repeat(row[a:b], many) * width + column[at], minlength=len(flat))
        yield first, common


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 3, percent: int = 90, shard_bytes: int = SHARD_BYTES,
                      counted_share: float | None = None, block_docs: int = BLOCK_DOCS
                      ) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a text
    of fewer than ``n`` words has its whole sequence as its only n-gram.  Returns one row per
    document: the id, ``n_shingles`` (size of its set) and ``component_id``, the smallest id
    reachable over links.  A null or blank text has no n-grams and links with nothing.  Ids
    must be unique; rows with a null id get a null component.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "jaccard")
    if counted_share is None:  # enough for the prefixes, most of whose n-grams occur once
        counted_share = min(1.0, 1.6 * (1 - percent / 100))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"))
    signatures = stored(spark, dealt.mapInArrow(
        _signatures(n), "id long, shard int, n_grams long, high long, low long"),
        f"{folder}/signatures")
    equal = ["n_grams", "high", "low"]
    same = (signatures.where("n_grams > 0").groupBy(*equal)
            .agg(F.min("id").alias("first_id"), F.max("id").alias("_last"),
                 F.collect_set("shard").alias("_shards")).where("first_id < _last"))
    none = {c: F.lit(None).cast(t) for c, t in (("grams", "binary"), ("counts", "binary"))}
    copies = (same.select(F.explode("_shards").alias("shard"), "high", "low", "first_id")
              .withColumns(none))

    def with_documents(known: DataFrame, step, schema: str) -> DataFrame:
        return (dealt.where("id is not null").groupBy("shard").cogroup(known.groupBy("shard"))
                .applyInArrow(step, schema))

    counts = (with_documents(copies, _gram_lists(n, counted_share, shards),
                             "part int, shard int, grams binary, counts binary")
              .groupBy("part").applyInArrow(_add_up, _KNOWN))
    found = stored(spark, with_documents(
        copies.unionByName(counts), _prefixes(n, counted_share, percent),
        "id long, size long, matches int, shared array<long>, grams binary"), f"{folder}/prefixes")

    # Linked sets differ in size by less than one class, so each set also visits the next class.
    band = F.floor(F.log("size") / -math.log(percent / 100 - 1e-9))
    sized = (found.withColumn("_at", F.explode(F.array(
        F.struct(band.alias("band"), F.lit(False).alias("guest")),
        F.struct((band + 1).alias("band"), F.lit(True).alias("guest")))))
        .select(*found.columns, "_at.band", "_at.guest"))
    shared = sized.select("id", "band", F.explode("shared").alias("gram"))
    least = shared.groupBy("gram", "band").agg(F.min("id").alias("b"), F.max("id").alias("_last"))
    meetings = connected_components(
        shared.join(least.where("b < _last"), ["gram", "band"]).select(F.col("id").alias("a"), "b"))
    placed = sized.join(meetings.withColumnRenamed("node", "id"), "id")
    blocks = (placed.groupBy("component", "band").agg(F.count("*").alias("_n")).where("_n > 1")
              .select("component", "band", F.ceil(F.col("_n") / block_docs).alias("_blocks")))
    met = (placed.join(blocks, ["component", "band"])
           .withColumn("_own", F.pmod(F.xxhash64("id"), "_blocks"))
           .withColumn("_with", F.explode(F.expr("sequence(0, _blocks - 1)")))
           .withColumn("_x", F.least("_own", "_with")).withColumn("_y", F.greatest("_own", "_with")))
    links = (met.groupBy("component", "band", "_x", "_y")
             .applyInArrow(_compare(percent), "a long, b long"))
    groups = connected_components(links)
    to_first = signatures.join(same.select(*equal, "first_id"), equal, "left")
    return (to_first.withColumn("node", F.coalesce("first_id", "id")).join(groups, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n_grams").alias("n_shingles"),
                    F.coalesce("component", "node").alias("component_id")))
