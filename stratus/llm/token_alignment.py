"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Where tokens of both end together the text is cut, and
between two cuts every token of one side is linked with every token of the other.

The two sequences are merged like sorted lists, for all documents of a block in lockstep: one
vector holds the place of every document in each sequence, and a step moves all of them on and
notes where both sides met.  Documents that are through leave the vector.  Long documents are
entered as several stretches that begin at a cut, so a block ends soon after its typical document.

How common a link is gets counted over the whole corpus.  Documents travel in shards of bounded
size, and a shard receives each of its different links once, with its count.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import wordarrays as wa
from stratus.llm.tokens import (_opened, _runs, byte_level_tokens, read_vocabulary, token_blocks,
                                vocabulary_sender)
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

SHARD_BYTES = 24 << 20
BLOCK_BYTES = 1 << 20
_STRETCH = 256  # tokens after which a long document may be entered anew
_FEW_LINKS = 1 << 12  # a group with more links is counted by its different tokens


@lru_cache(maxsize=2)
def _token_bytes(kind: str, content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and where those of each id begin."""
    if kind == ".json":
        made = json.loads(content)
        known = {i: x for x, i in byte_level_tokens(made).items()}
        known |= {x["id"]: x["content"].encode() for x in made.get("added_tokens") or ()}
        tokens = [known.get(i, b"") for i in range(max(known) + 1)]
    else:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        tokens = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode()
                  for i, x in enumerate(pieces)]
    return (np.frombuffer(b"".join(tokens), np.uint8),
            np.cumsum([0, *map(len, tokens)]))


def _encoded(spaced: pa.Array, sent: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per text and all ids, for texts that begin with an added space."""
    if sent[0] == ".model":  # the library adds the space itself
        spaced = pa.array([x and x[1:] for x in spaced.to_pylist()], pa.string())
    parts = [(n, ids) for _, n, ids in token_blocks(spaced, _opened(*sent), True)]
    return np.concatenate([n for n, _ in parts]), np.concatenate([ids for _, ids in parts]).astype(np.int64)


def _same_bytes(ids: np.ndarray, counts: np.ndarray, table: tuple, data: np.ndarray,
                offsets: np.ndarray) -> np.ndarray:
    """Which texts are exactly the bytes of their tokens."""
    flat, begin = table
    size = np.r_[0, np.cumsum(begin[ids + 1] - begin[ids])]
    token = np.r_[0, np.cumsum(counts)]
    joined = size[token]
    good = np.diff(joined) == np.diff(offsets)
    if len(ids) == 0:
        return good
    made = flat[_runs(begin[ids], begin[ids + 1])]
    if good.all():
        wrong = np.r_[0, np.cumsum(made != data)]
        return wrong[offsets[1:]] == wrong[offsets[:-1]]
    for i in np.flatnonzero(good):
        good[i] = (made[joined[i]:joined[i + 1]] == data[offsets[i]:offsets[i + 1]]).all()
    return good


def cut_together(end_a: np.ndarray, end_b: np.ndarray, last_a: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side end where one of the other side does.

    The ends ascend over all documents of a block, and ``last_a`` is each document's last token on
    the first side.  Both sides end together there.
    """
    cut_a, cut_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    if not len(end_a):
        return cut_a, cut_b
    # A stretch ends with its document or with the first cut after so many tokens.
    stop = np.union1d(last_a, np.arange(_STRETCH - 1, len(end_a), _STRETCH))
    apart = np.flatnonzero(end_b[np.searchsorted(end_b, end_a[stop])] != end_a[stop])
    while len(apart):
        stop[apart] += 1
        apart = apart[end_b[np.searchsorted(end_b, end_a[stop[apart]])] != end_a[stop[apart]]]
    stop = np.unique(stop)
    a = np.r_[0, stop[:-1] + 1]
    b = np.r_[0, np.searchsorted(end_b, end_a[stop[:-1]]) + 1]
    while len(a):
        x, y = end_a[a], end_b[b]
        met = x == y
        cut_a[a[met]] = True
        cut_b[b[met]] = True
        a, b = a + (x <= y), b + (y <= x)
        left = a <= stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    return cut_a, cut_b


def _links(ids_a: np.ndarray, ids_b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray,
           row: np.ndarray, width: int, pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Different links of each text as ``text * pairs + a * width + b``, and how often each occurs."""
    n_a, n_b = np.diff(from_a), np.diff(from_b)
    few = n_a * n_b <= _FEW_LINKS
    size = np.where(few, n_a * n_b, 0)
    group = np.repeat(np.arange(len(n_a)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    keys = [row[group] * pairs + ids_a[from_a[group] + place // n_b[group]] * width
            + ids_b[from_b[group] + place % n_b[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(~few):
        a, of_a = np.unique(ids_a[from_a[g]:from_a[g + 1]], return_counts=True)
        b, of_b = np.unique(ids_b[from_b[g]:from_b[g + 1]], return_counts=True)
        keys.append(row[g] * pairs + (a[:, None] * width + b).ravel())
        times.append(np.outer(of_a, of_b).ravel())
    keys, times = np.concatenate(keys), np.concatenate(times)
    if few.all():
        return np.unique(keys, return_counts=True)
    names, of = np.unique(keys, return_inverse=True)
    total = np.zeros(len(names), np.int64)
    np.add.at(total, of, times)
    return names, total


@lru_cache(maxsize=2)
def _numerals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal forms of all numbers below ``size``, each with room for a sign behind it."""
    forms = [b"%d," % i for i in range(size)]
    return np.frombuffer(b"".join(forms), np.uint8), np.cumsum([0, *map(len, forms)])


def _written_groups(ids_a: np.ndarray, ids_b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray,
                    groups: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text, given how many groups it has."""
    n_a, n_b = np.diff(from_a), np.diff(from_b)
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[np.arange(len(ids_a)) + np.repeat(from_b[:-1], n_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(from_a[1:], n_b)] = ids_b
    flat, begin = _numerals(1 << int(ids.max(initial=0)).bit_length())
    data = flat[_runs(begin[ids], begin[ids + 1])]
    end = np.r_[0, np.cumsum(begin[ids + 1] - begin[ids])]
    data[end[from_a[1:] + from_b[:-1]] - 1] = ord("|")
    data[end[from_a[1:] + from_b[1:]] - 1] = ord(";")
    upto = np.r_[0, np.cumsum(groups)]
    stop = end[(from_a + from_b)[upto]]
    return wa.slices(data, stop[:-1], np.maximum(stop[1:] - (groups > 0), stop[:-1]))


def _aligned(spaced: pa.Array, sent_a: tuple, sent_b: tuple) -> dict[str, pa.Array]:
    """Alignment of some texts; each is given with its added space, and null if it is empty."""
    _, data, offsets = next(wa.text_blocks(spaced, 1 << 62))
    tables = [_token_bytes(*sent[:2]) for sent in (sent_a, sent_b)]
    (n_a, ids_a), (n_b, ids_b) = (_encoded(spaced, sent) for sent in (sent_a, sent_b))
    good = (_same_bytes(ids_a, n_a, tables[0], data, offsets)
            & _same_bytes(ids_b, n_b, tables[1], data, offsets))
    ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
    n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
    ends = [np.cumsum(begin[ids + 1] - begin[ids]) for ids, (_, begin)
            in ((ids_a, tables[0]), (ids_b, tables[1]))]
    cut_a, cut_b = cut_together(*ends, np.cumsum(n_a)[n_a > 0] - 1)
    from_a, from_b = (np.r_[0, np.flatnonzero(cut) + 1] for cut in (cut_a, cut_b))
    row = np.repeat(np.arange(len(n_a)), n_a)[from_a[1:] - 1]
    groups = np.bincount(row, minlength=len(n_a))
    width = len(tables[1][1]) - 1
    pairs = (len(tables[0][1]) - 1) * width
    links, times = _links(ids_a, ids_b, from_a, from_b, row, width, pairs)
    bounds = np.searchsorted(links, np.arange(len(n_a) + 1) * pairs)
    upto = np.r_[0, np.cumsum(times)]
    code = (links % pairs).astype(np.uint32 if pairs < 1 << 32 else np.uint64)
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(groups),
            "n_links": pa.array(np.diff(upto[bounds])),
            "groups": _written_groups(ids_a, ids_b, from_a, from_b, groups),
            "links": _packed(code, bounds), "times": _packed(times.astype(np.uint32), bounds)}


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    size = values.itemsize
    return wa.slices(values.view(np.uint8), bounds[:-1] * size, bounds[1:] * size, pa.binary())


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id",
                 text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes of each whole text.

    The tokenizers see the text after one added space, and special strings in it are plain text.
    Returns one row per input row: the id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``
    as text, such as ``a1,a2|b1;a3|b2,b3`` with the ids in order; and ``links``, ``times`` and
    ``shard`` for ``count_links``.  Null and empty texts, and those that one side's tokens do not
    give back byte for byte, have no tokens and an empty ``groups``.  Ids may be null or repeat, and
    other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    senders = [vocabulary_sender(docs, path, special_as_text=True) for path in (path_a, path_b)]
    texts = docs.select(F.col(id_col).alias("id"), F.when(
        F.length(text_col) > 0, F.concat(F.lit(" "), text_col)).alias("text"))

    def run(batches):
        done, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for _, data, offsets in wa.text_blocks(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(at, len(offsets) - 1)
                found = _aligned(part.column("text"), *(x.value for x in senders))
                shard = pa.array(np.full(len(part), first + done // shard_bytes))
                yield pa.RecordBatch.from_arrays([part.column("id"), *found.values(), shard],
                                                 ["id", *found, "shard"])
                at, done = at + len(part), done + len(data)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                            "links binary, times binary, shard long").withColumnRenamed("id", id_col)


def _codes(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_links(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How common the links of each text are in the corpus, from the rows of ``align_tokens``.

    The count of a link is the number of texts that hold it.  Adds ``n_best``, the links whose count
    is the highest of all links of their first token, and ``count_sum`` over all links of the text;
    drops ``links``, ``times`` and ``shard``.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "token-links")
    aligned = stored(spark, aligned, f"{folder}/aligned")
    ids_a, width = (len(_token_bytes(*read_vocabulary(p))[1]) - 1 for p in (path_a, path_b))
    code = np.uint32 if ids_a * width < 1 << 32 else np.uint64

    def held(batches):
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(shards)) + 1, len(shards)]
            for a, b in zip(cuts[:-1], cuts[1:]) if len(shards) else ():
                links, n = np.unique(_codes(batch.column("links").slice(a, b - a), code), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), shards[a])), pa.array(links.astype(np.int64)), pa.array(n)],
                    ["shard", "link", "n"])

    of_shard = stored(spark, aligned.select("shard", "links").mapInArrow(held, "shard long, link long, n long")
                      .groupBy("shard", "link").agg(F.sum("n").alias("n")), f"{folder}/shards")
    token = F.expr(f"link div {width}")
    total = stored(spark, of_shard.groupBy("link").agg(F.sum("n").alias("n")), f"{folder}/total")
    top = total.groupBy(token.alias("a")).agg(F.max("n").alias("top"))  # one row per token of a vocabulary
    known = (of_shard.select("shard", "link").join(total, "link").join(F.broadcast(top), token == F.col("a"))
             .select("shard", "link", "n", (F.col("n") == F.col("top")).alias("best")))
    rest = [c for c in aligned.columns if c not in ("links", "times", "shard")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in rest)

    def scored(texts: pa.Table, known: pa.Table) -> pa.Table:
        links = known["link"].to_numpy()
        order = np.argsort(links)
        links, n = links[order], known["n"].to_numpy()[order]
        best = known["best"].to_numpy()[order]
        at = np.searchsorted(links, _codes(texts["links"], code).astype(np.int64))
        times = _codes(texts["times"], np.uint32).astype(np.int64)
        size = [len(x) // np.dtype(np.uint32).itemsize for x in texts["times"].to_pylist()]
        bounds = np.cumsum([0, *size])
        for name, values in (("n_best", times * best[at]), ("count_sum", times * n[at])):
            upto = np.r_[0, np.cumsum(values)]
            texts = texts.append_column(name, pa.array(np.diff(upto[bounds])))
        return texts.drop_columns(["links", "times", "shard"])

    return (aligned.groupBy("shard").cogroup(known.groupBy("shard"))
            .applyInArrow(scored, f"{schema}, n_best long, count_sum long"))
