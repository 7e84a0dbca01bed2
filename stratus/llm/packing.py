"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Documents are dealt into groups of bounded size and packed there by best-fit decreasing.
Dual feasible functions give a lower bound on the number of sequences any packing of a group
needs; a group that meets its own bound is certified.  The sequences with room left in the other
groups give up their documents, which are dealt anew among those groups and packed again.  Once
that saves nothing, certified groups with gaps take part as well, as their last sequences can
still be joined.  The search ends when the whole table meets its bound or a round of all groups
saves nothing; the packing of a round without savings is dropped.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tokens import _opened, token_blocks, vocabulary_sender
from stratus.session import run_folder, ship_package
from stratus.sources.tables import stored

GROUP_PIECES = 200_000


def best_fit_decreasing(length: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item, largest items first, each into the fullest bin that still has room.

    Items of one size and bins with one room are handled together, so the work depends on the
    number of different sizes rather than on the number of items.
    """
    bins = np.empty(len(length), np.int64)
    order = np.argsort(-length, kind="stable")
    sizes, first = np.unique(-length[order], return_index=True)
    open_bins: dict[int, list[np.ndarray]] = {}
    rooms: list[int] = []
    used = 0

    def leave(room: int, which: np.ndarray) -> None:
        if len(which) and room:
            if room not in open_bins:
                insort(rooms, room)
            open_bins.setdefault(room, []).append(which)

    for size, items in zip((-sizes).tolist(), np.split(order, first[1:]), strict=True):
        while len(items):
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms.pop(at)
                here = np.concatenate(open_bins.pop(room))
            else:
                room = capacity
                here = np.arange(used, used - (-len(items) // (capacity // size)))
                used += len(here)
            each = room // size
            full, rest = divmod(len(items), each)
            full = min(full, len(here))
            bins[items[:full * each]] = np.repeat(here[:full], each)
            items = items[full * each:]
            leave(room - each * size, here[:full])
            here = here[full:]
            if len(here) and len(items):
                bins[items] = here[0]
                leave(room - rest * size, here[:1])
                here, items = here[1:], items[:0]
            leave(room, here)
    return bins


def fewest_bins(length: np.ndarray, count: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins of any packing of ``count`` items of each ``length``."""
    length, count = np.asarray(length, np.int64), np.asarray(count, np.int64)
    if not len(length):
        return 0
    best = -(-int((length * count).sum()) // capacity)
    for least in np.unique(np.minimum(length, capacity - length))[:capacity // 2 + 1]:
        # Items that leave no room for ``least`` fill a bin; smaller items than that are ignored.
        worth = np.where(length > capacity - least, capacity, np.where(length < least, 0, length))
        best = max(best, -(-int((worth * count).sum()) // capacity))
    for k in range(1, 16):
        steps = (k + 1) * length
        worth = np.where(steps % capacity == 0, length * k, steps // capacity * capacity)
        best = max(best, -(-int((worth * count).sum()) // (capacity * k)))
    return best


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                    id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Token pieces of at most ``capacity`` ids; of a longer document the first may be shorter."""
    sent = vocabulary_sender(docs, tokenizer_path)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        vocabulary = _opened(*sent.value)
        for batch in batches:
            at = 0
            for _, n, ids in token_blocks(batch.column("text"), vocabulary, True):
                ids = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
                size = n + 1
                parts = -(-size // capacity)
                row = np.repeat(np.arange(len(n)), parts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                short = (size - (parts - 1) * capacity)[row]
                start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
                length = np.where(piece == 0, short, capacity)
                ends = np.cumsum(length).tolist()
                data = memoryview(ids).cast("B")
                raw = [data[4 * (b - a):4 * b] for a, b in zip(length.tolist(), ends, strict=True)]
                columns = [batch.column("id").take(pa.array(row + at)),
                           pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                           pa.array([zlib.crc32(x) for x in raw], pa.int64())]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in raw],
                                            pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(n)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long"
                            + ", ids array<int>" * with_ids)


def _pack(capacity: int, turn: int):
    def run(pieces: pa.Table) -> pa.Table:
        length = pieces["length"].to_numpy()
        bins = best_fit_decreasing(length, capacity)
        order = np.argsort(bins, kind="stable")
        total = np.cumsum(length[order]) - length[order]
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        offset = np.empty(len(bins), np.int64)
        offset[order] = total - np.maximum.accumulate(np.where(first, total, 0))
        held = np.bincount(bins, length).astype(np.int64)
        group = pieces["group"][0].as_py()
        certified = len(held) == fewest_bins(*np.unique(length, return_counts=True), capacity)
        place = {"sequence_id": (turn << 52) + (group << 24) + bins, "offset": offset,
                 "room": capacity - held[bins], "certified": np.full(len(bins), certified)}
        for name, values in place.items():
            pieces = pieces.append_column(name, pa.array(values))
        return pieces.drop_columns(["group"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document's tokens, followed by ``end_id``, in sequences of ``capacity`` ids.

    Only documents longer than a sequence are cut.  Returns one row per piece: the id,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``, its place there,
    without gaps from 0; and ``ids`` themselves if asked for.  A null text is an empty
    document: one ``end_id``.  Ids may be null or repeat; other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "packing")
    pieces = stored(spark, cut_into_pieces(docs, tokenizer_path, capacity, end_id, id_col,
                                           text_col, with_ids), f"{folder}/pieces")
    plan = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        groups = max(1, -(-rows.count() // group_pieces))
        dealt = rows.select(*plan, F.pmod(F.xxhash64("id", "piece", F.lit(turn)), F.lit(groups))
                            .alias("group"))
        schema = dealt.drop("group").schema.add("sequence_id", "long").add("offset", "long") \
            .add("room", "long").add("certified", "boolean")
        return stored(spark, dealt.groupBy("group").applyInArrow(_pack(capacity, turn), schema),
                      f"{folder}/{turn}")

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    sizes = pieces.groupBy("length").count().collect()  # at most one row for each length
    bound = fewest_bins([x[0] for x in sizes], [x[1] for x in sizes], capacity)
    open_part = packed(pieces, 0)
    done, turn, everyone = [], 0, False
    whole = sequences(open_part)
    while whole > bound:
        turn += 1
        reopened = (F.col("room") > 0) & (F.lit(everyone) | ~F.col("certified"))
        loose = open_part.where(reopened)
        again = packed(loose, turn)
        saved = sequences(loose) - sequences(again)
        if saved > 0:
            done.append(open_part.where(~reopened & (F.col("room") == 0)))
            kept = open_part.where(~reopened & (F.col("room") > 0))
            open_part, whole = again.unionByName(kept), whole - saved
        elif everyone:
            break
        else:
            everyone = True
    for part in done:
        open_part = open_part.unionByName(part)
    return open_part.drop("room", "certified").withColumnRenamed("id", id_col)
