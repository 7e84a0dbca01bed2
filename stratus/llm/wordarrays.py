"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Texts are taken in
blocks of bounded size, so the temporary arrays stay small whatever a batch holds; a text
longer than a block is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20_240_229)
_PRIME = (1 << 31) - 1
_BASES = [int(x) for x in _RANDOM.integers(1 << 20, _PRIME - 1, 2)]
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass
class Words:
    """Words of the texts ``first_row`` onwards; ``row[i]`` counts from the block's first text."""

    first_row: int
    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_from: np.ndarray
    word_to: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.word_from)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.word_to - self.word_from)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, length: int) -> np.ndarray:
    """The first powers of ``base`` modulo the prime; a worker keeps the longest list it needed."""
    known = _POWERS.get(base)
    if known is None or len(known) < length:
        known = np.ones(max(BLOCK_BYTES * 2, 1 << (length - 1).bit_length()), np.uint64)
        done = 1
        while done < len(known):  # by doubling
            known[done:2 * done] = known[:done] * np.uint64(pow(base, done, _PRIME)) % np.uint64(_PRIME)
            done *= 2
        _POWERS[base] = known
    return known[:length]


def _folded(values: np.ndarray) -> np.ndarray:
    """Smaller numbers with the same rest modulo the prime 2**31 - 1."""
    return (values & np.uint64(_PRIME)) + (values >> np.uint64(31))


def range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every ``values[start:end]``; equal runs hash equally wherever they stand.

    ``values`` are bytes, or 64-bit numbers that are hashes themselves.  The hash is made of two
    polynomials modulo a prime.  Modulo a power of two, texts made of two alternating patterns
    would collide whatever the base.
    """
    length = len(values)
    total = np.zeros(len(values) + 1, np.uint64)
    found = (end - start).astype(np.uint64) << np.uint64(31)
    for shift, base in ((0, _BASES[0]), (32, _BASES[1])):
        if values.dtype == np.uint8:
            part = _powers(base, length) * values
            if len(values) >> 24:  # the sum of more bytes could overflow
                part = _folded(part)
        else:
            part = (values >> np.uint64(shift)) & np.uint64(_PRIME)
            part = _folded(part * _powers(base, length))
        np.cumsum(part, out=total[1:])
        run = _folded(_folded(total[end] - total[start]))
        run = _folded(_folded(run * _powers(pow(base, -1, _PRIME), length + 1)[start]))
        found = mixed(found ^ np.where(run >= _PRIME, run - np.uint64(_PRIME), run))
    return found


def release_memory() -> None:
    """Return freed memory to the system; a reused Python worker would keep it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # NumPy's arrays come from the same allocator


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of runs of texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to
    release_memory()


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text of a string column."""
    for first, data, offsets in text_blocks(column, block_bytes):
        solid = ~_SPACE[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~solid[:-1]
        edge[offsets] = True
        start = np.flatnonzero(solid & edge[:-1])
        edge[:-1] = ~solid
        edge[offsets] = True
        end = np.flatnonzero(solid & edge[1:]) + 1
        yield Words(first, data, offsets[:-1], start, end,
                    np.searchsorted(start, offsets[:-1]), np.searchsorted(start, offsets[1:]))


def word_hashes(words: Words, data: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each word; ``data`` may be a changed copy of the bytes, as in lower case."""
    return range_hash(words.data if data is None else data, words.start, words.end)


def single_spaced(words: Words) -> Words:
    """The same words with exactly one space between neighbours of a text and none around them."""
    keep = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(keep, words.start, 1)
    np.subtract.at(keep, words.end, 1)
    keep = np.cumsum(keep[:-1]).astype(bool)
    inner = np.ones(len(words.end), bool)
    inner[words.word_to[words.word_to > words.word_from] - 1] = False
    keep[words.end[inner]] = True
    place = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=place[1:])
    data = words.data[keep]
    data[place[words.end[inner]]] = 32
    return Words(words.first_row, data, place[words.text_start], place[words.start],
                 place[words.end], words.word_from, words.word_to)


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray,
           kind: pa.DataType = pa.string()) -> pa.Array:
    """The byte ranges ``data[start:end]`` as a string (or binary) array."""
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    taken = data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    wide = pa.large_string() if kind == pa.string() else pa.large_binary()
    whole = pa.Array.from_buffers(wide, len(start),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(taken)])
    return whole.cast(kind)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, in time linear in their number."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
