"""Removal of passages that repeat an earlier document, with repeated-phrase automata.

A window of ``window`` consecutive words is a repeat when the same words also stand in a
document with a smaller id; every word such a window covers is removed.  The search works in
dictionaries that follow the documents:

1. Documents are dealt into shards of bounded size.  Whole texts that occur more than once
   are recognised by their hash first, so a large group of copies costs one entry.
2. Every window names one short phrase of its own (the one with the smallest hash), so two
   documents that share a window share its phrase.  Phrases seen in two documents are
   confirmed on their text.
3. Each shard compiles the confirmed phrases that occur in it into an Aho-Corasick automaton
   and streams its documents through it.  The windows around each occurrence are grouped by a
   128-bit hash to find the first document that holds them.
4. Each shard receives the repeated windows it contains and deletes the words they cover.

A dictionary entry is sent once per shard that needs it, never once per occurrence, so a
passage found in a third of all documents is no heavier than any other.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import wordarrays as wa
from stratus.session import ship_package

WINDOW = 50
PHRASE_WORDS = 8
SHARD_BYTES = 16 << 20
_OTHER = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max
_ENTRY = "shard int, phrase string, high long, low long, first_id long"


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)


def _pair(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes of runs of word hashes, as two signed 64-bit halves."""
    return (wa.range_hash(values, start, end).view(np.int64),
            wa.range_hash(wa.mixed(values ^ _OTHER), start, end).view(np.int64))


class _FirstSeen:
    """128-bit hashes with the smallest document id that holds each."""

    def __init__(self, entries: pa.Table):
        high, low, first = (_ids(entries[c]) for c in ("high", "low", "first_id"))
        order = np.lexsort((low, high))
        self.high, self.low, self.first = high[order], low[order], first[order]

    def earlier(self, high: np.ndarray, low: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether a document with a smaller id holds the same words."""
        found = np.zeros(len(high), bool)
        if not len(self.high):
            return found
        at = np.searchsorted(self.high, high)
        while True:  # equal first halves are next to each other; more than one is very rare
            inside = at < len(self.high)
            here = np.minimum(at, len(self.high) - 1)
            same = inside & (self.high[here] == high)
            if not same.any():
                return found
            found |= same & (self.low[here] == low) & (self.first[here] < doc)
            at = np.where(same, at + 1, len(self.high))


def _window_starts(words: wa.Words, window: int) -> np.ndarray:
    """Mask over words: a whole window starts here and ends in the same text."""
    n = words.word_to - words.word_from
    left = np.repeat(words.word_to, n) - np.arange(len(words.start))
    return left >= window


def _chosen_phrases(words: wa.Words, values: np.ndarray, window: int, size: int) -> np.ndarray:
    """First words of the phrases that the block's windows name."""
    valid = np.flatnonzero(_window_starts(words, window))
    if not len(valid):
        return valid
    places = np.arange(len(values) - size + 1)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    ranked = (wa.range_hash(values, places, places + size) >> bits << bits) | places.astype(np.uint64)
    least = wa.sliding_min(ranked, window - size + 1)[valid]
    return np.unique(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _entries(shard: int, doc: np.ndarray, phrase: pa.Array | None = None,
             high: np.ndarray | None = None, low: np.ndarray | None = None) -> pa.Table:
    n = len(doc)
    return pa.table({"shard": pa.array(np.full(n, shard, np.int32)),
                     "phrase": pa.nulls(n, pa.string()) if phrase is None else phrase,
                     "high": pa.nulls(n, pa.int64()) if high is None else pa.array(high),
                     "low": pa.nulls(n, pa.int64()) if low is None else pa.array(low),
                     "first_id": pa.array(doc)})


def _blocks(docs: pa.Table, whole: _FirstSeen | None):
    """Word blocks of a shard with word hashes, ids and the texts that repeat an earlier one."""
    ids = _ids(docs["id"])
    for words in wa.word_blocks(docs["text"].combine_chunks()):
        values = wa.word_hashes(words)
        own = ids[words.first_row:words.first_row + words.n_texts]
        copy = np.zeros(len(own), bool)
        if whole is not None:
            copy = whole.earlier(*_pair(values, words.word_from, words.word_to), own)
        yield words, values, own, copy


def _whole_texts(window: int):
    def run(batches):
        for batch in batches:
            docs = pa.Table.from_batches([batch])
            shards = docs["shard"].combine_chunks().to_numpy(zero_copy_only=False)
            for words, values, own, _ in _blocks(docs, None):
                long = words.word_to - words.word_from >= window
                high, low = _pair(values, words.word_from[long], words.word_to[long])
                found = _entries(0, own[long], None, high, low)
                at = shards[words.first_row:words.first_row + words.n_texts][long]
                yield from found.set_column(0, "shard", pa.array(at)).to_batches()
    return run


def _phrases(window: int, size: int):
    def run(docs: pa.Table, whole: pa.Table) -> pa.Table:
        out = [_entries(0, np.zeros(0, np.int64))]
        if docs.num_rows:
            shard = docs["shard"][0].as_py()
            for words, values, own, copy in _blocks(docs, _FirstSeen(whole)):
                first = _chosen_phrases(words, values, window, size)
                row = words.row[first]
                first, row = first[~copy[row]], row[~copy[row]]
                text = wa.single_spaced(words)
                phrase = wa.slices(text.data, text.start[first], text.end[first + size - 1])
                out.append(_entries(shard, own[row], phrase))
        return pa.concat_tables(out)
    return run


def _automaton(phrases: pa.Table) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases["phrase"].to_pylist():
        # One character for each byte, so that places in the text are places in its bytes.
        found.add_word(phrase.encode().decode("latin-1"), len(phrase.encode()))
    found.make_automaton()
    return found


def _windows(window: int, size: int):
    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        out = [_entries(0, np.zeros(0, np.int64))]
        is_phrase = known["phrase"].is_valid()
        phrases = known.filter(is_phrase)
        if docs.num_rows and phrases.num_rows:
            shard = docs["shard"][0].as_py()
            automaton = _automaton(phrases)
            whole = _FirstSeen(known.filter(pa.compute.invert(is_phrase)))
            for words, values, own, copy in _blocks(docs, whole):
                text = wa.single_spaced(words)
                hits = np.array([(end + 1 - length, end + 1) for end, length
                                 in automaton.iter(text.data.tobytes().decode("latin-1"))],
                                np.int64).reshape(-1, 2)
                first = np.searchsorted(text.start, hits[:, 0])
                last = np.minimum(first + size - 1, len(text.end) - 1)
                first = np.minimum(first, len(text.start) - 1)
                aligned = (text.start[first] == hits[:, 0]) & (text.end[last] == hits[:, 1])
                first = first[aligned]
                near = np.zeros(len(values) + 1, np.int64)
                np.add.at(near, np.maximum(first - (window - size), 0), 1)
                np.subtract.at(near, first + 1, 1)
                row = words.row
                start = np.flatnonzero((np.cumsum(near[:-1]) > 0) & ~copy[row]
                                       & _window_starts(words, window))
                out.append(_entries(shard, own[row[start]], None,
                                    *_pair(values, start, start + window)))
        return pa.concat_tables(out)
    return run


def _deletion(window: int):
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        if docs.num_rows:
            seen = _FirstSeen(known)
            at = 0
            for words, values, own, copy in _blocks(docs, seen):
                row = words.row
                start = np.flatnonzero(_window_starts(words, window) & ~copy[row])
                high, low = _pair(values, start, start + window)
                start = start[seen.earlier(high, low, own[row[start]])]
                cover = np.zeros(len(values) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.subtract.at(cover, start + window, 1)
                gone = (np.cumsum(cover[:-1]) > 0) | copy[row]
                counts = np.bincount(row[~gone], minlength=words.n_texts)
                upto = np.cumsum(counts)
                rest = wa.single_spaced(wa.Words(
                    words.first_row, words.data, words.text_start, words.start[~gone],
                    words.end[~gone], upto - counts, upto))
                ends = np.r_[rest.text_start[1:], len(rest.data)]
                n = words.word_to - words.word_from
                out.append(pa.table([
                    docs["id"].combine_chunks().slice(at, words.n_texts), pa.array(n),
                    pa.array(n - counts), wa.slices(rest.data, rest.text_start, ends)],
                    schema=schema))
                at += words.n_texts
        return pa.concat_tables(out) if out else schema.empty_table()
    return run


def _repeated(found: DataFrame, *keys: str) -> DataFrame:
    """Entries of more than one document, once for each shard that holds them."""
    return (found.groupBy(*keys)
            .agg(F.min("first_id").alias("first_id"), F.max("first_id").alias("_last"),
                 F.collect_set("shard").alias("_shards"))
            .where("first_id < _last")
            .select(F.explode("_shards").alias("shard"),
                    *(F.col(c) if c in keys else F.lit(None).cast(t).alias(c)
                      for c, t in (("phrase", "string"), ("high", "long"), ("low", "long"))),
                    "first_id"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW, phrase_words: int = PHRASE_WORDS,
                             shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Delete every word that lies in a window also found in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    words that stay joined by single spaces.  Windows are judged on the input, not on what
    is left of it.  A null or blank text has no words and an empty ``kept_text``; texts
    shorter than a window are never changed.  Rows that share an id never remove each
    other's words, and a null id counts as the largest.  Other columns are not looked at.
    """
    if not 1 <= phrase_words <= window:
        raise ValueError("phrase_words must lie between 1 and window")
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"))

    def with_documents(known: DataFrame, step, schema: str) -> DataFrame:
        return dealt.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(step, schema)

    copies = _repeated(dealt.mapInArrow(_whole_texts(window), _ENTRY), "high", "low")
    phrases = _repeated(with_documents(copies, _phrases(window, phrase_words), _ENTRY), "phrase")
    windows = _repeated(with_documents(copies.unionByName(phrases), _windows(window, phrase_words),
                                       _ENTRY), "high", "low")
    return with_documents(
        copies.unionByName(windows), _deletion(window),
        "id long, n_words long, n_removed long, kept_text string",
    ).withColumnRenamed("id", id_col)
