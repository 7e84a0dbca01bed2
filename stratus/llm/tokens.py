"""Token ids and token counts of texts, merging each distinct piece of text only once.

A byte-level vocabulary with the usual split pattern never joins text across the white space
before a word.  A text is therefore cut there into units such as `` word,`` and line feeds, and
its tokens are those of its units.  Which vocabulary strings encode alone as one token is
worked out once, before the job starts; units among them count one token without any merging.
Only other units are merged, each distinct one once per worker while the worker's bounded memory
of units lasts.  Where the vocabulary numbers its tokens in the order of its merges, its faster
twin library merges them.  Texts with white space outside ASCII or with a special
string of the vocabulary go to the library whole, as do all texts for other kinds of vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm import wordarrays as wa
from stratus.session import ship_package

REMEMBERED_UNITS = 1_000_000
UNIT_BLOCK_BYTES = 1 << 20
#: UTF-8 of the white-space characters outside ASCII.
_WIDE_SPACE = (rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|"
               rb"\xe3\x80\x80")

#: The split pattern of byte-level vocabularies.
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
          r"\s+(?!\S)|\s+")


def read_vocabulary(path: str) -> tuple[str, bytes]:
    """Kind and content of a tokenizer file, to be sent along with a job."""
    with open(path, "rb") as file:
        return os.path.splitext(path)[1], file.read()


class Vocabulary:
    """A tokenizer library with the memory of units it has already encoded."""

    def __init__(self, kind: str, content: bytes, single: np.ndarray | None = None,
                 single_ids: np.ndarray | None = None, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.by_unit = False
        if kind == ".json":
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(content.decode())
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            self.tokenizer.encode_special_tokens = special_as_text
            made = json.loads(content)
            before = made.get("pre_tokenizer") or {}
            self.by_unit = (made.get("normalizer") is None and before.get("type") == "ByteLevel"
                            and before.get("use_regex", True)
                            and not before.get("add_prefix_space"))
            special = [re.escape(x["content"].encode()) for x in made.get("added_tokens") or ()
                       if not special_as_text]
            self.whole = re.compile(b"|".join([_WIDE_SPACE, *special]))
            self.merger, self.token_bytes = _rank_merger(made) if self.by_unit else (None, None)
        elif kind == ".model":
            from sentencepiece import SentencePieceProcessor

            self.tokenizer = SentencePieceProcessor(model_proto=content)
        else:
            raise ValueError(f"neither a .json nor a .model tokenizer: {kind}")
        self.single = single if single is not None else np.zeros(0, np.uint64)
        self.single_ids = single_ids
        self._forget()

    def _forget(self) -> None:
        self.units = self.single
        self.counts = np.ones(len(self.units), np.int64)
        self.first = np.arange(len(self.units))
        self.flat = self.single_ids if self.single_ids is not None else np.zeros(
            len(self.units), np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        if hasattr(self.tokenizer, "encode_batch"):
            return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return self.tokenizer.encode(texts, num_threads=1)

    def _merged(self, data: np.ndarray, start: np.ndarray, end: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some units, and how many each has."""
        blank = wa._SPACE[data[end - 1]] if self.merger else np.ones(len(start), bool)
        spaces = self.encode(wa.slices(data, start[blank], end[blank]).to_pylist())
        counts = np.zeros(len(start), np.int64)
        counts[blank] = [len(x) for x in spaces]
        if self.merger and not blank.all():
            # One call merges all: units part before a space, and a line feed parts the others.
            start, end = start[~blank], end[~blank]
            marked = data[start] != 32
            stop = np.cumsum(end - start + marked)
            begin = stop - (end - start)
            text = np.full(stop[-1], 10, np.uint8)
            text[_runs(begin, stop)] = data[_runs(start, end)]
            ids = np.array(self.merger.encode_ordinary(text.tobytes().decode()), np.uint32)
            size = self.token_bytes[ids]
            at = np.cumsum(size) - size
            mark = np.zeros(len(text) + 1, bool)
            mark[begin[marked] - 1] = True
            ids, at = ids[~mark[at]], at[~mark[at]]
            counts[~blank] = np.bincount(np.searchsorted(stop, at, "right"), minlength=len(stop))
            if not blank.any():
                return ids, counts
        else:
            ids = np.zeros(0, np.uint32)
        every = np.empty(counts.sum(), np.uint32)
        of_space = np.repeat(blank, counts)
        every[of_space] = [i for x in spaces for i in x]
        every[~of_space] = ids
        return every, counts

    def single_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and ids of the vocabulary strings that encode alone as one token."""
        if not self.by_unit:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        texts = [self.tokenizer.decode([i], skip_special_tokens=False)
                 for i in range(self.tokenizer.get_vocab_size())]
        texts = [x for x in texts if x and "�" not in x and not self.whole.search(x.encode())]
        alone = {x: ids[0] for x, ids in zip(texts, self.encode(texts), strict=True)
                 if len(ids) == 1}
        data = np.frombuffer("".join(alone).encode(), np.uint8)
        ends = np.cumsum([len(x.encode()) for x in alone])
        hashes = _unit_hashes(data, np.r_[0, ends[:-1]], ends)
        order = np.argsort(hashes)
        return hashes[order], np.fromiter(alone.values(), np.uint32)[order]

    def places(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each unit's tokens lie in this memory; unknown units are encoded first."""
        hashes = _unit_hashes(data, start, end)
        if len(self.units) > REMEMBERED_UNITS:
            self._forget()
        names, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.units, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.units)
        new[inside] = self.units[at[inside]] != names[inside]
        if new.any():
            added, counts = self._merged(data, start[first[new]], end[first[new]])
            begin = np.cumsum(counts) - counts + len(self.flat)
            self.flat = np.concatenate([self.flat, added])
            into = at[new]
            self.units = np.insert(self.units, into, names[new])
            self.counts = np.insert(self.counts, into, counts)
            self.first = np.insert(self.first, into, begin)
            at = np.searchsorted(self.units, names)
        return at[of]


def _runs(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The whole numbers of every range ``start:end``, one range after the other."""
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def byte_level_tokens(made: dict) -> dict[bytes, int]:
    """The bytes and id of each token of a byte-level vocabulary, special ones left out."""
    # Printable bytes stand for themselves in the file, and the others for 256 and up in turn.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {x["content"] for x in made.get("added_tokens") or ()}
    return {bytes(byte_of[c] for c in token): i for token, i in made["model"]["vocab"].items()
            if token not in special}


def _rank_merger(made: dict):
    """The same merges in the library that ranks tokens by id, and each token's bytes.

    Nothing is returned unless every merge makes a token with a larger id than the one before,
    which is what makes the two libraries agree.
    """
    import tiktoken

    vocabulary = made["model"]["vocab"]
    merged = [vocabulary["".join(x if isinstance(x, list) else x.split(" "))]
              for x in made["model"]["merges"]]
    if merged != sorted(set(merged)) or made["model"].get("ignore_merges"):
        return None, None
    ranks = byte_level_tokens(made)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(x) for x in ranks]
    return tiktoken.Encoding("units", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={}), sizes


def _unit_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return wa.range_hash(data, start, end)


def _units(words: wa.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the units of a block in order: words with the space before them, and the rest."""
    data, n = words.data, words.word_to - words.word_from
    text_end = np.r_[words.text_start[1:], len(data)]
    row = words.row
    first = np.zeros(len(words.start), bool)
    first[words.word_from[n > 0]] = True
    gap = np.where(first, words.text_start[row], np.r_[0, words.end[:-1]])  # where white space begins
    spaced = (words.start > gap) & (data[np.maximum(words.start - 1, 0)] == 32)
    start = words.start - spaced
    # White space that no word takes: its last character stands alone if a word follows at once.
    odd = (start > gap) & ~spaced
    long = start - odd > gap
    tail = np.where(n > 0, words.end[np.maximum(words.word_to - 1, 0)] if len(words.end) else 0,
                    words.text_start)
    rest = text_end > tail
    starts = np.concatenate([start, start[odd] - 1, gap[long], tail[rest]])
    ends = np.concatenate([words.end, start[odd], (start - odd)[long], text_end[rest]])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


def token_blocks(column: pa.Array, vocabulary: Vocabulary, with_ids: bool):
    """(first row, tokens per text, all ids of the block or None) for a string column."""
    if not vocabulary.by_unit:
        texts = column.fill_null("").to_pylist()
        for at in range(0, len(texts), 64):
            ids = vocabulary.encode(texts[at:at + 64])
            yield (at, np.array([len(x) for x in ids], np.int64),
                   np.concatenate([np.asarray(x, np.uint32) for x in ids]) if with_ids else None)
        return
    for words in wa.word_blocks(column, UNIT_BLOCK_BYTES):
        start, end = _units(words)
        at = vocabulary.places(words.data, start, end) if len(start) else np.zeros(0, np.int64)
        counts = vocabulary.counts[at]
        total = np.r_[0, np.cumsum(counts)]
        bounds = np.searchsorted(start, np.r_[words.text_start, len(words.data)])
        tokens = np.diff(total[bounds])
        ids = None
        if with_ids:
            ids = vocabulary.flat[np.repeat(vocabulary.first[at] - total[:-1], counts)
                                  + np.arange(total[-1])]
        odd = np.unique([np.searchsorted(words.text_start, x.start(), "right") - 1
                         for x in vocabulary.whole.finditer(words.data.tobytes())]).astype(int)
        if len(odd):
            text_end = np.r_[words.text_start[1:], len(words.data)]
            whole = vocabulary.encode([words.data[words.text_start[i]:text_end[i]].tobytes()
                                       .decode() for i in odd])
            if with_ids:
                parts = np.split(ids, np.cumsum(tokens)[:-1])
                for i, x in zip(odd, whole, strict=True):
                    parts[i] = np.asarray(x, np.uint32)
                ids = np.concatenate(parts)
            tokens[odd] = [len(x) for x in whole]
        yield words.first_row, tokens, ids


@lru_cache(maxsize=2)
def _opened(kind: str, content: bytes, single: bytes, ids: bytes, special_as_text: bool) -> Vocabulary:
    return Vocabulary(kind, content, np.frombuffer(single, np.uint64), np.frombuffer(ids, np.uint32),
                      special_as_text)


def forget_vocabularies() -> None:
    """Free the tokenizers that a reused Python worker still holds from an earlier job."""
    _opened.cache_clear()
    wa.release_memory()


def vocabulary_sender(docs: DataFrame, path: str, special_as_text: bool = False):
    """A broadcast of the tokenizer file with its proven single tokens (a few MB whatever the data).

    One task finds the single tokens, as the driver would keep the memory of a loaded tokenizer.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, content = read_vocabulary(path)
    sent = spark.sparkContext.broadcast((kind, content))

    def prove(batches):
        for _ in batches:
            single, ids = Vocabulary(*sent.value, special_as_text=special_as_text).single_tokens()
            yield pa.RecordBatch.from_arrays([pa.array([single.tobytes()]), pa.array([ids.tobytes()])],
                                             ["single", "ids"])
            wa.release_memory()

    found = spark.range(0, 1, 1, 1).mapInArrow(prove, "single binary, ids binary").first()
    return spark.sparkContext.broadcast(
        (kind, content, bytes(found.single), bytes(found.ids), special_as_text))


def token_count(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> Column:
    """Tokens of each whole text as a column of ``docs``; a null text counts as empty."""
    ship_package(docs.sparkSession)
    sent = vocabulary_sender(docs, tokenizer_path)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        tokens = [x for _, x, _ in token_blocks(texts, _opened(*sent.value), False)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *tokens]))

    return counted.asNondeterministic()(text_col)  # keeps the planner from running it twice


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Tokens of each whole text, without any that the library adds at its ends.

    Returns one row per input row: the id, ``n_bytes`` of the text in UTF-8, ``n_tokens`` and
    ``over_limit``, whether that is more than ``limit``.  A null text counts as empty.  Ids may
    be null or repeat, and other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    sent = vocabulary_sender(docs, tokenizer_path)
    size = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))

    def run(batches):
        vocabulary = _opened(*sent.value)
        for batch in batches:
            tokens = [x for _, x, _ in token_blocks(batch.column("text"), vocabulary, False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *tokens]))],
                ["id", "n_bytes", "n_tokens"])

    kind = size.schema["id"].dataType.simpleString()
    return (size.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
