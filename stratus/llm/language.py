"""Language identification for texts that mix languages.

The script of a word narrows its candidate languages.  Byte n-grams give the word a score in
each of them, and the Viterbi algorithm labels the words of a text at once, charging a penalty
for every switch, so that single odd words do not start a span.  A text has the language that
covers most of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import wordarrays as wa
from stratus.llm.tokens import forget_vocabularies
from stratus.session import ship_package

UNKNOWN = "und"
TABLE_BITS = 17
MAX_TRAINING_DOCS = 20_000
LEAST_DOCS = 100
SWITCH_PENALTY = 8.0
PART_BYTES = 6 << 20
_SIZES = (2, 3, 4)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
#: Scripts by the first byte of their letters in UTF-8: first byte, last byte, name.
SCRIPTS = ((0x41, 0x5A, "Latin"), (0x61, 0x7A, "Latin"), (0xC3, 0xC9, "Latin"),
           (0xCD, 0xCF, "Greek"), (0xD0, 0xD4, "Cyrillic"), (0xD5, 0xD6, "Armenian"),
           (0xD7, 0xD7, "Hebrew"), (0xD8, 0xDB, "Arabic"), (0xE0, 0xE0, "Indic"),
           (0xE1, 0xE1, "Other"), (0xE3, 0xE3, "Kana"), (0xE4, 0xE9, "Han"),
           (0xEA, 0xED, "Hangul"))
_BITS = {name: 1 << i for i, name in enumerate(dict.fromkeys(x[2] for x in SCRIPTS))}
_SCRIPT = np.zeros(256, np.int32)
for _first, _last, _name in SCRIPTS:
    _SCRIPT[_first:_last + 1] = _BITS[_name]


@dataclass
class LanguageModel:
    """Log weights of hashed n-grams for each language, and the scripts each is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def _grams(words: wa.Words, size: int) -> np.ndarray:
    """Table cell of the n-gram that starts at each byte."""
    data = np.append(_FOLD[words.data], np.full(size, 32, np.uint8)).astype(np.uint32)
    value = np.full(len(words.data), size, np.uint32)
    for i in range(size):
        value = value * np.uint32(0x01000193) ^ data[i:len(words.data) + i]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


def _count_grams(languages: list[str]):
    def run(batches):
        cells = len(_SIZES) << TABLE_BITS
        counts = np.zeros((len(languages), cells))
        scripts = np.zeros((len(languages), len(_BITS)))
        for batch in batches:
            label = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], int)
            for words in wa.word_blocks(batch.column("text")):
                own = label[words.first_row:words.first_row + words.n_texts]
                of = np.repeat(own, np.diff(np.r_[words.text_start, len(words.data)]))
                for i, size in enumerate(_SIZES):
                    at = _grams(words, size).astype(np.int64) + (i << TABLE_BITS)
                    counts += np.bincount(of * cells + at, minlength=counts.size).reshape(counts.shape)
                for i, bit in enumerate(_BITS.values()):
                    scripts[:, i] += np.bincount(of, _SCRIPT[words.data] == bit, len(languages))
        yield pa.RecordBatch.from_arrays([pa.array([counts.astype(np.float32).tobytes()]),
                                          pa.array([scripts.tobytes()])], ["counts", "scripts"])
    return run


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn n-gram weights from texts with a language label.

    About ``max_docs`` different texts are used, chosen by a hash of the text, which bounds the
    work whatever the table holds.  Each language has an equal part of them, of at least
    ``LEAST_DOCS``, and one with fewer texts gives all.  Copies count once.  Rows without a text
    or label are left out.  Without any labelled row the model knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    place = F.xxhash64("text")
    languages = {r[0]: r[1] for r in rows.select("lang", place.alias("place")).distinct()
                 .groupBy("lang").count().collect()}
    names = sorted(languages)
    cells = len(_SIZES) << TABLE_BITS
    counts, scripts = np.zeros((len(names), cells)), np.zeros((len(names), len(_BITS)))
    if names:
        part = max(LEAST_DOCS, max_docs // len(names))
        upto = F.create_map(*(F.lit(x) for name, n in languages.items()
                              for x in (name, int(min(1.0, part / n) * (1 << 30)))))
        chosen = rows.where(F.pmod(place, F.lit(1 << 30)) < upto[F.col("lang")]).distinct()
        parts = chosen.repartition(4).mapInArrow(_count_grams(names),
                                                 "counts binary, scripts binary")
        for row in parts.toLocalIterator():
            counts += np.frombuffer(row.counts, np.float32).reshape(counts.shape)
            scripts += np.frombuffer(row.scripts).reshape(scripts.shape)
    weights = np.zeros((cells, len(names)), np.float32)
    for i in range(len(_SIZES) if names else 0):
        part = slice(i << TABLE_BITS, (i + 1) << TABLE_BITS)
        smooth = counts[:, part] + 0.5
        odds = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        weights[part] = (odds - odds.mean(axis=0)).T
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    bits = used @ np.array(list(_BITS.values())) if names else np.zeros(0)
    return LanguageModel(names, weights, bits.astype(np.int32))


def _word_scores(words: wa.Words, model: LanguageModel) -> np.ndarray:
    """Score of each word in each language; far below others where its script rules one out."""
    n = len(model.languages)
    total = np.zeros((len(words.data) + 1, n), np.float64)
    each = np.zeros((len(words.data), n), np.float32)
    for i, size in enumerate(_SIZES):
        each += model.weights[_grams(words, size) + np.uint32(i << TABLE_BITS)]
    np.cumsum(each, axis=0, out=total[1:])
    scores = (total[words.end] - total[words.start]).astype(np.float32)
    script = np.bitwise_or.reduceat(_SCRIPT[words.data], words.start)
    odd = (script[:, None] & model.scripts[None, :]) == 0
    odd &= (script != 0)[:, None]
    scores[odd] -= 1000
    scores[script == 0] = 0
    return scores


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word of several texts, given what a switch costs.

    All texts advance together, one word at a time, longest first.
    """
    labels = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int16)
    order = np.argsort(-lengths, kind="stable")
    size = lengths[order]
    active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
    if not len(active):
        return labels
    at = np.r_[0, np.cumsum(active)]
    # Words by step, then text, so that each step is one slice.
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = at[step] + np.repeat(rank, lengths)
    by_step = np.empty_like(scores)
    by_step[place] = scores
    stay = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), labels.dtype)
    value = by_step[:active[0]].copy()
    last = np.zeros(len(lengths), labels.dtype)
    for t in range(1, len(active)):
        m = active[t]
        best = value.argmax(axis=1)
        last[m:len(value)] = best[m:]
        value, best = value[:m], best[:m]
        jump = value[np.arange(m), best][:, None] - penalty
        here = slice(at[t], at[t] + m)
        np.greater_equal(value, jump, out=stay[here])
        leader[here] = best
        value = np.maximum(value, jump) + by_step[here]
    last[:len(value)] = value.argmax(axis=1)
    found = np.empty(len(scores), labels.dtype)
    state = last[:0]
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        state = np.concatenate([state, last[len(state):m]])
        here = slice(at[t], at[t] + m)
        found[here] = state
        if t:
            state = np.where(stay[here][np.arange(m), state], state, leader[here])
    return found[place]


def _parts(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Cut a batch between texts so that the words labelled together fit in little memory."""
    size = np.cumsum(pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(False))
    part = (size - 1) // PART_BYTES
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", penalty: float = SWITCH_PENALTY,
                       with_spans: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Language of each whole text, from its words alone.

    Returns one row per input row: the id, ``lang_pred`` and ``score``, the share of its letters
    in spans of that language; if asked for ``spans``, the word ranges of each language in
    order; and the columns named in ``carry``.  A null text and one without letters are ``und`` with score 0, as is every text if the
    model knows no language.  Ids may be null or repeat; other columns are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)  # its size depends on the languages alone
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                       *(F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(carry)))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches):
        forget_vocabularies()
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in (part for whole in batches for part in _parts(whole)):
            scores, lengths, letters = [], [], []
            for words in wa.word_blocks(batch.column("text")):
                lengths.append(words.word_to - words.word_from)
                if model.languages and len(words.start):
                    scores.append(_word_scores(words, model))
                    upto = np.r_[0, np.cumsum(_SCRIPT[words.data] != 0)]
                    letters.append(upto[words.end] - upto[words.start])
            lengths = np.concatenate([np.zeros(0, np.int64), *lengths])
            n = len(lengths)
            best, share = np.full(n, len(names) - 1), np.zeros(n)
            labels = np.zeros(lengths.sum(), np.int8)
            if scores:
                labels = label_words(np.concatenate(scores), lengths, penalty)
                row = np.repeat(np.arange(n), lengths)
                cover = np.bincount(row * len(model.languages) + labels, np.concatenate(letters),
                                    n * len(model.languages)).reshape(n, -1)
                known = batch.column("letters").to_numpy(zero_copy_only=False)
                best = np.where(known, cover.argmax(axis=1), best)
                share = np.where(known, cover.max(axis=1) / np.maximum(cover.sum(axis=1), 1), 0)
            columns = [batch.column("id"), pa.array(names[best], pa.string()), pa.array(share)]
            if with_spans:
                spans = []
                for part in np.split(labels, np.cumsum(lengths)[:-1]) if scores else [labels] * n:
                    cut = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
                    spans.append([{"start": int(a), "end": int(b), "lang": names[part[a]]}
                                  for a, b in zip(cut[:-1], cut[1:]) if b > a])
                columns.append(pa.array(spans, pa.list_(span)))
            names_out = ["id", "lang_pred", "score", "spans"][:len(columns)]
            extra = [f"_c{i}" for i in range(len(carry))]
            yield pa.RecordBatch.from_arrays([*columns, *map(batch.column, extra)],
                                             [*names_out, *extra])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double"
    if with_spans:
        schema += ", spans array<struct<start: long, end: long, lang: string>>"
    schema += "".join(f", _c{i} {rows.schema[f'_c{i}'].dataType.simpleString()}"
                      for i in range(len(carry)))
    found = rows.mapInArrow(run, schema)
    return found.toDF(id_col, *found.columns[1:len(found.columns) - len(carry)], *carry)
