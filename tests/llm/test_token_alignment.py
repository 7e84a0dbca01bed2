"""Token alignment against a plain version that compares sets of byte offsets (texts are made up)."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import token_alignment
from stratus.llm.token_alignment import align_tokens, count_links, cut_together

DOCS = "doc_id long, text string, shard int, links string"


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_tokens(texts, paths):
    """(id, bytes) of the tokens of both sides, or nothing where they do not give the text back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library, model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    library.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in printable)}
    names = {i: x for x, i in json.load(open(paths[0]))["model"]["vocab"].items()}
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in names[i])) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text or "")]
        same = text and all(b"".join(x for _, x in side) == whole for side in (a, b))
        yield (a, b) if same else ([], [])


def plain_groups(a, b):
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side, (tokens, end) in enumerate(zip((a, b), ends)):
        for (i, _), e in zip(tokens, end):
            groups[int(np.searchsorted(cuts, e))][side].append(i)
    return groups


@pytest.mark.parametrize("stretch", [256, 3])
def test_alignment_matches_plain_offsets(spark, paths, monkeypatch, stretch):
    monkeypatch.setattr(token_alignment, "_STRETCH", stretch)
    rng = random.Random(2)
    words = ["house", "Überraschung", "antidisestablishment", "日本語", "😀", "x=1;", "1999", "it's", "the", "\t",
             "\n\n", "  ", "<|endoftext|>", "<unk>", "</s>", "ﬁn", "①", "　", "á", "=" * 40]
    texts = [None, "", " ", "a", " lead", "trail ", "\x00", "the house", "the house", "<s>", "a▁b",
             "zq" * 3_000, "=" * 20_001, *(rng.choice(["", " "]).join(rng.choices(words, k=rng.randint(1, 60)))
                                          for _ in range(60)), " ".join(rng.choices(words, k=3_000))]
    texts += texts[20:24] * 3
    aligned = [plain_groups(a, b) if a else [] for a, b in plain_tokens(texts, paths)]
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in aligned]
    count = Counter(pair for x in links for pair in set(x))
    best = Counter()
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    want = [(k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(x),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g),
             sum(count[p] == best[p[0]] for p in x), sum(count[p] for p in x))
            for k, (g, x) in enumerate(zip(aligned, links))]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], DOCS)
    got = count_links(align_tokens(docs, *paths, shard_bytes=9_000), *paths).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want
    assert sum(bool(x) for x in aligned) > 50 and not aligned[10]


def test_long_groups_are_counted_by_their_different_tokens(monkeypatch):
    ids_a, ids_b = np.array([1, 2, 1, 5]), np.array([3, 3, 4, 6])
    bounds = (np.array([0, 3, 4]), np.array([0, 3, 4]))
    found = []
    for few in (100, 2):
        monkeypatch.setattr(token_alignment, "_FEW_LINKS", few)
        keys, times = token_alignment._links(ids_a, ids_b, *bounds, np.array([0, 1]), 10, 100)
        found.append(dict(zip(keys.tolist(), times.tolist())))
    assert found[0] == found[1] == {13: 4, 14: 2, 23: 2, 24: 1, 156: 1}


def test_cuts_are_common_ends():
    rng = np.random.default_rng(1)
    for step in (2, 5, 40):
        last = np.cumsum(rng.integers(1, 900, 30))
        a, b = (np.union1d(last, rng.choice(last[-1], last[-1] // step)) for _ in range(2))
        a, b = a[a > 0], b[b > 0]
        cut_a, cut_b = cut_together(a, b, np.searchsorted(a, last))
        assert (a[cut_a] == np.intersect1d(a, b)).all() and (b[cut_b] == a[cut_a]).all()


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], DOCS)
    assert count_links(align_tokens(docs, *paths), *paths).count() == 0
    only = spark.createDataFrame([(None, None, 1, "x")], DOCS)
    row = count_links(align_tokens(only, *paths).withColumn("more", F.lit(1)), *paths).collect()[0]
    assert tuple(row) == (None, 0, 0, 0, 0, "", 1, 0, 0)
