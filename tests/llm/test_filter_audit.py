"""Filter interactions against filters that are really applied one after the other."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from stratus.llm.filter_audit import audit_filters, count_failures

DOCS = "doc_id long, text string, source string, part int, good string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Invented texts that fail each filter alone and together, with copies in several sources."""
    rng = random.Random(3)

    def text() -> str:
        words = [f"w{rng.randrange(rng.choice([30, 5_000]))}" for _ in range(rng.choice([3, 49, 50, 51, 120]))]
        if rng.random() < 0.3:
            words = [w.upper() + "ABC" for w in words]
        return rng.choice([" ", "\n\t", "  "]).join(words) + rng.choice(["", "", "$", " a|b "])

    texts = [None, "", " ", "x" * 200_000, *(text() for _ in range(120))]
    texts += [texts[7]] * 30 + rng.choices(texts, k=60)
    ids = rng.sample(range(1_000), len(texts))
    sources = [None, "", "a", "b", "only one"]
    docs = [(i, t, sources[4] if k == 9 else rng.choice(sources[:4]), 1, "x")
            for k, (i, t) in enumerate(zip(ids, texts))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in ids[::2]]
    return docs, labels + [(5_000, 1, 1)] + labels[:9]


def plain_audit(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, source, *_ in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        parts[source or ""].append(({k for k, v in fails.items() if v}, *marks.get(i, (False, False))))
    out = {}
    for part, rows in parts.items():
        total = defaultdict(int)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                failing = sum(name in r[0] for r in rows)
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(r[0] == {name} for r in rows), name,
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, _, _), row in out.items():
            if p == part:
                row[4] = total.get(row[4], row[4])
    return {k: tuple(v) for k, v in out.items()}


def test_audit_matches_filters_applied_in_turn(spark, corpus):
    docs, labels = corpus
    counts = count_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(counts, "ABCDE", ("good", "toxic")).collect()}
    assert got == plain_audit(docs, labels) and len(got) == 600 * 4


def test_rows_that_repeat_an_id_count_as_copies(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, "b", "s")],
                                 "doc_id long, text string, source string")
    counts = count_failures(docs, spark.createDataFrame([], LABELS)).where("n <> 0").collect()
    assert {(r.failed & 16, r.n) for r in counts} == {(0, 2), (16, 2)}


def test_empty_table(spark):
    counts = count_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_filters(counts, "ABCDE", ("good", "toxic")).count() == 0
    with pytest.raises(ValueError):
        audit_filters(counts, "ABCDEFGH")
