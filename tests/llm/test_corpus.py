"""Corpus operators against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stratus.llm import jaccard_join, web_archive
from stratus.llm.components import local_components
from stratus.llm.embedding_links import MEETINGS, bucket_codes, hash_plan, similar_embeddings
from stratus.llm.exact_copies import exact_copies
from stratus.llm.jaccard_join import similar_documents
from stratus.llm.language import identify_languages, train_language_model
from stratus.llm.line_runs import remove_repeated_lines
from stratus.llm.mixing import learn_topics, mix_documents, rake, topic_of, word_kinds
from stratus.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from stratus.llm.queries import balanced_documents
from stratus.llm.substring_dedup import remove_repeated_passages
from stratus.llm.tokens import count_tokens
from stratus.llm.web_archive import payload_digest, read_archive, write_archive
from stratus.session import run_folder
from pyspark.sql import functions as F

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, shard string, high int"


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]

    def some(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    shared, base = some(70), some(120)
    made: list[str | None] = [None, "", " \n\t ", "one", "one two", "One TWO", "it's  5\n\n ok ",
                              "a b <|endoftext|> c", "wide　space   x", "日本 語"]
    made += [" ".join(some(rng.randint(1, 200))) for _ in range(25)]
    made += [" ".join(base)] * 3 + [" \n".join(base)]
    for edits in (1, 1, 2, 3, 6):
        near = list(base)
        for at in rng.sample(range(120), edits):
            near[at] = "new" + str(rng.random())
        made.append(" ".join(near))
    made += [" ".join(some(20) + shared[a:b] + some(9)) for a, b in ((0, 70), (0, 70), (5, 60), (0, 49))]
    made += [" ".join(some(4_000))]
    # Words and word orders of two alternating patterns, each the other's opposite.
    turns = [bin(i).count("1") % 2 for i in range(4_096)]
    made += ["".join("ab"[t ^ flip] for t in turns[:n]) for n in (1_024, 4_096) for flip in (0, 1)]
    made += [" ".join(f"{i} {'xy'[t ^ flip]}" + " of" * 8 for i, t in enumerate(turns[:1_024])) for flip in (0, 1)]
    ids = rng.sample(range(1_000), len(made))
    return [(i, t, "x", 1) for i, t in zip(ids, made, strict=True)]


def by_id(frame, *columns: str) -> dict:
    rows = frame.select("doc_id", *columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_repeated_passages_match_plain_search(spark, texts):
    first: dict[tuple, int] = {}
    for i, text, *_ in texts:
        w = words(text)
        for s in range(len(w) - 49):
            key = tuple(w[s:s + 50])
            first[key] = min(first.get(key, i), i)
    want = {}
    for i, text, *_ in texts:
        w = words(text)
        gone = set()
        for s in range(len(w) - 49):
            if first[tuple(w[s:s + 50])] < i:
                gone |= set(range(s, s + 50))
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    docs = spark.createDataFrame(texts, SCHEMA)
    got = by_id(remove_repeated_passages(docs, shard_bytes=4_000), "n_words", "n_removed", "kept_text")
    assert got == want
    assert sum(x[1] for x in want.values()) > 500


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(spark, texts, n, percent):
    sets = {}
    for i, text, *_ in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    docs = spark.createDataFrame(texts, SCHEMA)
    got = by_id(similar_documents(docs, n=n, percent=percent, shard_bytes=5_000, block_docs=3),
                "n_shingles", "component_id")
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_short_similar_texts_between_long_ones_are_linked(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for i in range(0, 1_200, 4):
        short = [f"w{rng.random()}" for _ in range(rng.randint(8, 12))]
        for at, some in enumerate((short, None, [*short, "more"], None)):
            some = some or [f"w{rng.random()}" for _ in range(60)]
            rows.append((i + at, " ".join(some)))
            want[i + at] = (i if at == 2 else i + at,)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert by_id(similar_documents(docs, n=5, percent=80), "component_id") == want


def test_overlaps_count_common_members(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_STEP", 7)
    rng = np.random.default_rng(2)
    for high in (30, 300, 10**9):  # many, few and no common members
        sets = [np.unique(rng.integers(0, high, 20)).astype(np.uint64) for _ in range(40)]
        want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
        got = np.concatenate([x for _, x in jaccard_join._overlaps(sets, None, 16)])
        other = np.concatenate([x for _, x in jaccard_join._overlaps(sets[:5], sets, 2)])
        off = ~np.eye(40, dtype=bool)
        assert (got[off] == np.array(want)[off]).all() and (other == want[:5]).all()


def test_components_keep_links_of_earlier_parts():
    rng = np.random.default_rng(4)
    chain = rng.permutation(300)  # ten chains of thirty nodes, whose links come in any order
    links = np.array([(chain[i], chain[i + 1]) for i in range(299) if i % 30 < 29])
    want = np.empty(300, int)
    for part in chain.reshape(10, 30):
        want[part] = part.min()
    for parts in (1, 7, 290):
        labels = None
        for some in np.array_split(rng.permutation(links), parts):
            labels = local_components(300, some[:, 0], some[:, 1], labels)
        assert (labels == want).all()


def test_long_chain_of_embeddings_is_one_group(spark):
    order = np.random.default_rng(6).permutation(1_500)
    angle = order * 0.0004  # each is close to its neighbours, and the ends are apart
    rows = [(i, [float(np.cos(x)), float(np.sin(x))], 0) for i, x in enumerate(angle)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = similar_embeddings(docs, threshold=float(np.cos(0.0005))).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_exact_copies_match_plain_grouping(spark, texts):
    groups: dict[str, list] = {}
    for i, text, *_ in texts:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    docs = spark.createDataFrame(texts, SCHEMA)
    assert by_id(exact_copies(docs), "keep_id", "group_size", "kept", "text_sha256") == want


def test_token_counts_and_packing_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in texts}
    docs = spark.createDataFrame(texts, SCHEMA)
    assert by_id(count_tokens(docs, path), "n_tokens") == {i: (len(x),) for i, x in ids.items()}
    pieces = pack_documents(docs, path, capacity=256, group_pieces=20).collect()
    of, places = {}, {}
    for p in sorted(pieces, key=lambda r: r.piece):
        whole = [*ids[p.doc_id], 2]
        part = np.array(whole[p.start:p.start + p.length], "<u4")
        assert p.start == of.get(p.doc_id, 0) and p.ids_crc32 == zlib.crc32(part.tobytes())
        assert p.piece == 0 or p.length == 256
        of[p.doc_id] = p.start + p.length
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert of == {i: len(x) + 1 for i, x in ids.items()}
    for sequence in places.values():
        ends = [0] + [a + n for a, n in sorted(sequence)]
        assert [a for a, _ in sorted(sequence)] == ends[:-1] and ends[-1] <= 256


def test_best_fit_keeps_capacity_and_bound():
    rng = np.random.default_rng(3)
    for high in (10, 60, 100):
        length = rng.integers(1, high + 1, 500)
        bins = best_fit_decreasing(length, 100)
        used = np.bincount(bins, length)
        assert used.max() <= 100 and used.min() > 0
        assert fewest_bins(*np.unique(length, return_counts=True), 100) <= len(used)


def test_uncertified_groups_exchange_documents(spark):
    # Words of one letter are one token each, so texts have chosen lengths: 6, 7, 9 and 14 of 20 ids.
    sizes = [6] * 90 + [7] * 60 + [9] * 45 + [14] * 30
    docs = spark.createDataFrame([(i, " a" * (n - 1)) for i, n in enumerate(sizes)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    used = {}
    for group in (25, 1_000):
        places = pack_documents(docs, path, capacity=20, group_pieces=group).collect()
        assert sorted(p.length for p in places) == sorted(sizes)
        held = Counter()
        for p in places:
            held[p.sequence_id] += p.length
        assert max(held.values()) <= 20
        used[group] = len(held)
    assert fewest_bins(*np.unique(sizes, return_counts=True), 20) <= used[1_000] <= used[25] <= used[1_000] + 2


def test_unrelated_vectors_rarely_meet():
    rng = np.random.default_rng(2)
    one = rng.normal(size=(1_500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    for rows in (2_000, 50_000, 10**7):
        tables, probes, axes = hash_plan(rows, 64)
        a, b = (bucket_codes(x, tables, probes, axes) for x in (one, near))
        assert (a[:, :, :, None] == b[:, :, None, :]).any((1, 2, 3)).mean() > 0.99
        assert rows * tables * probes**2 / 128**axes <= MEETINGS
        met = (a[:, :, :, None] == np.roll(a, 1, axis=0)[:, :, None, :]).sum() / len(a)
        assert met < 0.05


def test_archive_is_read_back_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "READ_BYTES", 2_000)
    rng = random.Random(3)
    pages = [(i, "http://a/", "".join(rng.choices("abcdefgh", k=2_000))) for i in range(60)]
    folder = run_folder(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, frame_bytes=2_000)
    back = read_archive(spark, folder)
    tasks = back.select("page_id", F.col("payload").cast("string"), F.spark_partition_id()).collect()
    assert sorted(r[:2] for r in tasks) == [(i, x) for i, _, x in pages]
    assert len({r[2] for r in tasks}) > 10


def test_addresses_of_cloud_folders():
    assert [web_archive.arrow_address(x) for x in ("s3a://b/c", "dbfs:/x/y", "dbfs:///x", "file:///t", "/t")] == [
        "s3://b/c", "/dbfs/x/y", "/dbfs/x", "file:///t", "/t"]


def test_archive_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "x y", ""),
             (5, "http://c/", "z" * 5_000), (6, "http://d/", "\r\n\r\nWARC/1.1\r\n\r\n")]
    folder = run_folder(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder,
                  frame_bytes=600)
    got = {r.page_id: r for r in read_archive(spark, folder).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        keeper = {1: 2, 3: 4}.get(page_id)
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (
            len(payload), payload_digest(payload), keeper)
        assert r.payload == (None if keeper else payload)
    wanted = spark.createDataFrame([(5,)], "id long")
    assert 5 in [r.page_id for r in read_archive(spark, folder, wanted).collect()]


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.where(~held))
    found = identify_languages(docs.where(held), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 7")], "doc_id long, text string")
    assert set(by_id(identify_languages(odd, model), "lang_pred", "score").values()) == {("und", 0.0)}


def test_rare_language_is_learnt_beside_common_ones(spark):
    rows = [(f"the house number {i} is near the river", "en") for i in range(20_000)]
    rows += [("το σπίτι είναι κοντά στο ποτάμι", "el"), ("η γάτα κοιμάται στο σπίτι", "el")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), max_docs=200)
    assert model.languages == ["el", "en"] and (model.scripts > 0).all()
    found = spark.createDataFrame([(1, "το ποτάμι"), (2, "the river")], "doc_id long, text string")
    assert by_id(identify_languages(found, model), "lang_pred") == {1: ("el",), 2: ("en",)}


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 24))
    rows = [(i, (base[i % 40] + rng.normal(size=24) * 0.15 * (i // 40)).tolist(), i % 2)
            for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 24, 0), (203, rows[1][1], None),
             (204, [float("nan")] * 24, 1)]
    good = [r for r in rows if r[0] <= 200]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    links = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    want = dict(zip((r[0] for r in good), (links.sum(axis=1) - 1).tolist())) | dict.fromkeys(range(201, 205), 0)
    got = similar_embeddings(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert {r.vec_id: r.component_id for r in got}[200] == 0


def test_later_copies_of_line_runs_go(spark):
    rows = [(1, "a\nb\nc\n\nd"), (2, "x\n b \nc\ny"), (3, "a\nz\nb"), (4, "a\nb\nc\nd"), (5, None), (6, "q\nq\nq\nq")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("name", F.lit(1))
    got = by_id(remove_repeated_lines(docs), "text", "lines_removed", "name")
    assert got == {1: ("a\nb\nc\n\nd", 0, 1), 2: ("x\ny", 2, 1), 3: ("a\nz\nb", 0, 1), 4: ("", 4, 1),
                   5: (None, 0, 1), 6: ("q\nq", 2, 1)}


def test_line_runs_match_plain_search(spark):
    rng = random.Random(6)
    docs = [[rng.choice("abcdefgh") for _ in range(rng.randint(0, 14))] for _ in range(60)]
    docs += [docs[3]] * 3 + [["a"] * 7, ["x", "y"] * 4]
    for size in (2, 3, 5):
        first, want = {}, {}
        for i, lines in enumerate(docs):
            gone = set()
            for at in range(len(lines) - size + 1):
                where, start = first.setdefault(tuple(lines[at:at + size]), (i, at))
                if where < i or at - start >= size:
                    gone |= set(range(at, at + size))
            want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
        rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
        assert by_id(remove_repeated_lines(rows, min_lines=size), "text", "lines_removed") == want


def test_raking_meets_targets_and_draws_follow(spark):
    cells = np.array([[50.0, 10.0], [30.0, 10.0]])
    fitted = rake(cells, [np.array([0.5, 0.5]), np.array([0.6, 0.4])], 40)
    assert np.allclose(fitted.sum(axis=1), 20, atol=0.1) and (fitted <= cells + 1e-9).all()
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 > 0, "a")
                                      .otherwise("b").alias("source"))
    drawn = mix_documents(docs, {"source": F.col("source")}, F.lit(1),
                          {"source": {"a": 0.5, "b": 0.5}}, share=0.3)
    n = Counter(r.source for r in drawn.collect())
    assert abs(n["a"] - 3_000) < 250 and abs(n["b"] - 3_000) < 250


def test_each_of_many_sources_has_its_own_target(spark):
    # Source k has about 8000 / k documents, so most of the 700 sources are small.
    rows = [(k, j) for k in range(1, 701) for j in range(max(2, 8_000 // k))]
    docs = spark.createDataFrame([(i, f"s{k}", "x" if (j + k) % 3 else None)
                                  for i, (k, j) in enumerate(rows)],
                                 "doc_id long, source string, lang string")
    groups = {"source": F.col("source"), "language": F.col("lang")}
    found = [{r.doc_id: r.inclusion_probability for r in mix_documents(
        docs, groups, F.lit(1), share=0.2, driver_cells=most).collect()} for most in (10_000, 0)]
    both = found[0].keys() & found[1].keys()
    assert len(both) > 0.999 * max(map(len, found))
    assert all(abs(found[0][i] - found[1][i]) < 1e-3 for i in both)
    source = [f"s{k}" for k, _ in rows]
    chance = {source[i]: p for i, p in found[0].items()}
    assert chance["s600"] > 1.2 * chance["s300"] > 1.2 * chance["s1"]


def test_balance_is_measured_in_tokens(spark):
    # Both languages have the same bytes; digits in a row take more tokens than common words.
    rows = [(i, "the house and the people " * 8 if i % 2 else "7 1 9 4 8 3 6 2 5 " * 11 + "12",
             "a" if i % 2 else "b", "s") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = {r.lang: r.n for r in count_tokens(docs, path).join(docs, "doc_id").groupBy("lang")
              .agg(F.sum("n_tokens").alias("n")).collect()}
    assert tokens["b"] > 1.5 * tokens["a"]
    chance = {r.lang: r.inclusion_probability for r in balanced_documents(docs).collect()}
    assert chance["a"] > 1.1 * chance["b"]


def test_small_topics_beside_many_copies_get_a_centre(spark):
    rng = random.Random(9)
    rows = [("0", " ".join(f"a{i}" for i in range(30)))] * 9_000
    for topic, n in (("1", 40), ("2", 40), ("3", 5)):
        rows += [(topic, " ".join(rng.choices([f"{topic}b{i}" for i in range(12)], k=90)))
                 for _ in range(n)]
    docs = spark.createDataFrame(rows, "made string, text string").withColumn(
        "words", word_kinds(F.col("text"))).cache()
    centres = learn_topics(docs, "words", topics=4)
    pairs = docs.select("made", topic_of(F.col("words"), centres)).distinct().collect()
    assert len(pairs) == 4 and len({x[1] for x in pairs}) == 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = train_language_model(docs.withColumn("lang", F.lit("en")))
    for found in (remove_repeated_passages(docs), similar_documents(docs), exact_copies(docs),
                  count_tokens(docs, path), pack_documents(docs, path), remove_repeated_lines(docs),
                  identify_languages(docs, model),
                  mix_documents(docs, {"source": F.col("shard")}, F.lit(1))):
        assert found.count() == 0
