"""Each stage of the corpus pipeline on documents with further columns of awkward names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratus.llm.queries import balanced_documents

EXTRA = ("score", "lang_pred", "_words", "_n_tokens", "_tokens", "lines_removed", "component_id", "id")


@pytest.fixture(scope="module")
def docs(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    more = spark.createDataFrame(  # made up: a text without letters, a copy, and repeated lines
        [(900_001, "12 34", None, None, 5), (900_002, None, "en", "s", 0),
         (900_003, "line one is here\nline two is here\nthe end of one", "en", "s", 0),
         (900_004, "line one is here\nline two is here\nan end of the other", "en", "s", 0)], table.schema)
    return table.unionByName(more).withColumns({c: F.concat(F.lit(c), "doc_id") for c in EXTRA}).cache()


def checked(spark, docs, stage):
    kept = stage(spark, docs, "").cache()
    assert kept.columns == docs.columns
    same = kept.select("doc_id", *EXTRA).join(docs.select("doc_id", *EXTRA), ["doc_id", *EXTRA])
    assert same.count() == kept.count() == kept.select("doc_id").distinct().count()
    return {r.doc_id: r for r in kept.collect()}


def test_language_stage_drops_texts_without_language(spark, docs):
    kept = checked(spark, docs, corpus_pipeline.keep_known_languages)
    assert not {900_001, 900_002} & kept.keys() and len(kept) > 900
    assert {r.lang for r in kept.values()} <= {r.lang for r in docs.select("lang").distinct().collect()} - {None}


def test_line_stage_deletes_later_copies(spark, docs):
    kept = checked(spark, docs, corpus_pipeline.drop_repeated_lines)
    assert kept[900_003].text.startswith("line one") and kept[900_004].text == "an end of the other"
    assert kept[900_004].n_chars == len("an end of the other")


def test_similarity_stage_keeps_one_of_each_group(spark, docs):
    kept = checked(spark, docs, corpus_pipeline.keep_one_of_similar)
    rows = docs.where("text is not null").collect()
    first = {}
    for r in rows:
        first[r.text] = min(first.get(r.text, r.doc_id), r.doc_id)
    assert len(first) < len(rows)
    assert not [r.doc_id for r in rows if r.doc_id > first[r.text] and r.doc_id in kept and r.text.strip()
                and any(c.isalnum() for c in r.text)]


def test_mixing_stage_keeps_documents_unchanged(spark, docs):
    kept = checked(spark, docs, corpus_pipeline.mix_sources)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 0.4 * len(texts) < len(kept) < len(texts) and all(texts[i] == r.text for i, r in kept.items())
    assert set(balanced_documents(docs).columns) == {*docs.columns, "inclusion_probability"}


def test_packing_stage_places_every_document(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}
