"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of the tables,
and returns a DataFrame that is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.jaccard_join import similar_documents
from stratus.llm.language import UNKNOWN, identify_languages, train_language_model
from stratus.llm.line_runs import remove_repeated_lines
from stratus.llm.packing import pack_documents
from stratus.llm.queries import balanced_documents, vocabulary_path
from stratus.session import run_folder
from stratus.sources.tables import read_table, stored


def _numbered(docs: DataFrame) -> tuple[dict[str, str], DataFrame]:
    """The documents with numbered columns, which no result of an operator can clash with."""
    places = {c: f"_c{i}" for i, c in enumerate(docs.columns)}
    return places, docs.toDF(*places.values())


def _named(docs: DataFrame, places: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(v).alias(c) for c, v in places.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any language; the others get the language that was found."""
    places, plain = _numbered(docs)
    found = identify_languages(plain, train_language_model(docs), places["doc_id"], places["text"],
                               carry=tuple(v for c, v in places.items() if c != "doc_id"))
    return _named(found.where(F.col("lang_pred") != UNKNOWN)
                  .withColumn(places["lang"], F.col("lang_pred")), places)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete repeated runs of lines, and documents that consist of nothing else."""
    places, plain = _numbered(docs)
    text = F.col(places["text"])
    left = (remove_repeated_lines(plain, places["doc_id"], places["text"])
            .where((F.col("lines_removed") == 0) | (text != "")))
    return _named(left.withColumn(places["n_chars"], F.char_length(text).cast("long")), places)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word phrases."""
    groups = stored(spark, similar_documents(docs, n=5, percent=80), run_folder(spark, "similar"))
    return docs.join(groups.where("component_id <> doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw documents towards balanced sources, languages and topics."""
    return balanced_documents(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, base_dir), f"{folder}/{number}")
    return docs
