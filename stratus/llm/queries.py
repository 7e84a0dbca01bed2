"""Corpus jobs over stored tables: each takes a session and the folder that holds the tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).  Tokenizer files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.embedding_links import similar_embeddings
from stratus.llm.exact_copies import exact_copies
from stratus.llm.filter_audit import audit_filters, count_failures
from stratus.llm.jaccard_join import similar_documents
from stratus.llm.language import identify_languages, train_language_model
from stratus.llm.line_runs import remove_repeated_lines
from stratus.llm.mixing import learn_topics, mix_documents, topic_of, unused_names, word_kinds
from stratus.llm.packing import pack_documents
from stratus.llm.substring_dedup import remove_repeated_passages
from stratus.llm.token_alignment import align_tokens, count_links
from stratus.llm.tokens import count_tokens, token_count
from stratus.llm.url_rules import judge_urls
from stratus.llm.web_archive import read_archive, write_archive
from stratus.session import run_folder, ship_package
from stratus.sources.tables import read_table, stored

VOCABULARY = "byte_bpe_50k.json"
OTHER_VOCABULARY = "piece_bpe_32k.model"
#: Host, beginning of the path, and verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a web archive and report each record as read back from it."""
    folder = run_folder(spark, "archive")
    write_archive(read_table(spark, base_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.where(~held_out).select("text", "lang"))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label and the one to keep of each group."""
    return similar_embeddings(read_table(spark, base_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier document already has."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), vocabulary_path())


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies(read_table(spark, base_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return (remove_repeated_passages(read_table(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def balanced_documents(docs: DataFrame) -> DataFrame:
    """Draw documents so that sources, languages and topics have balanced shares of tokens."""
    spark = docs.sparkSession
    ship_package(spark)
    words, tokens = unused_names(docs, "_words", "_n_tokens")
    marked = stored(spark, docs.withColumns({words: word_kinds(F.col("text")),
                                             tokens: token_count(docs, vocabulary_path())}),
                    run_folder(spark, "mixing"))
    groups = {"source": F.col("source"), "language": F.col("lang"),
              "topic": topic_of(F.col(words), learn_topics(marked, words))}
    return mix_documents(marked, groups, F.col(tokens)).drop(words, tokens)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn so that small sources, languages and topics get a larger share."""
    return balanced_documents(read_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one sequence."""
    return count_tokens(read_table(spark, base_dir, "documents"), vocabulary_path())


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word phrases."""
    return similar_documents(read_table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    counts = count_failures(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return audit_filters(counts, "ABCDE", ("good", "toxic")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley")


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how common the matches are."""
    paths = vocabulary_path(), vocabulary_path(OTHER_VOCABULARY)
    aligned = align_tokens(read_table(spark, base_dir, "documents"), *paths)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), *paths)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be kept, by rules on its host and path."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages"), rules)
