"""Runnable corpus jobs: each takes (spark, folder) and covers the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm import (lexical_search, licenses, line_dedup, mixing, near_duplicates, packing, quality_classifier,
                           quality_rules, repeated_text, vector_search)
from skillgrid.llm.common import stored, word_count
from skillgrid.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the near-duplicate group it belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """What the training mix takes of each document and when, in order of first use."""
    sized = stored(read_table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words")))
    placed = mixing.place_documents(sized, size="words")
    return (placed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Every token piece of every document and its place in a training sequence of 2048 tokens.

    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return packing.pack(read_table(spark, base, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's counts, its distances from its language, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")


def selected_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents that a model trained on the labelled ones finds good, with their expected grade."""
    docs = read_table(spark, base, "documents")
    grades = quality_classifier.grades_from_labels(read_table(spark, base, "labels"))
    model = quality_classifier.train(docs, grades, n_grades=3)
    return quality_classifier.select_documents(docs, model).select("doc_id", "expected_grade", "tail_probability")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, base, "documents")).select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, base: str, every: int = 50) -> DataFrame:
    """The five vectors with the largest inner product for each vector whose id `every` divides."""
    table = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    vectors = stored(vector_search.quantized(table))
    return vector_search.top_k(vectors, vectors.where(F.col("id") % every == 0))


def documents_without_repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document when passages of 100 bytes or more that occur earlier are cut out."""
    return repeated_text.drop_repeated_text(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents, with its family and how sure that is."""
    docs = read_table(spark, base, "documents")
    return licenses.find_licences(docs, licenses.train(docs))


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by the terms they share with it."""
    return lexical_search.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
