"""The training corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, base), where `base` is the folder of the stored
tables, and works on all documents the stage before has kept. All but the last
return the columns of `docs`. Between stages the documents are written and
read again, so an executor lost in one stage never costs an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm import line_dedup, mixing, near_duplicates, packing, quality_classifier
from skillgrid.llm.jobs import default_tokenizer
from skillgrid.locations import run_folder
from skillgrid.sources.tables import read_table


def select_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that a model trained on the labelled ones finds good."""
    grades = quality_classifier.grades_from_labels(read_table(spark, base, "labels"))
    model = quality_classifier.train(docs, grades, n_grades=3)
    return quality_classifier.select_documents(docs, model).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line; n_chars follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    changed = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as their source's weight asks, in training order."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every token piece and its place in a training sequence."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", select_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept under the output folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, base, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
