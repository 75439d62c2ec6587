"""The whole pipeline over a small corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tests.conftest import data_dir


def test_stages_hand_on_documents_and_the_last_packs_them(spark, scratch):
    base = data_dir("sf0.01")
    given = spark.read.parquet(f"{base}/documents.parquet")
    docs, counts = given, [given.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, base)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.dtypes == given.dtypes, name
        path = f"{scratch}/pipeline-{i}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
    good, without_lines, unique, mixed, pieces = counts[1:]
    assert 0.5 * counts[0] < good < counts[0] and without_lines == good and unique < good
    assert 0.3 * unique < mixed < 2 * unique and pieces >= mixed
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_line_stage_finds_near_lines_among_many_that_start_alike(spark):
    # Lines made up for the test: of each pair, one word in five differs.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    start, rows = [word() for _ in range(11)], []
    for i in range(100):
        common = word()
        for n in (0, 1000):
            text = " ".join([*start, word(), word(), common, word()])
            rows.append((n + i, text, len(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    emptied = [r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect() if r.n_chars == 0]
    assert min(emptied) >= 1000 and len(emptied) >= 97
