"""Held-out accuracy of the ordinal model, on rated texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from skillgrid.llm.quality_classifier import (MIN_PROBABILITY, fit, grade_documents, grades_from_labels,
                                               select_documents, train)
from tests.conftest import data_dir


def made_up(n, seed):
    """Grade 2 is plain prose, grade 1 shouts with marks, grade 0 holds one of a few bad words with changing ends."""
    rng = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices("abcdefghij", k=2 + i % 6)) for i in range(500)]
    rows = []
    for i in range(n):
        grade = rng.choice([0, 1, 2, 2])
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        if grade == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zquork", "zvlimp"]) + rng.choice(["", "ed", "ing", "s"])
        rows.append((i, "!! ".join(words).upper() if grade == 1 else " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    schema = "doc_id bigint, text string, grade int"
    known, new = (spark.createDataFrame(made_up(n, s), schema) for n, s in ((1500, 1), (500, 2)))
    model = train(known, known.select("doc_id", "grade"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = grade_documents(new, model).collect()
    means = [np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(3)]
    assert means[0] < 0.6 < means[1] < 1.5 < means[2]
    right = [(r.tail_probability >= 0.5) == (r.grade == 2) for r in rows]
    assert np.mean(right) > 0.95


def test_rated_documents_of_the_tables(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet"))
    grades = grades_from_labels(spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet")))
    model = train(docs, grades.where("doc_id % 4 != 0"), 3)
    held_out = docs.join(grades.where("doc_id % 4 = 0"), "doc_id")
    rows = grade_documents(held_out, model).select("grade", "tail_probability").collect()
    kept = [np.mean([r.tail_probability >= MIN_PROBABILITY for r in rows if r.grade == g]) for g in range(3)]
    assert kept[0] < 0.25 and kept[1] < 0.45 and kept[2] > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "x " * 100_000, None), (2, "", "b")],
                                 "doc_id bigint, text string, Expected_Grade string")
    nothing = spark.createDataFrame([(9, 1), (1, None), (1, 7)], "doc_id bigint, grade int")
    model = train(docs, nothing, 3)
    graded = grade_documents(docs, model)
    assert graded.columns == ["doc_id", "text", "expected_grade", "tail_probability"]
    assert all(r.expected_grade == pytest.approx(1.0) for r in graded.collect())
    assert select_documents(docs.limit(0), model).count() == 0
    only_good = fit([np.array([1, 2])] * 50, np.full(50, 2), 3)
    assert only_good.at_least(np.array([0.0]))[0, 1] > 0.9
