"""Targets against a plain loop, and the mix against its schedules, on documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skillgrid.llm.mixing import mix, place_documents, source_targets

SCHEMA = "doc_id bigint, text string, source string, Size string"


def plain_targets(sizes, weights, share=1.5, most=2):
    """Hands out shares by weight and, while any is too large, fixes those and shares the rest anew."""
    target, open_ones, left = {}, dict(sizes), share * sum(sizes.values())
    while open_ones:
        weight = sum(weights[s] for s in open_ones)
        over = [s for s in open_ones if left * weights[s] / weight > most * sizes[s]]
        if not over:
            return target | {s: left * weights[s] / weight for s in open_ones}
        left_before = left
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_ones[s]
        assert left <= left_before
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    names = sorted(f"=s{i}" for i in range(9)) + [""]
    sizes = {s: rng.choice([0, 3, 50, 400, 9000]) for s in names}
    weights = dict(zip(names, [5, 2, 1] * 4))
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source_key string, source_size bigint")
    got = {r.source_key: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights))


def made_up_documents():
    rng = random.Random(3)
    return [(i, " ".join(["w"] * rng.randint(1, 40)), rng.choice(["a", "a", "a", "b", "c", None]), "x")
            for i in range(3000)] + [(5000, None, "a", "x"), (5001, " \n", "b", "x"), (None, "one two", "c", None)]


def test_taken_words_meet_the_targets_and_follow_the_schedules(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    rows = place_documents(docs).collect()
    assert len(rows) == 3003
    by_source = {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and r.taken in (0, r["size"], 2 * r["size"])
        assert all(0 <= p <= 1 for p in r.positions)
        by_source.setdefault(r.source, []).append(r)
    for rs in by_source.values():
        assert rs[0].source_size == sum(r["size"] for r in rs)
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= 40
    # The second schedule grows over the phases as 1, 2, 2, 3; the third ends after half of training.
    growing = [p for r in by_source["b"] for p in r.positions]
    shares = [sum(q / 4 <= p < (q + 1) / 4 for p in growing) / len(growing) for q in range(4)]
    assert shares == pytest.approx([1 / 8, 2 / 8, 2 / 8, 3 / 8], abs=0.03)
    assert max(p for r in by_source["c"] for p in r.positions) <= 0.5
    again = place_documents(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken, *r.positions) for r in again} == {(r.doc_id, r.taken, *r.positions) for r in rows}


def test_mix_returns_the_given_columns_in_training_order(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    taken = {r.doc_id: (len(r.positions), r.positions) for r in place_documents(docs).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert len(rows) == sum(n for n, _ in taken.values()) and {r.Size for r in rows} == {"x", None}
    first = {}
    for i, r in enumerate(rows):
        first.setdefault(r.doc_id, i)
    starts = [taken[d][1][0] for d in first]
    assert starts == sorted(starts)
    assert mix(docs.limit(0)).count() == 0
    assert place_documents(docs.where(F.col("doc_id") >= 5000)).agg(F.sum("taken")).first()[0] == 0
