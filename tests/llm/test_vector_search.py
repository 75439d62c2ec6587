"""Search results against all inner products, on vectors made up for the test."""

from __future__ import annotations

import math
import random

from skillgrid.llm.vector_search import quantized, top_k


def plain_top(vectors, query_ids, k):
    best = {}
    for q in query_ids:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        best[q] = [(r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return best


def made_up_vectors():
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(1500)]
    rows += [(i, list(centres[0])) for i in range(2000, 2600)] + [(5000, [0.0] * 12), (5010, [9.0] * 3), (5020, [])]
    return rows


def test_equals_all_inner_products(spark):
    rows = made_up_vectors()
    odd = [(6000, None), (6010, [1.0, None]), (6020, [float("nan")]), (6030, [float("-inf")] * 12)]
    vectors = quantized(spark.createDataFrame(rows + odd, "id bigint, v array<float>")).cache()
    whole = {r.id: r.v for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows}
    assert whole[5010] == [9 * 256] * 3 and whole[0][0] == math.floor(256 * spark.createDataFrame(
        rows[:1], "id bigint, v array<float>").first().v[0])
    got = {}
    for r in top_k(vectors, vectors.where("id % 10 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = plain_top(whole, [i for i in whole if i % 10 == 0], 5)
    assert {q: sorted(v) for q, v in got.items()} == want


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(10, [1, 2]), (3, [3]), (4, [3])], "id bigint, v array<bigint>")
    got = sorted(tuple(r) for r in top_k(few, few.where("id = 10")).collect())
    assert got == [(10, 1, 3, 3), (10, 2, 4, 3)]
    assert top_k(few.limit(0), few.limit(0)).count() == 0
    assert top_k(few.where("id = 10"), few.where("id = 10")).count() == 0
