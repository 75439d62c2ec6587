"""Mined negatives against a plain search over all pairs, on vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillgrid.llm import hard_negatives
from skillgrid.llm.hard_negatives import bit_planes, from_bit_planes, mine, scores, subset_sums

SCHEMA = "id bigint, label int, v array<bigint>"


def plain(rows, is_anchor, positives=5, negatives=3):
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-product(v, w), i, other) for i, other, w in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out |= {(anchor, positive, r, i, -minus, s) for r, (i, s) in enumerate(fit[:negatives], 1)}
    return out


def mined(spark, rows, every=10):
    return [tuple(r) for r in mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % every == 0).collect()]


@pytest.mark.parametrize("width, reach", [(12, 9), (64, 200), (5, 40_000)])
def test_lookups_give_inner_products(width, reach):
    rng = np.random.default_rng(3)
    whole = rng.integers(-reach, reach, (50, -(-width // 8) * 8))
    codes = bit_planes(whole, int(reach).bit_length() + 1)
    assert (from_bit_planes(codes) == whole).all()
    assert (scores(codes, subset_sums(whole[:7], "int64"), "int64") == whole @ whole[:7].T).all()


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART", 60)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rng = random.Random(5)
    # Few values and many copies of one vector make ties; one label holds a third of the rows.
    rows = [(i, rng.choice([0, 0, 1, 2, 3, 4]), [rng.randint(-4, 9) for _ in range(9)]) for i in range(700)]
    rows += [(i, rng.randint(0, 2), [3, 1, 4, 1, 5, 9, 2, 6, 5]) for i in range(1000, 1300)]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == plain(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10, 0]), (2, 2, [8]), (3, 2, [9, 5]), (4, 2, [1, 1])]
    odd = [(5, None, [9, 0]), (6, 2, None), (None, 2, [9, 0]), (3, 2, [9, 5]), (3, 7, [9, 0])]
    assert sorted(mined(spark, rows + odd)) == sorted(plain(rows, lambda i: i == 0)) == [(0, 1, 1, 3, 100, 90), (0, 1, 2, 2, 100, 80)]
    assert mined(spark, []) == [] and mined(spark, rows[:1]) == [] and mined(spark, rows[1:]) == []
    # All products are zero or less: a positive's window is then empty, or zero alone.
    assert set(mined(spark, [(0, 1, [-3]), (1, 1, [0]), (2, 2, []), (3, 2, [5])])) == {(0, 1, 1, 2, 0, 0)}
