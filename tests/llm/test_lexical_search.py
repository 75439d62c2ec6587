"""Ranked search against scoring every document in full, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re

from skillgrid.llm import lexical_search
from skillgrid.llm.lexical_search import search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    lower = {c: c + 32 for c in range(65, 91)}
    return [t.translate(lower) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    split = [(i, plain_terms(t)) for i, t in docs]
    n_docs, length = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = set()
    for item, text in items:
        found = {}
        for t in set(plain_terms(text)):
            holding = sum(t in words for _, words in split)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
            for at, (_, words) in enumerate(split):
                if tf := words.count(t):
                    m = 10 + 90 * len(words) * n_docs // length
                    found[at] = found.get(at, 0) + w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, docs[at][0]) for at, s in found.items() if s > 0)[:k]
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


def searched(spark, docs, items):
    found = search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                   spark.createDataFrame(items, "item_id bigint, text string"))
    return [tuple(r) for r in found.collect()]


def test_terms():
    text = "Ünder_score ÀB-ab\x7f x y 10%\tÉ,é\x1cZ[\\]z"
    assert [t.decode() for t in terms(text.encode())] == plain_terms(text)


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCUMENT_BLOCK", 50)
    monkeypatch.setattr(lexical_search, "EXACT_BLOCK", 3)
    monkeypatch.setattr(lexical_search, "SKETCH", 16)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 7)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(200)]
    some = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(200)], k=n))
    docs = [(i, some(rng.randint(1, 60))) for i in range(600)] + [(i, "w7 W7 w90") for i in range(900, 1000)]
    docs += [(2000, some(30_000)), (2001, None), (2002, ""), (2003, " -- ")]
    items = [(i, some(8)) for i in range(20)] + [(30, "w90 w90"), (31, None), (32, "nowhere"), (33, "")]
    got = searched(spark, docs, items)
    assert len(got) == len(set(got)) and set(got) == plain_search(docs, items)


def test_odd_rows(spark):
    docs = [(1, "a b"), (1, "a b"), (2, "c"), (3, "c d"), (None, "a a a")]
    got = searched(spark, docs, [(5, "a"), (5, "a B"), (None, "a")])
    assert {r[:3] for r in got} == {(5, 1, 1), (5, 2, 1)}
    assert got == searched(spark, docs[:-1], [(5, "a b")])
    assert searched(spark, [], [(5, "a")]) == searched(spark, docs, []) == []
