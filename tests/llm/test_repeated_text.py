"""Removed bytes against a search for every string, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from skillgrid.llm import repeated_text
from skillgrid.llm.repeated_text import drop_repeated_text


def plain(texts, length):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = [True] * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé日", k=rng.randint(1, 7))) for _ in range(n))
    passages = [prose(n) for n in (12, 25, 30, 60, 200)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "b" * 1000, "xy" * 300, "\x00" * 250, passages[0]]
    for _ in range(70):
        texts.append("".join(rng.choice([prose(rng.randint(1, 40)), rng.choice(passages), "\n"]) for _ in range(5)))
    for _ in range(10):
        copy = list(rng.choice(texts[20:40]))
        copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    texts += texts[30:35]
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("at_once", [5000, 2])
def test_equals_a_search_for_every_string(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "PHRASES_AT_ONCE", at_once)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, kept int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in drop_repeated_text(docs).collect()}
    want = plain(texts, 100)
    assert {i: (w, got[i]) for i, w in want.items() if got[i] != w} == {}
    assert len(got) == len(texts)


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "z" * 300), (4, "q" * 10), (4, "q" * 10)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in drop_repeated_text(docs).collect()) == [
        (0, 300, 0), (4, 10, 0), (4, 10, 0)]
    assert drop_repeated_text(docs.limit(0)).count() == 0


def test_one_id_with_two_texts_stays_whole(spark):
    rng = random.Random(1)
    text = "".join(rng.choices("abcdef ", k=400))
    docs = spark.createDataFrame([(1, text), (2, text), (2, text[::-1]), (3, text), (3, text)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.n_removed) for r in drop_repeated_text(docs).collect()) == [(1, 0), (2, 0), (2, 0), (3, 400), (3, 400)]


def test_a_very_long_text(spark):
    rng = random.Random(1)
    own, copied = ("".join(rng.choices("abcdef ", k=n)) for n in (3_000_000, 5_000))
    docs = spark.createDataFrame([(1, copied), (2, own + copied)], "doc_id bigint, text string")
    removed = {r.doc_id: r.n_removed for r in drop_repeated_text(docs).collect()}
    assert removed == {1: 0, 2: 5_000}


def test_rows_that_come_twice_lose_the_same_bytes(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = drop_repeated_text(docs.union(docs).repartition(3)).collect()
    assert len(got) == 2 * len(texts)
    assert len({(r.doc_id, r.n_removed, r.kept_sha256) for r in got}) == len(texts)


def test_repeated_phrases_are_found_in_one_shuffle_without_texts(spark):
    docs = spark.createDataFrame(list(made_up_texts().items()), "doc_id bigint, text string")
    plan = repeated_text._repeated_phrases(docs, 100)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(trigger" in shuffles[0]
    assert "Join" not in plan
