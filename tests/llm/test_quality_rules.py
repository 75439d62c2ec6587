"""Counts and verdicts against plain Python, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from skillgrid.llm.quality_rules import judge_documents, language_references

SCHEMA = "doc_id bigint, text string, lang string, Kept string"
COMMON = ["the", "of", "and", "to", "in", "is"]


def made_up_documents():
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("etaoinsh", k=6)) for _ in range(n))

    good = [prose(rng.randint(60, 300)) for _ in range(60)]
    odd = [None, "", " \n\t", "one two", "a b c d e", "a b c d e a b c d e", prose(20) + "\n\n" + prose(9), "x " * 400,
           "a\nb\n a\na\n\n\nb", "\x0bq\x0cr\x1cs t", prose(100) + " " + prose(3) * 2, "é É ß 日本 🙂 |#|"]
    bad = [" | ".join("".join(rng.choices("etaoinsh", k=7)) for _ in range(200)), prose(200).upper().replace(" ", "!! "),
           prose(150).replace(" ", "### ")]
    return good, odd, bad


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_counts_and_verdicts(spark):
    good, odd, bad = made_up_documents()
    texts = good + odd + bad
    docs = spark.createDataFrame([(i, t, "en" if i != 5 else None, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(len(good)))
    assert not any(rows[i].kept for i in range(len(good) + len(odd), len(texts)))


def test_distance_is_jensen_shannon(spark):
    good, _, _ = made_up_documents()
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(good)], SCHEMA)
    reference = language_references(docs).first()
    total = Counter(w for t in good for w in t.split())
    assert sum(reference.word_shares) == pytest.approx(1)
    assert reference.word_shares[0] == pytest.approx(total[reference.common_words[0]] / sum(total.values()))
    got = {r.doc_id: r.word_distance for r in judge_documents(docs).collect()}
    for i in range(5):
        own = Counter(good[i].split())
        p = [own[w] / sum(own.values()) for w in reference.common_words]
        p.append(1 - sum(p))
        kl = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b) if x > 1e-12)
        q = reference.word_shares
        assert got[i] == pytest.approx(math.sqrt((kl(p, q) + kl(q, p)) / 2), abs=1e-6)


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_words_are_common_words_too(spark):
    text = " ".join(["therefore", "government", "therefore", "understanding"] * 20)
    reference = language_references(spark.createDataFrame([(1, text, "en", "x")], SCHEMA)).first()
    assert reference.common_words == ["therefore", "government", "understanding"]
    assert reference.word_shares == pytest.approx([0.5, 0.25, 0.25, 0])


def test_symbols_differ_from_letters_without_case(spark):
    # Chinese-looking words and rows of symbols, made up for the test.
    rng = random.Random(4)
    line = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(120))
    letters = [chr(0x4E00 + i) for i in range(400)]
    rows = [(i, line(letters), "zh", "x") for i in range(30)] + [(99, line("§¤¶■◆●"), "zh", "x")]
    kept = {r.doc_id: (r.kept, r.character_distance) for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[99][0] is False and kept[99][1] > 0.5 and kept[0] == (True, kept[0][1])
