"""SimHash groups against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import xxhash

from skillgrid.llm.components import connected_components
from skillgrid.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id bigint, text string, component string"


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "one two", "É é x", "a\x0bb\x1cc d e f"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(6):
            base = list(base)
            base[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(base))
    texts += [texts[-1]] * 5 + [texts[20].upper()]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def plain_groups(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return {i: (prints[i], group[i]) for i in prints}


def test_groups_equal_all_pairs(spark):
    rows = made_up_texts()
    want = plain_groups(rows)
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == want
    assert 12 <= len({g for _, g in want.values()}) < len(rows) - 20
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, g in want.values()}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x"), (3, "a b c d", "x"), (None, "a b c d", "x"), (7, "A b c d", None)],
                                 SCHEMA)
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (3, 3), (7, 3)]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 3]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, 100 + i) for i in range(1, 40)] + [(100, 5)]
    links = spark.createDataFrame(chain + star + [(200, 200), (None, 3), (7, 8), (8, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = {i: 10 for i in range(10, 61)} | {i: 5 for i in [5, *range(100, 140)]} | {7: 7, 8: 7}
    assert got == want
    assert connected_components(links.limit(0)).count() == 0


def test_an_id_with_two_texts_keeps_the_first(spark):
    rows = [(1, "b one two three", "y"), (1, "a four five six", "x"), (1, "a four five six", "w")]
    for order in (rows, rows[::-1]):
        kept = drop_near_duplicates(spark.createDataFrame(order, "doc_id bigint, text string, Place string")).collect()
        assert [tuple(r) for r in kept] == [(1, "a four five six", "w")]
