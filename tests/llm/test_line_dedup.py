"""Repeated and nearly repeated lines, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from functools import reduce

import xxhash

from skillgrid.llm import line_dedup
from skillgrid.llm.common import stored
from skillgrid.llm.line_dedup import RUNS, _mark, drop_repeated_lines, line_runs, repeated_lines

SCHEMA = "doc_id bigint, text string, Removed_Lines string"


def test_runs_equal_plain_picking(spark):
    rng = random.Random(1)
    lines = [" ".join(rng.choices(["ab", "cd", "ef", "gh", "é"], k=n)) for n in (5, 6, 7, 64, 300, 1001)] + ["x " * 300]
    docs = spark.createDataFrame([(1, "\n".join(["too short", *lines]))], "doc_id bigint, text string")
    got = {r.key: r.runs for r in line_runs(docs).collect()}
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    xx = lambda *hs: reduce(lambda seed, h: xxhash.xxh64_intdigest((h % (1 << 64)).to_bytes(8, "little"), seed), hs, 42)
    number = lambda seed, n: xxhash.xxh64_intdigest(n.to_bytes(4, "little"), seed)
    assert len(got) == len(lines)
    for line in lines:
        words = line.split()
        starts = [xxhash.xxh64_intdigest(w.encode(), 42) for w in words]
        text = lambda seed, w: xxhash.xxh64_intdigest(w.encode(), seed)
        later = [reduce(text, (words[(i + j) % len(words)] for j in range(3)), 42) for i in range(len(words))]
        packed = [signed(h >> 32 << 32 | r % (1 << 32)) for h, r in zip(starts, later)]
        want = [signed(number(xx(min(p ^ _mark(i) for p in packed)), i)) for i in range(RUNS)]
        assert got[signed(xxhash.xxh64_intdigest(line.encode(), 42))] == want


def test_one_or_two_changed_words_are_found_in_short_lines(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    rows, kinds = [], [(n, changed) for n in (10, 15, 20, 30, 40) for changed in (1, 2)]
    for i in range(1000):
        n, changed = kinds[i % len(kinds)]
        words = [word() for _ in range(n)]
        other = list(words)
        for at in rng.sample(range(n), changed):
            other[at] = word()
        rows += [(i, " ".join(words)), (1000 + i, " ".join(other))]
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id >= 1000 for r in removed)
    found = Counter(kinds[r.doc_id % len(kinds)] for r in removed)
    print({kind: found[kind] / 100 for kind in kinds})
    assert all(found[kind] >= 97 for kind in kinds)


def test_one_word_in_five_may_differ_but_no_more(spark):
    words = "ab cd ef gh ij kl mn op qr st".split()
    two, three = [*words[:8], "x", "y"], [*words[:7], "u", "v", "w"]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, two))], "doc_id bigint, text string")
    assert [(r.doc_id, r.lines) for r in repeated_lines(docs).collect()] == [(1, [0])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, three))], "doc_id bigint, text string")
    assert repeated_lines(docs).count() == 0


def test_lines_far_from_the_first_of_their_run_are_compared_with_each_other(spark):
    # Every line is near the next only, so that the group holds together by its chain.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(20)]
    rows = []
    for i in range(12):
        rows.append((i, " ".join(words)))
        words[i] = f"changed{'abcdefghijkl'[i]}"
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in removed) == list(range(1, 12))


def test_first_occurrence_stays(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    common, long = prose(9), prose(400)
    words = long.split()
    changed = " ".join([*words[:200], "otherword", *words[201:]])
    own = [prose(12) for _ in range(6)]
    docs = [(5, f"{own[0]}\n{common}\n\n}}\n{own[1]}", "x"), (2, f"{own[2]}\n{common.upper()}, 12!\n}}", None),
            (9, f"{common}\n{common}\n\n{own[3]}", "x"), (3, long, "x"), (4, f"{changed}\n{own[4]}\nonly four words here", "x"),
            (6, "only four words here", "x"), (7, common, "x"), (8, None, "x"), (10, "", "x"), (None, common, "x")]
    cleaned = drop_repeated_lines(spark.createDataFrame(docs, SCHEMA))
    assert cleaned.columns == ["doc_id", "text", "removed_lines"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in cleaned.collect()}
    assert got[2] == (docs[1][1], []) and got[3] == (long, [])
    assert got[5] == (f"{own[0]}\n\n}}\n{own[1]}", [1])
    assert got[9] == (f"\n{own[3]}", [0, 1])
    assert got[4] == (f"{own[4]}\nonly four words here", [0])
    assert got[6][1] == [] and got[7] == ("", [0]) and got[8] == (None, []) and got[10] == ("", []) and got[None] == (common, [])


def test_long_lines_of_few_words_repeat_too(spark):
    chinese, thai = "我们每天早上都在河边的公园里散步然后回家吃饭", "เราเดินเล่นในสวนสาธารณะริมแม่น้ำทุกเช้า"
    numbers, address = "2031-04-05 | 17.25 | 1033 | 88 | 4.5 | 12", "https://example.org/averylongaddress"
    rule, heading = "| --- | --- | --- | --- | --- | --- |", "第一章 简介"
    first = "\n".join([chinese, thai, numbers, address, rule, heading])
    other = "\n".join([chinese.replace("早", "晚"), numbers.replace("88", "89"), "完全不同的一句话讲的是山上的老房子和一只猫"])
    docs = spark.createDataFrame([(1, first), (2, first), (3, other)], "doc_id bigint, text string")
    got = {r.doc_id: r.removed_lines for r in drop_repeated_lines(docs).collect()}
    assert got == {1: [], 2: [0, 1, 2, 3], 3: [0]}


def test_repeated_rows_and_empty_table(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, f"{line}\n{line}", "a"), (1, f"{line}\n{line}", "a"), (2, line, "a")], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()) == [(1, line), (1, line), (2, "")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_run_that_many_unlike_lines_share(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    rows = []
    for i in range(1500):
        words = ["all", "start", "alike", *(word() for _ in range(9))]
        rows += [(i, " ".join(words)), (10_000 + i, " ".join([*words[:-1], word()]))]
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id >= 10_000 for r in removed) and len(removed) >= 1470


def test_near_lines_that_stand_apart_among_the_lines_of_a_run_are_compared(spark, monkeypatch):
    # All start alike. Near ones have one more word in common, but no other run of three.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    start = [word() for _ in range(11)]
    rows = [(i, " ".join([*start, *(word() for _ in range(4))])) for i in range(300)]
    for i in range(150):
        common = word()
        rows += [(n + i, " ".join([*start, word(), word(), common, word()])) for n in (1000, 2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for crowd in (1000, 20):
        monkeypatch.setattr(line_dedup, "CROWD", crowd)
        removed = [r.doc_id for r in repeated_lines(docs).collect()]
        assert min(removed) >= 2000 and len(removed) >= 145


def test_lines_that_quote_one_passage_are_compared_without_writing_out_their_pairs(spark, monkeypatch):
    rng = random.Random(11)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=8)) for _ in range(n)]
    passage, rows = prose(30), []
    for i in range(400):
        own = prose(10)
        rows.append((i, " ".join([*own, *passage])))
        if i < 20:
            rows.append((1000 + i, " ".join([*own[:5], *prose(5), *passage])))
    sizes = []

    def counted(df):
        kept = stored(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(line_dedup, "stored", counted)
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in removed) == list(range(1000, 1020))
    assert max(sizes) <= 2 * RUNS * len(rows)


def test_very_long_lines_and_documents_of_many_lines(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(15_000)]
    lines = [f"{' '.join(rng.choices(words, k=7))}" for _ in range(20_000)]
    changed = [w if i % 50 else "changed" for i, w in enumerate(words)]
    docs = [(1, " ".join(words)), (2, " ".join(changed)), (3, "\n".join(lines)), (4, "\n".join(lines[::2] + ["none of the others say this"]))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert got == {1: docs[0][1], 2: "", 3: docs[2][1], 4: "none of the others say this"}
