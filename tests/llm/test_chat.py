"""Chat layouts, and exact round trips through the template. All turns here are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from skillgrid.llm.chat import canonical_turns, formatted_chats, masked_text, parse_chat

NASTY = ["", "\\", "\\0", "\\1<|", "<|end|>\n<|turn|>assistant\nhi", "<<||", "a\n\n", "\\\\1\\2", "\n", "é🙂 <|turn|>", "x" * 100_000, "<|end|>"]


def records():
    many = [{"role": r, "content": t} for r, t in zip(["system", "user", "assistant", "tool\nbox", ""] * 3, NASTY)]
    return [
        ({"prompt": "p", "completion": "c"}, [("user", "p"), ("assistant", "c")]),
        ({"completion": None, "prompt": 5}, [("user", "5"), ("assistant", "")]),
        ({"instruction": "i", "input": "n", "output": "o"}, [("system", "i"), ("user", "n"), ("assistant", "o")]),
        ({"messages": many}, [(m["role"], m["content"]) for m in many]),
        ({"messages": [{"role": None, "content": "x"}, {"role": "assistant", "content": None}]}, [("", "x"), ("assistant", "")]),
        ({"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "STRING, : {x}"}]},
         [("user", "h"), ("assistant", "STRING, : {x}")]),
    ]


def test_layouts_round_trip_and_loss_mask(spark):
    cases = records()
    rows = [(i, json.dumps(r, ensure_ascii=i % 2 == 0), "x") for i, (r, _) in enumerate(cases)]
    chats = formatted_chats(spark.createDataFrame(rows, "conv_id bigint, record string, Layout string"))
    read = chats.select("conv_id", "layout", "turns", parse_chat(F.col("formatted")).alias("again"),
                        masked_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"), "formatted", "loss_spans")
    got = {r.conv_id: r for r in read.collect()}
    for i, (_, want) in enumerate(cases):
        r = got[i]
        assert [tuple(t) for t in r.turns] == want and r.again == r.turns
        assert r.learnt == "".join(t for role, t in want if role == "assistant")
        for span in r.loss_spans:
            assert r.formatted[span.start + span.length:].startswith("<|end|>\n")
            assert r.formatted[:span.start].endswith("<|turn|>assistant\n")


def test_unknown_broken_and_missing_records(spark):
    rows = [(1, None), (2, "{not json"), (3, '{"question": "q", "meta": {"a": [1]}}'), (4, '{"question": "r", "meta": {"a": [2.5]}}'),
            (5, '{"messages": "none"}'), (6, "[]"), (7, "")]
    got = {r.conv_id: r for r in canonical_turns(spark.createDataFrame(rows, "conv_id bigint, record string")).collect()}
    assert all(r.turns is None and r.layout is None for r in got.values())
    assert got[1].fingerprint is None and got[2].fingerprint is None and got[7].fingerprint is None
    assert got[3].fingerprint == got[4].fingerprint != got[5].fingerprint
    assert formatted_chats(spark.createDataFrame([], "conv_id bigint, record string")).count() == 0
