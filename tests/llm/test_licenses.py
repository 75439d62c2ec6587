"""Licence notices planted in prose made up for the test, and held-out families of text."""

from __future__ import annotations

import random
import textwrap

from skillgrid.llm.licenses import NOTICES, find_licences, train

PLANTED = {
    "apache": "Licensed under the Apache License, Version 2.0.", "mit": "Released under the MIT License.",
    "gpl": "This work is licensed under the GNU General Public License, version 3.",
    "cc": "Licensed under CC BY-NC 4.0.", "proprietary": "(c) 2020 Somebody. All rights reserved.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
}


def test_planted_notices_are_found_and_prose_is_not(spark):
    rng = random.Random(6)
    common = "the of and to in is version license under all rights free software may not use copy work".split()
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdefg", k=5)) for _ in range(40))
    families = sorted(PLANTED)
    rows = [(i, f"{prose()}\n{PLANTED[families[i % 6]]}\n{prose()}" if i % 2 else f"{prose()}\n{prose()}") for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (None, PLANTED["mit"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in find_licences(docs, train(docs)).collect()}
    want = {(i, 1): families[i % 6] for i in range(600) if i % 2} | {(None, 0): "mit"}
    assert found == want
    assert find_licences(docs.limit(0), train(docs.limit(0))).count() == 0


def test_wrapped_notices_are_found_with_their_lines(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    long = [(family, notice) for family, notices in sorted(NOTICES.items()) for notice in notices if len(notice) > 70]
    rows, want = [(i, f"{prose(40)}\n{prose(40)}") for i in range(1000, 1200)], set()
    for family, notice in long:
        for width in (40, 72, 80):
            for sign in ("", "# ", " * ", "// "):
                lines = [sign + line for line in textwrap.wrap(notice, width)]
                for before, after in (([], []), ([prose(12), ""], ["", prose(12)]), ([sign + prose(12)], [sign + prose(12)])):
                    want.add((len(want), len(before), len(before) + len(lines) - 1, family))
                    rows.append((len(want) - 1, "\n".join([*before, *lines, *after])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.paragraph, r.last_line, r.family) for r in find_licences(docs, train(docs)).collect()}
    assert found == want


def test_each_of_several_notices_in_a_paragraph_is_found(spark):
    # Made up for the test.
    text = "Copyright 2031 Nobody. All rights reserved.\nReleased under the MIT License.\nReleased under the MIT License."
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = [(r.paragraph, r.last_line, r.family) for r in find_licences(docs, train(docs)).collect()]
    assert found == [(0, 0, "proprietary"), (1, 1, "mit"), (2, 2, "mit")]


def test_related_licences_denials_and_chance_phrases_are_told_apart(spark):
    # Made up for the test.
    said = {
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation": "agpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache",
        "The tool is distributed under GPLv3 and runs anywhere.": "gpl",
        "This tool is not released under the MIT License.": None,
        "She reserved all rights reserved for guests": None,
        "The license of the driver had expired under the old version of the rules.": None,
    }
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefg", k=3)) for _ in range(40))
    rows = list(enumerate(said)) + [(7, list(said)[3])] + [(i, f"{prose()}\n{prose()}") for i in range(1000, 1100)]
    rows += [(5000, f"{prose()} " * 3000 + f"\n{list(said)[3]}\n" + f"{prose()} " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS family", "2 AS paragraph")
    found = sorted((r.doc_id, r.family) for r in find_licences(docs, train(docs)).collect())
    want = [(i, family) for i, family in enumerate(said.values()) if family] + [(7, "mit"), (5000, "mit")]
    assert found == sorted(want)
