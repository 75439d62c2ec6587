"""Finding licence notices in documents, paragraph by paragraph.

A logistic regression over words and word pairs scores every paragraph of every
document, for each licence family and for `unknown`, which stands for all other
text. As its scores are sums over words, the stretch of a paragraph that speaks
most for a family is found in one pass. The wording of that family's notices
then confirms the stretch and gives its exact place. The model is trained on
pieces of the notices below against passages of the corpus; its probabilities
are calibrated on pieces held back.

Lines up to the next one without words form a paragraph. A notice can take up
part of a line or run on over several, as notices in source files do; comment
signs before the lines make no difference.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How each family is usually announced. A new family needs only an entry here.
NOTICES = {
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.", "Licensed under AGPLv3",
             "SPDX-License-Identifier: AGPL-3.0",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    "apache": ("Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    "bsd": ("Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "SPDX-License-Identifier: BSD-2-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    "cc": ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
           "SPDX-License-Identifier: CC-BY-4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "under GPLv3", "under the GPLv3",
            "under GPLv2", "under the GPLv2", "SPDX-License-Identifier: GPL-3.0", "SPDX-License-Identifier: GPL-2.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    "isc": ("Released under the ISC License.", "Licensed under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.", "Licensed under LGPLv3",
             "SPDX-License-Identifier: LGPL-3.0", "SPDX-License-Identifier: LGPL-2.1",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "proprietary": ("All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."),
}
UNKNOWN = "unknown"
FAMILIES = [*sorted(NOTICES), UNKNOWN]
#: What teaches the model what is no notice: lines of so many documents, so many lines, so many characters of each.
SAMPLED_DOCUMENTS, SAMPLED_LINES, SAMPLED_LENGTH = 400, 5000, 2000
MIN_PROBABILITY = 0.5
MIN_SHARED_WORDING = 0.5
#: A notice over several lines shares so many word pairs at least, or all it has.
MIN_SHARED_PAIRS = 3
#: What a word pair of its own takes from a passage, where one of the notice adds 1.
OTHER_PAIR = 0.5

#: A notice of fewer words that is a sentence must end one in the text too, or a line.
MIN_FREE_WORDS = 4

_WORDS = re.compile(r"[^\W_]+")
_DENIED = re.compile(r"(?:\b(?:not|never|no longer)|n['\u2019]t)\b[^.!?;:]{0,30}$", re.IGNORECASE)
_GOES_ON = re.compile(r"[^\S\n]*[^\W_]")


def _said(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


@dataclass(frozen=True)
class Notice:
    family: str
    pairs: Counter
    ends_sentence: bool


def _notice(family: str, text: str) -> Notice:
    words = _said(text)
    return Notice(family, Counter(zip(words, words[1:])), len(words) < MIN_FREE_WORDS and text.endswith("."))


_KNOWN = {family: [_notice(family, n) for n in notices] for family, notices in NOTICES.items()}


def shared_wording(text: str) -> float:
    """The largest share of any notice's word pairs that a text has too."""
    words = _said(text)
    pairs = set(zip(words, words[1:]))
    return max(len(pairs & n.pairs.keys()) / len(n.pairs) for notices in _KNOWN.values() for n in notices)


def _grown(pairs: list[tuple[str, str]], at: list[int], notice: Counter) -> tuple[int, int]:
    """How far along `at` a passage of the notice reaches from its first place, and how many of its pairs it has.

    It grows while it gains more by pairs of the notice than it loses by
    others, and ends where it had gained most.
    """
    score, best, end, shared, last, used = 0.0, 0.0, 0, 0, at[0], Counter()
    for k, place in enumerate(at):
        if used[pairs[place]] == notice[pairs[place]]:
            if len(used) >= MIN_SHARED_WORDING * len(notice):
                break
            continue
        score -= OTHER_PAIR * max(abs(place - last) - 1, 0)
        if score <= 0 < k:
            break
        score, last = score + 1, place
        used[pairs[place]] += 1
        if score > best:
            best, end, shared = score, k, len(+used)
    return end, shared


def _passages(pairs: list[tuple[str, str]], at: list[int], notice: Counter) -> Iterator[tuple[int, int, float]]:
    """First pair, last pair and wording of each passage that holds enough of a notice.

    `at` says where `pairs` has pairs of any notice. Grown backwards from its
    end, a passage leaves out what only looked like its beginning.
    """
    at = [i for i in at if pairs[i] in notice]
    enough = max(MIN_SHARED_WORDING * len(notice), min(MIN_SHARED_PAIRS, len(notice)))
    # All a passage can gain is used up by then.
    reach = int(sum(notice.values()) * (1 + 1 / OTHER_PAIR)) + 1
    start = 0
    while start < len(at):
        end, shared = _grown(pairs, at[start:start + reach], notice)
        end += start
        if shared >= enough:
            back, again = _grown(pairs, at[start:end + 1][::-1], notice)
            if again >= enough:
                yield at[end - back], at[end], again / len(notice)
            else:
                yield at[start], at[end], shared / len(notice)
            start = end
        start += 1


@dataclass(frozen=True)
class LicenceModel:
    """A row of `weights` for each n-gram of `numbers`, row 0 for all others; a column for each of FAMILIES."""

    numbers: dict
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float

    @cached_property
    def most(self) -> np.ndarray:
        """What each n-gram speaks, at most, for any family against unknown."""
        return (self.weights[:, :-1] - self.weights[:, -1:]).max(axis=1)

    def evidence(self, words: list[str]) -> np.ndarray | None:
        """What each word, with the pair that it ends, adds to the score of each family.

        None if no stretch of the words can be likelier of any family than unknown.
        """
        grams = _numbered(self.numbers, words)
        gain = np.cumsum(self.most[grams].sum(axis=0), dtype="float64")
        best = gain - np.minimum.accumulate(np.concatenate([[0.0], gain[:-1]]))
        if best.max() + (self.bias[:-1] - self.bias[-1]).max() <= 0:
            return None
        return self.weights[grams].sum(axis=0)

    def family(self, evidence: np.ndarray) -> tuple[str, float]:
        """The likeliest family of the words that `evidence` is for, and its probability."""
        chances = _softmax(self.sharpness * (evidence.sum(axis=0) + self.bias))
        return FAMILIES[int(chances.argmax())], float(chances.max())


def _numbered(numbers: dict, words: list[str]) -> np.ndarray:
    """Per word, the rows of the word and of the pair that it ends; the first one ends none."""
    pairs = map(numbers.get, zip(words, words[1:]), repeat(0))
    return np.array([np.fromiter(map(numbers.get, words, repeat(0)), "int64", len(words)),
                     np.fromiter(chain([numbers[None]], pairs), "int64", len(words))])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _pieces(rng: np.random.Generator, n: int) -> list[tuple[list[str], int]]:
    """Notices as they turn up: whole, cut short, or with a word changed, and with their family's number."""
    out = []
    for number, family in enumerate(FAMILIES[:-1]):
        for i in range(n):
            words = _said(NOTICES[family][i % len(NOTICES[family])])
            change = i // len(NOTICES[family]) % 3
            if change == 1 and len(words) > 12:
                words = words[:rng.integers(len(words) // 2, len(words) + 1)]
            elif change == 2 and len(words) > 12:
                words[rng.integers(len(words))] = ""
            out.append((words, number))
    return out


def _other_passages(docs: DataFrame, rng: np.random.Generator, seed: int) -> list[list[str]]:
    """Passages of the corpus, of any length that a notice can have, that share little wording with one."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    ids = [r[0] for r in docs.select("doc_id").dropna().orderBy(order, "doc_id").limit(SAMPLED_DOCUMENTS).collect()]
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = (docs.where(F.col("doc_id").isin(ids)).select(line).select(F.substring("line", 1, SAMPLED_LENGTH).alias("line"))
             .orderBy(F.xxhash64(F.lit(seed), "line"), "line").limit(SAMPLED_LINES).collect())
    out = []
    for words in (_said(r.line) for r in lines if shared_wording(r.line) < MIN_SHARED_WORDING / 2):
        while words:
            size = int(rng.integers(2, 60))
            out.append(words[:size])
            words = words[size:]
    return out


def train(docs: DataFrame, seed: int = 5, passes: int = 15) -> LicenceModel:
    """A model for NOTICES against passages of `docs`: a bounded sample, the same for the same seed."""
    rng = np.random.default_rng(seed)
    unlike = _other_passages(docs, rng, seed) + [_said(t) for t in ("version 2.0", "the license of", "under the", "free to use")]
    rows = _pieces(rng, 90) + [(words, len(FAMILIES) - 1) for words in unlike]
    seen = Counter(gram for words, _ in rows for gram in {*words, *zip(words, words[1:])})
    # What turns up once stands for all that the model has never seen.
    numbers = {None: 1} | {gram: i for i, gram in enumerate((g for g, n in seen.items() if n > 1 and g), 2)}
    grams, family = [_numbered(numbers, words).ravel() for words, _ in rows], np.array([n for _, n in rows])
    order = rng.permutation(len(rows))
    held_back, taught = order[::5], [i for k, i in enumerate(order) if k % 5]
    weights, bias = np.zeros((len(numbers) + 1, len(FAMILIES))), np.zeros(len(FAMILIES))
    steps = np.full(len(weights), 1e-2)
    for _ in range(passes):
        for i in rng.permutation(taught):
            g = grams[i]
            slope = _softmax(weights[g].sum(axis=0) + bias)
            slope[family[i]] -= 1
            steps[g] += (slope ** 2).sum()
            weights[g] -= 0.1 * slope / np.sqrt(steps[g])[:, None]
            bias -= 0.01 * slope
    # Calibration: the sharpness under which what was held back is likeliest.
    scores, truth = np.array([weights[grams[i]].sum(axis=0) + bias for i in held_back]), family[held_back]
    loss = {s: -np.log(_softmax(s * scores)[np.arange(len(truth)), truth] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    return LicenceModel(numbers, weights.astype("float32"), bias, float(min(loss, key=loss.get)))


def _stretches(evidence: np.ndarray, bias: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Family, first and last word of each stretch that the model finds likelier to be of the family than unknown."""
    gain = np.cumsum(evidence[:, :-1] - evidence[:, -1:], axis=0, dtype="float64")
    low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    # What the best stretch that ends at a word speaks for the family.
    best = gain - np.vstack([np.zeros((1, gain.shape[1])), low[:-1]])
    enough = best + (bias[:-1] - bias[-1]) > 0
    for f in np.flatnonzero(enough.any(axis=0)):
        resets = np.flatnonzero(best[:, f] <= 0)
        ends = np.flatnonzero(enough[:, f])
        starts = np.searchsorted(resets, ends)
        for group in np.unique(starts):
            yield FAMILIES[f], int(resets[group - 1]) + 1 if group else 0, int(ends[starts == group][-1])


def _stands_alone(lines: list[str], first: int, last: int, notice: Notice) -> bool:
    """Whether words `first` to `last` of a paragraph are said as a notice: not denied, and no part of a sentence by chance."""
    text = "\n".join(lines)
    places = [m.span() for m in _WORDS.finditer(text)]
    start, end = places[first][0], places[last][1]
    denied = _DENIED.search(text[max(start - 60, 0):start])
    # A capital at the start of a line begins a sentence of its own.
    if denied and not ("\n" in denied.group() and text[start].isupper()):
        return False
    return not (notice.ends_sentence and _GOES_ON.match(text, end))


def _in_paragraph(lines: list[str], said: list[list[str]], model: LicenceModel) -> list[tuple]:
    """First line, last line (from 0), family, probability and wording of the notices in the lines of a paragraph."""
    words = [word for line in said for word in line]
    evidence = model.evidence(words)
    if evidence is None:
        return []
    found = []
    for family, start, stop in _stretches(evidence, model.bias):
        # A notice can begin or end with words that it shares with other families.
        margin = max(sum(notice.pairs.values()) for notice in _KNOWN[family])
        start, stop = max(start - margin, 0), stop + margin + 1
        pairs = list(zip(words[start:stop], words[start + 1:stop]))
        for notice in _KNOWN[family]:
            for first, last, wording in _passages(pairs, range(len(pairs)), notice.pairs):
                first, last = first + start, last + start + 1
                likeliest, chance = model.family(evidence[first:last + 1])
                if likeliest == family and chance >= MIN_PROBABILITY and _stands_alone(lines, first, last, notice):
                    found.append((first, last, family, chance, wording))
    line_of = [number for number, line in enumerate(said) for _ in line]
    # A notice can be found as several of its family: the longest counts.
    longest = []
    for notice in sorted(found, key=lambda n: (n[0] - n[1], -n[4], n[0])):
        if not any(notice[0] <= n[1] and n[0] <= notice[1] for n in longest):
            longest.append(notice)
    return [(line_of[first], line_of[last], *rest) for first, last, *rest in sorted(longest)]


def notices_in(text: str, model: LicenceModel) -> list[tuple[int, int, str, float, float]]:
    """First line, last line (from 0), family, probability and wording of each notice in a text."""
    lines = text.split("\n")
    said = [_said(line) for line in lines]
    found, start = [], 0
    for end in [*(i for i, words in enumerate(said) if not words), len(lines)]:
        if start < end:
            found += [(first + start, last + start, *rest)
                      for first, last, *rest in _in_paragraph(lines[start:end], said[start:end], model)]
        start = end + 1
    return found


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licence notices in `docs` (doc_id, text), a row for each.

    Returns doc_id, paragraph and last_line (the first and last line of the
    notice, from 0), family, probability and wording, the share of a notice's
    word pairs that was found. A document without a notice, a null or an empty
    text has no row; repeated rows are searched as often as given.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.numbers, model.weights, model.bias, model.sharpness))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LicenceModel(*sent.value)
        for batch in batches:
            found = [(doc_id, *notice) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for notice in notices_in(text or "", model)]
            out = pd.DataFrame(found, columns=["doc_id", "paragraph", "last_line", "family", "probability", "wording"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        search, "doc_id bigint, paragraph int, last_line int, family string, probability double, wording double")
