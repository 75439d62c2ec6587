"""Grading documents with an ordinal model trained on rated ones.

Ratings are grades from 0 (worst) up. A cumulative-link model gives a document
one score and cuts the line of scores at ordered thresholds:

    P(grade <= k) = sigmoid(threshold[k] - score)

All grades share the weights behind the score. These belong to hashed words and
the beginnings of words, and to a few marks of style. A word counts once
however often it occurs, so a long document cannot hide one by dilution.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed features; fixes the size of a model, and of what is sent to every task, at 4 MB.
BUCKETS = 1 << 20
#: Rated documents the model is fitted on, at most.
MAX_RATED = 16_000
PREFIXES = (3, 4, 5, 6)
MARK_WEIGHT = 2
#: Documents this likely to have the best grade are selected. Under one half, as losing a good one costs more.
MIN_PROBABILITY = 0.4
#: Words whose scores a task remembers.
REMEMBERED = 300_000

_TOKENS = re.compile(r"[^\W\d_]+|[\d_]+|[^\w\s]+")


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def word_features(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    return [_bucket(word), *[_bucket(f"{word[:k]}\t") for k in PREFIXES if len(word) > k]]


def split_text(text: str | None) -> tuple[set[str], list[int]]:
    """A text's distinct lower-case words and the buckets of its marks of style.

    Style is the share of words in capitals, symbols, words equal to the one
    before and distinct words, each to the nearest half power of two. A mark
    speaks for the whole text, so it counts as several words.
    """
    tokens = _TOKENS.findall(text or "")
    distinct = set(map(str.lower, tokens))
    marks = {"capitals": sum(map(str.isupper, tokens)), "symbols": sum(not t[0].isalnum() for t in tokens),
             "repeats": sum(map(str.__eq__, tokens, tokens[1:])), "distinct": len(distinct)}
    style = [_bucket(f"\t{name} {math.ceil(-2 * math.log2(n / len(tokens))) if n else None}") for name, n in marks.items()]
    return distinct, style * MARK_WEIGHT


def _scale(features):
    """Weight of each of a document's features: long documents have more, but not as much more to say."""
    return 3 / np.maximum(features, 1) ** 0.25


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1 on, one column each."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(features: list[np.ndarray], grades: np.ndarray, n_grades: int, updates: int = 1600, rate: float = 0.1,
        batch: int = 64, seed: int = 1) -> OrdinalModel:
    """Maximum likelihood by AdaGrad, `updates` times from a small batch.

    Thresholds start from the grades' smoothed frequencies, so a model fitted
    on nothing still gives defined, if uninformed, answers.
    """
    below = np.array([(grades <= k).sum() for k in range(n_grades - 1)])
    share = (below + np.arange(1, n_grades)) / (len(grades) + n_grades)
    thresholds = np.log(share / (1 - share))
    weights, seen, seen_cuts = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), np.full(n_grades - 1, 1e-8)
    sizes = np.array([len(f) for f in features])
    rng = np.random.default_rng(seed)
    passes = -(-updates * batch // max(len(grades), 1)) if len(grades) else 0
    order = np.concatenate([rng.permutation(len(grades)) for _ in range(passes)] or [np.zeros(0, dtype="int64")])
    for rows in (order[i:i + batch] for i in range(0, min(len(order), updates * batch), batch)):
        buckets = np.concatenate([features[i] for i in rows])
        owner, scale, y = np.repeat(np.arange(len(rows)), sizes[rows]), _scale(sizes[rows]), grades[rows]
        score = np.bincount(owner, weights[buckets], len(rows)) * scale
        cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(cuts[y + 1] - score), _sigmoid(cuts[y] - score)
        upper, lower = np.where(y == n_grades - 1, 1.0, upper), np.where(y == 0, 0.0, lower)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        used, where = np.unique(buckets, return_inverse=True)
        slope = np.bincount(where, ((up - low) * scale)[owner], len(used)) / len(rows)
        seen[used] += slope ** 2
        weights[used] -= rate * slope / np.sqrt(seen[used])
        cut_slope = np.array([low[y == k + 1].sum() - up[y == k].sum() for k in range(n_grades - 1)]) / len(rows)
        seen_cuts += cut_slope ** 2
        thresholds = np.sort(thresholds - rate * cut_slope / np.sqrt(seen_cuts))
    return OrdinalModel(weights.astype("float32"), thresholds)


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED, seed: int = 1) -> OrdinalModel:
    """A model fitted on `docs` (doc_id, text) with `ratings` (doc_id, grade from 0 to n_grades - 1).

    Of more than `max_rated` rated documents, as many are drawn at random,
    fixed by `seed`. Other grades and null ones are passed over.
    """
    rated = (ratings.where(F.col("grade").between(0, n_grades - 1)).select("doc_id", "grade")
             .join(docs.select("doc_id"), "doc_id", "left_semi")
             .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "grade").limit(max_rated))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                distinct, style = split_text(text)
                found.append(np.array([b for w in sorted(distinct) for b in word_features(w)] + style, dtype="int32"))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"], "buckets": found})

    # At most max_rated ids and grades: small enough to send to every task.
    drawn = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").mapInPandas(
        features, "doc_id bigint, grade int, buckets array<int>")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(((i, g, b) for batch in batches for i, g, b in zip(batch["doc_id"], batch["grade"], batch["buckets"])),
                      key=lambda row: row[:2])
        model = fit([b for _, _, b in rows], np.array([g for _, g, _ in rows], dtype="int64"), n_grades)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds]})

    # The drawn documents' features fit into one task, and only the model comes back.
    fitted = drawn.repartition(1).mapInPandas(fit_all, "weights binary, thresholds array<double>").first()
    return OrdinalModel(np.frombuffer(fitted["weights"], dtype="float32"), np.array(fitted["thresholds"]))


def grade_documents(docs: DataFrame, model: OrdinalModel, wanted: int | None = None) -> DataFrame:
    """`docs` with expected_grade and tail_probability, the chance of grade `wanted` (the best) or better.

    Existing columns of these names are replaced. A null text is empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    tail = (wanted or len(model.thresholds)) - 1

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = OrdinalModel(*sent.value), {}
        for texts in batches:
            scores = []
            for text in texts:
                distinct, style = split_text(text)
                total, n = float(model.weights[style].sum()), len(style)
                for word in distinct:
                    if word not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        buckets = word_features(word)
                        known[word] = float(model.weights[buckets].sum()), len(buckets)
                    score, features = known[word]
                    total, n = total + score, n + features
                scores.append(total * _scale(n))
            chances = model.at_least(np.array(scores, dtype="float64"))
            yield pd.DataFrame({"expected_grade": chances.sum(axis=1), "tail_probability": chances[:, tail]})

    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("expected_grade", "tail_probability")]
    # Called non-deterministic, it is not computed a second time for a filter on its result.
    return docs.withColumn("__grade", grade.asNondeterministic()("text")).select(*keep, "__grade.*")


def select_documents(docs: DataFrame, model: OrdinalModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The graded documents that are at least as likely as `min_probability` to have the best grade."""
    return grade_documents(docs, model).where(F.col("tail_probability") >= min_probability)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grades of documents labelled quality and toxic (0 or 1): toxic 0, poor 1, good 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
