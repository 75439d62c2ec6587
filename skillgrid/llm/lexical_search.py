"""Ranked search for the documents whose terms answer a query best.

A document's score for a query is the sum of its terms' impacts: the term's
weight, larger for rare terms, times how much of the document it makes up. Most
documents can't reach a query's best ten, so few are scored in full. Each
document's impacts are folded into a sketch, an array of SKETCH maxima in which
a term's place comes from its hash. Looking up a query's terms there can only
overestimate the score, so these sums are bounds. Documents are then scored
exactly from the highest bound down, until no bound reaches the k-th best score.

Texts never leave their partition: queries travel to them, a bounded number at
a time, and only each partition's best k documents of a query are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from math import floor, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Maxima in a document's sketch.
SKETCH = 1024
#: Queries that are sent to the documents at a time.
QUERIES_AT_ONCE = 2000
#: Documents that are sketched, and scored in full, at a time.
DOCUMENT_BLOCK, EXACT_BLOCK = 2048, 32

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A to Z in lower case."""
    return text.translate(_FOLD).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that `holding` of all documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _statistics(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms in all documents, and how many documents hold each term of `vocabulary`."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, length, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                documents += bool(found)
                length += len(found)
                holding.update(vocabulary.keys() & found)
        rows = [(-1, documents), (-2, length), *((vocabulary[t], n) for t, n in holding.items())]
        yield pd.DataFrame(rows, columns=["term", "n"])

    # One row for each term of the queries at most.
    totals = dict(texts.select("text").mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    return totals.pop(-1, 0), totals.pop(-2, 0), totals


class _Impacts:
    """What each term of the queries adds to the scores of a block of documents."""

    def __init__(self, texts, vocabulary: dict[bytes, int], weights: np.ndarray, documents: int, length: int):
        at, found, often, size = [], [], [], []
        for i, text in enumerate(texts):
            counts = Counter(terms(text))
            n = counts.total()
            known = vocabulary.keys() & counts.keys()
            at += [i] * len(known)
            found += [vocabulary[t] for t in known]
            often += [counts[t] for t in known]
            size.append(10 + 90 * n * documents // max(length, 1))
        self.at, found, often = (np.array(a, "int64") for a in (at, found, often))
        self.value = weights[found] * (1_000_000_000 * often // (1000 * often + 8 * np.array(size, "int64")[self.at]))
        self.found, self.terms, self.n = found, len(weights), len(size)
        keys = self.at * self.terms + found
        order = np.argsort(keys)
        self.keys, self.sorted_value = keys[order], self.value[order]

    def sketch(self, places: np.ndarray) -> np.ndarray:
        """The largest impact at each place: (SKETCH, documents)."""
        largest = np.zeros((SKETCH, self.n), "int64")
        np.maximum.at(largest, (places[self.found], self.at), self.value)
        return largest

    def exact(self, documents: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Full scores of some of the documents for a query's terms."""
        if not len(self.keys):
            return np.zeros(len(documents), "int64")
        wanted = documents[:, None] * self.terms + query[None, :]
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.sorted_value[place], 0).sum(axis=1)


def _search_some(texts: DataFrame, queries: list[tuple[int, bytes]], k: int) -> DataFrame:
    """Each partition's k best documents for each of some queries: item_id, doc_id, score."""
    asked = [(item, set(terms(text))) for item, text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(found for _, found in asked))))}
    wanted = [(item, np.array([vocabulary[t] for t in found], "int64")) for item, found in asked if found]
    places = np.array([xxhash.xxh64_intdigest(t) % SKETCH for t in vocabulary], "int64")
    documents, length, holding = _statistics(texts, vocabulary)
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], "int64")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The best of the partition so far for each query, as (-score, doc_id).
        best = [[] for _ in wanted]
        for batch in batches:
            for start in range(0, len(batch), DOCUMENT_BLOCK):
                some = batch.iloc[start:start + DOCUMENT_BLOCK]
                ids = some["id"].to_numpy("int64")
                impacts = _Impacts(some["text"], vocabulary, weights, documents, length)
                sketch = impacts.sketch(places)
                for (_, query), top in zip(wanted, best):
                    bounds = sketch[places[query]].sum(axis=0)
                    least = -top[-1][0] if len(top) == k else 1
                    near = np.flatnonzero(bounds >= least)
                    near = near[np.argsort(-bounds[near], kind="stable")]
                    for step in range(0, len(near), EXACT_BLOCK):
                        chosen = near[step:step + EXACT_BLOCK]
                        if len(top) == k and bounds[chosen[0]] < -top[-1][0]:
                            break
                        full = impacts.exact(chosen, query)
                        top += [(-int(s), int(i)) for s, i in zip(full, ids[chosen]) if s > 0]
                        top.sort()
                        del top[k:]
        rows = [(item, i, -s) for (item, _), top in zip(wanted, best) for s, i in top]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"]).astype("int64")

    return texts.mapInPandas(search, "item_id bigint, doc_id bigint, score bigint")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text).

    Returns item_id, rank from 1, doc_id and score. Only scores above zero
    count, so an item may have fewer rows or none; equal scores are ranked by
    smaller doc_id. A null text has no terms. Rows with a null id take no part,
    documents that share an id are ranked one by one, and items that share one
    are searched for as one item with the terms of all. Other columns are ignored.
    """
    texts = _texts(documents, "doc_id")
    asked = _texts(items, "item_id").groupBy("id").agg(
        F.concat_ws(" ", F.collect_list(F.col("text").cast("string"))).cast("binary").alias("text"))
    found = [_search_some(texts, [tuple(row) for row in some], k) for some in batched(asked.toLocalIterator(), QUERIES_AT_ONCE)]
    empty = documents.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found, empty).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
