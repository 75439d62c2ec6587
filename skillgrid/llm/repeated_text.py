"""Cutting out every passage that already occurs earlier in the corpus, byte for byte.

A byte goes when it lies in a string of `length` bytes that also starts
earlier. Comparing all such strings would take a row for each byte of the
corpus, so texts are first parsed into phrases by a rolling hash: among the
grams inside a string, the one with the smallest hash is its trigger. Equal
strings have equal triggers at the same place, and neighbouring strings mostly
share theirs, so all strings with one trigger form one phrase: their common
extent of text.

Triggers that occur once in the corpus belong to no repeated string, and most
of the text is settled there. The other phrases form a dictionary of distinct
ones, each with its first occurrence. Every later occurrence of a phrase
repeats all its strings. Only where different phrases have a trigger in common,
as at the edges of a copied passage, are their strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import stored

LENGTH = 100
#: Bytes in a gram. Long enough that grams seldom repeat by chance.
GRAM = 40
#: Phrases with one trigger that a task compares by itself; those of busier triggers are shuffled string by string.
PHRASES_AT_ONCE = 5000
_BASE = 0x9E3779B97F4A7C15


#: Powers already worked out, by their number.
_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2^64."""
    if n not in _known_powers:
        _known_powers[n] = _worked_out_powers(n)
    return _known_powers[n]


def _worked_out_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    with np.errstate(over="ignore"):
        return tuple(np.concatenate([np.ones(1, "uint64"), np.cumprod(np.full(n - 1, b, dtype="uint64"))])
                     for b in (_BASE, inverse))


def phrases(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of a text's bytes: first and last start of their strings, and the hash of their trigger.

    Starts run without gaps from 0 to the last one of a string of `length`.
    """
    n = len(data)
    if n < length:
        return np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "int64")
    power, inverse = _powers(1 << max(16, (n - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum((data.astype("uint64") + np.uint64(1)) * power[:n])])
    hashes = (sums[gram:] - sums[:-gram]) * inverse[:n - gram + 1]
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # Hash first and place second, so that the smallest is the leftmost of equal ones.
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype="uint64")
    grams, covered = length - gram + 1, 1
    while covered < grams:
        step = min(covered, grams - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    trigger = (least & np.uint64(0xFFFFFFFF)).astype("int64")
    first = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
    last = np.concatenate([first[1:], [len(trigger)]]) - 1
    return first, last, hashes[trigger[first]].view("int64")


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """trigger, phrase (a hash of its text), doc_id, first and last of every phrase."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in range(0, len(batch), 500):
                part = batch.iloc[some:some + 500]
                texts = [_bytes(text) for text in part["text"]]
                found = [phrases(np.frombuffer(data, "uint8"), length) for data in texts]
                said = (xxhash.xxh3_64_intdigest(data[a:b]) for data, (first, last, _) in zip(texts, found)
                        for a, b in zip(first.tolist(), (last + length).tolist()))
                first, last, trigger = (np.concatenate(column) for column in zip(*found))
                yield pd.DataFrame({"trigger": trigger, "phrase": np.fromiter(said, "uint64", len(first)).view("int64"),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy("int64"), [len(f[0]) for f in found]),
                                    "first": first, "last": last})

    return docs.mapInPandas(parse, "trigger bigint, phrase bigint, doc_id bigint, first int, last int")


def _repeated_phrases(docs: DataFrame, length: int) -> DataFrame:
    """Phrases to cut out, and phrases to compare string by string: doc_id, first, last, trigger and phrases.

    A phrase that occurs earlier has null as `phrases`. The first occurrence of
    one that shares its trigger with different phrases has their number there.
    """
    # All that matters here lies among phrases with the same trigger, so they are shuffled once, and without their texts.
    alike = Window.partitionBy("trigger").orderBy("phrase", "doc_id", "first")
    before = F.struct("phrase", "doc_id", "first")
    ordered = _phrases(docs, length).select("*", F.lag(before).over(alike).alias("before"), F.lead("phrase").over(alike).alias("after"))
    again = ordered.where(F.col("before").isNotNull() | F.col("after").isNotNull())
    # Rows that come twice hold one occurrence, not two.
    once = again.where(~F.col("before").eqNullSafe(before))
    new = F.coalesce(F.col("before.phrase") != F.col("phrase"), F.lit(True))
    counted = once.select("doc_id", "first", "last", "trigger", new.alias("new")).withColumn(
        "phrases", F.sum(F.col("new").cast("int")).over(Window.partitionBy("trigger")))
    return counted.where(~F.col("new") | (F.col("phrases") > 1)).select(
        "doc_id", "first", "last", "trigger", F.when(F.col("new"), F.col("phrases")).alias("phrases"))


def _edge_texts(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """trigger, phrases, doc_id, first and said, the bytes that the strings of a phrase cover, of the phrases `edges`."""
    wanted = edges.groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "phrases", "first", "last")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                data = _bytes(row.text)
                rows += [(r["trigger"], r["phrases"], row.doc_id, r["first"], data[r["first"]:r["last"] + length]) for r in row.runs]
            yield pd.DataFrame(rows, columns=["trigger", "phrases", "doc_id", "first", "said"])

    return docs.join(wanted, "doc_id").mapInPandas(cut, "trigger bigint, phrases bigint, doc_id bigint, first int, said binary")


def _later_strings(texts: DataFrame, length: int) -> DataFrame:
    """doc_id, first and last: runs of strings that an earlier phrase with the same trigger has too.

    Phrases come trigger by trigger and in the order of the corpus, so a task
    only remembers the strings of one trigger.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trigger, seen = None, set()
        for batch in batches:
            found = []
            for row in batch.itertuples():
                if row.trigger != trigger:
                    trigger, seen = row.trigger, set()
                strings = [xxhash.xxh3_128_digest(row.said[i:i + length]) for i in range(len(row.said) - length + 1)]
                again = np.array([s in seen for s in strings])
                seen.update(strings)
                edges = np.flatnonzero(np.diff(again, prepend=False, append=False)).reshape(-1, 2)
                found += [(row.doc_id, row.first + a, row.first + b - 1) for a, b in edges.tolist()]
            yield pd.DataFrame(found, columns=["doc_id", "first", "last"])

    return texts.repartition("trigger").sortWithinPartitions("trigger", "doc_id", "first").mapInPandas(
        compare, "doc_id bigint, first int, last int")


def _single_strings(texts: DataFrame, length: int) -> DataFrame:
    """string (a digest), doc_id and first of every string of the phrases `texts`."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                starts = range(len(row.said) - length + 1)
                yield pd.DataFrame({"string": [xxhash.xxh3_128_digest(row.said[i:i + length]) for i in starts],
                                    "doc_id": row.doc_id, "first": [row.first + i for i in starts]})

    return texts.mapInPandas(cut, "string binary, doc_id bigint, first int")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, first and last: runs of starts of strings of `length` bytes that also start earlier."""
    found = stored(_repeated_phrases(docs, length))
    copies = found.where("phrases IS NULL").select("doc_id", "first", "last")
    # Both ways of comparing need texts, so those are fetched once.
    edges = stored(_edge_texts(docs, found.where("phrases IS NOT NULL"), length))
    few, many = (edges.where(some).drop("phrases") for some in (F.col("phrases") <= PHRASES_AT_ONCE, F.col("phrases") > PHRASES_AT_ONCE))
    later = stored(_later_strings(few, length))
    if not many.isEmpty():
        place = F.struct("doc_id", "first")
        same = Window.partitionBy("string").orderBy("doc_id", "first")
        spread = _single_strings(many, length).withColumn("earliest", F.first(place).over(same))
        later = later.unionByName(stored(spread.where(place != F.col("earliest")).select("doc_id", "first", F.col("first").alias("last"))))
    return copies.unionByName(later)


def drop_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut out.

    Earlier means in a document with a smaller doc_id, or further to the front
    of the same one. Texts count as UTF-8 bytes, null as none, and strings are
    judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept (binary) and kept_sha256. Rows that repeat both
    doc_id and text lose the same bytes. Rows with a null doc_id, or one that
    names several texts, are compared with nothing and stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    said = F.xxhash64(F.coalesce("text", F.lit("")))
    unclear = stored(texts.groupBy("doc_id").agg(F.min(said).alias("a"), F.max(said).alias("b")).where("a != b").select("doc_id"))
    compared = texts.where(F.col("doc_id").isNotNull())
    if not unclear.isEmpty():
        compared = compared.join(unclear, "doc_id", "left_anti")
    runs = stored(repeated_starts(compared, length).groupBy("doc_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                data = np.frombuffer(_bytes(row.text), "uint8")
                change = np.zeros(len(data) + 1, dtype="int64")
                if row.firsts is not None:
                    np.add.at(change, np.asarray(row.firsts), 1)
                    np.add.at(change, np.asarray(row.lasts) + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((row.doc_id, len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            yield out.astype({"doc_id": "Int64"})

    return texts.join(runs, "doc_id", "left").mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
