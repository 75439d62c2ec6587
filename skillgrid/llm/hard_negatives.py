"""Hard negatives: for an anchor and each of its positives, the unlike rows that score nearly as high.

Scores are exact inner products of whole-number vectors, found by table lookup
(the method of the Four Russians). A candidate's vector is kept as bit planes:
one byte says which of eight neighbouring components have a certain bit set.
For an anchor, the sums over every subset of eight neighbouring components are
worked out once; a candidate's byte then picks the sum it needs, and a score is
put together from lookups, doubled from one plane to the next.

Candidates are dealt over parts, once. Anchors are sent to every part and pass
by the part's candidates in batches, so a task holds one part and one batch
however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import stored

#: Candidates in a part, at most about.
PART = 32_768
#: Candidates, and anchors, that are scored at a time.
CANDIDATE_BLOCK, ANCHOR_BLOCK = 2048, 256
UNBOUNDED = 2 ** 62


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers in two's complement as bytes: (rows, planes, groups of eight components)."""
    return np.stack([np.packbits(((vectors >> p) & 1).astype("uint8"), axis=1, bitorder="little")
                     for p in range(planes)], axis=1)


def from_bit_planes(codes: np.ndarray) -> np.ndarray:
    """The whole numbers that `bit_planes` packed."""
    planes = codes.shape[1]
    bits = np.unpackbits(codes, axis=2, bitorder="little").astype("int64")
    weights = np.array([1 << p for p in range(planes - 1)] + [-(1 << (planes - 1))], "int64")
    return np.einsum("rpc,p->rc", bits, weights)


def subset_sums(anchors: np.ndarray, kind: str) -> np.ndarray:
    """Sums over every subset of each eight components: (groups, 256, anchors)."""
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + groups[:, i:i + 1]
    return sums


def scores(codes: np.ndarray, sums: np.ndarray, kind: str) -> np.ndarray:
    """Inner products of candidates, as bit planes, with the anchors of `sums`."""
    total = np.zeros((len(codes), sums.shape[2]), kind)
    for p in reversed(range(codes.shape[1])):
        plane = sums[0][codes[:, p, 0]]
        for g in range(1, len(sums)):
            plane += sums[g][codes[:, p, g]]
        # The highest plane holds the sign.
        total = total * 2 + plane if p < codes.shape[1] - 1 else -plane.astype(kind)
    return total


class _Best:
    """The k best finds so far of each (anchor, window), and the score that a new one needs."""

    def __init__(self, low: np.ndarray, k: int):
        self.low, self.k = low.copy(), k
        self.key, self.score, self.id = (np.zeros(0, "int64") for _ in range(3))

    def add(self, key: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        key, score, found = (np.concatenate(p) for p in ((self.key, key), (self.score, score), (self.id, found)))
        order = np.lexsort((found, -score, key))
        key, score, found = key[order], score[order], found[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        self.key, self.score, self.id = (a[place < self.k] for a in (key, score, found))
        full = place == self.k - 1
        self.low.ravel()[key[full]] = score[full]


def _search(ids, labels, codes, asking, asking_labels, asking_codes, low, high, k, alike, kinds):
    """The k best candidates of each anchor's windows [low, high], both (anchors, windows)."""
    best = _Best(low, k)
    sums = subset_sums(from_bit_planes(asking_codes), kinds[0])
    for start in range(0, len(ids), CANDIDATE_BLOCK):
        block = slice(start, start + CANDIDATE_BLOCK)
        found = scores(codes[block], sums, kinds[1])
        same = labels[block][:, None] == asking_labels[None, :]
        usable = same & (ids[block][:, None] != asking[None, :]) if alike else ~same
        for w in range(low.shape[1]):
            c, a = np.nonzero(usable & (found >= best.low[None, :, w]) & (found <= high[None, :, w]))
            if len(c):
                best.add(a * low.shape[1] + w, found[c, a].astype("int64"), ids[block][c])
    return best


def _beside(candidates: DataFrame, asking: DataFrame, parts: int) -> DataFrame:
    """Every part's candidates, followed by all of `asking`, in one partition."""
    dealt = candidates.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    copied = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    both = dealt.unionByName(copied, allowMissingColumns=True)
    return both.repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.col("low").isNotNull())


def _best_rows(found: DataFrame, keys: list[str], k: int, name: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _searched(candidates: DataFrame, asking: DataFrame, parts: int, shape: tuple, k: int, alike: bool, kinds) -> DataFrame:
    """The k best of each part for every window of `asking` (id, label, code, keys, low, high)."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = lambda rows: np.frombuffer(b"".join(rows["code"]), "uint8").reshape(len(rows), *shape)
        part, held, ready = None, [], None
        for batch in batches:
            for (number, asks), rows in batch.groupby(["part", batch["low"].notna()], sort=True):
                if number != part:
                    part, held, ready = number, [], None
                if not asks:
                    held.append((rows["id"].to_numpy("int64"), rows["label"].to_numpy("int64"), codes(rows)))
                    continue
                if not held:
                    continue
                ready = ready or [np.concatenate(column) for column in zip(*held)]
                for start in range(0, len(rows), ANCHOR_BLOCK):
                    some = rows.iloc[start:start + ANCHOR_BLOCK]
                    windows = max(map(len, some["low"]))
                    low, high, keys = (np.full((len(some), windows), gap, "int64") for gap in (UNBOUNDED, -UNBOUNDED, 0))
                    for table, column in ((low, "low"), (high, "high"), (keys, "keys")):
                        for line, values in zip(table, some[column]):
                            line[:len(values)] = values
                    best = _search(*ready, some["id"].to_numpy("int64"), some["label"].to_numpy("int64"), codes(some),
                                   low, high, k, alike, kinds)
                    yield pd.DataFrame({"anchor_id": some["id"].to_numpy("int64")[best.key // windows],
                                        "key": keys.ravel()[best.key], "found_id": best.id, "score": best.score})

    return _beside(candidates, asking, parts).mapInPandas(
        search, "anchor_id bigint, key bigint, found_id bigint, score bigint")


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives of every anchor and positive among `rows` (id, label, v as array<bigint>).

    An anchor's positives are the `positives` other rows of its label with the
    highest inner products; a positive's negatives are the `negatives` highest
    rows of another label that score between `least_percent` and `most_percent`
    of the positive's own score. Equal scores are ranked by smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label or vector take no part, shorter
    vectors count as ending in zeros, and of rows that share an id only the one
    with the smallest label and vector counts. An anchor or positive for which
    nothing qualifies has no row. Scores must fit into 64 bits.
    """
    whole = rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    n, width, least, most = whole.agg(
        F.count(F.lit(1)), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    width, least, most = max(width or 0, 1), least or 0, most or 0
    planes = max(most.bit_length(), (-least - 1).bit_length() if least < 0 else 0) + 1
    shape = (planes, -(-width // 8))
    largest = max(most, -least) * shape[1] * 8
    kinds = ("int16" if largest < 2 ** 15 else "int64", "int32" if largest * max(most, -least) < 2 ** 31 else "int64")
    parts = max(-(-n // PART), rows.sparkSession.sparkContext.defaultParallelism)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.zeros((len(batch), shape[1] * 8), "int64")
            for line, v in zip(vectors, batch["v"]):
                line[:len(v)] = v
            yield batch[["id", "label"]].assign(code=[c.tobytes() for c in bit_planes(vectors, planes)])

    packed = whole.select("id", F.col("label").cast("bigint").alias("label"), "v", is_anchor.alias("is_anchor"))
    codes = packed.select("id", "label", "v").mapInPandas(pack, "id bigint, label bigint, code binary")
    index = stored(codes.groupBy("id").agg(F.min(F.struct("label", "code")).alias("row")).select("id", "row.*"))
    anchors = index.join(packed.where("is_anchor").select("id").distinct(), "id", "left_semi")

    one = lambda value: F.array(F.lit(value).cast("bigint"))
    alike = _searched(index, anchors.select("*", one(0).alias("keys"), one(-UNBOUNDED).alias("low"), one(UNBOUNDED).alias("high")),
                      parts, shape, positives, True, kinds)
    near = _best_rows(alike, ["anchor_id"], positives, "found_id").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("found_id", "score")).alias("near"))
    with_near = stored(anchors.join(near, "id"))
    share = lambda percent: F.transform("near.score", lambda s: F.floor(s * percent / F.lit(100).cast("decimal(3,0)")).cast("bigint"))
    windows = with_near.select("id", "label", "code", F.col("near.found_id").alias("keys"),
                               F.transform(share(-least_percent), lambda s: -s).alias("low"), share(most_percent).alias("high"))
    unlike = _best_rows(_searched(index, windows, parts, shape, negatives, False, kinds), ["anchor_id", "key"], negatives, "found_id")
    known = with_near.select(F.col("id").alias("anchor_id"), F.inline("near").alias("key", "positive_score"))
    return unlike.join(known, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
