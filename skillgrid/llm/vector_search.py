"""Exact search for the vectors with the largest inner products.

Vectors are first brought to one length by an extra component, after which the
largest inner product is the smallest distance. The index keeps each vector
under its nearest pivot and by its distance from it, in thin rings around pivots. By the triangle inequality no vector of a ring can be closer to
a query than the query's own distance to the pivot is to the ring. A search
looks into the rings nearest by that bound first, which tells how good the
k-th best is at least, and then into just those other rings that could still
hold something as good.

Queries are grouped by pivot into blocks too, so a task compares two blocks
with one matrix product, and neither the queries nor the vectors have to fit
into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import stored

#: Vectors drawn as pivots: a bounded sample. Their number and RINGS bound what every task gets of the index.
PIVOTS = 16
#: Rings around each pivot.
RINGS = 32
#: Vectors, or queries, that a task compares at a time, about.
BLOCK = 2048
#: Rings that each query looks into first.
FIRST_RINGS = 2
#: Slack for rounding in bounds on squared distances, relative to the squared length.
ROUNDING = 1e-9


def quantized(vectors: DataFrame, scale: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """id, the columns `keep` and v, each component as floor(scale * x), of vectors without a null or non-finite component."""
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("v").isNotNull()).where(whole)
            .select("id", *keep, F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; a shorter vector ends in zeros."""
    rows = np.zeros((len(column), width))
    for row, v in zip(rows, column):
        row[:len(v)] = v
    return rows


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that gives all of them the squared length `longest`."""
    rest = np.sqrt(np.maximum(longest - (rows ** 2).sum(axis=1), 0))
    return np.column_stack([rows, rest])


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1)[None, :] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _in_blocks(vectors: DataFrame, *keys: str) -> DataFrame:
    """`vectors` (id, v and `keys`) as arrays of about BLOCK vectors with the same keys."""
    counts = vectors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    # One row for each ring at most.
    cut = vectors.join(F.broadcast(counts), list(keys)).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    return cut.groupBy(*keys, "part").agg(F.collect_list(F.struct("id", "v")).alias("rows")).select(
        *keys, "part", F.col("rows.id").alias("ids"), F.col("rows.v").alias("vs"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query's found vectors, ranked; equal scores by smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query, its own id left out.

    Both tables have id and v, an array of whole numbers; shorter arrays count
    as ending in zeros. Returns query_id, rank from 1, vec_id and score; equal
    scores are ranked by smaller id, and a query with fewer than k candidates
    gets them all. Scores are exact up to 2^53.
    """
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = vectors.agg(F.max(F.size("v")), F.max(square("v"))).first()
    width = max(size[0] or 0, queries.agg(F.max(F.size("v"))).first()[0] or 0)
    longest = float(size[1] or 0)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if drawn.empty:
        drawn = pd.DataFrame({"v": [[0]]})
    pivots = _lifted(_matrix(drawn["v"], width), longest)
    ring_width = 2 * np.sqrt(longest) / RINGS or 1.0

    def placed(is_query: bool):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = _matrix(batch["v"], width)
                rows = np.column_stack([rows, np.zeros(len(rows))]) if is_query else _lifted(rows, longest)
                away = _distances(rows, pivots)
                near = away.argmin(axis=1)
                distance = away[np.arange(len(rows)), near]
                ring = np.minimum(distance // ring_width, RINGS - 1)
                yield batch.assign(pivot=near, distance=distance, ring=ring.astype("int64"))
        return place

    schema = "id bigint, v array<bigint>, pivot int, distance double, ring int"
    index = stored(vectors.select("id", "v").mapInPandas(placed(False), schema))
    asked = stored(_in_blocks(queries.select("id", "v").mapInPandas(placed(True), schema).select("id", "v", "pivot"), "pivot"))
    # At most PIVOTS * RINGS rows.
    rings = index.groupBy("pivot", "ring").agg(F.min("distance"), F.max("distance")).toPandas()
    ring_pivot, ring_number, inner, outer = (rings[c].to_numpy() for c in rings.columns)
    blocks = stored(_in_blocks(index.select("id", "v", "pivot", "ring"), "pivot", "ring").select(
        F.struct("pivot", "ring").alias("at"), "ids", "vs"))

    def visits(first: bool):
        """Which rings a block of queries looks into: the nearest, or all others that could matter."""
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    rows = _matrix(row.vs, width)
                    away = _distances(np.column_stack([rows, np.zeros(len(rows))]), pivots)[:, ring_pivot]
                    least = np.maximum(np.maximum(inner - away, away - outer), 0)
                    nearest = np.unique(np.argsort(least, axis=1, kind="stable")[:, :FIRST_RINGS])
                    if first:
                        chosen = nearest
                    else:
                        known = dict(zip(row.known_ids, row.known_scores))
                        score = np.array([known.get(i, -np.inf) for i in row.ids])
                        squares = (rows ** 2).sum(axis=1) + longest
                        reach = squares - 2 * score + ROUNDING * (squares + 1)
                        chosen = np.setdiff1d(np.flatnonzero((least ** 2 <= reach[:, None]).any(axis=0)), nearest)
                    yield pd.DataFrame({"q_pivot": row.pivot, "q_part": row.part,
                                        "pivot": ring_pivot[chosen], "ring": ring_number[chosen]})
        return choose

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = "float64" if longest < 2 ** 53 else "int64"
        for batch in batches:
            for row in batch.itertuples():
                ids, asking = np.asarray(row.ids), np.asarray(row.q_ids)
                scores = _matrix(row.q_vs, width).astype(kind) @ _matrix(row.vs, width).astype(kind).T
                usable = asking[:, None] != ids[None, :]
                ranked = np.where(usable, scores, -np.inf)
                enough = min(k, len(ids))
                limit = np.partition(ranked, -enough, axis=1)[:, -enough]
                q, v = np.nonzero((ranked >= limit[:, None]) & usable)
                order = np.lexsort((ids[v], -ranked[q, v], q))
                q, v = q[order], v[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                q, v = q[place < k], v[place < k]
                yield pd.DataFrame({"query_id": asking[q], "vec_id": ids[v], "score": scores[q, v].astype("int64")})

    def look(chosen: DataFrame) -> DataFrame:
        pairs = chosen.select("q_pivot", "q_part", F.struct("pivot", "ring").alias("at")).join(blocks, "at")
        with_queries = pairs.join(asked.select(F.col("pivot").alias("q_pivot"), F.col("part").alias("q_part"),
                                               F.col("ids").alias("q_ids"), F.col("vs").alias("q_vs")), ["q_pivot", "q_part"])
        return with_queries.select("q_ids", "q_vs", "ids", "vs").mapInPandas(
            compare, "query_id bigint, vec_id bigint, score bigint")

    places = "q_pivot int, q_part bigint, pivot int, ring int"
    first = stored(_best(look(asked.mapInPandas(visits(True), places)), k))
    reached = (first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
               .join(asked.select("pivot", "part", F.explode("ids").alias("id")), "id")
               .groupBy("pivot", "part").agg(F.collect_list(F.struct("id", "score")).alias("known")))
    known = asked.join(reached, ["pivot", "part"], "left").select(
        "pivot", "part", "ids", "vs", F.coalesce("known.id", F.array().cast("array<bigint>")).alias("known_ids"),
        F.coalesce("known.score", F.array().cast("array<bigint>")).alias("known_scores"))
    rest = look(known.mapInPandas(visits(False), places))
    return _best(first.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
