"""Employees with nearly the same competency sets, found without comparing all pairs.

An employee's set holds their distinct competency items (split at commas,
U+0020 spaces stripped, empty items dropped). Similarity is the Jaccard
index. MinHash signatures are computed per row with higher-order functions
(no shuffle); locality-sensitive banding turns "nearly the same set" into
equal band keys, so candidate pairs come from an equi-join on
(site, band, band hash) rather than from comparing every pair. With b bands
of r rows a pair of similarity s becomes a candidate with probability
1 - (1 - s^r)^b: about 0.9999 for s = 0.9 with the defaults (20 x 5), and
about 0.2 for s = 0.5. Each candidate is then verified with its exact
Jaccard index, so no false positive survives.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.locations import ensure_checkpoint_dir
from skillgrid.operators.matching import with_items

#: Distinct sets that one task compares: those that look for similar ones, and those they meet.
OPEN_SETS_PER_BLOCK = 8_192
SETS_PER_BLOCK = 65_536
#: Of these, so many at once, and cells of the matrix that says which set has which item.
QUERIES_AT_ONCE = 512
SETS_AT_ONCE = 8_192
MATRIX_CELLS = 1 << 24


def item_sets(employees: DataFrame, *keep: str) -> DataFrame:
    """Employees with a non-empty set of distinct items, sorted by code point."""
    sets = with_items(employees).select(*keep, "employee_id", F.array_sort(F.array_distinct("items")).alias("items"))
    return sets.where(F.size("items") > 0)


def minhash_signature(items, hashes: int, seed: int):
    """hashes minimum 64-bit hashes of the items, one per seeded hash function."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda h: F.array_min(F.transform(items, lambda x: F.xxhash64(F.lit(seed), h, x))))


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs_minhash(employees: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5,
                          seed: int = 11) -> DataFrame:
    """Same-site employee pairs (a < b) whose competency sets have Jaccard >= threshold.

    LSH runs over the distinct sets of each site, so employees with identical
    sets cost one signature, not one per employee. Verified set pairs are then
    expanded to their members; employees sharing one set pair up with
    Jaccard 1. Those expansions are output rows, nothing more.

    The band keys are many times larger than the table they come from, which
    Spark's size estimates don't see. The joins are therefore told to sort and
    merge: a broadcast would gather all keys in the driver.
    """
    site = ["country", "factory"]
    members = item_sets(employees, *site).where(F.col("country").isNotNull() & F.col("factory").isNotNull())
    # Kept, so that the generated set ids stay the same wherever they are read.
    ensure_checkpoint_dir(employees.sparkSession)
    sets = members.select(*site, "items").distinct().withColumn("set_id", F.monotonically_increasing_id()).checkpoint()
    people = members.join(sets.hint("merge"), [*site, "items"]).select(*site, "set_id", "employee_id").checkpoint()

    keyed = sets.withColumn("sig", minhash_signature(F.col("items"), bands * rows, seed)).select(
        "set_id", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda b: F.xxhash64("country", "factory", b, F.slice("sig", b * rows + 1, rows)))).alias("bucket"))
    found = (keyed.withColumnRenamed("set_id", "a").join(keyed.withColumnRenamed("set_id", "b").hint("merge"), "bucket")
             .where(F.col("a") < F.col("b")).select("a", "b").distinct())
    for side in "ab":
        found = found.join(sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns]).hint("merge"),
                           F.col(side) == F.col(f"{side}_set_id"))
    # Sets of different sites can only share a bucket by a collision of hashes.
    alike = (found.where((F.col("a_country") == F.col("b_country")) & (F.col("a_factory") == F.col("b_factory")))
             .select("a", "b", jaccard(F.col("a_items"), F.col("b_items")).cast("double").alias("j"))
             .where(F.col("j") >= threshold))
    both_ways = alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "j"))

    first = people.select(*site, F.col("set_id").alias("a"), F.col("employee_id").alias("employee_a"))
    second = people.select(F.col("set_id").alias("b"), F.col("employee_id").alias("employee_b"))
    across = both_ways.join(first.hint("merge"), "a").join(second.hint("merge"), "b")
    within = first.join(second.hint("merge"), F.col("a") == F.col("b")).withColumn("j", F.lit(1.0))
    return across.unionByName(within, allowMissingColumns=True).where(F.col("employee_a") < F.col("employee_b")).select(
        *site, "employee_a", "employee_b", F.col("j").alias("estimated_jaccard"))


def _token_ranks(sets: DataFrame) -> DataFrame:
    """A number for each item: rarest first, ties by code point.

    One row per distinct item, so this single ordering window runs over the
    item vocabulary, not over employees.
    """
    freq = sets.select(F.explode("items").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return freq.select("token", F.row_number().over(Window.orderBy("n", "token")).alias("token_rank"))


def _nearest(queries: pa.Table, sets: pa.Table, k: int) -> pa.Table:
    """For each query, the k most similar of `sets` but itself that share an item with it.

    Equally similar sets are taken in the order of their first employee. Common
    items are counted for many queries at once, as a product of 0/1 matrices.
    Sets of one size go together: once k better ones are known for all the
    queries, a size that is too far from theirs can be left out.
    """
    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = table["ranked"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        return table["sid"].to_numpy(), sizes, lists.flatten().to_numpy(zero_copy_only=False)

    def as_matrix(rows: np.ndarray, items: np.ndarray, n: int, known: np.ndarray, kind: type) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, items), len(known) - 1)
        there = known[at] == items
        matrix = np.zeros((n, len(known)), dtype=kind)
        matrix[rows[there], at[there]] = 1
        return matrix

    def by_size(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sid, sizes, items = unpacked(table)
        order = np.argsort(sizes, kind="stable")
        starts = np.concatenate([[0], np.cumsum(sizes)])[order]
        sizes = sizes[order]
        ends = np.cumsum(sizes)
        items = items[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]
        return sid[order], sizes, items, np.concatenate([[0], ends])

    q_sid, q_size, q_items, q_at = by_size(queries)
    # Places in the order of first employees settle ties; the sort by size keeps that order.
    sets = sets.sort_by("first_id")
    place_of = np.argsort(unpacked(sets)[1], kind="stable")
    s_sid, s_size, s_items, s_at = by_size(sets)
    sizes, firsts = np.unique(s_size, return_index=True)
    bounds = np.append(firsts, len(s_size))

    out = []
    for begin in range(0, len(q_sid), QUERIES_AT_ONCE):
        end = min(begin + QUERIES_AT_ONCE, len(q_sid))
        n, size = end - begin, q_size[begin:end, None]
        items = q_items[q_at[begin]:q_at[end]]
        known = np.unique(items)
        # Whole numbers up to 2 ** 24 are exact as float32.
        kind = np.float32 if int(q_size[end - 1]) * SETS_AT_ONCE < 2**24 else np.float64
        asked = as_matrix(np.repeat(np.arange(n), q_size[begin:end]), items, n, known, kind) * SETS_AT_ONCE
        best_j, best_at = np.zeros((n, k)), np.full((n, k), len(s_sid))
        limits = np.minimum(size, sizes) / np.maximum(size, sizes)
        step = min(SETS_AT_ONCE, max(256, MATRIX_CELLS // len(known)))
        for g in np.argsort(-limits.max(axis=0), kind="stable"):
            for low in range(bounds[g], bounds[g + 1], step):
                if (limits[:, g] < best_j[:, -1]).all():
                    break
                high = min(low + step, bounds[g + 1])
                rows = np.repeat(np.arange(high - low), s_size[low:high])
                some = as_matrix(rows, s_items[s_at[low]:s_at[high]], high - low, known, kind)
                # More common items come first, then the earlier place.
                score = asked @ some.T - np.arange(high - low, dtype=kind)
                taken = min(k + 1, high - low)
                top = np.argpartition(score, high - low - taken, axis=1)[:, high - low - taken:]
                common = np.ceil(np.take_along_axis(score, top, 1) / SETS_AT_ONCE)
                j = common / (size + sizes[g] - common)
                j[s_sid[low + top] == q_sid[begin:end, None]] = 0
                all_j, all_at = np.hstack([best_j, j]), np.hstack([best_at, low + top])
                first = np.lexsort((np.append(place_of, len(s_sid))[all_at], -all_j), axis=1)[:, :k]
                best_j, best_at = np.take_along_axis(all_j, first, 1), np.take_along_axis(all_at, first, 1)
        row, column = np.nonzero(best_j > 0)
        out.append(pa.table({"sid": q_sid[begin:end][row], "b_sid": s_sid[best_at[row, column]], "j": best_j[row, column]}))
    return pa.concat_tables(out)


def nearest_sets(open_sets: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """sid, b_sid and j: for each open set its k most similar other sets, and perhaps more.

    Both sides are dealt over blocks, and each block of open sets meets each
    block of sets in a task of its own. Only the k best of a block leave the
    task, so what is shuffled grows with the sets times the blocks, not with the
    pairs that share an item.
    """
    q_blocks, s_blocks = (-(-df.count() // most) for df, most in ((open_sets, OPEN_SETS_PER_BLOCK), (sets, SETS_PER_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int):
        every = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1))).alias(other)
        block = F.pmod(F.xxhash64("sid"), F.lit(max(blocks, 1))).cast("int").alias(own)
        return df.select("*", block, every).groupBy("q_block", "s_block")

    def compare(queries: pa.Table, some: pa.Table) -> pa.Table:
        if not queries.num_rows or not some.num_rows:
            return pa.table({"sid": pa.array([], pa.int64()), "b_sid": pa.array([], pa.int64()), "j": pa.array([], pa.float64())})
        return _nearest(queries, some, k)

    # Sent along with the query, so that executors need no copy of this library.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (dealt(open_sets.select("sid", "ranked"), "q_block", q_blocks, "s_block", s_blocks)
            .cogroup(dealt(sets.select("sid", "ranked", F.get("first_ids", F.lit(0)).alias("first_id")),
                           "s_block", s_blocks, "q_block", q_blocks))
            .applyInArrow(compare, "sid bigint, b_sid bigint, j double"))


def similar_top_k(employees: DataFrame, k: int = 5) -> DataFrame:
    """For each employee, the k employees with the most similar competency sets.

    Ranked by Jaccard descending, ties by employee id in code-point order;
    only similarity > 0 counts. The result is exact:

    1. Employees with identical sets collapse into one distinct set carrying
       its k+1 smallest member ids. Within a set every pair has Jaccard 1,
       the best possible, so an employee's first picks are the other members
       of their own set, by id.
    2. A set still needing `need` more picks looks at other sets, block by
       block (see `nearest_sets`). The k most similar sets, ties by their first
       employee, hold the k most similar employees.
    """
    ensure_checkpoint_dir(employees.sparkSession)
    people = item_sets(employees)
    by_id = Window.partitionBy("items").orderBy("employee_id")
    firsts = (people.withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= k + 1)
              .groupBy("items").agg(F.array_sort(F.collect_list("employee_id")).alias("first_ids")))
    sizes = people.groupBy("items").agg(F.count(F.lit(1)).alias("members"))
    ranks = _token_ranks(sizes)
    ordered = (sizes.select("items", F.explode("items").alias("token")).join(ranks.hint("merge"), "token")
               .groupBy("items").agg(F.array_sort(F.collect_list("token_rank")).alias("ranked")))
    # The checkpoint fixes the rows, so the generated set ids stay stable;
    # joins then run on integers instead of arrays. Spark takes the sets for
    # smaller than they are; without the hints it would gather them in the driver.
    sets = (sizes.join(firsts.hint("merge"), "items").join(ordered.hint("merge"), "items")
            .withColumn("need", F.lit(k) - F.least(F.lit(k), F.col("members") - 1))
            .withColumn("sid", F.monotonically_increasing_id())).checkpoint()

    found = nearest_sets(sets.where(F.col("need") > 0), sets.where(F.size("first_ids") > 0), k)
    nearest = Window.partitionBy("sid").orderBy(F.desc("j"), F.asc("similar_employee_id"))
    picks = (found.join(sets.select(F.col("sid").alias("b_sid"), F.slice("first_ids", 1, k).alias("ids")).hint("merge"), "b_sid")
             .select("sid", "j", F.explode("ids").alias("similar_employee_id")))
    cross = picks.withColumn("pick", F.row_number().over(nearest)).where(F.col("pick") <= k)

    own = people.join(sets.select("items", "sid", "first_ids", "need").hint("merge"), "items").select(
        "employee_id", "sid", "need",
        F.slice(F.filter("first_ids", lambda x: x != F.col("employee_id")), 1, k).alias("own"))
    own_rows = own.select("employee_id", F.posexplode("own").alias("p", "similar_employee_id")).select(
        "employee_id", (F.col("p") + 1).alias("rank"), "similar_employee_id", F.lit(1.0).alias("jaccard"))
    offset = own.where("need > 0").select("employee_id", "sid", "need", F.size("own").alias("taken"))
    cross_rows = offset.join(cross.hint("merge"), "sid").where(F.col("pick") <= F.least("need", F.lit(k) - F.col("taken"))).select(
        "employee_id", (F.col("pick") + F.col("taken")).alias("rank"), "similar_employee_id",
        F.col("j").alias("jaccard"))
    return own_rows.unionByName(cross_rows).select(
        "employee_id", F.col("rank").cast("int"), "similar_employee_id", F.col("jaccard").cast("double"))
