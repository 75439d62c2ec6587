"""Uniform samples per group, for previews and spot checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lowest_scores(df: DataFrame, groups: Sequence[str], score: Column, k: int) -> DataFrame:
    """The rows of `df` that may have one of the k lowest scores of their group, about twice k of each.

    The score is a bigint spread over its whole range. Scores are first counted
    by order of magnitude, which tells up to which magnitude a group needs its
    rows. `df` is computed twice for it, the first time without the columns that
    neither groups nor score need.
    """
    magnitude = F.floor(F.log2(score.cast("double") + F.lit(2.0**63 + 1)))
    names = [f"_sample_group_{i}" for i in range(len(groups))]
    counted = df.groupBy(*[F.col(c).alias(n) for c, n in zip(groups, names)], magnitude.alias("_sample_magnitude")).count()
    upwards = Window.partitionBy(*names).orderBy("_sample_magnitude")
    enough = counted.withColumn("_sample_so_far", F.sum("count").over(upwards)).where(F.col("_sample_so_far") >= k)
    limits = enough.groupBy(*names).agg(F.min("_sample_magnitude").alias("_sample_limit"))
    # One row for each group of k rows or more; smaller groups have no limit.
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(groups, names)]
    return df.join(F.broadcast(limits), same, "left").where(
        F.col("_sample_limit").isNull() | (magnitude <= F.col("_sample_limit"))).select(*df.columns)


def sample_per_group(df: DataFrame, groups: Sequence[str], ids: Sequence[str], k: int = 100,
                     seed: int = 0) -> DataFrame:
    """A simple random sample of min(k, n) rows from every group, without replacement.

    Each row gets a pseudo-random score, a 64-bit hash of the seed and the
    row's identifying columns, so the sample is repeatable for a seed and
    does not depend on partitioning. Keeping the k smallest scores per group
    is a uniform sample. Most rows are left out before the sort that finds
    them, or it would write all of `df` to disk.
    """
    score = F.xxhash64(F.lit(seed), *[F.col(c) for c in ids])
    order = Window.partitionBy(*groups).orderBy(score, *[F.col(c) for c in ids])
    ranked = lowest_scores(df, groups, score, k).withColumn("_sample_rank", F.row_number().over(order))
    return ranked.where(F.col("_sample_rank") <= k).drop("_sample_rank")
