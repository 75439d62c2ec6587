"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    `links` has two columns of one orderable type; direction, repeats, loops
    and nulls do not matter. Returns node, component.

    Alternates two star steps: every node hands its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows. Each step keeps
    components as they are and flattens them, until every node hangs from its
    component's smallest node. Links only ever shrink in number, minimums are
    combined before the shuffle, and each round is kept in the checkpoint
    folder, so a lost executor costs one round at most.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while (now := _content(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _content(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links, to notice when a round changes nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
