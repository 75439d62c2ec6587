"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.locations import ensure_checkpoint_dir

#: Spark's setting for deleting a query's shuffle files once it has ended, instead of at some later garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, runs of anything but SPACES; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a bigint, without building the words."""
    runs = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return runs.cast("bigint")


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, its lineage cut.

    Nothing reads the shuffle files behind it again, so they are deleted at once:
    a job of many steps needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        # The setting holds for queries made from now on.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def new_name(taken: list[str], name: str) -> str:
    """`name`, with underscores before it until no column of `taken` is called so in any case."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name
