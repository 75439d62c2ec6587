"""Mixing sources to target weights that change over the course of training.

Every source has a schedule: its weight in each of several equally long phases
of training. The mean of a schedule decides how much of the source the mix
takes in all; its shape decides when. Seen along the source's documents in a
fixed random order, the words taken so far are the source's cumulative demand,
so inverting that demand gives each document its position in training, and
sorting all documents by position mixes the sources as their schedules say.

The running sum of words inside a source is taken in two steps, over many
small slots of the source and then within each slot, so a source that holds
most of the corpus spreads over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import new_name, stored, word_count

#: Weights by phase, given to the sources in turn. Their means are 5, 2 and 1:
#: a steady source, one that grows in importance, and one for the first half.
SCHEDULES = ((5.0, 5.0, 5.0, 5.0), (1.0, 2.0, 2.0, 3.0), (2.0, 2.0, 0.0, 0.0))
#: Words of the mix against words of the corpus.
SHARE = 1.5
#: How often a document may be taken.
MAX_REPEATS = 2
#: Parts a source is cut into; a slot of a source with a billion documents holds some 15,000.
SLOTS = 1 << 16


def _source_key(source: str) -> Column:
    """A source's name as a key that is never null, in code-point order."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes of each source.

    `sizes` has one row per source: source_key, source_size. Sources sorted
    by code point, null last, get the schedules in turn. They share `share`
    of all words by mean weight, but none above `max_repeats` times its size;
    what it cannot take goes to the others, again by weight.

    That is a common level L with target = min(cap, L * weight). With the
    sources in order of cap / weight, L is the largest of what is left after
    filling the first k caps, divided by the weight of the rest.
    """
    weights = F.array(*[F.array(*map(F.lit, map(float, s))) for s in schedules])
    in_order = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = (F.row_number().over(in_order) - 1) % len(schedules)
    listed = sizes.withColumn("schedule", F.get(weights, turn)).withColumn(
        "weight", F.aggregate("schedule", F.lit(0.0), lambda a, x: a + x) / F.size("schedule")).withColumn(
        "cap", F.col("source_size") * float(max_repeats))
    fullest_first = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    level = (F.col("total") - F.sum("cap").over(fullest_first) + F.col("cap")) / (
        F.col("all_weight") - F.sum("weight").over(fullest_first) + F.col("weight"))
    return (listed.withColumn("total", F.sum("source_size").over(whole) * share)
            .withColumn("all_weight", F.sum("weight").over(whole))
            .withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .select("source_key", "source_size", "schedule", "target"))


def _training_position(done: Column, schedule: Column) -> Column:
    """When, from 0 to 1, a source with this schedule has met the share `done` of its demand."""
    total = F.aggregate(schedule, F.lit(0.0), lambda a, x: a + x)

    def passed(weight, phase):
        before = F.aggregate(F.slice(schedule, 1, phase), F.lit(0.0), lambda a, x: a + x)
        inside = F.when(weight > 0, (done * total - before) / weight).otherwise(
            F.when(done * total >= before, 1.0).otherwise(0.0))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), inside))

    return F.aggregate(F.transform(schedule, passed), F.lit(0.0), lambda a, x: a + x) / F.size(schedule)


def place_documents(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = SHARE,
                    max_repeats: int = MAX_REPEATS, seed: int = 17, size: str | None = None) -> DataFrame:
    """`docs` with what the mix takes of each document, and when.

    `docs` has doc_id, source and text; `size` may name a bigint column that
    already holds the number of words. Adds size, source_size, target, taken
    (words the mix takes, repeats counted) and positions (from 0 to 1, one per
    time the document is taken). An existing column of such a name is replaced.

    A source's documents are taken in a random order fixed by `seed` and
    doc_id, all of them once before any a second time, until the target is
    reached to within half a document. Null and empty texts have no words and
    are never taken; a null source is a source; repeated rows are documents of
    their own.
    """
    out = ["size", "source_size", "target", "taken", "positions"]
    words = F.col(size) if size else word_count(F.col("text"))
    keep = [c for c in docs.columns if c.lower() not in out]
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = (docs.withColumn("__size", words).select(*[F.col(f"`{c}`") for c in keep], F.col("__size").alias("size"))
             .withColumn("__source", _source_key("source"))
             .withColumn("__order", order).withColumn("__slot", F.pmod("__order", F.lit(SLOTS)).cast("int")))
    slots = stored(sized.groupBy("__source", "__slot").agg(F.sum("size").alias("slot_size")))
    plan = source_targets(slots.groupBy(F.col("__source").alias("source_key")).agg(
        F.sum("slot_size").alias("source_size")), schedules, share, max_repeats)
    earlier = Window.partitionBy("__source").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slots.withColumn("__start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))).drop("slot_size")
              .join(plan.withColumnRenamed("source_key", "__source"), "__source"))
    within = Window.partitionBy("__source", "__slot").orderBy("__order", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("__start") + F.sum("size").over(within) - F.col("size") / 2
    times = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                        lambda k: (F.col("__middle") + k * F.col("source_size")) / F.col("target"))
    taken_times = F.when(F.col("size") > 0, F.filter(times, lambda t: t < 1)).otherwise(F.array().cast("array<double>"))
    return (sized.join(starts, ["__source", "__slot"])
            .withColumn("__middle", middle).withColumn("__times", taken_times)
            .withColumn("positions", F.transform("__times", lambda t: _training_position(t, F.col("schedule"))))
            .withColumn("taken", F.size("positions") * F.col("size"))
            .select(*[F.col(f"`{c}`") for c in keep], *out))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of `docs`, repeats included, sorted by their position in training.

    Takes the options of `place_documents` and returns the columns of `docs`.
    """
    position = new_name(docs.columns, "position")
    clash = {c: new_name(docs.columns, f"given_{c}") for c in docs.columns
             if c.lower() in ("size", "source_size", "target", "taken", "positions")}
    placed = place_documents(docs.withColumnsRenamed(clash), **options)
    rows = placed.withColumn(position, F.explode("positions"))
    return rows.orderBy(position).select(
        *[F.col(f"`{clash.get(c, c)}`").alias(c) for c in docs.columns])
