"""Statistics about drop files: where traffic comes from, when files land, repeats.

Row-level tables are first reduced to one row per file (or per day and
site), so the window and join work below runs on small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.cells import cell, present
from skillgrid.functions.time import utc_date, whole_seconds_between
from skillgrid.operators.records import with_cells


def files(records: DataFrame) -> DataFrame:
    """One row per drop file: save time, arrival time and row count."""
    return records.groupBy("source_file").agg(
        F.min("file_modified_at").alias("file_modified_at"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"))


def drop_volume_by_site(records: DataFrame, entity: str) -> DataFrame:
    """Raw rows per UTC day and site, with each site's share of that day's rows."""
    sited = with_cells(records).select(
        utc_date(F.col("received_at")).alias("day"),
        present(cell(F.col("cells"), "Country")).alias("country"),
        present(cell(F.col("cells"), "Factory")).alias("factory"))
    per_site = sited.groupBy("day", "country", "factory").agg(F.count(F.lit(1)).alias("rows"))
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return per_site.select(
        F.lit(entity).alias("entity"), "day", "country", "factory", "rows",
        (F.col("rows") / day_total).cast("double").alias("share"))


def landing_lag_daily(records: DataFrame, entity: str) -> DataFrame:
    """Per UTC arrival day: files, rows, lower-median and largest save-to-arrival lag."""
    f = files(records).select(
        utc_date(F.col("received_at")).alias("day"), "rows",
        whole_seconds_between(F.col("file_modified_at"), F.col("received_at")).alias("lag"))
    return f.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("median_lag_seconds"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
    ).select(F.lit(entity).alias("entity"), "day", "files", "rows", "median_lag_seconds", "max_lag_seconds")


def resent_files(records: DataFrame, entity: str) -> DataFrame:
    """Files that repeat an earlier file row for row, with the earliest original.

    Each file gets an order-independent fingerprint: its row count and two
    independent sums over hashes of (sheet_row, record). Files with
    equal fingerprints form one group, ranked by arrival; the repeat
    relation is an equivalence, so `copies` is the number of earlier files
    in the group. Each candidate is then verified against its group's original
    only, never against all pairs: both must hold every (sheet_row, record)
    equally often.
    """
    total = lambda hashed: F.sum(hashed.cast("decimal(38,0)"))
    fp = records.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        total(F.xxhash64(F.lit("a"), "sheet_row", "record")).alias("h1"),
        total(F.xxhash64(F.lit("b"), "record", "sheet_row")).alias("h2"))
    group = Window.partitionBy("rows", "h1", "h2").orderBy("received_at", "source_file")
    ranked = fp.select("source_file", "rows",
                       F.first("source_file").over(group).alias("original_file"),
                       (F.row_number().over(group) - 1).cast("bigint").alias("copies"))
    candidates = ranked.where(F.col("copies") > 0)
    asked = candidates.select("source_file").union(candidates.select("original_file")).distinct()
    rows = records.join(asked, "source_file", "left_semi").groupBy("source_file", "sheet_row", "record").agg(
        F.count(F.lit(1)).alias("times"))
    mine = rows.join(candidates.select("source_file", "original_file", "rows"), "source_file")
    theirs = rows.withColumnRenamed("source_file", "original_file")
    same = mine.join(theirs, ["original_file", "sheet_row", "record", "times"]).groupBy("source_file", "rows").agg(
        F.sum("times").alias("equal_rows"))
    verified = same.where(F.col("equal_rows") == F.col("rows")).select("source_file")
    return candidates.join(verified, "source_file", "left_semi").select(
        F.lit(entity).alias("entity"), "source_file", "original_file", "copies")


def blocks_of_save_times(f: DataFrame, levels: int) -> DataFrame:
    """The member and query rows of `late_files`: level, block, arrival, member, source_file."""
    lv = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    block = F.expr("shiftright(v, level)")
    members = f.select("v", "arrival", lv).where(block.bitwiseAND(F.lit(1)) == 1).select(
        "level", block.alias("block"), "arrival",
        F.lit(1).alias("member"), F.lit(None).cast("string").alias("source_file"))
    queries = (f.select("source_file", "v", "arrival", lv)
               .where(block.bitwiseAND(F.lit(1)) == 0)
               .select("level", (block + 1).alias("block"), "arrival",
                       F.lit(0).alias("member"), "source_file"))
    return members.unionByName(queries)


def late_files(records: DataFrame, entity: str) -> DataFrame:
    """Files that landed after some file saved later than them.

    overtaken(f) = #{g : received_g < received_f and modified_g > modified_f},
    a two-dimensional dominance count, computed exactly without comparing all
    pairs of files. The condition modified_g > modified_f is split over
    dyadic blocks of the save time in microseconds: {x > v} is the disjoint
    union, over each bit l that is 0 in v, of the block of width 2^l whose
    index is (v >> l) + 1, an odd number. Each file contributes one "member" row
    per one bit and asks one "query" row per zero bit; within a block, a running count
    ordered by arrival time gives the members that arrived strictly earlier.
    That is O(files x levels) rows, partitioned by (level, block), where the
    number of levels is the bit length of the range of save times (one
    scalar aggregate to find it).
    """
    per_file = files(records)
    low, high = per_file.agg(F.min(F.unix_micros("file_modified_at")),
                             F.max(F.unix_micros("file_modified_at"))).first()
    levels = max(1, int(high - low).bit_length()) if low is not None else 1
    f = per_file.select(
        "source_file", "file_modified_at", "received_at",
        (F.unix_micros("file_modified_at") - F.lit(low if low is not None else 0)).alias("v"),
        F.unix_micros("received_at").alias("arrival"))
    both = blocks_of_save_times(f, levels)
    earlier = Window.partitionBy("level", "block").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    counted = both.withColumn("before", F.coalesce(F.sum("member").over(earlier), F.lit(0)))
    per_file = (counted.where(F.col("member") == 0)
                .groupBy("source_file").agg(F.sum("before").cast("bigint").alias("overtaken")))
    return (f.join(per_file, "source_file").where(F.col("overtaken") > 0).select(
        F.lit(entity).alias("entity"), "source_file", "file_modified_at", "received_at",
        whole_seconds_between(F.col("file_modified_at"), F.col("received_at")).alias("lag_seconds"),
        "overtaken"))
