"""Login attempts as a stream: account lookup, hourly traffic and unknown-name bursts.

The accounts table is a static lookup joined to the stream (stream-static
join; broadcast when small). The aggregations keep exact per-key state in
the stream's checkpoint and emit changed keys each micro-batch (update
mode). Every row counts however late it arrives, so no watermark drops data
by default; the price is state that keeps every (window, name) key. Each
micro-batch's updates are written to a folder named by its batch id
(overwritten on replay, hence idempotent), and the current answer is the
newest update per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.operators.accounts import lookup_logins, with_known_flag
from skillgrid.functions.time import utc_hour
from skillgrid.sources.streams import parquet_stream

LOGINS_SCHEMA = "attempt_id bigint, attempted_at timestamp, user_name string, client_ip string"


def read_login_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, LOGINS_SCHEMA, max_files_per_trigger)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_login_lookup(spark: SparkSession, logins_path: str, accounts: DataFrame,
                        out_path: str, checkpoint: str) -> DataFrame:
    """Append each attempt's lookup to `out_path`; return the table after the stream drains.

    The parquet sink commits files per batch through its own log, so a
    restart neither repeats nor loses an attempt.
    """
    looked_up = lookup_logins(read_login_stream(spark, logins_path), accounts)
    query = (looked_up.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))
    _drain(query)
    return spark.read.parquet(out_path)


def _update_log(df: DataFrame, log_path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{log_path}/b={batch_id}")
    return (df.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_updates(spark: SparkSession, log_path: str, keys: list[str]) -> DataFrame:
    """The newest row per key across all micro-batch update folders."""
    log = spark.read.parquet(log_path)
    values = [c for c in log.columns if c not in keys and c not in ("batch_id", "b")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def login_attempts_hourly(spark: SparkSession, logins_path: str, accounts: DataFrame,
                          log_path: str, checkpoint: str) -> DataFrame:
    """Per UTC hour: attempts, distinct non-null names, attempts with unknown names."""
    flagged = with_known_flag(read_login_stream(spark, logins_path), accounts)
    per_name = flagged.groupBy(utc_hour(F.col("attempted_at")).alias("hour_start"), "user_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col("known"), 1)).alias("unknown_attempts"))
    _drain(_update_log(per_name, log_path, checkpoint))
    state = latest_updates(spark, log_path, ["hour_start", "user_name"])
    return state.groupBy("hour_start").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count("user_name").alias("distinct_names"),
        F.sum("unknown_attempts").cast("bigint").alias("unknown_attempts"))


def _emit_complete_windows(unknown: DataFrame, emitted_path: str, checkpoint: str, threshold: int,
                           minutes: int, delay: str):
    """Append each burst window once, when the watermark says it is complete.

    Two chained aggregations in append mode: per (window, name, client), then
    per (window, name). Rows later than the watermark no longer change what
    was emitted; the exact table keeps counting them.
    """
    per_client = (unknown.withWatermark("attempted_at", delay)
                  .groupBy(F.window("attempted_at", f"{minutes} minutes").alias("w"), "user_name", "client_ip")
                  .agg(F.count(F.lit(1)).alias("attempts")))
    per_name = per_client.groupBy("w", "user_name").agg(
        F.sum("attempts").cast("bigint").alias("attempts"), F.count("client_ip").alias("clients"))
    bursts = per_name.where(F.col("attempts") >= threshold).select(
        F.col("w.start").alias("window_start"), "user_name", "attempts", "clients")
    return (bursts.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(emitted_path))


def login_unknown_user_bursts(spark: SparkSession, logins_path: str, accounts: DataFrame,
                              log_path: str, checkpoint: str, threshold: int = 5,
                              minutes: int = 10, emitted_path: str | None = None,
                              emit_delay: str = "10 minutes") -> DataFrame:
    """Tumbling windows in which one unknown, non-null name is tried `threshold` times or more.

    The returned answer counts every row however late (exact keyed state,
    no watermark). With `emitted_path`, a second stream over the same
    source also appends each burst window once it is complete, i.e. once
    the watermark (latest attempt seen minus `emit_delay`) has passed the
    window's end, for consumers that act on a window only once.
    """
    flagged = with_known_flag(read_login_stream(spark, logins_path), accounts)
    unknown = flagged.where(F.col("user_name").isNotNull() & ~F.col("known"))
    per_client = unknown.groupBy(F.window("attempted_at", f"{minutes} minutes").alias("w"),
                                 "user_name", "client_ip").agg(F.count(F.lit(1)).alias("attempts"))
    per_client = per_client.select(F.col("w.start").alias("window_start"), "user_name", "client_ip", "attempts")
    _drain(_update_log(per_client, log_path, checkpoint))
    if emitted_path:
        _drain(_emit_complete_windows(unknown, emitted_path, f"{checkpoint}-emitted", threshold, minutes, emit_delay))
    state = latest_updates(spark, log_path, ["window_start", "user_name", "client_ip"])
    per_name = state.groupBy("window_start", "user_name").agg(
        F.sum("attempts").cast("bigint").alias("attempts"), F.count("client_ip").alias("clients"))
    return per_name.where(F.col("attempts") >= threshold)
