"""Registration requests decided as they stream in, keeping accounts current.

Each micro-batch is decided with the batch algorithm against the newest
complete accounts version (the given accounts at first), which already holds
every request accepted in earlier micro-batches. The outcomes and the new
accounts version are written under names derived from the batch id; a
replayed batch finds them complete and is skipped, so no request is decided
twice. Requests must arrive in request_seq order across micro-batches, as
they do when the stream is the arrival log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid.operators.accounts import accepted_accounts, register_accounts
from skillgrid.plans.publish import SUCCESS_MARKER, complete_versions, path_exists
from skillgrid.sources.streams import parquet_stream

REQUESTS_SCHEMA = ("request_seq bigint, requested_at timestamp, user_name string, "
                   "employee_id string, password_hash string")


def stream_registrations(spark: SparkSession, requests_path: str, accounts: DataFrame, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the request stream; return every request's outcome."""
    accounts_dir, outcomes_dir = f"{root}/accounts", f"{root}/outcomes"

    def decide(batch: DataFrame, batch_id: int) -> None:
        target = f"{accounts_dir}/v=batch-{batch_id:012d}"
        if path_exists(spark, f"{target}/{SUCCESS_MARKER}"):
            return
        versions = complete_versions(spark, accounts_dir)
        current = spark.read.parquet(versions[-1]) if versions else accounts
        outcomes = register_accounts(batch, current)
        outcomes.write.mode("overwrite").parquet(f"{outcomes_dir}/b={batch_id}")
        decided = spark.read.parquet(f"{outcomes_dir}/b={batch_id}")
        current.unionByName(accepted_accounts(decided)).write.mode("overwrite").parquet(target)

    stream = parquet_stream(spark, requests_path, REQUESTS_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(decide)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(outcomes_dir).select("request_seq", "user_name", "employee_id", "outcome")
