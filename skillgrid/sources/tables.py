"""Reading the stored and raw tables from a folder of Parquet files.

Every table lives at `<base>/<name>.parquet`. Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "employees", "tasks", "employee_records", "task_records",
    "accounts", "signup_requests", "login_requests",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of one table under `base`."""
    return spark.read.parquet(table_path(base, name))


def table_schema(spark: SparkSession, base: str, name: str):
    """Schema of a table, read from the Parquet footer only."""
    return read_table(spark, base, name).schema
