"""Shared plumbing for jobs: reading the tables and publishing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid.locations import output_root
from skillgrid.plans.publish import publish
from skillgrid.sources.tables import read_table


def tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in names]


def publish_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Publish `df` as a new version of `name` and return what was written."""
    path = publish(df, output_root(spark), name, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)
