"""Reading stored tables from, and writing them to, a relational database.

Reads are split into parallel range queries on a numeric column (the
surrogate `id` by default): the bounds come from one MIN/MAX query, and each
of `num_partitions` tasks reads one id range. Writes go out in batched
inserts from every partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str = "id", num_partitions: int = 8) -> DataFrame:
    """The whole table, read as `num_partitions` range queries on `partition_column`."""
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    lo, hi = spark.read.jdbc(url, bounds_query, properties=properties).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write `df` with batched inserts; `num_partitions` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)
