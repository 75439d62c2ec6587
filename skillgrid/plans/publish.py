"""Atomic replacement of published tables.

A table `name` under a root folder is a set of immutable versions::

    <root>/<name>/v=<sortable run id>/part-*.parquet
    <root>/<name>/v=<sortable run id>/_SUCCESS

A new full result is written to a fresh version folder. Spark's file
committer writes `_SUCCESS` only after every task has committed, so a version
without it is incomplete and is never served. Readers resolve the newest
version that has the marker, which is also how a restarted session recovers
after a crash mid-write: the broken version is simply skipped. Old versions
are kept; their retention is left to the operator.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skillgrid.locations import new_run_id

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"

#: Partition folders that a task writes to at once; it sorts only the rows of those beyond.
OPEN_PARTITIONS = 50
_OPEN_PARTITIONS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as listings return it."""
    fs, hpath, _ = _fs(spark, path)
    return hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folders of a table that carry the success marker, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)):
                found.append(p.toString())
    return sorted(found, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a published table, or None."""
    versions = complete_versions(spark, f"{root}/{name}")
    return versions[-1] if versions else None


@contextmanager
def _several_partitions_open(spark: SparkSession) -> Iterator[None]:
    """Let tasks write rows to their partition folders as they come, instead of sorting them all by folder first."""
    before = spark.conf.get(_OPEN_PARTITIONS_SETTING)
    spark.conf.set(_OPEN_PARTITIONS_SETTING, max(int(before), OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_PARTITIONS_SETTING, before)


def publish(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (),
            register_view: bool = True) -> str:
    """Write `df` in full as a new version of table `name` and serve it.

    Returns the version path. The temp view `name`, when registered, points at
    the new version only once the write has committed.
    """
    path = f"{root}/{name}/{VERSION_PREFIX}{new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        with _several_partitions_open(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    if register_view:
        df.sparkSession.read.schema(df.schema).parquet(path).createOrReplaceTempView(name)
    return qualified(df.sparkSession, path)


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The newest complete version of a published table.

    Passing the schema keeps partition columns exactly as written (no type
    inference from folder names).
    """
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def serve_latest(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, str]:
    """Point a temp view at the newest complete version of each table.

    Run this on start-up: the default catalog lives in memory, so after a
    restart the views are rebuilt from what is on storage.
    """
    served = {}
    for name in names:
        path = latest_version(spark, root, name)
        if path is not None:
            spark.read.parquet(path).createOrReplaceTempView(name)
            served[name] = path
    return served
