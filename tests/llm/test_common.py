"""What the corpus operators leave behind on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from skillgrid.llm.common import stored


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counted = spark.range(1000).groupBy(F.xxhash64("id").alias("hash")).count()
    kept = stored(counted)
    deadline = time.time() + 5
    while _shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert kept.count() == 1000
