"""Where jobs write: published tables, stream checkpoints and lineage cuts.

Nothing here invents a machine-local folder. Published tables go under the
folder named by the session setting `skillgrid.output.dir`, or else under
Spark's own warehouse folder. Lineage cuts use the session's
`spark.checkpoint.dir`, the shared folder a cluster names for this purpose;
only when it is unset (as in a local test) is a folder under the output root
used instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "skillgrid.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder of everything the jobs publish."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/skillgrid"


def new_run_id() -> str:
    """A sortable, unique name for one run or one published version."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (its checkpoints and outputs)."""
    return f"{output_root(spark)}/runs/{job}/{new_run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
