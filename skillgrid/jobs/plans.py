"""Jobs that compose loads and marts, and jobs that export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.jobs.common import publish_and_read, tables
from skillgrid.locations import ensure_checkpoint_dir, output_root, run_folder
from skillgrid.operators import marts
from skillgrid.operators.upsert import apply_drops, label_periods
from skillgrid.plans import publish as pub
from skillgrid.plans import refresh
from skillgrid.schemas import EMPLOYEES, TASKS
from skillgrid.sources import documents


def refresh_marts(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and publish all five marts; one row per mart with its row count."""
    employees, tasks = tables(spark, base, "employees", "tasks")
    counts, _ = refresh.refresh_marts(employees, tasks, output_root(spark))
    return counts


def scheduled_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Load every drop into both stored tables, publish them, rebuild the marts."""
    employees, tasks, er, tr = tables(spark, base, "employees", "tasks", "employee_records", "task_records")
    return refresh.scheduled_refresh(employees, tasks, er, tr, output_root(spark))


def matrix_delta(spark: SparkSession, base: str) -> DataFrame:
    """Pairs the drops add to or remove from the skills matrix."""
    employees, tasks, er, tr = tables(spark, base, "employees", "tasks", "employee_records", "task_records")
    # Each loaded table feeds both sides of the after-matrix; a reliable
    # checkpoint computes it once and cuts the lineage.
    ensure_checkpoint_dir(spark)
    after_employees = apply_drops(employees, er, EMPLOYEES).checkpoint()
    after_tasks = apply_drops(tasks, tr, TASKS).checkpoint()
    return refresh.matrix_delta(employees, tasks, after_employees, after_tasks)


def matrix_history(spark: SparkSession, base: str) -> DataFrame:
    """Publish, for each employee-task pair of the skills matrix, the periods in which it matched."""
    employees, tasks, er, tr = tables(spark, base, "employees", "tasks", "employee_records", "task_records")
    ensure_checkpoint_dir(spark)
    periods = [label_periods(*side).checkpoint() for side in (
        (employees, er, EMPLOYEES, marts.EMPLOYEE_MATCH_KEYS), (tasks, tr, TASKS, marts.TASK_MATCH_KEYS))]
    return publish_and_read(spark, marts.matrix_history(*periods), "matrix_history")


def export_matrix_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Write the matrix partitioned by employee country; rows written per country.

    Each export is a new complete version, replacing the previous one as a
    whole; it is read back with its own schema so country values round-trip
    as text.
    """
    employees, tasks = tables(spark, base, "employees", "tasks")
    matrix = marts.skills_matrix_from_tables(employees, tasks)
    written = publish_and_read(spark, matrix, "matrix_by_country", partition_by=["employee_country"])
    return written.groupBy("employee_country").agg(F.count(F.lit(1)).alias("row_count"))


def employees_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Write each employee as one JSON line; return the documents as read back."""
    (employees,) = tables(spark, base, "employees")
    path = f"{run_folder(spark, 'employees_json')}/docs"
    documents.write_json_lines(documents.employees_to_json(employees), path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.employee_id").alias("employee_id"),
                        F.col("value").alias("doc"))


def publish_marts_atomically(spark: SparkSession, base: str) -> DataFrame:
    """Publish every mart as a new version and list the versions readers can see.

    One row per (table, version): whether the version is complete and whether
    it is the one served, i.e. the newest complete version.
    """
    employees, tasks = tables(spark, base, "employees", "tasks")
    root = output_root(spark)
    refresh.refresh_marts(employees, tasks, root)
    rows = []
    for name in refresh.MART_NAMES:
        versions = pub.complete_versions(spark, f"{root}/{name}")
        for v in versions:
            rows.append((name, v.rsplit("/", 1)[-1], True, v == versions[-1]))
    listing = spark.createDataFrame(rows, "table_name string, version string, complete boolean, served boolean")
    return listing
