"""Jobs that get back what loads lost and what misspelled labels hide."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from skillgrid.jobs.common import publish_and_read, tables
from skillgrid.operators import labels, records, recovery, staffing, upsert
from skillgrid.operators.marts import EMPLOYEE_MATCH_KEYS, TASK_MATCH_KEYS
from skillgrid.operators.upsert import apply_drops
from skillgrid.schemas import EMPLOYEES, TASKS


def _for_both(spark: SparkSession, base: str, job) -> DataFrame:
    employees, tasks, er, tr = tables(spark, base, "employees", "tasks", "employee_records", "task_records")
    return job(spark, employees, er, EMPLOYEES).unionByName(job(spark, tasks, tr, TASKS))


def _salvage(spark: SparkSession, stored: DataFrame, raw: DataFrame, spec) -> DataFrame:
    checked = records.checked_rows(raw, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_and_read(spark, records.quarantine(raw, spec), f"{spec.name}_set_aside")
        publish_and_read(spark, apply_drops(stored, raw, spec, checked.where("n_violations = 0")), spec.name)
        return publish_and_read(spark, recovery.salvageable(stored, checked, spec), f"{spec.name}_salvaged")
    finally:
        checked.unpersist()


def salvage_rejected_files(spark: SparkSession, base: str) -> DataFrame:
    """Load every good row, those of rejected files too; returns what that adds to loading whole files.

    Publishes both stored tables, and the rows set aside with the rules they break.
    """
    return _for_both(spark, base, _salvage)


def _restore(spark: SparkSession, stored: DataFrame, raw: DataFrame, spec) -> DataFrame:
    checked = records.checked_rows(raw, spec, keep=("file_modified_at",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_and_read(spark, apply_drops(stored, raw, spec, checked, order=recovery.order_by(recovery.SAVED)), spec.name)
        return publish_and_read(spark, recovery.overwritten(checked, spec), f"{spec.name}_restored")
    finally:
        checked.unpersist()


def restore_overwritten_values(spark: SparkSession, base: str) -> DataFrame:
    """Load the newest saved values, whenever they arrived; returns the keys whose values an older file had overwritten.

    Publishes both stored tables.
    """
    return _for_both(spark, base, _restore)


def _with_repaired_labels(spark: SparkSession, employees: DataFrame, tasks: DataFrame) -> list[DataFrame]:
    fixes = publish_and_read(spark, labels.corrections(employees, tasks), "label_corrections")
    return [labels.repaired(employees, EMPLOYEE_MATCH_KEYS, fixes), labels.repaired(tasks, TASK_MATCH_KEYS, fixes)]


def repair_match_labels(spark: SparkSession, base: str) -> DataFrame:
    """Publish both stored tables with one spelling per label; returns the employee-task pairs this adds to the matrix."""
    employees, tasks = tables(spark, base, "employees", "tasks")
    fixed = [publish_and_read(spark, side, name)
             for side, name in zip(_with_repaired_labels(spark, employees, tasks), ("employees", "tasks"))]
    return labels.gained_pairs(employees, tasks, *fixed)


def staffing_targets(spark: SparkSession, base: str) -> DataFrame:
    """Per role and site, its tasks and employees, and how many it should have for an even load; labels are repaired first."""
    return staffing.staffing_targets(*_with_repaired_labels(spark, *tables(spark, base, "employees", "tasks")))


def value_origins(spark: SparkSession, base: str) -> DataFrame:
    """For every value that the drops put into the stored tables, the workbook row that set it."""
    return _for_both(spark, base, lambda _, stored, raw, spec: upsert.value_origins(stored, raw, spec))
