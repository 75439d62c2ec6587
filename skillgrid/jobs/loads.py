"""Jobs over the raw drop tables: conforming, checking, loading and tracking changes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.jobs.common import publish_and_read, tables
from skillgrid.locations import output_root
from skillgrid.operators import drops, records, upsert
from skillgrid.schemas import EMPLOYEES, TASKS


def conform_employee_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw employee rows as typed employee columns, headers matched exactly, missing markers as null."""
    return records.conform(*tables(spark, base, "employee_records"), EMPLOYEES)


def conform_task_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw task rows as typed task columns, headers matched exactly, missing markers as null."""
    return records.conform(*tables(spark, base, "task_records"), TASKS)


def check_employee_records(spark: SparkSession, base: str) -> DataFrame:
    """Every rule violation in the raw employee rows: one row per row, column and rule."""
    return records.violations(*tables(spark, base, "employee_records"), EMPLOYEES)


def check_task_records(spark: SparkSession, base: str) -> DataFrame:
    """Every rule violation in the raw task rows: one row per row, column and rule."""
    return records.violations(*tables(spark, base, "task_records"), TASKS)


def _both(spark: SparkSession, base: str, fn) -> DataFrame:
    emp, tsk = tables(spark, base, "employee_records", "task_records")
    return fn(emp, EMPLOYEES).unionByName(fn(tsk, TASKS))


def quarantine_bad_rows(spark: SparkSession, base: str) -> DataFrame:
    """Append this run's rejected rows to the quarantine table and return them."""
    bad = _both(spark, base, records.quarantine)
    path = f"{output_root(spark)}/quarantine"
    now = F.lit(datetime.now(timezone.utc))
    stamped = bad.withColumn("quarantined_at", now)
    stamped.write.mode("append").parquet(path)
    return spark.read.schema(stamped.schema).parquet(path).where(F.col("quarantined_at") == now).drop("quarantined_at")


def header_drift(spark: SparkSession, base: str) -> DataFrame:
    """Drop files whose headers differ from the expected ones: missing and unknown headers."""
    return _both(spark, base, records.header_drift)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    """Per drop file of both entities: rows received and processed, violations, SUCCESS or REJECTED."""
    return _both(spark, base, records.file_status)


def check_inputs_present(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of both drop tables and READY / NO_DATA, as one row."""
    emp, tsk = tables(spark, base, "employee_records", "task_records")
    tagged = emp.select(F.lit(1).alias("e"), F.lit(0).alias("t")).unionByName(
        tsk.select(F.lit(0).alias("e"), F.lit(1).alias("t")))
    both = tagged.agg(F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("employee_rows"),
                      F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("task_rows"))
    return both.select("employee_rows", "task_rows", F.when(
        (F.col("employee_rows") == 0) | (F.col("task_rows") == 0), F.lit("NO_DATA")).otherwise(F.lit("READY")).alias("status"))


def latest_employee_records(spark: SparkSession, base: str) -> DataFrame:
    """Per employee id seen in the drops, the raw row that arrived last and how many rows named it."""
    return records.latest_records(*tables(spark, base, "employee_records"), EMPLOYEES)


def employees_not_in_drops(spark: SparkSession, base: str) -> DataFrame:
    """Stored employees that no drop row mentions, for review since loads never delete."""
    employees, recs = tables(spark, base, "employees", "employee_records")
    return records.keys_not_in_drops(employees, recs, EMPLOYEES).select(
        "employee_id", "country", "factory", "created_at")


def drop_volume_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Raw drop rows per entity, UTC day and site, with each site's share of the day."""
    emp, tsk = tables(spark, base, "employee_records", "task_records")
    return drops.drop_volume_by_site(emp, "employees").unionByName(drops.drop_volume_by_site(tsk, "tasks"))


def landing_lag_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per entity and UTC arrival day: files, rows, lower-median and largest save-to-arrival lag."""
    emp, tsk = tables(spark, base, "employee_records", "task_records")
    return drops.landing_lag_daily(emp, "employees").unionByName(drops.landing_lag_daily(tsk, "tasks"))


def late_files(spark: SparkSession, base: str) -> DataFrame:
    """Drop files that landed after some file saved later than them, with how many overtook them."""
    emp, tsk = tables(spark, base, "employee_records", "task_records")
    return drops.late_files(emp, "employees").unionByName(drops.late_files(tsk, "tasks"))


def resent_files(spark: SparkSession, base: str) -> DataFrame:
    """Drop files that repeat an earlier file row for row, with the earliest original and copy count."""
    emp, tsk = tables(spark, base, "employee_records", "task_records")
    return drops.resent_files(emp, "employees").unionByName(drops.resent_files(tsk, "tasks"))


def loaded_employees(spark: SparkSession, base: str) -> DataFrame:
    """The employees table after every drop, not written anywhere."""
    employees, recs = tables(spark, base, "employees", "employee_records")
    return upsert.apply_drops(employees, recs, EMPLOYEES)


def loaded_tasks(spark: SparkSession, base: str) -> DataFrame:
    """The tasks table after every drop, not written anywhere."""
    tasks, recs = tables(spark, base, "tasks", "task_records")
    return upsert.apply_drops(tasks, recs, TASKS)


def _load_and_report(spark: SparkSession, base: str, spec, stored_name: str, raw_name: str) -> DataFrame:
    """Publish the per-file report and the loaded table, parsing each raw row once."""
    stored, recs = tables(spark, base, stored_name, raw_name)
    checked = records.checked_rows(recs, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_and_read(spark, records.file_status(recs, spec, checked), f"{spec.name[:-1]}_load_report")
        return publish_and_read(spark, upsert.apply_drops(stored, recs, spec, checked), stored_name)
    finally:
        checked.unpersist()


def load_employee_drops(spark: SparkSession, base: str) -> DataFrame:
    """Load every employee drop, publish the new employees table and the file report."""
    return _load_and_report(spark, base, EMPLOYEES, "employees", "employee_records")


def load_task_drops(spark: SparkSession, base: str) -> DataFrame:
    """Load every task drop, publish the new tasks table and the file report."""
    return _load_and_report(spark, base, TASKS, "tasks", "task_records")


def new_employee_ids(spark: SparkSession, base: str) -> DataFrame:
    """New employee ids the accepted drops introduce, with their first row and assigned id."""
    employees, recs = tables(spark, base, "employees", "employee_records")
    return upsert.new_keys(employees, recs, EMPLOYEES).select("employee_id", "id", "first_file", "first_row")


def drop_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted drop file: keys inserted, updated and left unchanged."""
    employees, tasks, er, tr = tables(spark, base, "employees", "tasks", "employee_records", "task_records")
    return upsert.drop_change_counts(employees, er, EMPLOYEES).unionByName(
        upsert.drop_change_counts(tasks, tr, TASKS))


def changed_columns(spark: SparkSession, base: str) -> DataFrame:
    """How often each business column of employees and tasks changed for known keys across the drops."""
    employees, tasks, er, tr = tables(spark, base, "employees", "tasks", "employee_records", "task_records")
    return upsert.changed_columns(employees, er, EMPLOYEES).unionByName(
        upsert.changed_columns(tasks, tr, TASKS))


def employee_history(spark: SparkSession, base: str) -> DataFrame:
    """Build and publish the versioned employee history."""
    employees, recs = tables(spark, base, "employees", "employee_records")
    return publish_and_read(spark, upsert.history(employees, recs, EMPLOYEES), "employee_history")


def employee_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Employee versions whose site or position changed, with the old and new values."""
    employees, recs = tables(spark, base, "employees", "employee_records")
    return upsert.transfers(upsert.history(employees, recs, EMPLOYEES))


def deadline_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Tasks whose deadline the drops moved: how often, from what, to what, net days."""
    tasks, recs = tables(spark, base, "tasks", "task_records")
    return upsert.deadline_shifts(tasks, recs, TASKS)


def drop_rejection_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Why each rejected drop file was rejected: violations per column and rule."""
    return _both(spark, base, records.rejection_reasons)
