"""Jobs that build and publish the five marts, and the simple stored-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid.jobs.common import publish_and_read, tables
from skillgrid.operators import marts, workforce


def employee_skills_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Publish the skills matrix built from the stored employees and tasks."""
    employees, tasks = tables(spark, base, "employees", "tasks")
    return publish_and_read(spark, marts.skills_matrix_from_tables(employees, tasks),
                            "employee_skills_matrix")


def skills_matrix_preview(spark: SparkSession, base: str) -> DataFrame:
    """The skills matrix as a lazy DataFrame, without publishing it."""
    employees, tasks = tables(spark, base, "employees", "tasks")
    return marts.skills_matrix_from_tables(employees, tasks)


def employees_staging(spark: SparkSession, base: str) -> DataFrame:
    """Publish the staging projection of employees: business and id columns, no audit times."""
    (employees,) = tables(spark, base, "employees")
    return publish_and_read(spark, marts.employees_staging(employees), "employees_staging")


def tasks_staging(spark: SparkSession, base: str) -> DataFrame:
    """Publish the staging projection of tasks, creation time shown as Moscow local time."""
    (tasks,) = tables(spark, base, "tasks")
    return publish_and_read(spark, marts.tasks_staging(tasks), "tasks_staging")


def employees_mart(spark: SparkSession, base: str) -> DataFrame:
    """Publish the employee mart under its own name, never over the stored table."""
    (employees,) = tables(spark, base, "employees")
    return publish_and_read(spark, marts.employees_mart(marts.employees_staging(employees)), "employees_mart")


def competence(spark: SparkSession, base: str) -> DataFrame:
    """Publish the numbered competency list, one row per item, in alphabetical order."""
    (employees,) = tables(spark, base, "employees")
    return publish_and_read(spark, marts.competence(employees), "competence")


def has_competencies(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose competency list is neither null nor empty; blanks are kept."""
    (employees,) = tables(spark, base, "employees")
    return marts.has_competencies(employees)


def competency_row_id(spark: SparkSession, base: str) -> DataFrame:
    """The competence rows with the MD5 row id of employee id and competency joined."""
    (employees,) = tables(spark, base, "employees")
    return marts.competence(employees, with_row_id=True)


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored row counts of the employees and tasks tables."""
    employees, tasks = tables(spark, base, "employees", "tasks")
    return workforce.table_counts(employees, tasks)
