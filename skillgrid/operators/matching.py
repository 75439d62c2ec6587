"""Questions about who can take which task, answered without building the matrix.

A task matches an employee when required_position = position and the site
(country, factory) is the same, all compared exactly. Counting questions are
answered by aggregating each side to its match key first and joining the
aggregates, so the shuffles carry one row per key rather than one row per
employee-task pair; only queries whose output *is* pairs join rows to rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.text import competency_items
from skillgrid.operators.marts import (
    EMPLOYEE_MATCH_KEYS, TASK_MATCH_KEYS, matched_pairs, unmatched_employees,
)

SITE = ("country", "factory")


def _employee_keys(employees: DataFrame) -> DataFrame:
    """Distinct match keys of employees, named like the task side."""
    return employees.select(F.col("position").alias("required_position"), *SITE).distinct()


def employee_counts_by_key(employees: DataFrame) -> DataFrame:
    """Employees per (required_position, country, factory), named for joining to tasks."""
    return employees.groupBy(F.col("position").alias("required_position"), *SITE).agg(
        F.count(F.lit(1)).alias("candidates"))


def unmatched_tasks(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks no employee can take: nobody of the required position works at the site."""
    return tasks.join(_employee_keys(employees), list(TASK_MATCH_KEYS), "left_anti").select(
        "task_id", "task_name", "country", "factory", "required_position",
        "required_competency", "deadline")


def idle_employees(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Employees with no task for their position at their site."""
    return unmatched_employees(employees, tasks).select(
        "employee_id", "employee_full_name", "country", "factory", "position")


def candidate_counts_per_task(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """For every task, how many employees at its site hold the required position."""
    counts = employee_counts_by_key(employees)
    return tasks.join(counts, list(TASK_MATCH_KEYS), "left").select(
        "task_id", "country", "factory", "required_position",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"))


def site_coverage(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per site: employees, tasks, employees with a matching task, tasks without a candidate."""
    emp = employees.groupBy(*SITE).agg(F.count(F.lit(1)).alias("employees"))
    tsk = tasks.groupBy(*SITE).agg(F.count(F.lit(1)).alias("tasks"))
    task_keys = tasks.select(F.col("required_position").alias("position"), *SITE).distinct()
    matched = (employees.join(task_keys, list(EMPLOYEE_MATCH_KEYS), "left_semi")
               .groupBy(*SITE).agg(F.count(F.lit(1)).alias("matched_employees")))
    orphan = (tasks.join(_employee_keys(employees), list(TASK_MATCH_KEYS), "left_anti")
              .groupBy(*SITE).agg(F.count(F.lit(1)).alias("tasks_without_candidate")))
    out = emp.join(tsk, list(SITE), "full").join(matched, list(SITE), "left").join(orphan, list(SITE), "left")
    return out.select(
        *SITE,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("employees", "tasks", "matched_employees", "tasks_without_candidate")])


def with_items(employees: DataFrame) -> DataFrame:
    """Employees with `items`: their competencies split, space-stripped, non-empty."""
    return employees.withColumn("items", competency_items(F.col("competencies")))


def competency_fit_matrix(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """For every matched employee-task pair, whether the employee lists the required competency."""
    pairs = matched_pairs(with_items(employees), tasks)
    return pairs.select(
        F.col("e.employee_id").alias("employee_id"),
        F.col("t.task_id").alias("task_id"),
        F.col("t.required_competency").alias("required_competency"),
        F.coalesce(F.array_contains(F.col("e.items"), F.col("t.required_competency")),
                   F.lit(False)).alias("has_required_competency"),
    )


def _holders_by_key_and_item(employees: DataFrame) -> DataFrame:
    """Distinct employees per (match key, competency item), pre-aggregated."""
    per_employee = with_items(employees).select(
        F.col("position").alias("required_position"), *SITE,
        F.explode(F.array_distinct(F.col("items"))).alias("required_competency"))
    return per_employee.groupBy("required_position", *SITE, "required_competency").agg(
        F.count(F.lit(1)).alias("qualified"))


def qualified_candidates_per_task(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """For every task: candidates, those who also list its competency, and a gap flag."""
    counts = employee_counts_by_key(employees)
    holders = _holders_by_key_and_item(employees)
    out = (tasks.join(counts, list(TASK_MATCH_KEYS), "left")
           .join(holders, list(TASK_MATCH_KEYS) + ["required_competency"], "left"))
    qualified = F.coalesce(F.col("qualified"), F.lit(0)).cast("bigint")
    return out.select(
        "task_id", "required_competency",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        qualified.alias("qualified"),
        (qualified == 0).alias("gap"))


def candidate_tasks_per_employee(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per employee: candidate tasks, tasks they are qualified for, nearest deadline.

    Tasks are aggregated per match key (count, earliest deadline) and per
    (match key, competency) before meeting the employees, so no pair is built.
    """
    per_key = tasks.groupBy(*TASK_MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("candidate_tasks"), F.min("deadline").alias("earliest_deadline"))
    per_item = tasks.groupBy(*TASK_MATCH_KEYS, F.col("required_competency").alias("item")).agg(
        F.count(F.lit(1)).alias("n"))
    emp = with_items(employees).withColumnRenamed("position", "required_position")
    qualified = (emp.select("id", "required_position", *SITE,
                            F.explode(F.array_distinct(F.col("items"))).alias("item"))
                 .join(per_item, list(TASK_MATCH_KEYS) + ["item"], "inner")
                 .groupBy("id").agg(F.sum("n").alias("qualified_tasks")))
    out = emp.join(per_key, list(TASK_MATCH_KEYS), "left").join(qualified, "id", "left")
    return out.select(
        "employee_id",
        F.coalesce(F.col("candidate_tasks"), F.lit(0)).cast("bigint").alias("candidate_tasks"),
        F.coalesce(F.col("qualified_tasks"), F.lit(0)).cast("bigint").alias("qualified_tasks"),
        "earliest_deadline")


def vacation_deadline_clash(employees: DataFrame, tasks: DataFrame, window_days: int = 14) -> DataFrame:
    """Matched pairs whose planned vacation falls within `window_days` before the deadline, or on it.

    The calendar is cut into spans of one day more than the window, so that a
    deadline's window touches two at most. Employees and tasks meet by span as
    well as by match key, and pairs far apart in time are never made.
    """
    def span(date: Column) -> Column:
        return F.floor(F.unix_date(date) / (window_days + 1))

    on_leave = employees.where(F.col("planned_vacation_date").isNotNull()).withColumn("span", span(F.col("planned_vacation_date")))
    touched = F.array_distinct(F.array(span(F.date_sub("deadline", window_days)), span(F.col("deadline"))))
    same = [F.col(f"e.{a}") == F.col(f"t.{b}") for a, b in zip((*EMPLOYEE_MATCH_KEYS, "span"), (*TASK_MATCH_KEYS, "span"))]
    pairs = on_leave.alias("e").join(tasks.withColumn("span", F.explode(touched)).alias("t"), same)
    vac, due = F.col("e.planned_vacation_date"), F.col("t.deadline")
    return pairs.where((vac <= due) & (vac >= F.date_sub(due, window_days))).select(
        F.col("e.employee_id").alias("employee_id"),
        F.col("t.task_id").alias("task_id"),
        vac.alias("planned_vacation_date"),
        due.alias("deadline"),
        F.datediff(due, vac).cast("int").alias("days_before_deadline"))


def task_load_per_candidate(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per role (required position at a site) and deadline week: tasks due, candidates, load.

    week_start is the Monday on or before the deadline. tasks_per_candidate
    is null when the role has no candidate. Tasks are counted per role and
    week and employees per role before the join, so it shuffles aggregates
    only.
    """
    week = F.date_trunc("week", F.col("deadline")).cast("date").alias("week_start")
    due = tasks.groupBy(*SITE, "required_position", week).agg(F.count(F.lit(1)).alias("tasks"))
    out = due.join(employee_counts_by_key(employees), list(TASK_MATCH_KEYS), "left")
    candidates = F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint")
    return out.select(
        *SITE, "required_position", "week_start", "tasks", candidates.alias("candidates"),
        F.when(candidates > 0, F.col("tasks") / candidates).cast("double").alias("tasks_per_candidate"))
