"""Read-only report jobs over the stored employees and tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skillgrid.jobs.common import tables
from skillgrid.operators import competencies, marts, matching, sampling, similarity, staffing, workforce


def site_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per site: employees, tasks, employees with a matching task, tasks without a candidate."""
    return matching.site_coverage(*tables(spark, base, "employees", "tasks"))


def unmatched_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks no employee can take: nobody of the required position works at the site."""
    return matching.unmatched_tasks(*tables(spark, base, "employees", "tasks"))


def idle_employees(spark: SparkSession, base: str) -> DataFrame:
    """Employees with no task for their position at their site."""
    return matching.idle_employees(*tables(spark, base, "employees", "tasks"))


def candidate_counts_per_task(spark: SparkSession, base: str) -> DataFrame:
    """For every task, how many employees at its site hold the required position."""
    return matching.candidate_counts_per_task(*tables(spark, base, "employees", "tasks"))


def competency_fit_matrix(spark: SparkSession, base: str) -> DataFrame:
    """For every matched employee-task pair, whether the employee lists the required competency."""
    return matching.competency_fit_matrix(*tables(spark, base, "employees", "tasks"))


def qualified_candidates_per_task(spark: SparkSession, base: str) -> DataFrame:
    """For every task: candidates, those who also list its competency, and a gap flag."""
    return matching.qualified_candidates_per_task(*tables(spark, base, "employees", "tasks"))


def candidate_tasks_per_employee(spark: SparkSession, base: str) -> DataFrame:
    """Per employee: candidate tasks, tasks they are qualified for, nearest deadline."""
    return matching.candidate_tasks_per_employee(*tables(spark, base, "employees", "tasks"))


def vacation_deadline_clash(spark: SparkSession, base: str, window_days: int = 14) -> DataFrame:
    """Matched pairs whose planned vacation falls within `window_days` before the deadline, or on it."""
    return matching.vacation_deadline_clash(*tables(spark, base, "employees", "tasks"), window_days=window_days)


def competency_supply_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per site and item: employees holding it (supply) and tasks requiring it (demand)."""
    return competencies.competency_supply_demand(*tables(spark, base, "employees", "tasks"))


def skills_gap_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Per site and item: tasks requiring it minus employees holding it, widest gap first in rank."""
    return competencies.skills_gap_by_site(*tables(spark, base, "employees", "tasks"))


def competency_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per item: distinct employees listing it and total mentions."""
    return competencies.competency_frequency(*tables(spark, base, "employees"))


def top_competencies_per_site(spark: SparkSession, base: str) -> DataFrame:
    """The k items held by the most employees at each site; ties by code point."""
    return competencies.top_competencies_per_site(*tables(spark, base, "employees"))


def competency_variants(spark: SparkSession, base: str) -> DataFrame:
    """Items written several ways that fold to the same normal form."""
    return competencies.competency_variants(*tables(spark, base, "employees"))


def approx_distinct_competencies(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct items per country, from one HyperLogLog sketch per country."""
    return competencies.approx_distinct_competencies(*tables(spark, base, "employees"))


def approx_top_competencies(spark: SparkSession, base: str) -> DataFrame:
    """The k most mentioned items, ranked by mentions then code point."""
    return competencies.approx_top_competencies(*tables(spark, base, "employees"))


def headcount_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Headcount per team, department, site, country and in total (ROLLUP)."""
    return workforce.headcount_rollup(*tables(spark, base, "employees"))


def age_bands(spark: SparkSession, base: str) -> DataFrame:
    """Employees per country, gender and age band, labels as stored."""
    return workforce.age_bands(*tables(spark, base, "employees"))


def approx_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate age quartiles per country from a mergeable quantile summary."""
    return workforce.approx_age_quantiles(*tables(spark, base, "employees"))


def vacations_per_team_month(spark: SparkSession, base: str) -> DataFrame:
    """Employees per team planning a vacation that starts in each month."""
    return workforce.vacations_per_team_month(*tables(spark, base, "employees"))


def deadline_weekly_load(spark: SparkSession, base: str) -> DataFrame:
    """Tasks due per site and week (Monday start), with distinct positions needed."""
    return workforce.deadline_weekly_load(*tables(spark, base, "tasks"))


def overdue_tasks_by_site(spark: SparkSession, base: str, as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Per site: tasks past due, due within 30 days, and later, as of a date."""
    return workforce.overdue_tasks_by_site(*tables(spark, base, "tasks"), as_of=as_of)


def tasks_created_by_local_month(spark: SparkSession, base: str) -> DataFrame:
    """Tasks created per local calendar month, and distinct sites among them."""
    return workforce.tasks_created_by_local_month(*tables(spark, base, "tasks"))


def duplicate_stored_keys(spark: SparkSession, base: str) -> DataFrame:
    """Values of a surrogate or business key that occur in more than one row."""
    return workforce.duplicate_stored_keys(*tables(spark, base, "employees", "tasks"))


def label_variants(spark: SparkSession, base: str) -> DataFrame:
    """Site and role labels written several ways across both tables."""
    return workforce.label_variants(*tables(spark, base, "employees", "tasks"))


def similar_employees_minhash(spark: SparkSession, base: str) -> DataFrame:
    """Same-site employee pairs with nearly identical competency sets, found by MinHash and verified."""
    return similarity.similar_pairs_minhash(*tables(spark, base, "employees"))


def sample_matrix_per_site(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """At most 100 matrix rows per site, a uniform sample repeatable by seed."""
    matrix = marts.skills_matrix_from_tables(*tables(spark, base, "employees", "tasks"))
    return sampling.sample_per_group(matrix, ["employee_country", "employee_factory"], ["employee_id", "task_id"],
                            k=100, seed=seed)


def competency_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Up to five competencies per employee suggested by their role's peers and tasks."""
    return competencies.competency_suggestions(*tables(spark, base, "employees", "tasks"))


def similar_employees(spark: SparkSession, base: str) -> DataFrame:
    """The five employees with the most similar competency sets, per employee."""
    return similarity.similar_top_k(*tables(spark, base, "employees"))


def task_load_per_candidate(spark: SparkSession, base: str) -> DataFrame:
    """Tasks due per role and week, against the employees who can take them."""
    return matching.task_load_per_candidate(*tables(spark, base, "employees", "tasks"))


def weekly_task_plan(spark: SparkSession, base: str) -> DataFrame:
    """For every task, whether someone qualified can do it in its week, and who; tasks with earlier deadlines go first."""
    return staffing.weekly_task_plan(*tables(spark, base, "employees", "tasks"))
