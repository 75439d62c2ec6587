"""Headcount, vacation and deadline reports over the stored tables.

All are grouped aggregations with partial (map-side) aggregation, so the
shuffles carry one row per group per partition however skewed the labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.text import normal_form
from skillgrid.functions.time import to_local_time
from skillgrid.schemas import LOCAL_ZONE

SITE = ("country", "factory")
ORG_LEVELS = ("country", "factory", "department", "team")

# Age bands for workforce planning, inclusive bounds; other ages fall in 'other'.
AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65-70", 65, 70))


def table_counts(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored row counts of both raw tables, as two rows."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
    return one(employees, "employees").unionByName(one(tasks, "tasks"))


def headcount_rollup(employees: DataFrame) -> DataFrame:
    """Headcount per team, department, site, country and in total (ROLLUP).

    The level comes from grouping_id, so a real null label is never mistaken
    for a rolled-up column.
    """
    rolled = employees.rollup(*ORG_LEVELS).agg(
        F.count(F.lit(1)).alias("employees"), F.grouping_id().alias("gid"))
    level = (F.lit(len(ORG_LEVELS)) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(level.alias("level"), *ORG_LEVELS, "employees")


def age_band(age) -> F.Column:
    expr = F.lit("other")
    for label, lo, hi in reversed(AGE_BANDS):
        expr = F.when(age.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def age_bands(employees: DataFrame) -> DataFrame:
    """Employees per country, gender and age band, labels as stored."""
    return employees.groupBy("country", "gender", age_band(F.col("age")).alias("band")).agg(
        F.count(F.lit(1)).alias("employees"))


def vacations_per_team_month(employees: DataFrame) -> DataFrame:
    """Employees per team planning a vacation that starts in each month."""
    month = F.trunc(F.col("planned_vacation_date"), "month").alias("month")
    return (employees.where(F.col("planned_vacation_date").isNotNull())
            .groupBy(*ORG_LEVELS, month).agg(F.count(F.lit(1)).alias("employees")))


def deadline_weekly_load(tasks: DataFrame) -> DataFrame:
    """Tasks due per site and week (Monday start), with distinct positions needed."""
    week = F.date_trunc("week", F.col("deadline")).cast("date").alias("week_start")
    per_position = tasks.groupBy(*SITE, week, "required_position").agg(F.count(F.lit(1)).alias("n"))
    return per_position.groupBy(*SITE, "week_start").agg(
        F.sum("n").cast("bigint").alias("tasks"),
        F.count("required_position").alias("distinct_positions"))


def overdue_tasks_by_site(tasks: DataFrame, as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Per site: tasks past due, due within 30 days, and later, as of a date."""
    today = F.lit(as_of).cast("date")
    due = F.col("deadline")
    overdue = due < today
    soon = (due >= today) & (due < F.date_add(today, 30))
    return tasks.groupBy(*SITE).agg(
        F.count(F.when(overdue, 1)).alias("overdue"),
        F.count(F.when(soon, 1)).alias("due_30_days"),
        F.count(F.when(~overdue & ~soon | due.isNull(), 1)).alias("later"))


def tasks_created_by_local_month(tasks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Tasks created per local calendar month, and distinct sites among them."""
    month = F.trunc(to_local_time(F.col("created_at"), zone).cast("date"), "month").alias("month")
    per_site = tasks.groupBy(month, *SITE).agg(F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("tasks"), F.count(F.lit(1)).alias("sites"))


def approx_age_quantiles(employees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per country from a mergeable quantile summary.

    percentile_approx keeps a Greenwald-Khanna summary per group and partition
    with rank error at most n / accuracy, well inside 1% of the group size.
    """
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return employees.groupBy("country").agg(F.count(F.lit(1)).alias("employees"), q.alias("q")).select(
        "country", "employees",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"))


def duplicate_stored_keys(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Values of a surrogate or business key that occur in more than one row."""
    checks = (("employees", employees, "id"), ("employees", employees, "employee_id"),
              ("tasks", tasks, "id"), ("tasks", tasks, "task_id"))
    out = None
    for table, df, column in checks:
        dup = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1)
               .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                       F.col(column).cast("string").alias("key_value"), "occurrences"))
        out = dup if out is None else out.unionByName(dup)
    return out


def label_variants(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Site and role labels written several ways across both tables.

    Each table is first reduced to (kind, raw value, occurrences), so only
    distinct labels are shuffled and folded.
    """
    kinds = (("country", "country", "country"), ("factory", "factory", "factory"),
             ("position", "position", "required_position"),
             ("department", "department", "department"), ("team", "team", "team"))
    labelled = None
    for kind, emp_col, task_col in kinds:
        for df, col in ((employees, emp_col), (tasks, task_col)):
            part = df.groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(kind).alias("label_kind"), "raw", "n")
            labelled = part if labelled is None else labelled.unionByName(part)
    per_value = (labelled.where(F.col("raw").isNotNull())
                 .groupBy("label_kind", "raw").agg(F.sum("n").alias("n"))
                 .withColumn("normalized", normal_form(F.col("raw"))))
    grouped = per_value.groupBy("label_kind", "normalized").agg(
        F.array_sort(F.collect_list("raw")).alias("spellings"),
        F.sum("n").cast("bigint").alias("occurrences"))
    return grouped.where(F.size("spellings") >= 2)

