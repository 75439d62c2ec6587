"""The five published marts: two staging projections, the employee mart, the
competence list and the employee skills matrix.

Lineage::

    employees ─┬─► competence
               └─► employees_staging ─┬─► employees_mart
                                      └─► employee_skills_matrix
    tasks ───────► tasks_staging ───────► employee_skills_matrix

The staging projections are plain `select`s and fuse into their consumers;
the only exchanges are the matrix join and the competence window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.text import list_items, row_id
from skillgrid.functions.time import to_local_time
from skillgrid.locations import ensure_checkpoint_dir
from skillgrid.schemas import EMPLOYEES_STAGING_COLUMNS, LOCAL_ZONE

# Columns the matrix takes from the employee, renamed, in published order.
MATRIX_EMPLOYEE_COLUMNS = (
    ("id", "employee_internal_id"),
    ("employee_id", "employee_id"),
    ("employee_full_name", "employee_full_name"),
    ("position", "employee_position"),
    ("department", "employee_department"),
    ("team", "employee_team"),
    ("factory", "employee_factory"),
    ("country", "employee_country"),
    ("age", "age"),
    ("gender", "gender"),
    ("competencies", "employee_all_competencies"),
    ("planned_vacation_date", "planned_vacation_date"),
)

# Columns the matrix takes from the task, renamed, in published order.
MATRIX_TASK_COLUMNS = (
    ("id", "task_internal_id"),
    ("task_id", "task_id"),
    ("task_name", "task_name"),
    ("department", "task_department"),
    ("team", "task_team"),
    ("factory", "task_factory"),
    ("country", "task_country"),
    ("required_competency", "required_competency"),
    ("required_position", "required_position"),
    ("deadline", "deadline"),
)

MATRIX_COLUMNS = tuple(n for _, n in MATRIX_EMPLOYEE_COLUMNS) + tuple(
    n for _, n in MATRIX_TASK_COLUMNS) + ("position_match",)

# Employee side and task side of the match: same site, position = required position.
EMPLOYEE_MATCH_KEYS = ("position", "country", "factory")
TASK_MATCH_KEYS = ("required_position", "country", "factory")

# Employee-task pairs of one match key that a task makes at most, about.
PAIRS_PER_PART = 1_000_000


def employees_staging(employees: DataFrame) -> DataFrame:
    """The twelve business and id columns of the stored employees, audit times dropped."""
    return employees.select(*EMPLOYEES_STAGING_COLUMNS)


def tasks_staging(tasks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stored tasks with `created_at` (UTC wall clock) shown as local time in `zone`."""
    return tasks.select(
        "id", "task_id", "task_name", "department", "team", "factory", "country",
        "required_competency", "required_position", "deadline",
        to_local_time(F.col("created_at"), zone).alias("created_at_local"),
    )


def employees_mart(staging: DataFrame) -> DataFrame:
    """The published employee mart: employee staging, unchanged.

    It is published under its own name so that it never replaces the stored
    employees table it derives from.
    """
    return staging.select(*EMPLOYEES_STAGING_COLUMNS)


def has_competencies(employees: DataFrame) -> DataFrame:
    """Employees whose competency list is neither null nor empty; blanks are kept."""
    c = F.col("competencies")
    return employees.where(c.isNotNull() & (c != F.lit(""))).select("employee_id", "competencies")


def competence(employees: DataFrame, collation: str = "UNICODE", with_row_id: bool = False) -> DataFrame:
    """One numbered row per item of each employee's competency list.

    Items are split at every comma and stripped of U+0020 spaces; empty and
    duplicate items stay. They are numbered 1..n per employee in the order of
    the given ICU collation (root locale, tertiary strength by default), ties
    broken by code point, so numbering never depends on partitioning. The
    window shuffles on employee_id only; one employee's list is small.
    """
    items = has_competencies(employees).select(
        "employee_id", F.explode(list_items(F.col("competencies"))).alias("competency"))
    order = Window.partitionBy("employee_id").orderBy(
        F.collate(F.col("competency"), collation), F.col("competency"))
    numbered = items.select(
        "employee_id", "competency",
        F.row_number().over(order).cast("bigint").alias("competency_order"))
    if with_row_id:
        numbered = numbered.withColumn("row_id", row_id(F.col("employee_id"), F.col("competency")))
    return numbered


def _split_keys(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Match keys with more than PAIRS_PER_PART pairs, and the parts to make them in."""
    e = employees.groupBy(*[F.col(k).alias(f"k{i}") for i, k in enumerate(EMPLOYEE_MATCH_KEYS)]).agg(
        F.count(F.lit(1)).alias("n_employees"))
    t = tasks.groupBy(*[F.col(k).alias(f"k{i}") for i, k in enumerate(TASK_MATCH_KEYS)]).agg(
        F.count(F.lit(1)).alias("n_tasks"))
    parts = F.ceil(F.col("n_employees") * F.col("n_tasks") / PAIRS_PER_PART)
    return e.join(t, ["k0", "k1", "k2"]).select("k0", "k1", "k2", parts.alias("parts")).where("parts > 1")


def matched_pairs(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Inner equi-join of employees (as e) and tasks (as t) on position, country and factory.

    Keys compare exactly. A key's pairs grow with the product of its rows, so
    a few megabytes of input can make more pairs than one task should write,
    which no split by input size would notice. Keys are therefore cut by the
    pairs they will make: their tasks are dealt over parts, and their
    employees repeated in each. The keys are counted first, and without a busy
    one this is a plain join.
    """
    cond = [F.col(f"e.{a}") == F.col(f"t.{b}") for a, b in zip(EMPLOYEE_MATCH_KEYS, TASK_MATCH_KEYS)]
    ensure_checkpoint_dir(employees.sparkSession)
    split = _split_keys(employees, tasks).checkpoint()
    if split.isEmpty():
        return employees.alias("e").join(tasks.alias("t"), cond, "inner")

    def with_parts(side: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        same = [F.col(key) == F.col(f"k{i}") for i, key in enumerate(keys)]
        return side.join(split, same, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).drop("k0", "k1", "k2")

    e = with_parts(employees, EMPLOYEE_MATCH_KEYS).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).alias("e")
    t = with_parts(tasks, TASK_MATCH_KEYS).withColumn("part", F.pmod(F.xxhash64("task_id"), F.col("parts"))).alias("t")
    return e.join(t, [*cond, F.col("e.part") == F.col("t.part")], "inner")


def matrix_history(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each matched pair, the unbroken periods in which it matched.

    Both sides hold the periods of their match keys, with valid_from and
    valid_to (null: open). Only where employee and task moved at the same
    moment can one match follow directly on another of the same pair. Those few
    are found by joins on the moment too, and are merged; all others stay as joined.
    """
    pairs = matched_pairs(employees, tasks)
    start, end = F.greatest("e.valid_from", "t.valid_from"), F.least("e.valid_to", "t.valid_to")
    began, ended = (F.col(f"e.{c}") == F.col(f"t.{c}") for c in ("valid_from", "valid_to"))
    no = F.lit(False)

    def periods(condition: Column) -> DataFrame:
        overlap = F.coalesce(start < end, F.lit(True))
        return pairs.where(condition & overlap).select("e.employee_id", "t.task_id", start.alias("valid_from"), end.alias("valid_to"))

    apart = periods(~F.coalesce(began, no) & ~F.coalesce(ended, no))
    together = periods(began).unionByName(periods(ended & ~F.coalesce(began, no)))
    order = Window.partitionBy("employee_id", "task_id").orderBy(F.col("valid_from").asc_nulls_first())
    follows = F.coalesce(F.lag("valid_to").over(order) == F.col("valid_from"), no)
    merged = (together.withColumn("n", F.row_number().over(order)).withColumn("follows", follows)
              .withColumn("period", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(order))
              .groupBy("employee_id", "task_id", "period")
              .agg(F.min_by("valid_from", "n").alias("valid_from"), F.max_by("valid_to", "n").alias("valid_to")))
    return apart.unionByName(merged.drop("period"))


def task_sites(tasks: DataFrame) -> DataFrame:
    """Distinct (required_position, country, factory) keys that have tasks."""
    return tasks.select(*TASK_MATCH_KEYS).distinct()


def unmatched_employees(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Employees for whom no task has their position at their site."""
    keys = task_sites(tasks).select(
        F.col("required_position").alias("position"), "country", "factory")
    return employees.join(keys, list(EMPLOYEE_MATCH_KEYS), "left_anti")


def employee_skills_matrix(employees_stg: DataFrame, tasks_stg: DataFrame) -> DataFrame:
    """Every employee paired with each task for their position at their site.

    Same rows as a left outer join: one row per matching pair, and one row
    with null task columns for an employee without a match; unmatched tasks
    disappear. It is computed as an inner join plus an anti join against the
    distinct task keys, because an outer join can only be split on its
    preserved side, while the hot keys sit on the task side.
    """
    pairs = matched_pairs(employees_stg, tasks_stg).select(
        *[F.col(f"e.{src}").alias(dst) for src, dst in MATRIX_EMPLOYEE_COLUMNS],
        *[F.col(f"t.{src}").alias(dst) for src, dst in MATRIX_TASK_COLUMNS],
        F.lit(True).alias("position_match"),
    )
    task_types = dict(tasks_stg.dtypes)
    alone = unmatched_employees(employees_stg, tasks_stg).select(
        *[F.col(src).alias(dst) for src, dst in MATRIX_EMPLOYEE_COLUMNS],
        *[F.lit(None).cast(task_types[src]).alias(dst) for src, dst in MATRIX_TASK_COLUMNS],
        F.lit(False).alias("position_match"),
    )
    return pairs.unionByName(alone)


def skills_matrix_from_tables(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """The matrix built from the stored tables through their staging projections."""
    return employee_skills_matrix(employees_staging(employees), tasks_staging(tasks))
