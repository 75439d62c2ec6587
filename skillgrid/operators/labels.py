"""One spelling for each site and role label, and the matches that this brings to light.

Employees and tasks are matched by exact labels, so "Plant 7" and "plant 7 "
never meet. Spellings with one normal form belong together; the one that most
rows carry replaces the others in both tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.text import normal_form
from skillgrid.operators.marts import EMPLOYEE_MATCH_KEYS, TASK_MATCH_KEYS


def corrections(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """kind, spelling and the spelling `to` that should replace it; good spellings have no row.

    The commonest spelling of a group is kept, or the first by code point of
    several. Each column is counted before its labels are shuffled.
    """
    counts = [side.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), "spelling", "n")
              for side, columns in ((employees, EMPLOYEE_MATCH_KEYS), (tasks, TASK_MATCH_KEYS))
              for kind, column in zip(EMPLOYEE_MATCH_KEYS, columns)]
    spellings = (reduce(DataFrame.unionByName, counts).where(F.col("spelling").isNotNull())
                 .groupBy("kind", "spelling").agg(F.sum("n").alias("n")))
    groups = spellings.groupBy("kind", normal_form(F.col("spelling")).alias("normal")).agg(
        F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("to"), F.collect_list("spelling").alias("spellings"))
    return groups.select("kind", F.explode("spellings").alias("spelling"), "to").where(F.col("spelling") != F.col("to"))


def repaired(side: DataFrame, columns: tuple[str, ...], fixes: DataFrame) -> DataFrame:
    """`side` with its labels corrected; `columns` hold position, country and factory."""
    out = side
    for kind, column in zip(EMPLOYEE_MATCH_KEYS, columns):
        fix = fixes.where(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("to").alias(f"_{kind}_to"))
        out = out.join(fix, column, "left").withColumn(column, F.coalesce(f"_{kind}_to", column)).drop(f"_{kind}_to")
    return out.select(*side.columns)


def gained_pairs(employees: DataFrame, tasks: DataFrame, fixed_employees: DataFrame, fixed_tasks: DataFrame) -> DataFrame:
    """Employee-task pairs that match over the repaired tables but not over the given ones.

    Only pairs with a changed label on either side are built: changed employees
    with all tasks, and the other employees with changed tasks.
    """
    def sides(given: DataFrame, fixed: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
        before = given.select(key, F.struct(*[F.col(c).alias(k) for k, c in zip(EMPLOYEE_MATCH_KEYS, columns)]).alias(f"{key}_was"))
        after = fixed.select(key, *[F.col(c).alias(k) for k, c in zip(EMPLOYEE_MATCH_KEYS, columns)])
        changed = ~F.struct(*EMPLOYEE_MATCH_KEYS).eqNullSafe(F.col(f"{key}_was"))
        return after.join(before, key).withColumn(f"{key}_changed", changed)

    e = sides(employees, fixed_employees, "employee_id", EMPLOYEE_MATCH_KEYS)
    t = sides(tasks, fixed_tasks, "task_id", TASK_MATCH_KEYS)
    found = (e.where("employee_id_changed").join(t, list(EMPLOYEE_MATCH_KEYS))
             .unionByName(e.where("NOT employee_id_changed").join(t.where("task_id_changed"), list(EMPLOYEE_MATCH_KEYS))))
    return found.where("employee_id_was != task_id_was").select("employee_id", "task_id", "country", "factory", "position")
