"""Counting and cleaning competency items.

Items are the comma-separated entries of an employee's list, stripped of
U+0020 spaces, empty ones dropped, compared exactly. Every count here is
reduced to (employee, item) or (site, item) granularity before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.text import normal_form
from skillgrid.operators.matching import with_items

SITE = ("country", "factory")


def employee_items(employees: DataFrame, *keep: str, distinct: bool = False) -> DataFrame:
    """One row per (employee, item) occurrence, or per distinct item when `distinct`."""
    items = F.col("items")
    if distinct:
        items = F.array_distinct(items)
    return with_items(employees).select(*keep, F.explode(items).alias("competency"))


def competency_frequency(employees: DataFrame) -> DataFrame:
    """Per item: distinct employees listing it and total mentions."""
    per_employee = employee_items(employees, "employee_id").groupBy("employee_id", "competency").agg(
        F.count(F.lit(1)).alias("n"))
    return per_employee.groupBy("competency").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("n").cast("bigint").alias("mentions"))


def top_competencies_per_site(employees: DataFrame, k: int = 3) -> DataFrame:
    """The k items held by the most employees at each site; ties by code point."""
    held = (employee_items(employees, *SITE, "id", distinct=True)
            .groupBy(*SITE, "competency").agg(F.count(F.lit(1)).alias("employees")))
    order = Window.partitionBy(*SITE).orderBy(F.desc("employees"), F.asc("competency"))
    return (held.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(*SITE, F.col("rank").cast("int"), "competency", "employees"))


def competency_supply_demand(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per site and item: employees holding it (supply) and tasks requiring it (demand)."""
    supply = (employee_items(employees, *SITE, "id", distinct=True)
              .groupBy(*SITE, "competency").agg(F.count(F.lit(1)).alias("supply")))
    demand = tasks.groupBy(*SITE, F.col("required_competency").alias("competency")).agg(
        F.count(F.lit(1)).alias("demand"))
    both = supply.join(demand, [*SITE, "competency"], "full")
    return both.select(
        *SITE, "competency",
        F.coalesce(F.col("supply"), F.lit(0)).cast("bigint").alias("supply"),
        F.coalesce(F.col("demand"), F.lit(0)).cast("bigint").alias("demand"))


def skills_gap_by_site(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per site and item: tasks requiring it minus employees holding it, ranked within the site.

    The widest gap has need_rank 1; equal gaps share a rank.
    """
    gap = F.col("tasks") - F.col("employees")
    widest_first = Window.partitionBy(*SITE).orderBy(F.desc("gap"))
    counts = competency_supply_demand(employees, tasks).select(
        *SITE, "competency", F.col("demand").alias("tasks"), F.col("supply").alias("employees"))
    return counts.withColumn("gap", gap).withColumn("need_rank", F.rank().over(widest_first))


def competency_variants(employees: DataFrame) -> DataFrame:
    """Items written several ways that fold to the same normal form.

    The normal form trims Unicode white space and lower-cases. Spellings are
    collected per normal form, which holds only the distinct variants.
    """
    pairs = employee_items(employees, "employee_id").select("employee_id", "competency").distinct()
    folded = pairs.withColumn("normalized", normal_form(F.col("competency")))
    spellings = folded.groupBy("normalized").agg(
        F.array_sort(F.collect_set("competency")).alias("spellings"))
    people = folded.select("normalized", "employee_id").distinct().groupBy("normalized").agg(
        F.count(F.lit(1)).alias("employees"))
    return (spellings.where((F.size("spellings") >= 2) & (F.col("normalized") != F.lit("")))
            .join(people, "normalized", "inner")
            .select("normalized", "spellings", "employees"))


def approx_distinct_competencies(employees: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct items per country, from one HyperLogLog sketch per country.

    With the default 2^16 buckets the relative error is about 0.4%, and small
    sets are counted exactly, since the sketch keeps individual coupons until
    it fills.
    """
    counts = employees.groupBy("country").agg(F.count(F.lit(1)).alias("employees"))
    sketches = (employee_items(employees, "country")
                .groupBy("country").agg(F.hll_sketch_agg("competency", lg_config_k).alias("s")))
    return counts.join(sketches, "country", "left").select(
        "country", "employees",
        F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("bigint").alias("distinct_competencies"))


def approx_top_competencies(employees: DataFrame, k: int = 10) -> DataFrame:
    """The k most mentioned items, ranked by mentions then code point.

    Counts are exact: each partition pre-aggregates its mentions per item, so
    the shuffle carries at most one row per distinct item per partition, and
    the top k are taken with a bounded per-partition heap
    (TakeOrderedAndProject) instead of a full sort. The memory held is the
    item vocabulary, which is small; exact counts trivially meet any
    approximation bound.
    """
    counts = employee_items(employees).groupBy("competency").agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.desc("mentions"), F.asc("competency")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("mentions"), F.asc("competency"))).cast("int").alias("rank"),
        "competency", F.col("mentions").cast("bigint"))


def competency_suggestions(employees: DataFrame, tasks: DataFrame, k: int = 5,
                           peer_weight: float = 0.5, demand_weight: float = 0.5) -> DataFrame:
    """Competencies an employee likely needs or holds but does not list.

    Two signals per role, where a role is (position, country, factory):

    * peers: the share of the role's employees who list the item, i.e. how
      strongly the item co-occurs with the role;
    * demand: the share of the role's tasks (required_position = position at
      the site) that require the item.

    score = peer_weight * peers + demand_weight * demand. For every employee,
    the k best-scoring items of their role that they do not list are
    suggested, ties by code point. Both signals are aggregated per role and
    item before meeting the employees, and candidates are bounded by the
    role's item vocabulary, so no employee-to-employee pairs are built.
    """
    role = ("position", "country", "factory")
    emp = with_items(employees)
    size = emp.groupBy(*role).agg(F.count(F.lit(1)).alias("role_size"))
    held = (emp.select(*role, "id", F.explode(F.array_distinct("items")).alias("competency"))
            .groupBy(*role, "competency").agg(F.count(F.lit(1)).alias("holders")))
    peers = held.join(size, list(role)).select(
        *role, "competency", (F.col("holders") / F.col("role_size")).alias("peers"))
    task_role = tasks.select(F.col("required_position").alias("position"), "country", "factory",
                             F.col("required_competency").alias("competency"))
    role_tasks = task_role.groupBy(*role).agg(F.count(F.lit(1)).alias("role_tasks"))
    demand = (task_role.groupBy(*role, "competency").agg(F.count(F.lit(1)).alias("n"))
              .join(role_tasks, list(role))
              .select(*role, "competency", (F.col("n") / F.col("role_tasks")).alias("demand")))
    signals = peers.join(demand, [*role, "competency"], "full").select(
        *role, "competency",
        F.coalesce(F.col("peers"), F.lit(0.0)).alias("peers"),
        F.coalesce(F.col("demand"), F.lit(0.0)).alias("demand"))
    scored = signals.withColumn(
        "score", F.lit(peer_weight) * F.col("peers") + F.lit(demand_weight) * F.col("demand"))
    candidates = (emp.select("id", "employee_id", *role, "items").join(scored, list(role))
                  .where(~F.array_contains(F.col("items"), F.col("competency"))))
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.asc("competency"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("employee_id", F.col("rank").cast("int"), "competency",
                         F.col("score").cast("double"), F.col("peers").cast("double"),
                         F.col("demand").cast("double"))
