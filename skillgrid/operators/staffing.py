"""Who does which task each week, so that as many tasks as possible are staffed.

An employee can do a task at their site, for their position, whose competency
they list, and does one task a week. Tasks are served by deadline. A task is
staffed if all tasks staffed before it can still be done, by whomever.

Within a week, site and position, tasks that need the same competency are alike,
and so are employees who hold the same needed ones. A plan therefore moves
numbers of people between kinds of employees and kinds of tasks, never single
ones, and tasks beyond the number of employees who could do them don't enter
it. Tasks and employees then find each other by their number within their kind.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.text import competency_items
from skillgrid.operators.marts import EMPLOYEE_MATCH_KEYS, TASK_MATCH_KEYS

SITE_ROLE = ("country", "factory", "position")


class _Plan:
    """How many tasks of each competency go to each kind of employee."""

    def __init__(self, kinds: list[set[str]], sizes: list[int]):
        self.free = list(sizes)
        self.able = defaultdict(list)
        for kind, skills in enumerate(kinds):
            for skill in skills:
                self.able[skill].append(kind)
        self.given: dict[str, Counter] = defaultdict(Counter)

    def _way(self, skill: str) -> tuple[int, list[tuple[str, int]]] | None:
        """A free kind of employee, reached by handing over tasks of other competencies on the way."""
        came, queue = {}, [(skill, None)]
        seen = {skill}
        for wanted, through in queue:
            for kind in self.able[wanted]:
                if kind in came:
                    continue
                came[kind] = (wanted, through)
                if self.free[kind]:
                    steps, at = [], kind
                    while at is not None:
                        wanted, through = came[at]
                        steps.append((wanted, at))
                        at = through
                    return kind, steps
                for other, kinds in self.given.items():
                    if kinds[kind] and other not in seen:
                        seen.add(other)
                        queue.append((other, kind))
        return None

    def place(self, skill: str, tasks: int) -> int:
        """Staff up to `tasks` more tasks of a competency; returns how many could be."""
        placed = 0
        while placed < tasks and (way := self._way(skill)):
            end, steps = way
            # Each step's kind takes over from the next step's; a task of the next competency leaves it.
            moved = min([tasks - placed, self.free[end], *(self.given[s][k] for (s, _), (_, k) in zip(steps, steps[1:]))])
            self.free[end] -= moved
            for (wanted, kind), after in zip(steps, [*steps[1:], None]):
                self.given[wanted][kind] += moved
                if after:
                    self.given[wanted][after[1]] -= moved
            placed += moved
        return placed

    def copy(self) -> tuple:
        return list(self.free), {s: Counter(k) for s, k in self.given.items()}

    def restore(self, state: tuple) -> None:
        self.free, self.given = state[0], defaultdict(Counter, state[1])


def plan(wanted: list[str], kinds: list[set[str]], sizes: list[int]) -> dict[str, Counter]:
    """Tasks given to each kind of employee, by competency, when `wanted` lists the tasks' competencies in order.

    Tasks are placed in growing runs. Once a task can't be staffed, no later one
    of its competency can, so there are no more setbacks than competencies.
    """
    flow, left, run = _Plan(kinds, sizes), list(wanted), 1
    while left:
        before, some = flow.copy(), Counter(left[:run])
        if all(flow.place(skill, n) == n for skill, n in some.items()):
            left, run = left[run:], run * 2
            continue
        flow.restore(before)
        if run == 1:
            left = [skill for skill in left if skill != left[0]]
        run = max(1, run // 2)
    return flow.given


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            kinds = [set(k["skills"]) for k in row.kinds]
            given = plan(list(row.wanted), kinds, [k["n"] for k in row.kinds])
            used = Counter()
            for skill in sorted(given):
                first = 0
                for kind, n in sorted(given[skill].items()):
                    if n:
                        out.append((row.country, row.factory, row.position, row.week_start, skill, first, sorted(kinds[kind]), used[kind], n))
                    first += n
                    used[kind] += n
        yield pd.DataFrame(out, columns=["country", "factory", "position", "week_start", "required_competency",
                                         "first_task", "skills", "first_person", "n"])


def weekly_task_plan(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per task: task_id, week_start (the Monday before its deadline), staffed and employee_id."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    week = F.date_trunc("week", F.col("deadline")).cast("date")
    due = tasks.select("task_id", "country", "factory", F.col("required_position").alias("position"),
                       "required_competency", "deadline", week.alias("week_start"))
    kind_of_task = [*SITE_ROLE, "week_start", "required_competency"]
    numbered = due.withColumn("number", F.row_number().over(Window.partitionBy(*kind_of_task).orderBy("deadline", "task_id")) - 1)

    # Only competencies that some task of the site and position needs tell employees apart.
    needed = due.select(*SITE_ROLE, F.col("required_competency").alias("skill")).distinct()
    held = employees.select("employee_id", *SITE_ROLE, F.explode(F.array_distinct(competency_items(F.col("competencies")))).alias("skill"))
    people = held.join(needed, [*SITE_ROLE, "skill"]).groupBy("employee_id", *SITE_ROLE).agg(
        F.array_sort(F.collect_list("skill")).alias("skills"))
    kinds = people.groupBy(*SITE_ROLE, "skills").agg(F.count(F.lit(1)).alias("n"))
    able = kinds.select(*SITE_ROLE, F.explode("skills").alias("required_competency"), "n").groupBy(
        *SITE_ROLE, "required_competency").agg(F.sum("n").alias("able"))
    wanted = (numbered.join(able, [*SITE_ROLE, "required_competency"]).where(F.col("number") < F.col("able"))
              .groupBy(*SITE_ROLE, "week_start").agg(
                  F.array_sort(F.collect_list(F.struct("deadline", "task_id", "required_competency"))).alias("tasks")))
    plans = wanted.select(*SITE_ROLE, "week_start", F.col("tasks.required_competency").alias("wanted")).join(
        kinds.groupBy(*SITE_ROLE).agg(F.collect_list(F.struct("skills", "n")).alias("kinds")), list(SITE_ROLE)).mapInPandas(
        _plans, "country string, factory string, position string, week_start date, required_competency string, "
                "first_task int, skills array<string>, first_person int, n int")

    step = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("step")
    places = plans.select("*", step).select(
        *kind_of_task, "skills", (F.col("first_task") + F.col("step")).alias("number"), (F.col("first_person") + F.col("step")).alias("person"))
    in_kind = Window.partitionBy(*SITE_ROLE, "skills").orderBy("employee_id")
    given = places.join(people.withColumn("person", F.row_number().over(in_kind) - 1), [*SITE_ROLE, "skills", "person"]).select(
        *kind_of_task, "number", "employee_id")
    return numbered.join(given, [*kind_of_task, "number"], "left").select(
        "task_id", "week_start", F.col("employee_id").isNotNull().alias("staffed"), "employee_id")


def staffing_targets(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """How many of a position's employees each site should have, so that tasks per employee are as even as they can be.

    Employees are given out one at a time, each to the site with the most tasks
    per employee so far; sites with none yet come first, those with more tasks
    before others. Ties go by country, then factory. A site without tasks gets
    none, unless the position has no tasks anywhere: then all stay.

    Nobody is given out one by one here. A site's next employee is a slot, worth
    its tasks divided by the employees it has, and a position's E employees take
    its E best slots. Bounds on that worth tell which slots are surely taken and
    which can't be; at most two for each site lie between, and only those are sorted.
    """
    held = employees.groupBy(*EMPLOYEE_MATCH_KEYS).agg(F.count(F.lit(1)).alias("employees")).withColumn("tasks", F.lit(0))
    due = tasks.groupBy(*[F.col(t).alias(e) for e, t in zip(EMPLOYEE_MATCH_KEYS, TASK_MATCH_KEYS)]).agg(
        F.count(F.lit(1)).alias("tasks")).withColumn("employees", F.lit(0))
    roles = held.unionByName(due).groupBy(*SITE_ROLE).agg(
        F.sum("tasks").cast("bigint").alias("tasks"), F.sum("employees").cast("bigint").alias("employees"))
    position = Window.partitionBy("position")
    roles = (roles.withColumn("all_tasks", F.sum("tasks").over(position))
             .withColumn("to_give", F.sum("employees").over(position))
             .withColumn("sites", F.count(F.when(F.col("tasks") > 0, 1)).over(position))
             .withColumn("sure", F.expr("(tasks * greatest(to_give - sites, 0) + all_tasks - 1) div nullif(all_tasks, 0)"))
             .withColumn("most", F.expr("(tasks * to_give + all_tasks - 1) div nullif(all_tasks, 0)"))
             .withColumn("open", F.col("to_give") - F.sum("sure").over(position)))
    slots = roles.withColumn("has", F.explode_outer(F.expr("CASE WHEN most > sure THEN sequence(sure, most - 1) END")))
    # tasks / has, exactly: its whole part and 18 decimals, nine at a time.
    worth = [F.expr(e) for e in ("if(has = 0, tasks, tasks div has)", "if(has = 0, 0, tasks % has * 1000000000 div has)",
                                 "if(has = 0, 0, tasks % has * 1000000000 % has * 1000000000 div has)")]
    best_first = position.orderBy(F.col("has").isNull(), F.col("has") != 0, *[w.desc() for w in worth], "country", "factory")
    taken = F.count(F.when(F.col("has").isNotNull() & (F.col("place") <= F.col("open")), 1))
    given = slots.withColumn("place", F.row_number().over(best_first)).groupBy(*SITE_ROLE, "tasks", "employees", "all_tasks", "sure").agg(
        taken.alias("taken"))
    target = F.when(F.col("all_tasks") == 0, F.col("employees")).otherwise(F.col("sure") + F.col("taken"))
    return given.select("country", "factory", "position", "tasks", "employees", target.alias("target"))
