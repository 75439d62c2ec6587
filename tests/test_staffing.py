"""The weekly plan against a matching found person by person."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from skillgrid.operators.staffing import plan, weekly_task_plan
from skillgrid.sources.tables import read_table
from tests.conftest import data_dir


def items(competencies):
    return {i.strip(" ") for i in (competencies or "").split(",")} - {""}


def one_by_one(employees, tasks):
    """task_id of every staffed task; employees and tasks are dicts."""
    people = defaultdict(list)
    for e in employees:
        people[e["country"], e["factory"], e["position"]].append((e["employee_id"], items(e["competencies"])))
    staffed, doing = set(), defaultdict(dict)
    for t in sorted(tasks, key=lambda t: (t["deadline"], t["task_id"])):
        week = t["deadline"] - dt.timedelta(days=t["deadline"].weekday())
        here, busy = people[t["country"], t["factory"], t["required_position"]], doing[week, t["country"], t["factory"], t["required_position"]]

        def give(skill, seen):
            for person, skills in here:
                if skill in skills and person not in seen:
                    seen.add(person)
                    if person not in busy or give(busy[person], seen):
                        busy[person] = skill
                        return True
            return False

        if give(t["required_competency"], set()):
            staffed.add(t["task_id"])
    return staffed


def check(spark, employees, tasks):
    got = weekly_task_plan(employees, tasks).collect()
    employees = {r.employee_id: r.asDict() for r in employees.collect()}
    tasks = {r.task_id: r.asDict() for r in tasks.collect()}
    assert sorted(r.task_id for r in got) == sorted(tasks)
    assert {r.task_id for r in got if r.staffed} == one_by_one(employees.values(), tasks.values())
    taken = set()
    for r in got:
        t = tasks[r.task_id]
        assert r.week_start == t["deadline"] - dt.timedelta(days=t["deadline"].weekday())
        assert r.staffed == (r.employee_id is not None)
        if r.staffed:
            e = employees[r.employee_id]
            assert (e["country"], e["factory"], e["position"]) == (t["country"], t["factory"], t["required_position"])
            assert t["required_competency"] in items(e["competencies"]) and (r.week_start, r.employee_id) not in taken
            taken.add((r.week_start, r.employee_id))
    return len(taken)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    assert check(spark, *[read_table(spark, data_dir(folder), n) for n in ("employees", "tasks")]) > 0


def test_busy_site(spark):
    rng = random.Random(2)
    # Few kinds of skills and many people at one site, so that tasks compete; made up for the test.
    employees = [(f"e{i}", "A", "F", "P", ", ".join(rng.sample("abcdef", rng.randint(0, 3)))) for i in range(60)]
    tasks = [(f"t{i}", "A", "F", "P", rng.choice("aaabcdefg"), dt.date(2026, 1, 5) + dt.timedelta(days=rng.randint(0, 20))) for i in range(400)]
    e = spark.createDataFrame(employees, "employee_id string, country string, factory string, position string, competencies string")
    t = spark.createDataFrame(tasks, "task_id string, country string, factory string, required_position string, required_competency string, deadline date")
    assert check(spark, e, t) > 100
    assert weekly_task_plan(e.limit(0), t).where("staffed").count() == 0 and weekly_task_plan(e, t.limit(0)).count() == 0


def test_tasks_move_to_make_room():
    # Both early tasks could take the only holder of "b".
    given = plan(["a", "a", "b", "b", "a"], [{"a"}, {"a", "b"}], [2, 1])
    assert {s: dict(+k) for s, k in given.items() if +k} == {"a": {0: 2}, "b": {1: 1}}
