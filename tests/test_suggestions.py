"""Competency suggestions against a direct computation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from skillgrid.jobs import analytics
from skillgrid.sources.tables import read_table
from tests.conftest import data_dir


def _items(competencies):
    if competencies is None:
        return set()
    return {x.strip(" ") for x in competencies.split(",") if x.strip(" ") != ""}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_direct_scores(spark, folder):
    base = data_dir(folder)
    emps = [r.asDict() for r in read_table(spark, base, "employees").collect()]
    tasks = [r.asDict() for r in read_table(spark, base, "tasks").collect()]
    role_people = defaultdict(list)
    for e in emps:
        role_people[(e["position"], e["country"], e["factory"])].append(e)
    role_tasks = defaultdict(list)
    for t in tasks:
        role_tasks[(t["required_position"], t["country"], t["factory"])].append(t["required_competency"])
    want = {}
    for role, people in role_people.items():
        holders = Counter(i for p in people for i in _items(p["competencies"]))
        demand = Counter(role_tasks.get(role, []))
        n_tasks = len(role_tasks.get(role, []))
        vocab = set(holders) | set(demand)
        for p in people:
            mine = _items(p["competencies"])
            scored = sorted(((0.5 * holders[i] / len(people) + 0.5 * (demand[i] / n_tasks if n_tasks else 0.0), i)
                             for i in vocab if i not in mine), key=lambda x: (-x[0], x[1]))
            want[p["employee_id"]] = [(i, round(s, 9)) for s, i in scored[:5]]
    got = defaultdict(list)
    for r in sorted(analytics.competency_suggestions(spark, base).collect(), key=lambda r: r["rank"]):
        got[r["employee_id"]].append((r["competency"], round(r["score"], 9)))
    assert {k: v for k, v in want.items() if v} == dict(got)
