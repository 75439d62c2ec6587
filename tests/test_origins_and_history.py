"""Origins of values, the matrix over time and staffing targets against plain one-by-one models."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from skillgrid.jobs import plans, recovery
from skillgrid.locations import output_root
from skillgrid.operators.marts import matrix_history
from skillgrid.operators.staffing import staffing_targets
from skillgrid.plans.publish import read_published
from skillgrid.schemas import EMPLOYEES, TASKS
from tests.conftest import data_dir
from tests.model import conform, files_in_order, sequential_load, utc_naive, violations
from tests.test_recovery import inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_origins(spark, folder):
    base = data_dir(folder)
    got = [tuple(r) for r in recovery.value_origins(spark, base).collect()]
    want = {}
    for spec, stored, records in inputs(spark, base):
        table = {r[spec.key]: {c: r[c] for c in spec.value_columns} for r in stored}
        for _, file, rows in files_in_order(records):
            if any(violations(r["record"], spec) for r in rows):
                continue
            last = {conform(r["record"], spec)[spec.key]: r for r in rows}
            for key, r in last.items():
                values = conform(r["record"], spec)
                for c in spec.value_columns:
                    if key not in table or table[key][c] != values[c]:
                        want[spec.name, key, c] = (file, r["sheet_row"])
                table[key] = {c: values[c] for c in spec.value_columns}
    assert len(got) == len(want) > 0 and {t[:3]: t[3:] for t in got} == want


def matched_over_time(spark, base):
    """Periods of every pair, by looking at all pairs after each moment at which files arrived."""
    moves, labels = defaultdict(list), {}
    for spec, stored, records in inputs(spark, base):
        place = ("position" if spec is EMPLOYEES else "required_position", "country", "factory")
        labels[spec.name] = {r[spec.key]: tuple(r[c] for c in place) for r in stored}
        for _, received, key, _, after in sequential_load(stored, records, spec)[1]:
            moves[received].append((spec.name, key, tuple(after[c] for c in place)))

    def pairs():
        at = defaultdict(list)
        for task, place in labels[TASKS.name].items():
            at[place].append(task)
        return {(e, t) for e, place in labels[EMPLOYEES.name].items() for t in at[place]}

    since, periods = dict.fromkeys(pairs()), []
    for moment in sorted(moves):
        for name, key, place in moves[moment]:
            labels[name][key] = place
        now = pairs()
        periods += [(*pair, since.pop(pair), moment) for pair in set(since) - now]
        since |= {pair: moment for pair in now - set(since)}
    return Counter(periods + [(*pair, start, None) for pair, start in since.items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matrix_history(spark, folder):
    base = data_dir(folder)
    got = Counter((r[0], r[1], *(t and utc_naive(t) for t in r[2:])) for r in plans.matrix_history(spark, base).collect())
    assert got == matched_over_time(spark, base) and any(end for *_, end in got)


def test_a_pair_that_moves_together_stays_matched(spark):
    def periods(key, position, rows):
        df = spark.createDataFrame(rows, "k string, p string, f string, t string")
        return df.selectExpr(f"k AS {key}", f"p AS {position}", "'x' AS country", "'y' AS factory",
                             "timestamp(f) AS valid_from", "timestamp(t) AS valid_to")

    a, b, c, d = (f"2030-01-0{day} 00:00:00" for day in range(1, 5))
    e = periods("employee_id", "position", [("e", "p", None, a), ("e", "q", a, b), ("e", "r", b, d), ("e", "p", d, None)])
    t = periods("task_id", "required_position", [("t", "p", None, a), ("t", "q", a, b), ("t", "r", b, c), ("t", "p", c, None)])
    got = sorted((tuple(map(str, r[2:])) for r in matrix_history(e, t).collect()))
    assert got == [(d, "None"), ("None", c)]


def given_one_by_one(employees, tasks):
    held, due = Counter(employees), Counter(tasks)
    target = {role: 0 for role in {*held, *due}}
    for position in {role[0] for role in target}:
        sites = [role for role in due if role[0] == position]
        if not sites:
            target |= {role: n for role, n in held.items() if role[0] == position}
            continue
        for _ in range(sum(n for role, n in held.items() if role[0] == position)):
            best = min(sites, key=lambda r: (target[r] > 0, -Fraction(due[r], target[r] or 1), r[1:]))
            target[best] += 1
    return {(*role[1:], role[0]): (due[role], held[role], n) for role, n in target.items()}


def test_staffing_targets(spark):
    rng = random.Random(9)
    role = lambda p, sites: (p, f"c{rng.randrange(3)}", f"f{int(sites * rng.random() ** 3)}")
    employees = [role(p, s) for p, n, s in (("a", 900, 9), ("b", 7, 20), ("c", 60, 2), ("only staff", 5, 3)) for _ in range(n)]
    tasks = [role(p, s) for p, n, s in (("a", 400, 12), ("b", 300, 20), ("c", 2000, 5), ("no staff", 5, 3)) for _ in range(n)]
    e = spark.createDataFrame(employees, "position string, country string, factory string")
    t = spark.createDataFrame(tasks, "required_position string, country string, factory string")
    assert {tuple(r[:3]): tuple(r[3:]) for r in staffing_targets(e, t).collect()} == given_one_by_one(employees, tasks)
    assert staffing_targets(e.limit(0), t.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staffing_targets_over_repaired_labels(spark, folder):
    base = data_dir(folder)
    got = recovery.staffing_targets(spark, base)
    recovery.repair_match_labels(spark, base)
    sides = [[tuple(r) for r in read_published(spark, output_root(spark), name).select(position, "country", "factory").collect()]
             for name, position in (("employees", "position"), ("tasks", "required_position"))]
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == given_one_by_one(*sides)
