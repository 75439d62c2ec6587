"""Recovered values and repaired labels against plain one-by-one models."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from skillgrid.jobs import recovery
from skillgrid.locations import output_root
from skillgrid.plans.publish import read_published
from skillgrid.schemas import EMPLOYEES, TASKS
from skillgrid.sources.tables import read_table
from tests.conftest import data_dir
from tests.model import conform, sequential_load, utc_naive, violations

FOLDERS = ["sf0.01", "odd"]


def rows(spark, base, name):
    return [r.asDict() for r in read_table(spark, base, name).collect()]


def inputs(spark, base):
    for spec in (EMPLOYEES, TASKS):
        yield spec, rows(spark, base, spec.name), rows(spark, base, f"{spec.name[:-1]}_records")


def stored_values(spark, spec):
    table = read_published(spark, output_root(spark), spec.name).collect()
    return {r[spec.key]: tuple(r[c] for c in spec.value_columns) for r in table}


@pytest.mark.parametrize("folder", FOLDERS)
def test_salvage(spark, folder):
    base = data_dir(folder)
    got = {tuple(r) for r in recovery.salvage_rejected_files(spark, base).collect()}
    want = set()
    for spec, stored, records in inputs(spark, base):
        gated, _ = sequential_load(stored, records, spec)
        gated = {k: tuple(r[c] for c in spec.value_columns) for k, r in gated.items()}
        good = sorted((utc_naive(r["received_at"]), r["source_file"], r["sheet_row"], r["record"])
                      for r in records if not violations(r["record"], spec))
        salvaged, source = {r[spec.key]: tuple(r[c] for c in spec.value_columns) for r in stored}, {}
        for _, file, row, record in good:
            values = conform(record, spec)
            salvaged[values[spec.key]] = tuple(values[c] for c in spec.value_columns)
            source[values[spec.key]] = (file, row)
        want |= {(spec.name, k, "UPDATED" if k in gated else "INSERTED", *source[k])
                 for k, v in salvaged.items() if gated.get(k) != v}
        assert stored_values(spark, spec) == salvaged
    assert got == want and {change for _, _, change, *_ in want} == {"INSERTED", "UPDATED"}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_restore(spark, folder):
    base = data_dir(folder)
    got = {tuple(r) for r in recovery.restore_overwritten_values(spark, base).collect()}
    want = set()
    for spec, stored, records in inputs(spark, base):
        broken = {r["source_file"] for r in records if violations(r["record"], spec)}
        restored, held = {r[spec.key]: tuple(r[c] for c in spec.value_columns) for r in stored}, defaultdict(list)
        for r in records:
            if r["source_file"] not in broken:
                values = conform(r["record"], spec)
                held[values[spec.key]].append((r, tuple(values[c] for c in spec.value_columns)))
        for key, all_rows in held.items():
            arrived = max(all_rows, key=lambda x: (x[0]["received_at"], x[0]["source_file"], x[0]["sheet_row"]))
            saved = max(all_rows, key=lambda x: (x[0]["file_modified_at"], x[0]["received_at"], x[0]["source_file"], x[0]["sheet_row"]))
            restored[key] = saved[1]
            if arrived[1] != saved[1]:
                want.add((spec.name, key, arrived[0]["source_file"], saved[0]["source_file"]))
        assert stored_values(spark, spec) == restored
    assert got == want and (want or folder == "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair(spark, folder):
    base = data_dir(folder)
    got = [tuple(r) for r in recovery.repair_match_labels(spark, base).collect()]
    employees, tasks = rows(spark, base, "employees"), rows(spark, base, "tasks")
    best = {}
    for kind, column in (("country", "country"), ("factory", "factory"), ("position", "required_position")):
        counts = Counter([e[kind] for e in employees] + [t[column] for t in tasks])
        for label, n in counts.items():
            best[kind, label] = min((-m, other) for other, m in counts.items() if other.strip().lower() == label.strip().lower())[1]
    e_labels = lambda e: (e["country"], e["factory"], e["position"])
    t_labels = lambda t: (t["country"], t["factory"], t["required_position"])
    fix = lambda labels: tuple(best[k, v] for k, v in zip(("country", "factory", "position"), labels))
    by_label = defaultdict(list)
    for t in tasks:
        by_label[fix(t_labels(t))].append(t)
    want = {(e["employee_id"], t["task_id"], *fix(e_labels(e))) for e in employees for t in by_label[fix(e_labels(e))]
            if e_labels(e) != t_labels(t)}
    assert len(got) == len(set(got)) and set(got) == want != set()
    root = output_root(spark)
    assert Counter(e_labels(r) for r in read_published(spark, root, "employees").collect()) == Counter(fix(e_labels(e)) for e in employees)
    assert Counter(t_labels(r) for r in read_published(spark, root, "tasks").collect()) == Counter(fix(t_labels(t)) for t in tasks)
