"""Reports without SQL, checked against direct Python computations."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from skillgrid.jobs import analytics, loads, marts, plans
from skillgrid.operators import marts as mart_ops
from skillgrid.schemas import EMPLOYEES, TASKS
from skillgrid.sources.tables import read_table
from tests import model
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _items(competencies):
    if competencies is None:
        return []
    return [x.strip(" ") for x in competencies.split(",") if x.strip(" ") != ""]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_tolerance(spark, folder):
    base = data_dir(folder)
    ages = defaultdict(list)
    for r in read_table(spark, base, "employees").collect():
        ages[r["country"]].append(r["age"])
    for r in _rows(analytics.approx_age_quantiles(spark, base)):
        values = sorted(ages[r["country"]])
        n = len(values)
        assert r["employees"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_competencies(spark, folder):
    base = data_dir(folder)
    items, people = defaultdict(set), Counter()
    for r in read_table(spark, base, "employees").collect():
        people[r["country"]] += 1
        items[r["country"]].update(_items(r["competencies"]))
    for r in _rows(analytics.approx_distinct_competencies(spark, base)):
        exact = len(items[r["country"]])
        assert r["employees"] == people[r["country"]]
        if exact < 100:
            assert r["distinct_competencies"] == exact
        else:
            assert abs(r["distinct_competencies"] - exact) <= 0.05 * exact


def _utc_day(ts):
    return model.utc_naive(ts).date()


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_lag_and_volume(spark, folder):
    base = data_dir(folder)
    want_lag, want_vol = {}, Counter()
    for entity, raw in (("employees", "employee_records"), ("tasks", "task_records")):
        recs = read_table(spark, base, raw).collect()
        files = {}
        for r in recs:
            files.setdefault(r["source_file"], [model.utc_naive(r["file_modified_at"]),
                                                model.utc_naive(r["received_at"]), 0])[2] += 1
            c = model.cells(r["record"])
            want_vol[(entity, _utc_day(r["received_at"]), model.raw_text(c.get("Country")),
                      model.raw_text(c.get("Factory")))] += 1
        per_day = defaultdict(list)
        for modified, received, n in files.values():
            per_day[received.date()].append((math.floor((received - modified).total_seconds()), n))
        for day, fs in per_day.items():
            lags = sorted(lag for lag, _ in fs)
            median = lags[math.ceil(len(lags) / 2) - 1]
            want_lag[(entity, day)] = (len(fs), sum(n for _, n in fs), median, lags[-1])
    got_lag = {(r["entity"], r["day"]): (r["files"], r["rows"], r["median_lag_seconds"], r["max_lag_seconds"])
               for r in _rows(loads.landing_lag_daily(spark, base))}
    assert got_lag == want_lag
    got_vol = {(r["entity"], r["day"], r["country"], r["factory"]): r["rows"]
               for r in _rows(loads.drop_volume_by_site(spark, base))}
    assert got_vol == dict(want_vol)
    shares = defaultdict(float)
    for r in _rows(loads.drop_volume_by_site(spark, base)):
        shares[(r["entity"], r["day"])] += r["share"]
    assert all(abs(s - 1.0) < 1e-9 for s in shares.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_drift(spark, folder):
    base = data_dir(folder)
    want = {}
    for spec, raw in ((EMPLOYEES, "employee_records"), (TASKS, "task_records")):
        found = defaultdict(set)
        for r in read_table(spark, base, raw).collect():
            found[r["source_file"]].update(json.loads(r["record"]).keys())
        for f, headers in found.items():
            missing = sorted(set(spec.headers) - headers)
            unknown = sorted(headers - set(spec.headers))
            if missing or unknown:
                want[(spec.name, f)] = (missing, unknown)
    got = {(r["entity"], r["source_file"]): (r["missing_headers"], r["unknown_headers"])
           for r in _rows(loads.header_drift(spark, base))}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_employees_not_in_drops(spark, folder):
    base = data_dir(folder)
    mentioned = {model.conform(r["record"], EMPLOYEES)["employee_id"]
                 for r in read_table(spark, base, "employee_records").collect()}
    want = {r["employee_id"] for r in read_table(spark, base, "employees").collect()
            if r["employee_id"] not in mentioned}
    assert {r["employee_id"] for r in _rows(loads.employees_not_in_drops(spark, base))} == want


# Characters with the Unicode White_Space property.
WHITE_SPACE = "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _fold(text):
    return re.sub(f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "", text).lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_competency_variants(spark, folder):
    base = data_dir(folder)
    spellings, people = defaultdict(set), defaultdict(set)
    for r in read_table(spark, base, "employees").collect():
        for item in _items(r["competencies"]):
            spellings[_fold(item)].add(item)
            people[_fold(item)].add(r["employee_id"])
    want = {k: (sorted(v), len(people[k])) for k, v in spellings.items() if k != "" and len(v) >= 2}
    got = {r["normalized"]: (r["spellings"], r["employees"]) for r in _rows(analytics.competency_variants(spark, base))}
    assert got == want


def test_check_inputs_present(spark):
    base = data_dir("sf0.01")
    row = loads.check_inputs_present(spark, base).collect()[0]
    assert row["employee_rows"] == read_table(spark, base, "employee_records").count()
    assert row["task_rows"] == read_table(spark, base, "task_records").count()
    assert row["status"] == "READY"


def _pairs(employees, tasks):
    by_key = defaultdict(list)
    for t in tasks:
        by_key[(t["required_position"], t["country"], t["factory"])].append(t["task_id"])
    out = set()
    for e in employees:
        matches = by_key.get((e["position"], e["country"], e["factory"]), [None])
        out.update((e["employee_id"], t) for t in matches)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_matrix_delta_against_direct_pairs(spark, folder):
    base = data_dir(folder)
    before = _pairs(_rows(read_table(spark, base, "employees")), _rows(read_table(spark, base, "tasks")))
    after = _pairs(_rows(loads.loaded_employees(spark, base)), _rows(loads.loaded_tasks(spark, base)))
    want = {(e, t, "ADDED") for e, t in after - before} | {(e, t, "REMOVED") for e, t in before - after}
    got = {(r["employee_id"], r["task_id"], r["change"]) for r in _rows(plans.matrix_delta(spark, base))}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_matrix_against_direct_pairs(spark, folder):
    base = data_dir(folder)
    employees, tasks = _rows(read_table(spark, base, "employees")), _rows(read_table(spark, base, "tasks"))
    rows = _rows(marts.employee_skills_matrix(spark, base))
    assert len(rows) == len(_pairs(employees, tasks))
    assert {(r["employee_id"], r["task_id"]) for r in rows} == _pairs(employees, tasks)
    by_employee, by_task = {e["employee_id"]: e for e in employees}, {t["task_id"]: t for t in tasks}
    for r in rows:
        e, t = by_employee[r["employee_id"]], by_task.get(r["task_id"], {})
        assert (r["employee_internal_id"], r["employee_position"], r["employee_all_competencies"]) == (
            e["id"], e["position"], e["competencies"])
        assert (r["task_internal_id"], r["task_name"], r["deadline"]) == (t.get("id"), t.get("task_name"), t.get("deadline"))
        assert r["position_match"] == bool(t)


def test_a_dominant_match_key_is_made_in_parts(spark, monkeypatch):
    base = data_dir("sf0.01")
    employees, tasks = read_table(spark, base, "employees"), read_table(spark, base, "tasks")
    one_site = {"country": F.lit("c"), "factory": F.lit("f")}
    employees = employees.limit(60).withColumns(one_site | {"position": F.lit("p")}).cache()
    tasks = tasks.limit(90).withColumns(one_site | {"required_position": F.lit("p")}).cache()
    monkeypatch.setattr(mart_ops, "PAIRS_PER_PART", 100)
    pairs = mart_ops.matched_pairs(employees, tasks).select("e.employee_id", "t.task_id", "t.part").collect()
    assert len(pairs) == len({(r.employee_id, r.task_id) for r in pairs}) == 60 * 90
    assert len({r.part for r in pairs}) > 30


def test_resent_files_with_repeated_rows(spark):
    from skillgrid.operators.drops import resent_files
    # Files made up for the test: rows of (sheet_row, record), some of them twice.
    files = {"a": [(2, "x"), (2, "x"), (3, "y")], "b": [(3, "y"), (2, "x"), (2, "x")], "c": [(2, "x"), (3, "y"), (3, "y")],
             "d": [(2, "x"), (3, "y")], "e": [(2, "z"), (2, "z")], "f": [(3, "z"), (3, "z")], "g": [(2, "x"), (2, "x"), (3, "y")]}
    rows = [(f, dt.datetime(2026, 1, 1, hour), *row) for hour, (f, rows) in enumerate(files.items()) for row in rows]
    found = resent_files(spark.createDataFrame(rows, "source_file string, received_at timestamp, sheet_row int, record string"), "x")
    assert {tuple(r) for r in found.collect()} == {("x", "b", "a", 1), ("x", "g", "a", 2)}
