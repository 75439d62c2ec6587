"""Conforming, checking and loading drops, against the sequential model."""

from __future__ import annotations

from collections import Counter

import pytest

from skillgrid.jobs import loads
from skillgrid.operators.drops import blocks_of_save_times
from skillgrid.schemas import EMPLOYEES, TASKS
from skillgrid.sources.tables import read_table
from tests import model
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
ENTITIES = [(EMPLOYEES, "employees", "employee_records"), (TASKS, "tasks", "task_records")]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def inputs(spark):
    cache = {}

    def get(folder, table):
        if (folder, table) not in cache:
            cache[(folder, table)] = _rows(read_table(spark, data_dir(folder), table))
        return cache[(folder, table)]
    return get


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("spec,stored,raw", ENTITIES)
def test_conform_matches_model(spark, inputs, folder, spec, stored, raw):
    job = loads.conform_employee_records if spec is EMPLOYEES else loads.conform_task_records
    got = Counter(tuple(r.values()) for r in _rows(job(spark, data_dir(folder))))
    want = Counter()
    for r in inputs(folder, raw):
        values = model.conform(r["record"], spec)
        want[(r["source_file"], r["sheet_row"], *[values[c] for c in spec.columns])] += 1
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("spec,stored,raw", ENTITIES)
def test_checks_match_model(spark, inputs, folder, spec, stored, raw):
    job = loads.check_employee_records if spec is EMPLOYEES else loads.check_task_records
    got = Counter(tuple(r.values()) for r in _rows(job(spark, data_dir(folder))))
    want = Counter()
    for r in inputs(folder, raw):
        for column, rule in model.violations(r["record"], spec):
            want[(r["source_file"], r["sheet_row"], column, rule)] += 1
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("spec,stored,raw", ENTITIES)
def test_load_matches_sequential_model(spark, inputs, folder, spec, stored, raw):
    job = loads.loaded_employees if spec is EMPLOYEES else loads.loaded_tasks
    got = {r[spec.key]: r for r in _rows(job(spark, data_dir(folder)))}
    start = inputs(folder, stored)
    table, _ = model.sequential_load(start, inputs(folder, raw), spec)
    assert set(got) == set(table)
    max_id = max((r["id"] for r in start), default=0)
    new_ranks = {}
    for key, want in table.items():
        row = got[key]
        for c in spec.stored_columns:
            if c == "id" and isinstance(want["id"], tuple):
                assert row["id"] > max_id
                new_ranks[key] = want["id"][1]
            else:
                assert row[c] == want[c], (key, c, row[c], want[c])
    ids = [got[k]["id"] for k in sorted(new_ranks, key=new_ranks.get)]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_report_matches_model(spark, inputs, folder):
    got = {(r["entity"], r["source_file"]): r for r in _rows(loads.load_report(spark, data_dir(folder)))}
    for spec, _, raw in ENTITIES:
        for received, name, rows in model.files_in_order(inputs(folder, raw)):
            n_bad = sum(len(model.violations(r["record"], spec)) for r in rows)
            r = got[(spec.name, name)]
            assert r["rows_received"] == len(rows)
            assert r["violations"] == n_bad
            assert r["status"] == ("SUCCESS" if n_bad == 0 else "REJECTED")
            assert r["rows_processed"] == (len(rows) if n_bad == 0 else 0)


def _changed(spec, before, after):
    return [c for c in spec.value_columns if before[c] != after[c]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_counts_match_model(spark, inputs, folder):
    got = {(r["entity"], r["source_file"]): (r["inserted"], r["updated"], r["unchanged"])
           for r in _rows(loads.drop_change_counts(spark, data_dir(folder)))}
    want = {}
    for spec, stored, raw in ENTITIES:
        _, log = model.sequential_load(inputs(folder, stored), inputs(folder, raw), spec)
        for name, _, _, before, after in log:
            ins, upd, same = want.get((spec.name, name), (0, 0, 0))
            if before is None:
                ins += 1
            elif _changed(spec, before, after):
                upd += 1
            else:
                same += 1
            want[(spec.name, name)] = (ins, upd, same)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_columns_match_model(spark, inputs, folder):
    got = {(r["entity"], r["column_name"]): (r["changes"], r["keys_changed"])
           for r in _rows(loads.changed_columns(spark, data_dir(folder)))}
    want = {}
    for spec, stored, raw in ENTITIES:
        _, log = model.sequential_load(inputs(folder, stored), inputs(folder, raw), spec)
        changes = {c: 0 for c in spec.value_columns}
        keys = {c: set() for c in spec.value_columns}
        for _, _, key, before, after in log:
            if before is None:
                continue
            for c in _changed(spec, before, after):
                changes[c] += 1
                keys[c].add(key)
        for c in spec.value_columns:
            want[(spec.name, c)] = (changes[c], len(keys[c]))
    assert got == want


def _model_history(start, log, spec):
    versions = {}
    for row in start:
        versions[row[spec.key]] = [({c: row[c] for c in spec.value_columns}, row["created_at"])]
    for _, received, key, before, after in log:
        values = {c: after[c] for c in spec.value_columns}
        if before is None:
            versions[key] = [(values, received)]
        elif _changed(spec, before, after):
            versions[key].append((values, received))
    return versions


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_matches_model(spark, inputs, folder):
    spec = EMPLOYEES
    start = inputs(folder, "employees")
    _, log = model.sequential_load(start, inputs(folder, "employee_records"), spec)
    versions = _model_history(start, log, spec)
    want = set()
    for key, vs in versions.items():
        for i, (values, since) in enumerate(vs):
            until = vs[i + 1][1] if i + 1 < len(vs) else None
            want.add((key, i + 1, *[values[c] for c in spec.value_columns], since, until, until is None))
    got = set(tuple(r.values()) for r in _rows(loads.employee_history(spark, data_dir(folder))))
    assert got == want, (sorted(got - want, key=repr)[:3], sorted(want - got, key=repr)[:3])


@pytest.mark.parametrize("folder", FOLDERS)
def test_transfers_match_model(spark, inputs, folder):
    spec = EMPLOYEES
    start = inputs(folder, "employees")
    _, log = model.sequential_load(start, inputs(folder, "employee_records"), spec)
    want = set()
    for key, vs in _model_history(start, log, spec).items():
        for i in range(1, len(vs)):
            a, b = vs[i - 1][0], vs[i][0]
            if (a["country"], a["factory"], a["position"]) != (b["country"], b["factory"], b["position"]):
                want.add((key, i + 1, vs[i][1], a["country"], a["factory"], a["position"],
                          b["country"], b["factory"], b["position"]))
    got = set(tuple(r.values()) for r in _rows(loads.employee_transfers(spark, data_dir(folder))))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_deadline_shifts_match_model(spark, inputs, folder):
    spec = TASKS
    _, log = model.sequential_load(inputs(folder, "tasks"), inputs(folder, "task_records"), spec)
    state = {}
    for _, _, key, before, after in log:
        if before is None or before["deadline"] == after["deadline"]:
            continue
        shifts, first, _ = state.get(key, (0, before["deadline"], None))
        state[key] = (shifts + 1, first, after["deadline"])
    final = {}
    for _, _, key, _, after in log:
        final[key] = after["deadline"]
    want = {(k, s, f, final[k], (final[k] - f).days) for k, (s, f, _) in state.items()}
    got = set(tuple(r.values()) for r in _rows(loads.deadline_shifts(spark, data_dir(folder))))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_ids_follow_first_appearance(spark, inputs, folder):
    start = inputs(folder, "employees")
    _, log = model.sequential_load(start, inputs(folder, "employee_records"), EMPLOYEES)
    first = {}
    for name, received, key, before, _ in log:
        if before is None:
            first[key] = (received, name)
    got = _rows(loads.new_employee_ids(spark, data_dir(folder)))
    assert {r["employee_id"] for r in got} == set(first)
    max_id = max((r["id"] for r in start), default=0)
    assert all(r["id"] > max_id for r in got)
    assert len({r["id"] for r in got}) == len(got)
    for r in got:
        assert first[r["employee_id"]][1] == r["first_file"]
    by_order = sorted(got, key=lambda r: (first[r["employee_id"]], r["first_row"]))
    assert [r["id"] for r in by_order] == sorted(r["id"] for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_records_match_model(spark, inputs, folder):
    recs = inputs(folder, "employee_records")
    want = {}
    for r in sorted(recs, key=lambda r: (model.utc_naive(r["received_at"]), r["source_file"], r["sheet_row"])):
        key = model.conform(r["record"], EMPLOYEES)["employee_id"]
        if key is None:
            continue
        seen = want.get(key, (None, 0))[1]
        want[key] = ((r["source_file"], r["sheet_row"], r["record"]), seen + 1)
    got = {r["employee_id"]: ((r["source_file"], r["sheet_row"], r["record"]), r["rows_seen"])
           for r in _rows(loads.latest_employee_records(spark, data_dir(folder)))}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_repeats_and_late_files_match_brute_force(spark, inputs, folder):
    for entity, raw in (("employees", "employee_records"), ("tasks", "task_records")):
        recs = inputs(folder, raw)
        content, meta = {}, {}
        for r in recs:
            content.setdefault(r["source_file"], {})[r["sheet_row"]] = r["record"]
            meta[r["source_file"]] = (model.utc_naive(r["file_modified_at"]), model.utc_naive(r["received_at"]))
        order = sorted(content, key=lambda f: (meta[f][1], f))
        want_resent = {}
        for i, f in enumerate(order):
            earlier = [g for g in order[:i] if content[g] == content[f]]
            if earlier:
                want_resent[f] = (earlier[0], len(earlier))
        got = {r["source_file"]: (r["original_file"], r["copies"])
               for r in _rows(loads.resent_files(spark, data_dir(folder))) if r["entity"] == entity}
        assert got == want_resent
        want_late = {}
        for f in content:
            n = sum(1 for g in content if meta[g][1] < meta[f][1] and meta[g][0] > meta[f][0])
            if n:
                want_late[f] = n
        got_late = {r["source_file"]: r["overtaken"]
                    for r in _rows(loads.late_files(spark, data_dir(folder))) if r["entity"] == entity}
        assert got_late == want_late


def test_replaying_an_accepted_file_changes_nothing(spark):
    """A drop sent twice under another name leaves the loaded table unchanged."""
    base = data_dir("sf0.01")
    recs = read_table(spark, base, "employee_records")
    stored = read_table(spark, base, "employees")
    from pyspark.sql import functions as F

    from skillgrid.operators.upsert import apply_drops
    once = apply_drops(stored, recs, EMPLOYEES)
    again = recs.unionByName(recs.withColumn("source_file", F.concat(F.col("source_file"), F.lit(".again")))
                             .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 365 DAYS")))
    twice = apply_drops(stored, again, EMPLOYEES)
    cols = [c for c in EMPLOYEES.stored_columns if c != "id"]
    assert Counter(tuple(r) for r in once.select(*cols).collect()) == Counter(
        tuple(r) for r in twice.select(*cols).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejection_reasons_match_model(spark, inputs, folder):
    got = Counter()
    for r in _rows(loads.drop_rejection_reasons(spark, data_dir(folder))):
        got[(r["entity"], r["source_file"], r["column"], r["rule"])] += r["violations"]
    want = Counter()
    for spec, _, raw in ENTITIES:
        for r in inputs(folder, raw):
            for column, rule in model.violations(r["record"], spec):
                want[(spec.name, r["source_file"], column, rule)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_model(spark, inputs, folder):
    got = {(r["entity"], r["source_file"], r["sheet_row"]): (r["record"], r["rules"])
           for r in _rows(loads.quarantine_bad_rows(spark, data_dir(folder)))}
    want = {}
    for spec, _, raw in ENTITIES:
        for r in inputs(folder, raw):
            found = model.violations(r["record"], spec)
            if found:
                want[(spec.name, r["source_file"], r["sheet_row"])] = (
                    r["record"], sorted(f"{c}:{rule}" for c, rule in found))
    assert got == want


def test_late_files_keep_only_blocks_that_are_asked_for(spark):
    saved = spark.createDataFrame([(f"f{v}", v, 100 - v) for v in range(16)], "source_file string, v bigint, arrival bigint")
    rows = blocks_of_save_times(saved, 4).collect()
    assert {r.block % 2 for r in rows} == {1}
    # Each file has one row per level: as a member for a one bit, as a query for a zero bit.
    assert len(rows) == 16 * 5
