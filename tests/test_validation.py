"""Conforming and checking small hand-built sheet rows, odd cells included.

All records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from skillgrid.operators.records import checked_rows, conform, violations
from skillgrid.operators.upsert import apply_drops
from skillgrid.schemas import EMPLOYEES, ENTITIES, STORED_SCHEMAS, TASKS

RAW = "source_file string, file_modified_at timestamp, received_at timestamp, sheet_row int, record string"
T1 = dt.datetime(2026, 8, 1, 10, 0)

GOOD = {"Country": "RU", "Factory": "North", "Department": "D", "Team": "T", "Employee_Full_Name": "N",
        "Employee_ID": "E1", "Position": "Welder", "Age": 30, "Gender": "F", "Competencies": None,
        "Vacation_Date": "2026-08-25 00:00:00"}


def employee(**changes):
    row = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            row.pop(k)
        else:
            row[k] = v
    return json.dumps(row, ensure_ascii=False)


def frame(spark, records, name="f1.xlsx", at=T1):
    return spark.createDataFrame([(name, at, at, i + 2, r) for i, r in enumerate(records)], RAW)


def rules(spark, records):
    got = {}
    for r in violations(frame(spark, records), EMPLOYEES).collect():
        got.setdefault(r["sheet_row"] - 2, set()).add((r["column"], r["rule"]))
    return got


def test_age_cells(spark):
    records = [employee(Age=18), employee(Age=70), employee(Age=17), employee(Age=71),
               employee(Age="30.0"), employee(Age="30.5"), employee(Age=37.0), employee(Age="abc"),
               employee(Age="N/A"), employee(Age=None)]
    got = rules(spark, records)
    assert got == {2: {("age", "range")}, 3: {("age", "range")}, 7: {("age", "type")},
                   8: {("age", "required")}, 9: {("age", "required")}}
    ages = [r["age"] for r in conform(frame(spark, records), EMPLOYEES).orderBy("sheet_row").collect()]
    assert ages == [18, 70, 17, 71, 30, 31, 37, None, None, None]


def test_text_limits_count_characters_and_cut_trailing_spaces(spark):
    records = [employee(Gender="Ж" * 20), employee(Gender="Ж" * 21), employee(Gender="Ж" * 20 + "  "),
               employee(Employee_Full_Name="x" * 199 + " y"), employee(Team=" "), employee(Team="-")]
    got = rules(spark, records)
    assert got == {1: {("gender", "length")}, 3: {("employee_full_name", "length")}}
    rows = conform(frame(spark, records), EMPLOYEES).orderBy("sheet_row").collect()
    assert rows[2]["gender"] == "Ж" * 20
    assert rows[4]["team"] == " " and rows[5]["team"] == "-"


def test_headers_match_exactly(spark):
    missing = employee(Team=...)
    lower = json.dumps({("team" if k == "Team" else k): v for k, v in GOOD.items()})
    extra = json.dumps({**GOOD, "Comment": "x", "Unnamed: 11": None})
    no_list = employee(Competencies=...)
    got = rules(spark, [missing, lower, extra, no_list])
    assert got == {0: {("team", "required")}, 1: {("team", "required")}}


def test_missing_markers_and_dates(spark):
    records = [employee(Vacation_Date=None), employee(Vacation_Date="NaT"), employee(Vacation_Date=""),
               employee(Vacation_Date="2026-08-25"), employee(Vacation_Date="14.03.2026"),
               employee(Vacation_Date="2026"), employee(Vacation_Date="2026-13-01"),
               employee(Department="null"), employee(Department="None")]
    got = rules(spark, records)
    assert got == {4: {("planned_vacation_date", "type")}, 5: {("planned_vacation_date", "type")},
                   6: {("planned_vacation_date", "type")}, 7: {("department", "required")},
                   8: {("department", "required")}}
    dates = [r["planned_vacation_date"] for r in conform(frame(spark, records), EMPLOYEES).orderBy("sheet_row").collect()]
    assert dates[:4] == [None, None, None, dt.date(2026, 8, 25)]


def test_task_deadlines_and_list_competency(spark):
    base = {"Task_ID": "T1", "Task_Name": "n", "Department": "D", "Team": "T", "Factory": "F",
            "Country": "C", "Required_Competency": "A, B", "Required_Position": "P"}
    records = [json.dumps({**base, "Deadline": d}) for d in
               ("2025-12-01 00:00:00", "2025", "2025-12-01 junk", "01.12.2025", "ASAP", "", None)]
    found = {}
    for r in violations(frame(spark, records), TASKS).collect():
        found.setdefault(r["sheet_row"] - 2, set()).add((r["column"], r["rule"]))
    assert found == {1: {("deadline", "type")}, 2: {("deadline", "type")}, 3: {("deadline", "type")},
                     4: {("deadline", "type")}, 5: {("deadline", "required")}, 6: {("deadline", "required")}}
    first = conform(frame(spark, records), TASKS).orderBy("sheet_row").first()
    assert first["deadline"] == dt.date(2025, 12, 1) and first["required_competency"] == "A, B"


def test_superseded_bad_row_still_rejects_its_file(spark):
    stored = spark.createDataFrame([], STORED_SCHEMAS["employees"])
    batch1 = frame(spark, [employee(Employee_ID="E1", Age=30), employee(Employee_ID="E2", Age=40),
                           employee(Employee_ID="E1", Age=31)], name="b1", at=T1)
    batch3 = frame(spark, [employee(Employee_ID="E4", Age=17), employee(Employee_ID="E4", Age=25)],
                   name="b3", at=T1 + dt.timedelta(days=2))
    out = apply_drops(stored, batch1.unionByName(batch3), EMPLOYEES).collect()
    got = {r["employee_id"]: (r["age"], r["created_at"]) for r in out}
    assert got == {"E1": (31, T1), "E2": (40, T1)}
    ids = {r["employee_id"]: r["id"] for r in out}
    assert 0 < ids["E1"] < ids["E2"]


def test_checked_rows_look_each_cell_up_once(spark):
    records = spark.createDataFrame([], "source_file string, sheet_row int, received_at timestamp, record string")
    for spec in ENTITIES.values():
        plan = checked_rows(records, spec)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("element_at(") == 2 * len(spec.fields), spec.name  # once to see whether it is missing


def test_a_load_reads_the_drop_rows_once_after_the_files_are_judged(spark):
    stored = spark.createDataFrame([], STORED_SCHEMAS["employees"])
    loaded = apply_drops(stored, frame(spark, [employee(Employee_ID="E1")]), EMPLOYEES)
    leaves = loaded._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").splitlines()
    assert sum("record#" in leaf for leaf in leaves) == 1


def test_rows_that_come_twice_or_without_a_file_name(spark):
    stored = spark.createDataFrame([], STORED_SCHEMAS["employees"])
    named = frame(spark, [employee(Employee_ID="E1", Age=30), employee(Employee_ID="E2", Age=40)], name="b1", at=T1)
    nameless = frame(spark, [employee(Employee_ID="E3", Age=50)], name=None, at=T1)
    out = apply_drops(stored, named.unionByName(named).unionByName(nameless), EMPLOYEES).collect()
    assert sorted((r["employee_id"], r["age"]) for r in out) == [("E1", 30), ("E2", 40)]
