"""The marts on small hand-made rows, including the odd cases."""

from __future__ import annotations

import datetime as dt

from skillgrid.operators import marts

EMPLOYEE_SCHEMA = ("id bigint, country string, factory string, department string, team string, "
                   "employee_full_name string, employee_id string, position string, age int, gender string, "
                   "competencies string, planned_vacation_date date, created_at timestamp_ntz, "
                   "updated_at timestamp_ntz")
TASK_SCHEMA = ("id bigint, task_id string, task_name string, department string, team string, factory string, "
               "country string, required_competency string, required_position string, deadline date, "
               "created_at timestamp_ntz")

T0 = dt.datetime(2025, 1, 1)


def employees(spark):
    rows = [
        (1, "RU", "North", "D", "T", "A", "E1", "Welder", 30, "F", "Welding, Safety,CAD", None, T0, T0),
        (2, "RU", "South", "D", "T", "B", "E2", "Welder", 30, "F", None, None, T0, T0),
        (3, "KZ", "North", "D", "T", "C", "E3", "Engineer", 30, "F", "", None, T0, T0),
        (4, "RU", "North", "D", "T", "D", "E4", "welder", 30, "F", " ", None, T0, T0),
        (5, "KZ", "North", "D", "T", "E", "E5", "Welder", 30, "F", "SQL,,SQL,", None, T0, T0),
        (6, "RU", "North", "D", "T", "F", "E6", "Engineer", 30, "F", "Python,Анализ,excel", None, T0, T0),
        (7, "RU", "North", "D", "T", "G", "E7", "Engineer", 30, "F", "Excel,excel,\tTab ", None, T0, T0),
    ]
    return spark.createDataFrame(rows, EMPLOYEE_SCHEMA)


def tasks(spark):
    rows = [
        (1, "TK1", "n", "D", "T", "North", "RU", "Welding", "Welder", dt.date(2026, 1, 1),
         dt.datetime(2025, 11, 29, 22, 30)),
        (2, "TK2", "n", "D", "T", "North", "RU", "Painting", "Welder", dt.date(2026, 1, 1),
         dt.datetime(2012, 1, 15, 12, 0)),
        (3, "TK3", "n", "D", "T", "North", "KZ", "CAD", "Engineer", dt.date(2026, 1, 1),
         dt.datetime(1998, 7, 1, 0, 0)),
        (4, "TK4", "n", "D", "T", "West", "BY", "Driving", "Driver", dt.date(2026, 1, 1),
         dt.datetime(1998, 1, 1, 0, 0)),
    ]
    return spark.createDataFrame(rows, TASK_SCHEMA)


def test_skills_matrix_pairs_and_unmatched(spark):
    m = marts.skills_matrix_from_tables(employees(spark), tasks(spark))
    assert list(m.columns) == list(marts.MATRIX_COLUMNS)
    got = sorted((r["employee_id"], r["task_id"], r["position_match"]) for r in m.collect())
    assert got == sorted([("E1", "TK1", True), ("E1", "TK2", True), ("E3", "TK3", True),
                          ("E2", None, False), ("E4", None, False), ("E5", None, False),
                          ("E6", None, False), ("E7", None, False)])
    types = dict(m.dtypes)
    assert types["task_internal_id"] == "bigint" and types["deadline"] == "date"


def test_competence_order_and_items(spark):
    c = marts.competence(employees(spark)).collect()
    by_emp = {}
    for r in sorted(c, key=lambda r: (r["employee_id"], r["competency_order"])):
        by_emp.setdefault(r["employee_id"], []).append(r["competency"])
    assert by_emp == {
        "E1": ["CAD", "Safety", "Welding"],
        "E4": [""],
        "E5": ["", "", "SQL", "SQL"],
        "E6": ["excel", "Python", "Анализ"],
        "E7": ["\tTab", "excel", "Excel"],
    }
    assert dict(marts.competence(employees(spark)).dtypes)["competency_order"] == "bigint"


def test_tasks_staging_uses_historic_moscow_offsets(spark):
    got = {r["task_id"]: r["created_at_local"] for r in marts.tasks_staging(tasks(spark)).collect()}
    assert got == {
        "TK1": dt.datetime(2025, 11, 30, 1, 30),
        "TK2": dt.datetime(2012, 1, 15, 16, 0),
        "TK3": dt.datetime(1998, 7, 1, 4, 0),
        "TK4": dt.datetime(1998, 1, 1, 3, 0),
    }


def test_row_id_is_md5_of_concatenation(spark):
    import hashlib

    rows = marts.competence(employees(spark), with_row_id=True).collect()
    for r in rows:
        assert r["row_id"] == hashlib.md5((r["employee_id"] + r["competency"]).encode()).hexdigest()


def test_matrix_does_not_depend_on_partitioning(spark):
    e, t = employees(spark), tasks(spark)
    a = sorted(map(tuple, marts.skills_matrix_from_tables(e, t).collect()), key=repr)
    b = sorted(map(tuple, marts.skills_matrix_from_tables(e.repartition(5), t.repartition(3)).collect()), key=repr)
    assert a == b
