"""Declarative description of the two stored entities, employees and tasks.

One spec per entity drives everything that depends on its shape: mapping
workbook headers to columns, type conversion, validation rules, the upsert
key and the column order of the stored table. Employees and tasks therefore
share one code path for conforming, checking and loading.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """One business column fed from one workbook header."""

    header: str          # exact, case-sensitive header in the workbook
    column: str          # column name in the stored table
    kind: str = "text"   # "text", "int" or "date"
    limit: int | None = None  # character limit for text, None when unlimited
    required: bool = True


@dataclass(frozen=True)
class EntitySpec:
    """Everything the loader needs to know about one stored table."""

    name: str                      # entity label used in reports
    key: str                       # business key column
    fields: tuple[Field, ...]      # business columns in workbook order
    stored_columns: tuple[str, ...]  # column order of the stored table
    audit_columns: tuple[str, ...] = field(default=())

    @property
    def headers(self) -> tuple[str, ...]:
        return tuple(f.header for f in self.fields)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.column for f in self.fields)

    @property
    def value_columns(self) -> tuple[str, ...]:
        """Business columns other than the key; an upsert overwrites these."""
        return tuple(f.column for f in self.fields if f.column != self.key)

    def field(self, column: str) -> Field:
        for f in self.fields:
            if f.column == column:
                return f
        raise KeyError(column)


# Employee workbook headers, stored columns, character limits and NOT NULL
# rules of the stored employees table.
EMPLOYEES = EntitySpec(
    name="employees",
    key="employee_id",
    fields=(
        Field("Country", "country", limit=100),
        Field("Factory", "factory", limit=100),
        Field("Department", "department", limit=100),
        Field("Team", "team", limit=100),
        Field("Employee_Full_Name", "employee_full_name", limit=200),
        Field("Employee_ID", "employee_id", limit=50),
        Field("Position", "position", limit=100),
        Field("Age", "age", kind="int"),
        Field("Gender", "gender", limit=20),
        Field("Competencies", "competencies", required=False),
        Field("Vacation_Date", "planned_vacation_date", kind="date", required=False),
    ),
    stored_columns=(
        "id", "country", "factory", "department", "team", "employee_full_name",
        "employee_id", "position", "age", "gender", "competencies",
        "planned_vacation_date", "created_at", "updated_at",
    ),
    audit_columns=("created_at", "updated_at"),
)

# Task workbook headers, stored columns, character limits and NOT NULL rules
# of the stored tasks table.
TASKS = EntitySpec(
    name="tasks",
    key="task_id",
    fields=(
        Field("Task_ID", "task_id", limit=50),
        Field("Task_Name", "task_name", limit=200),
        Field("Department", "department", limit=100),
        Field("Team", "team", limit=100),
        Field("Factory", "factory", limit=100),
        Field("Country", "country", limit=100),
        Field("Required_Competency", "required_competency", limit=100),
        Field("Required_Position", "required_position", limit=100),
        Field("Deadline", "deadline", kind="date"),
    ),
    stored_columns=(
        "id", "task_id", "task_name", "department", "team", "factory", "country",
        "required_competency", "required_position", "deadline", "created_at",
    ),
    audit_columns=("created_at",),
)

ENTITIES = {EMPLOYEES.name: EMPLOYEES, TASKS.name: TASKS}

# Spark types of the stored tables, in column order.
STORED_SCHEMAS = {
    "employees": ("id bigint, country string, factory string, department string, team string, "
                  "employee_full_name string, employee_id string, position string, age int, gender string, "
                  "competencies string, planned_vacation_date date, created_at timestamp_ntz, "
                  "updated_at timestamp_ntz"),
    "tasks": ("id bigint, task_id string, task_name string, department string, team string, factory string, "
              "country string, required_competency string, required_position string, deadline date, "
              "created_at timestamp_ntz"),
}

# Columns of the staging projections, in published order.
EMPLOYEES_STAGING_COLUMNS = EMPLOYEES.stored_columns[:12]
TASKS_STAGING_COLUMNS = TASKS.stored_columns[:10] + ("created_at_local",)

# Cell texts that count as a missing value, besides JSON null. A bare NaN
# token in the record JSON reaches Spark as the quoted text "NaN".
MISSING_MARKERS = ("", "NaN", "nan", "NaT", "N/A", "n/a", "NA", "NULL", "null", "None", '"NaN"')

# Age limits of the stored employees table, inclusive.
MIN_AGE, MAX_AGE = 18, 70

# Time zone the staging mart shows task creation times in.
LOCAL_ZONE = "Europe/Moscow"
