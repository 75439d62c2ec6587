"""Publishing versions atomically, and the exports that write folders."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import DataFrameWriter

from skillgrid.jobs import plans
from skillgrid.locations import output_root
from skillgrid.operators import marts
from skillgrid.plans.publish import latest_version, publish, read_published, serve_latest
from skillgrid.sources.tables import read_table
from tests.conftest import data_dir


def test_incomplete_version_is_never_served(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    first = spark.range(5).withColumnRenamed("id", "n")
    done = publish(first, root, "numbers")
    # A later write that crashed: data files but no success marker.
    broken = os.path.join(root, "numbers", "v=999999999999999-crashed")
    spark.range(100).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert latest_version(spark, root, "numbers") == done
    assert sorted(r["n"] for r in read_published(spark, root, "numbers").collect()) == list(range(5))
    served = serve_latest(spark, root, ["numbers", "absent"])
    assert served == {"numbers": done}
    assert spark.table("numbers").count() == 5


def test_partitions_are_written_without_sorting_all_rows(spark, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a: seen.append(int(spark.conf.get(setting))) or write(*a))
    before, root = spark.conf.get(setting), tempfile.mkdtemp(prefix="publish-")
    # More folders than a task keeps open.
    rows = spark.range(1000).selectExpr("id", "concat('site ', id % 120) AS site").coalesce(1)
    publish(rows, root, "t", partition_by=["site"])
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert sorted(read_published(spark, root, "t", rows.schema).collect()) == sorted(rows.collect())


def test_new_version_replaces_old_as_a_whole(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    publish(spark.range(3), root, "t")
    second = publish(spark.range(7), root, "t")
    assert latest_version(spark, root, "t") == second
    assert read_published(spark, root, "t").count() == 7


def test_export_by_country_round_trips(spark):
    base = data_dir("odd")
    counts = {r["employee_country"]: r["row_count"] for r in plans.export_matrix_by_country(spark, base).collect()}
    matrix = marts.skills_matrix_from_tables(read_table(spark, base, "employees"), read_table(spark, base, "tasks"))
    back = read_published(spark, output_root(spark), "matrix_by_country", schema=matrix.schema)
    assert Counter(tuple(r[c] for c in matrix.columns) for r in back.collect()) == Counter(
        tuple(r) for r in matrix.collect())
    assert counts == dict(Counter(r["employee_country"] for r in matrix.collect()))


def test_employee_documents_keep_nulls_and_text(spark):
    base = data_dir("odd")
    docs = {r["employee_id"]: json.loads(r["doc"]) for r in plans.employees_to_json(spark, base).collect()}
    rows = read_table(spark, base, "employees").collect()
    assert len(docs) == len({r["employee_id"] for r in rows})
    for r in rows:
        doc = docs[r["employee_id"]]
        assert set(doc) == set(marts.EMPLOYEES_STAGING_COLUMNS)
        for c in marts.EMPLOYEES_STAGING_COLUMNS:
            want = r[c].isoformat() if c == "planned_vacation_date" and r[c] is not None else r[c]
            assert doc[c] == want, (c, doc[c], want)


def test_records_from_json(spark):
    from skillgrid.sources.documents import records_from_json
    good = {1: ' [{"Team": "A", "team": null}, {"n": {"x": [1, 37.0]}}, {"Team": "A", "team": null}] ', 2: "[]"}
    # Deliberately broken texts, made up for the test.
    bad = {3: '[{"a": 1}, {"a": 2}', 4: "[1]", 5: '["{}"]', 6: '{"a": 1}', 7: '[{"a": 1}] x', 8: '[{"a": 1}]]', 9: "", 10: None, 11: '[{}, null]'}
    batch = spark.createDataFrame([*good.items(), *bad.items()], "id int, body string")
    rows = sorted((r.id, r.row_seq, json.loads(r.record) if r.record else None) for r in records_from_json(batch, "body").collect())
    first = {"Team": "A", "team": None}
    assert rows == [(1, 1, first), (1, 2, {"n": {"x": [1, 37.0]}}), (1, 3, first)] + [(i, 0, None) for i in bad]
