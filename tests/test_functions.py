"""Column functions on odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skillgrid.functions import cells, text, time


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_list_functions(spark):
    assert one(spark, text.competency_items, " a ,\tb\t, ,,a") == ["a", "\tb\t", "a"]
    assert one(spark, text.competency_items, None) == []
    assert one(spark, text.list_items, "SQL,,SQL,") == ["SQL", "", "SQL", ""]
    assert one(spark, text.strip_spaces, "\u00a0 x \u00a0") == "\u00a0 x \u00a0"
    assert one(spark, text.strip_spaces, "  x\t  ") == "x\t"


def test_normal_form_trims_unicode_white_space_and_lowercases(spark):
    assert one(spark, text.normal_form, " \t\u00a0Сварка Ёлка\u3000") == "сварка ёлка"
    assert one(spark, text.normal_form, "  ") == ""


def test_row_id_is_md5_of_joined_text(spark):
    df = spark.createDataFrame([("E1", "1x"), ("E11", "x"), ("E1", None)], "a string, b string")
    ids = [r["r"] for r in df.select(text.row_id(F.col("a"), F.col("b")).alias("r")).collect()]
    assert ids[0] == ids[1] == "0f1ab7532fccaf5db9cf65ba74ef0ed8"
    assert ids[2] is None


def test_cells(spark):
    assert one(spark, lambda c: cells.to_int(c), "30.5") == 31
    assert one(spark, lambda c: cells.to_int(c), "-30.5") == -31
    assert one(spark, lambda c: cells.to_int(c), "1e2") == 100
    assert one(spark, lambda c: cells.to_int(c), " 41") is None
    for text_value, whole in (("17.49999999", 17), ("30.4999999", 30), ("70.4999997", 70), ("70.5", 71), ("2147483647", 2147483647),
                              ("2147483648", None), ("12345678901234", None), ("41\n", None)):
        assert one(spark, lambda c: cells.to_int(c), text_value) == whole
    for text_value in ("2026-08-25\n", "2026-08-25 99:99:99", "2026-08-25 24:00:00", "2026-08-25 00:00:00\n", "2026-08-25T00:00:00"):
        assert one(spark, lambda c: cells.to_date(c), text_value) is None
    assert one(spark, lambda c: cells.to_date(c), "2026-08-25 23:59:59") == dt.date(2026, 8, 25)
    assert one(spark, lambda c: cells.to_date(c), "2026-02-29 00:00:00") is None
    assert one(spark, lambda c: cells.to_date(c), "2028-02-29 00:00:00") == dt.date(2028, 2, 29)
    assert one(spark, lambda c: cells.present(c), "N/A") is None
    assert one(spark, lambda c: cells.present(c), "-") == "-"
    assert one(spark, lambda c: cells.over_limit(c, 3), "abc   ") is False
    assert one(spark, lambda c: cells.over_limit(c, 3), "abcd") is True
    assert one(spark, lambda c: cells.cut_to_limit(c, 3), "ab    ") == "ab "


def test_time(spark):
    ntz = "v timestamp_ntz"
    assert one(spark, time.to_local_time, dt.datetime(2013, 7, 1, 0, 0), ntz) == dt.datetime(2013, 7, 1, 4, 0)
    assert one(spark, time.to_local_time, dt.datetime(2016, 7, 1, 0, 0), ntz) == dt.datetime(2016, 7, 1, 3, 0)
    assert one(spark, time.to_local_time, dt.datetime(2005, 1, 1, 0, 0), ntz) == dt.datetime(2005, 1, 1, 3, 0)
    instant = dt.datetime(2026, 11, 1, 5, 30, tzinfo=dt.timezone.utc)
    assert one(spark, time.utc_wall_clock, instant, "v timestamp") == dt.datetime(2026, 11, 1, 5, 30)
    assert one(spark, time.utc_date, instant, "v timestamp") == dt.date(2026, 11, 1)
