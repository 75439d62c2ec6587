"""Raw sheet rows: conforming them to typed columns and checking the stored rules.

A raw row is (source_file, sheet_row, received_at, record) where `record` is a
JSON object from workbook header to cell. Each record is parsed once into a
map; conforming and validating are then column expressions on that map, so a
whole drop is checked in one vectorised pass with no Python in the loop.

Validation rules, per business column of the entity spec:

* ``type``     a present, non-missing Age / date cell that does not convert;
* ``required`` a required column is null, unless it already has ``type``;
* ``range``    age outside 18..70;
* ``length``   text longer than its limit with a non-space beyond the limit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.cells import cell, cut_to_limit, over_limit, parse_cells, present, to_date, to_int
from skillgrid.schemas import MAX_AGE, MIN_AGE, EntitySpec, Field

RAW_KEY = ("source_file", "sheet_row")


def with_cells(records: DataFrame) -> DataFrame:
    """Records with their JSON parsed into `cells`."""
    return records.withColumn("cells", parse_cells(F.col("record")))


def _raw(spec_field) -> Column:
    return present(cell(F.col("cells"), spec_field.header))


def _typed(spec_field, raw: Column | None = None) -> Column:
    """The cell's typed value; `raw` is its text, if that is at hand already."""
    raw = _raw(spec_field) if raw is None else raw
    if spec_field.kind == "int":
        return to_int(raw)
    if spec_field.kind == "date":
        return to_date(raw)
    if spec_field.limit is not None:
        return cut_to_limit(raw, spec_field.limit)
    return raw


def conformed_columns(spec: EntitySpec) -> list[Column]:
    """Typed business columns read from `cells`, in the entity's field order."""
    return [_typed(f).alias(f.column) for f in spec.fields]


def conform(records: DataFrame, spec: EntitySpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw row: source_file, sheet_row, kept columns, business columns.

    Headers map by exact name; an absent header gives null and unknown
    headers are ignored. Missing markers become null. Text is kept as is,
    except that an excess of only spaces beyond the limit is cut.
    """
    parsed = with_cells(records)
    return parsed.select(*RAW_KEY, *keep, *conformed_columns(spec))


def _broken_rules(spec: EntitySpec, raw: Callable[[Field], Column] = _raw,
                  typed: Callable[[Field], Column] = _typed) -> list[tuple[str, str, Column]]:
    """(column, rule, whether a row breaks it) of every rule; `raw` and `typed` give a field's text and value."""
    rules = []
    for f in spec.fields:
        type_error = F.lit(False)
        if f.kind in ("int", "date"):
            type_error = raw(f).isNotNull() & typed(f).isNull()
            rules.append((f.column, "type", type_error))
        if f.required:
            rules.append((f.column, "required", typed(f).isNull() & ~type_error))
        if f.column == "age":
            rules.append((f.column, "range", ~typed(f).between(MIN_AGE, MAX_AGE)))
        if f.kind == "text" and f.limit is not None:
            rules.append((f.column, "length", over_limit(raw(f), f.limit)))
    return rules


def violation_array(spec: EntitySpec) -> Column:
    """Per row, the array of (column, rule) structs it breaks; evaluated on `cells`."""
    return F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule")))
        for column, rule, broken in _broken_rules(spec)]))


def violations(records: DataFrame, spec: EntitySpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw row, column and broken rule; clean rows give nothing."""
    parsed = with_cells(records)
    found = parsed.select(*RAW_KEY, *keep, F.explode(violation_array(spec)).alias("v"))
    return found.select(*RAW_KEY, *keep, F.col("v.column").alias("column"), F.col("v.rule").alias("rule"))


def checked_rows(records: DataFrame, spec: EntitySpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows reduced to their typed business columns and violation count, and the columns `keep`.

    Everything a load needs (the per-file gate and the upsert values) without
    the parsed map, so it is compact enough to persist when several outputs of
    one run read it. Each cell is looked up once and converted once, and broken
    rules are counted without listing them, which takes far longer.
    """
    raw = lambda f: F.col(f"`raw {f.column}`")
    found = with_cells(records).select(
        *RAW_KEY, "received_at", *keep, *[_raw(f).alias(f"raw {f.column}") for f in spec.fields])
    typed = found.select("*", *[_typed(f, raw(f)).alias(f.column) for f in spec.fields])
    broken = [F.when(b, 1).otherwise(0) for _, _, b in _broken_rules(spec, raw, lambda f: F.col(f.column))]
    return typed.select(*RAW_KEY, "received_at", *keep, *spec.columns, reduce(Column.__add__, broken).alias("n_violations"))


def quarantine(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Raw rows that break a rule, with their original text and 'column:rule' list.

    A row's whole rule list is exploded as one element. Filtering on the
    list instead would push an expression of the parsed cells below the parse
    and repeat it once per cell reference.
    """
    rules = F.array_sort(F.array_distinct(F.transform(
        violation_array(spec), lambda v: F.concat(v["column"], F.lit(":"), v["rule"]))))
    listed = with_cells(records).select(*RAW_KEY, "received_at", "record", F.explode(F.array(rules)).alias("rules"))
    return listed.where(F.size("rules") > 0).select(
        F.lit(spec.name).alias("entity"), *RAW_KEY, "received_at", "record", "rules")


def file_status(records: DataFrame, spec: EntitySpec, checked: DataFrame | None = None) -> DataFrame:
    """Per drop file: arrival time, rows received, violations, and SUCCESS / REJECTED.

    A file with any violation is rejected whole; rows_processed counts every
    row of an accepted file, duplicates and unchanged rows included. Pass
    `checked` (from `checked_rows`) to reuse rows already checked.
    """
    per_row = checked if checked is not None else checked_rows(records, spec)
    per_file = per_row.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows_received"),
        F.sum("n_violations").cast("bigint").alias("violations"))
    ok = F.col("violations") == 0
    return per_file.select(
        F.lit(spec.name).alias("entity"), "source_file", "received_at", "rows_received",
        F.when(ok, F.col("rows_received")).otherwise(F.lit(0)).cast("bigint").alias("rows_processed"),
        "violations",
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("REJECTED")).alias("status"))


def header_drift(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Drop files whose headers differ from the entity's: missing and unknown ones.

    Headers are first reduced to distinct (file, header) pairs, so the
    per-file sets are bounded by the number of headers.
    """
    headers = (with_cells(records)
               .select("source_file", F.explode(F.map_keys("cells")).alias("header"))
               .distinct())
    per_file = headers.groupBy("source_file").agg(F.collect_set("header").alias("found"))
    expected = F.array(*[F.lit(h) for h in spec.headers])
    out = per_file.select(
        F.lit(spec.name).alias("entity"), "source_file",
        F.array_sort(F.array_except(expected, F.col("found"))).alias("missing_headers"),
        F.array_sort(F.array_except(F.col("found"), expected)).alias("unknown_headers"))
    return out.where((F.size("missing_headers") > 0) | (F.size("unknown_headers") > 0))


def drop_order() -> list[Column]:
    """The order drops apply in: arrival time, then file name, then sheet row."""
    return [F.col("received_at"), F.col("source_file"), F.col("sheet_row")]


def latest_records(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per business key seen in the drops, the last raw row in drop order.

    max_by over a struct of the ordering columns is a partial aggregate, so
    a key repeated across many files is combined map-side before the shuffle.
    """
    key_field = spec.field(spec.key)
    keyed = with_cells(records).select(
        _typed(key_field).alias(spec.key), "source_file", "sheet_row", "received_at", "record")
    keyed = keyed.where(F.col(spec.key).isNotNull())
    order = F.struct(*drop_order())
    last = keyed.groupBy(spec.key).agg(
        F.max_by(F.struct("source_file", "sheet_row", "received_at", "record"), order).alias("last"),
        F.count(F.lit(1)).alias("rows_seen"))
    return last.select(spec.key, "last.source_file", "last.sheet_row", "last.received_at", "last.record",
                       "rows_seen")


def keys_not_in_drops(stored: DataFrame, records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Stored rows whose business key no drop row mentions, rejected files included."""
    key_field = spec.field(spec.key)
    mentioned = with_cells(records).select(_typed(key_field).alias(spec.key)).where(
        F.col(spec.key).isNotNull()).distinct()
    return stored.join(mentioned, spec.key, "left_anti")


def rejection_reasons(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per rejected drop file, the number of violations of each column and rule.

    Every violation rejects its whole file, so this is the feedback a sender
    needs: which columns broke which rules, and how often.
    """
    found = violations(records, spec, keep=("received_at",))
    return found.groupBy("source_file", "column", "rule").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("violations")
    ).select(F.lit(spec.name).alias("entity"), "source_file", "received_at", "column", "rule", "violations")
