"""A plain sequential model of loading drops, used to test the Spark jobs.

It follows the rules one row and one file at a time, the way a person would
read them, with no attempt at speed.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

from skillgrid.schemas import EntitySpec

# Cell texts that stand for a missing value.
TEXT_MARKERS = {"", "NaN", "nan", "NaT", "N/A", "n/a", "NA", "NULL", "null", "None"}


def cells(record: str) -> dict:
    return json.loads(record)


def raw_text(value):
    """Cell value as text, or None when missing."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, (int, float)):
        text = repr(value) if isinstance(value, float) else str(value)
    else:
        text = value
    if text in TEXT_MARKERS:
        return None
    return text


def to_int(text):
    if text is None or set(text) - set("0123456789+-.eE"):
        return None
    try:
        value = decimal.Decimal(text).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    if not (-2**31 <= value < 2**31):
        return None
    return int(value)


def to_date(text):
    for form in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            moment = dt.datetime.strptime(text or "", form)
        except ValueError:
            continue
        if moment.strftime(form) == text:
            return moment.date()
    return None


def conform(record: str, spec: EntitySpec) -> dict:
    c = cells(record)
    out = {}
    for f in spec.fields:
        text = raw_text(c.get(f.header))
        if f.kind == "int":
            out[f.column] = to_int(text)
        elif f.kind == "date":
            out[f.column] = to_date(text)
        elif f.limit is not None and text is not None and len(text) > f.limit:
            out[f.column] = text[:f.limit]
        else:
            out[f.column] = text
    return out


def violations(record: str, spec: EntitySpec) -> set[tuple[str, str]]:
    c = cells(record)
    found = set()
    for f in spec.fields:
        text = raw_text(c.get(f.header))
        typed_error = False
        if f.kind == "int":
            value = to_int(text)
            typed_error = text is not None and value is None
        elif f.kind == "date":
            value = to_date(text)
            typed_error = text is not None and value is None
        else:
            value = text
        if typed_error:
            found.add((f.column, "type"))
        if f.required and value is None and not typed_error:
            found.add((f.column, "required"))
        if f.column == "age" and value is not None and not (18 <= value <= 70):
            found.add((f.column, "range"))
        if f.kind == "text" and f.limit is not None and text is not None and len(text.rstrip(" ")) > f.limit:
            found.add((f.column, "length"))
    return found


def utc_naive(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def files_in_order(records: list[dict]) -> list[tuple]:
    """[(received_at, source_file, [rows sorted by sheet_row])] in drop order."""
    by_file = {}
    for r in records:
        by_file.setdefault(r["source_file"], []).append(r)
    out = []
    for name, rows in by_file.items():
        received = min(utc_naive(r["received_at"]) for r in rows)
        out.append((received, name, sorted(rows, key=lambda r: r["sheet_row"])))
    return sorted(out, key=lambda t: (t[0], t[1]))


def sequential_load(stored: list[dict], records: list[dict], spec: EntitySpec):
    """Apply each file in order. Returns (table by key, log of applications).

    Each log entry is (source_file, received_at, key, before or None, after).
    Ids of new keys are numbered 1, 2, ... in order of first insertion, as
    ranks, to be compared by order only.
    """
    table = {row[spec.key]: dict(row) for row in stored}
    log = []
    rank = 0
    for received, name, rows in files_in_order(records):
        if any(violations(r["record"], spec) for r in rows):
            continue
        winners = {}
        order = []
        for r in rows:
            values = conform(r["record"], spec)
            key = values[spec.key]
            if key not in winners:
                order.append(key)
            winners[key] = values
        for key in order:
            values = winners[key]
            before = table.get(key)
            if before is None:
                rank += 1
                row = {c: None for c in spec.stored_columns}
                row.update(values)
                row["id"] = ("new", rank)
                for a in spec.audit_columns:
                    row[a] = received
                table[key] = row
            else:
                row = dict(before)
                for c in spec.value_columns:
                    row[c] = values[c]
                table[key] = row
            log.append((name, received, key, before, table[key]))
    return table, log
