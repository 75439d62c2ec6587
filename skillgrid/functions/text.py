"""Column expressions for labels and comma-separated competency lists.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(c, F.lit(" "))


def split_list(c: Column) -> Column:
    """Split at every comma, with no quoting; empty and trailing items are kept."""
    return F.split(c, ",", -1)


def list_items(c: Column) -> Column:
    """Items of a competency list as they are numbered: split, then space-stripped.

    Empty items stay. Only call this on lists that are neither null nor empty,
    since Spark splits the empty string into one empty item.
    """
    return F.transform(split_list(c), strip_spaces)


def competency_items(c: Column) -> Column:
    """The set-like view of a list used for matching and counting.

    Split at commas, strip U+0020 spaces, drop empty items. A null list gives
    an empty array, so an employee without competencies holds no item.
    """
    items = F.filter(F.transform(split_list(c), strip_spaces), lambda x: x != F.lit(""))
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(items)


def normal_form(c: Column) -> Column:
    """Fold a label for spotting variants: trim Unicode white space, lower-case it."""
    return F.lower(F.regexp_replace(c, _EDGE_WHITE_SPACE, ""))


def concat_key(a: Column, b: Column) -> Column:
    """Join two strings with no separator; null in gives null out."""
    return F.concat(a, b)


def row_id(a: Column, b: Column) -> Column:
    """MD5 of two strings joined with no separator, as 32 lower-case hex digits."""
    return F.md5(concat_key(a, b))
