"""Reading raw sheet cells: missing markers, numbers, dates and length limits.

A raw sheet row arrives as one JSON object from header to cell value. It is
parsed once into a map<string, string>; JSON numbers keep their spelling
("37.0"), JSON null becomes SQL NULL. Every conversion below is a built-in
expression, so conforming and validating stay JVM-side and vectorised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillgrid.schemas import MISSING_MARKERS

CELLS_TYPE = "map<string,string>"

# 'YYYY-MM-DD', optionally followed by a time of day ' HH:MM:SS'. \z is the very end; $ also stands before a line break.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# Optional sign, digits with an optional fraction, or a fraction alone,
# optionally with an exponent.
_NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_cells(record: Column) -> Column:
    """Parse a record's JSON text into a header-to-text map."""
    return F.from_json(record, CELLS_TYPE)


def cell(cells: Column, header: str) -> Column:
    """The raw text under an exact, case-sensitive header; NULL when absent."""
    return F.try_element_at(cells, F.lit(header))


def present(raw: Column) -> Column:
    """NULL for JSON null and for the missing markers, else the text unchanged."""
    return F.when(~raw.isin(*MISSING_MARKERS), raw)


def to_int(text: Column) -> Column:
    """Numeric text to INT, rounded half away from zero; other text gives NULL."""
    # Ten digits before the point hold any INT; those after it must not be rounded before the number is.
    as_decimal = F.when(text.rlike(_NUMBER_SHAPE), text).try_cast("decimal(38,28)")
    return F.round(as_decimal, 0).try_cast("int")


def to_date(text: Column) -> Column:
    """'YYYY-MM-DD' with an optional ' HH:MM:SS' to a DATE; anything else NULL.

    The shape is checked first because Spark's date parsing also accepts
    a bare year or trailing text.
    """
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def over_limit(text: Column, limit: int) -> Column:
    """True when some character beyond `limit` is not a space."""
    return F.char_length(F.rtrim(text)) > F.lit(limit)


def cut_to_limit(text: Column, limit: int) -> Column:
    """Cut text whose excess over `limit` is all spaces back to the limit."""
    return F.when(F.char_length(text) > F.lit(limit), F.substring(text, 1, limit)).otherwise(text)

