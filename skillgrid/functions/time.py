"""Time zone handling that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillgrid.schemas import LOCAL_ZONE


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ).

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    return _utc_from_micros(F.unix_micros(ts))


def _utc_from_micros(micros: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, as TIMESTAMP."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(3_600_000_000)))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def to_local_time(ts_ntz: Column, zone: str = LOCAL_ZONE) -> Column:
    """Read a zoneless UTC wall-clock time and show it in `zone`, with historic offsets."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz)
