"""Zone-free time arithmetic.

Event times are zone-less (NTZ) timestamps holding UTC wall-clock time; broker
and commit times are instants. Both are converted to epoch microseconds with
pure arithmetic, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (null stays null)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), ts)


def micros_to_ntz(micros: Column) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_NTZ_EPOCH))


def floor_div(value: Column, step: int) -> Column:
    """Floor division by a positive constant that is exact for negative values."""
    return F.floor((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def floor_micros(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def minute_floor(ts: Column) -> Column:
    """Event time floored to the minute, as a zone-less timestamp."""
    return micros_to_ntz(floor_micros(ntz_micros(ts), MICROS_PER_MINUTE))


def event_date(ts: Column) -> Column:
    """Calendar date of a zone-less event time."""
    return F.to_date(ts)


def instant_floor(ts: Column, step: int) -> Column:
    """An instant floored to a multiple of ``step`` microseconds since 1970 UTC."""
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), step))


def instant_ceil(ts: Column, step: int) -> Column:
    """The first multiple of ``step`` microseconds since 1970 UTC at or after ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us + F.pmod(-us, F.lit(step)))


def ntz_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.' and the fraction without trailing zeros."""
    return ts.cast("string")
