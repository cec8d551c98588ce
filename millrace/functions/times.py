"""Conversions between UTC ``TIMESTAMP_NTZ`` values and instants.

Tables store timestamps without a time zone, while watermarks and brokers use instants. Unlike a
cast, these conversions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_instant(utc_time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` value to an instant."""
    return F.timestamp_seconds((utc_time - F.expr(_EPOCH)).cast("decimal(18,6)"))


def as_utc_time(instant: Column) -> Column:
    """Convert an instant to a UTC ``TIMESTAMP_NTZ`` value."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed between the UTC timestamps ``start`` and ``end``."""
    return F.unix_micros(as_instant(end)) - F.unix_micros(as_instant(start))
