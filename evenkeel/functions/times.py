"""Timestamp arithmetic and formatting that do not depend on the session time zone.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert a ``TIMESTAMP_NTZ`` through the
session time zone, which shifts values that fall in a daylight saving gap. These helpers avoid
that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    make_dt_interval,
    rpad,
    substring_index,
    translate,
    unix_micros,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def seconds(count: int) -> Column:
    """Return a day-time interval of ``count`` seconds."""
    return make_dt_interval(secs=lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double")


def hour_start(ts: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def format_iso_local(ts: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ISO 8601, with six decimals unless the fraction is zero."""
    text = translate(ts.cast("string"), " ", "T")
    fraction = rpad(substring_index(text, ".", -1), 6, "0")
    padded = concat(substring_index(text, ".", 1), lit("."), fraction)
    return when(text.contains("."), padded).otherwise(text)


def format_iso_instant(ts: Column) -> Column:
    """Format a ``TIMESTAMP`` as ISO 8601 in UTC."""
    utc_ts = expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(ts)
    return concat(format_iso_local(utc_ts), lit("+00:00"))
