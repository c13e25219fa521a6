"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, extract, lit, month, trunc, unix_micros, year

from tillbook.functions.columns import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_day(timestamp: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def to_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(timestamp, "month")


def to_quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(timestamp, "quarter")


def to_month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return to_month_index(end) - to_month_index(start)


def add_days(timestamp: Column | str, days: int) -> Column:
    """Add fixed 24-hour days to ``timestamp``. Negative values subtract."""
    return add_hours(timestamp, 24 * days)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add hours to ``timestamp``. Negative values subtract."""
    return as_column(timestamp) + expr(f"INTERVAL '{hours:d}' HOUR")


def shift_months(timestamp: Column | str, months: int) -> Column:
    """Add calendar months in one step, clamping to month end and preserving the time of day."""
    return as_column(timestamp) + expr(f"INTERVAL '{months:d}' MONTH")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; ``datediff`` counts date boundaries."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return elapsed_seconds(expr(_EPOCH), timestamp)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
