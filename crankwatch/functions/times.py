"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crankwatch.functions.numbers import floor_div, widen_to_decimal
from crankwatch.periods import DAY_MS, HOUR_MS, SECOND_MS


def floor_to(time_col: str, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``."""
    return F.try_subtract(time_col, F.pmod(time_col, F.lit(step_ms)))


def time_to_next_boundary(time_col: str, step_ms: int) -> Column:
    """Return the milliseconds until the next multiple of ``step_ms``, or 0 if already on one."""
    return (step_ms - F.pmod(time_col, F.lit(step_ms))) % step_ms


def utc_day(time_col: str) -> Column:
    """Return the UTC date of a timestamp, or null if it is outside the supported date range."""
    return F.date_from_unix_date(floor_div(F.col(time_col), DAY_MS).try_cast("int"))


def hours(duration_ms: Column) -> Column:
    """Convert a duration in milliseconds to fractional hours."""
    return duration_ms.cast("double") / HOUR_MS


def hours_between(begin_col: str, end_col: str) -> Column:
    """Return the elapsed hours, subtracting as decimals since floats lose millisecond precision."""
    return hours(widen_to_decimal(end_col) - widen_to_decimal(begin_col))


def processing_time_ms(clock_ms: int | None = None) -> Column:
    """Return the processing time truncated to seconds. ``clock_ms`` overrides the wall clock."""
    if clock_ms is None:
        return F.unix_seconds(F.current_timestamp()) * SECOND_MS
    return F.lit(clock_ms - clock_ms % SECOND_MS).cast("long")
