"""Event-time helpers for streams from devices with unreliable clocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.periods import DAY_MS

# Spark's initial watermark is 1970-01-01, which would drop rows from clocks reset to around the
# epoch. Event time is therefore shifted forward by 400 years, one full Gregorian calendar cycle.
_EPOCH_OFFSET_MS = 146_097 * DAY_MS


def event_time(column: str) -> Column:
    """Convert epoch milliseconds to a shifted timestamp for watermarks and windows."""
    return F.timestamp_millis(F.col(column) + _EPOCH_OFFSET_MS)


def epoch_ms(column: str) -> Column:
    """Convert an `event_time` timestamp back to epoch milliseconds."""
    return F.unix_millis(column) - _EPOCH_OFFSET_MS


def filter_within_clock_skew(
    df: DataFrame, device_time_col: str, arrival_time_col: str, max_skew_ms: int
) -> DataFrame:
    """Keep rows whose device time is at most ``max_skew_ms`` before or after their arrival time."""
    arrival_ms = F.col(arrival_time_col)
    return df.filter(
        F.col(device_time_col).between(
            arrival_ms - max_skew_ms, arrival_ms + max_skew_ms
        )
    )


def with_event_time_watermark(
    stream_df: DataFrame, device_time_col: str, max_skew_ms: int
) -> DataFrame:
    """Add a watermarked event-time column, ``at``, derived from the device time.

    Apply `filter_within_clock_skew` first, or one clock running a month ahead would make all other
    rows late. In arrival order, a filtered row lags any earlier row by at most twice the skew, so
    none is dropped.
    """
    timestamped_df = stream_df.withColumn("at", event_time(device_time_col))
    return timestamped_df.withWatermark("at", f"{2 * max_skew_ms + 1} milliseconds")
