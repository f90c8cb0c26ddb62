"""Sessions: the messages that a device sends under one ``sessionid`` during one run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.facts.readings import with_required_metrics
from crankwatch.metrics import RUN_BEGIN, SPEED
from crankwatch.operators.ordered import OrderedGroups, following
from crankwatch.periods import MINUTE_MS, SECOND_MS

# An engine counts as started once it reaches 95% of its nominal 1,500 RPM.
STARTUP_SPEED_THRESHOLD = 1425.0
# An active session reports every two minutes, so a gap longer than this indicates lost telemetry.
MAX_GAP_MS = 5 * MINUTE_MS


def filter_session_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null ``sessionid`` and ``time``."""
    return messages.filter("sessionid IS NOT NULL AND time IS NOT NULL")


def get_session_devices(messages: DataFrame) -> DataFrame:
    """Return each session's device, taken as the minimum ``rpi`` across its messages."""
    return messages.groupBy("sessionid").agg(F.min("rpi").alias("rpi"))


def startup_seconds(speed_threshold: float = STARTUP_SPEED_THRESHOLD) -> Column:
    """Return an aggregate for the seconds a session takes to first reach ``speed_threshold``."""
    threshold_reached_ms = F.min(F.when(F.col(SPEED) >= speed_threshold, F.col("time")))
    return (threshold_reached_ms - F.min(RUN_BEGIN)) / SECOND_MS


def metric_series(messages: DataFrame) -> OrderedGroups:
    """Define the ordering of readings: partitioned by session and metric, sorted by time and id."""
    return OrderedGroups.sized_on(messages, ["sessionid"], ["time", "msgid"]).per(
        "metric"
    )


def compute_metric_steps(
    messages: DataFrame, metric: str, max_gap_ms: int
) -> DataFrame:
    """Return a metric's time series per session, with ``step_ms`` and ``next_value`` per point.

    Values with the same timestamp are averaged. ``step_ms`` is null for gaps over ``max_gap_ms``.
    """
    messages = filter_session_messages(messages)
    by_timestamp = with_required_metrics(messages, [metric]).groupBy(
        "sessionid", "time"
    )
    points = OrderedGroups.sized_on(messages, ["sessionid"], ["time"]).annotate(
        by_timestamp.agg(F.avg(metric).alias("value")),
        next_ms=following("time"),
        next_value=following("value"),
    )
    step_ms = F.try_subtract("next_ms", "time")
    return points.withColumn("step_ms", F.when(step_ms <= max_gap_ms, step_ms)).drop(
        "next_ms"
    )
