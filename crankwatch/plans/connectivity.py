"""Device connectivity history and availability, derived from status messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.fleet import with_device_columns
from crankwatch.facts.statuses import (
    OFFLINE,
    ONLINE,
    status_events,
    extract_status_reports,
)
from crankwatch.functions.times import floor_to
from crankwatch.operators.asof import asof_join
from crankwatch.operators.keyed import latest_by_key
from crankwatch.operators.ordered import OrderedGroups, following
from crankwatch.periods import DEFAULT_PERIOD, SECOND_MS, Period
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.workspace import Workspace


def build_status_history(deliveries: DataFrame, gensets: DataFrame) -> DataFrame:
    """Build status table rows from the latest delivery of each message, with the device's owner."""
    keyed = deliveries.filter("msgid IS NOT NULL").select(
        "msgid", "received_ms", "status", "rpi"
    )
    latest = latest_by_key(keyed, ["msgid"], ["received_ms", "status", "rpi"])
    status = F.col("status")
    return with_device_columns(latest, gensets, "user_id").select(
        "msgid",
        "rpi",
        F.col("user_id").alias("userid"),
        floor_to("received_ms", SECOND_MS).alias("time"),
        F.when(status == ONLINE, 1)
        .when(status == OFFLINE, 0)
        .cast("smallint")
        .alias("status"),
        status.alias("messenger"),
    )


@job
def status_history_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert deduplicated messages into the status table, with a 1/0 status and device owner."""
    deliveries = read_table(spark, data_dir, "status_messages")
    history = build_status_history(deliveries, read_table(spark, data_dir, "gensets"))
    return (
        (workspace or Workspace(spark))
        .table("status", ["msgid"])
        .upsert(history)
        .read()
    )


@job
def device_availability(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each device's online, offline and unknown time and disconnect count for a period.

    A status applies until the next one. ``drops`` counts transitions from online to offline.
    """
    deliveries = read_table(spark, data_dir, "status_messages")
    timeline = OrderedGroups.sized_on(
        extract_status_reports(deliveries), ["rpi"], ["at_ms", "status"]
    )
    events = timeline.annotate(
        status_events(deliveries),
        next_ms=following("at_ms"),
        next_status=following("status"),
    )
    duration_ms = period.clamp(
        F.coalesce("next_ms", F.lit(period.stop_ms))
    ) - period.clamp("at_ms")
    is_online = F.col("status") == ONLINE
    is_disconnect = (
        is_online & (F.col("next_status") == OFFLINE) & period.contains("next_ms")
    )
    return events.groupBy("rpi").agg(
        F.sum(F.when(is_online, duration_ms).otherwise(0)).alias("online_ms"),
        F.sum(F.when(is_online, 0).otherwise(duration_ms)).alias("offline_ms"),
        (period.length_ms - F.sum(duration_ms)).alias("unknown_ms"),
        F.count_if(is_disconnect).alias("drops"),
    )


@job
def message_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each telemetry message to its device's latest status as of the message time.

    If a device reported both statuses at the same timestamp, online takes precedence.
    """
    reports = extract_status_reports(read_table(spark, data_dir, "status_messages"))
    grouped = reports.groupBy("rpi", F.col("at_ms").alias("status_ms"))
    events = grouped.agg(F.max("status").alias("status")).select(
        "rpi", "status", "status_ms"
    )
    messages = read_table(spark, data_dir, "messenger").select("msgid", "rpi", "time")
    unioned = messages.unionByName(reports.selectExpr("msgid", "rpi", "at_ms AS time"))
    return asof_join(
        messages, events, "rpi", "time", "status_ms", row_id="msgid", sized_on=unioned
    )
