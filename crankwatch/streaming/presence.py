"""A live table of which devices are online, and since when.

Each device's row summarizes its history as three events. The full history is read only in the rare
case that a late event with the opposite status falls within the current status interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.statuses import OFFLINE, ONLINE, extract_status_reports
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import stream_table
from crankwatch.sources.keyed_table import KeyedTable, partition_by_day
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream

_EVENT_KEY = ("rpi", "at_ms", "status")


def presence(events_df: DataFrame) -> DataFrame:
    """Compute each device's latest status, when it began, and the sum of the ``events`` column.

    ``other_ms`` is the latest time of the opposite status. On ties, offline sorts before online.
    """
    last_event = F.max(F.struct("at_ms", "status"))
    last_online_ms = F.max(F.when(F.col("status") == ONLINE, F.col("at_ms")))
    last_offline_ms = F.max(F.when(F.col("status") == OFFLINE, F.col("at_ms")))
    summary_df = events_df.groupBy("rpi").agg(
        last_event["status"].alias("current"),
        last_event["at_ms"].alias("last_ms"),
        F.when(last_event["status"] == ONLINE, last_offline_ms)
        .otherwise(last_online_ms)
        .alias("other_ms"),
        F.sum("events").alias("total"),
    )
    is_after_opposite_status = (
        f"IF(status = '{ONLINE}', at_ms >= other_ms, at_ms > other_ms)"
    )
    return (
        left_join_dimension(events_df, summary_df, "rpi")
        .filter(
            f"status = current AND (other_ms IS NULL OR {is_after_opposite_status})"
        )
        .groupBy("rpi", "status", "last_ms", F.col("total").alias("events"), "other_ms")
        .agg(F.min("at_ms").alias("since_ms"))
    )


def start_presence(
    deliveries: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Keep the presence table up to date from status messages, which may arrive out of order."""
    events_df = extract_status_reports(deliveries).select(*_EVENT_KEY)
    return start_stream(
        events_df, partial(_update_presence, workspace), workspace, "presence", every
    )


def read_presence(workspace: Workspace) -> DataFrame:
    """Read each device's status, its last and first time in that status, and its event count."""
    return (
        _presence_table(workspace)
        .read()
        .select("rpi", "status", "last_ms", "since_ms", "events")
    )


def _presence_table(workspace: Workspace) -> KeyedTable:
    return workspace.state("presence", ["rpi"])


def _status_events_table(workspace: Workspace) -> KeyedTable:
    return workspace.state("status_events", _EVENT_KEY, partition_by_day("at_ms"))


def _update_presence(workspace: Workspace, batch: DataFrame, label: str) -> None:
    presence_table = _presence_table(workspace)
    history_table = _status_events_table(workspace)
    if history_table.exists(before=label):
        batch = batch.join(
            history_table.read(before=label, only=batch), [*_EVENT_KEY], "left_anti"
        )
    with staged(workspace.spark, batch.distinct()) as new_events_df:
        events_df = new_events_df.withColumn("events", F.lit(1))
        if presence_table.exists(before=label):
            events_df = events_df.unionByName(
                _read_past_events(workspace, new_events_df, label)
            )
        run_concurrently(
            workspace.spark,
            partial(presence_table.upsert, presence(events_df), label),
            partial(history_table.upsert, new_events_df, label),
        )


def _read_past_events(
    workspace: Workspace, new_events_df: DataFrame, label: str
) -> DataFrame:
    """Read the past events needed to recompute presence for the devices in ``new_events_df``."""
    presence_df = _presence_table(workspace).read(
        before=label, only=new_events_df.select("rpi")
    )
    unpivot_expr = f"""stack(3,
        last_ms, status, events,
        since_ms, status, 0L,
        other_ms, IF(status = '{ONLINE}', '{OFFLINE}', '{ONLINE}'), 0L
    ) AS (at_ms, status, events)"""
    summary_events_df = presence_df.selectExpr("rpi", unpivot_expr).dropna()
    interrupted_devices_df = (
        left_join_dimension(
            new_events_df.withColumnRenamed("status", "late_status"), presence_df, "rpi"
        )
        .filter("late_status != status AND at_ms BETWEEN since_ms AND last_ms")
        .select("rpi")
        .distinct()
    )
    if interrupted_devices_df.isEmpty():
        return summary_events_df
    history_df = (
        _status_events_table(workspace)
        .read(before=label)
        .join(interrupted_devices_df, "rpi", "left_semi")
    )
    return summary_events_df.unionByName(history_df.withColumn("events", F.lit(0)))


@job
def stream_device_presence(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track which devices are online and since when, regardless of event arrival order."""
    workspace = workspace or Workspace(spark)
    start_presence(stream_table(spark, data_dir, "status_messages"), workspace)
    return read_presence(workspace)
