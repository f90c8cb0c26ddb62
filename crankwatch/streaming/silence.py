"""Inactivity alerts for sessions that stop sending messages without closing.

Messages are grouped into session windows, which close once the watermark passes the inactivity gap.
A state table tracks each session's total and closing message counts across windows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.runs import with_run_times
from crankwatch.periods import MINUTE_MS
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import stream_table
from crankwatch.sources.scratch import staged
from crankwatch.sources.tables import AppendOnlyTable
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.backlog import drain_in_order
from crankwatch.streaming.event_time import event_time
from crankwatch.streaming.runner import start_stream

_COUNT_COLUMNS = ("messages", "closings")


def extract_heartbeats(messages: DataFrame) -> DataFrame:
    """Select the message columns needed for inactivity alerts."""
    return with_run_times(messages).select("sessionid", "stored_ms", "end_ms")


def start_silence_alerts(
    signs: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    silence_ms: int = 10 * MINUTE_MS,
) -> StreamingQuery:
    """Emit an alert when an open session is inactive for ``silence_ms``.

    ``signs`` is the output of `extract_heartbeats`. It must arrive in ``stored_ms`` order, because
    that column drives the watermark.
    """
    session_windows = (
        signs.withColumn("stored", event_time("stored_ms"))
        .withWatermark("stored", "1 millisecond")
        .groupBy("sessionid", F.session_window("stored", f"{silence_ms} milliseconds"))
        .agg(
            F.max("stored_ms").alias("heard_ms"),
            F.count("*").alias("messages"),
            F.count_if(F.col("end_ms") != 0).alias("closings"),
        )
        .withColumn("alert_ms", F.col("heard_ms") + silence_ms)
        .drop("session_window")
    )
    handler = partial(_emit_alerts, workspace)
    return start_stream(
        session_windows, handler, workspace, "silence", every, acts_on_watermark=True
    )


def silence_alerts(workspace: Workspace) -> AppendOnlyTable:
    """Return the append-only table of inactivity alerts."""
    schema = "sessionid STRING, heard_ms BIGINT, alert_ms BIGINT, messages BIGINT"
    return workspace.collection("silence_alerts", schema)


def _emit_alerts(workspace: Workspace, batch: DataFrame, label: str) -> None:
    totals_table = workspace.state("heard_sessions", ["sessionid"])
    # Null session IDs are not filtered earlier, because those messages also advance the watermark.
    with staged(
        workspace.spark, batch.filter("sessionid IS NOT NULL")
    ) as session_windows:
        if session_windows.isEmpty():
            return
        if totals_table.exists(before=label):
            previous_totals = totals_table.read(
                before=label, only=session_windows.select("sessionid")
            )
            session_windows = session_windows.unionByName(
                previous_totals, allowMissingColumns=True
            )
        # Rows per session are bounded by the batch's time range divided by the inactivity gap.
        cumulative_window = Window.partitionBy("sessionid").orderBy(
            F.asc_nulls_first("heard_ms")
        )
        alerts = (
            session_windows.withColumns(
                {name: F.sum(name).over(cumulative_window) for name in _COUNT_COLUMNS}
            )
            .filter("heard_ms IS NOT NULL AND closings = 0")
            .select("sessionid", "heard_ms", "alert_ms", "messages")
        )
        totals = session_windows.groupBy("sessionid").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        run_concurrently(
            workspace.spark,
            partial(silence_alerts(workspace).append, alerts, label),
            partial(totals_table.upsert, totals, label),
        )


@job
def stream_silent_sessions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Emit an alert whenever an open session sends no messages for ten minutes."""
    workspace = workspace or Workspace(spark)
    heartbeats = extract_heartbeats(stream_table(spark, data_dir, "messenger"))
    start_query = partial(start_silence_alerts, workspace=workspace)
    drain_in_order(
        heartbeats,
        start_query,
        workspace,
        "silence",
        arrival="stored_ms",
        event="stored_ms",
    )
    return silence_alerts(workspace).read()
