"""Detect flapping connections from bursts of disconnects per device."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.statuses import extract_offline_reports
from crankwatch.operators.redelivery import deduplicate_stream
from crankwatch.periods import LOOKBACK_MS, MINUTE_MS
from crankwatch.registry import job
from crankwatch.sources.inputs import stream_table
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.backlog import drain_in_order
from crankwatch.streaming.event_time import (
    epoch_ms,
    filter_within_clock_skew,
    with_event_time_watermark,
)
from crankwatch.streaming.runner import start_stream

BURSTS_TABLE = "flapping_bursts"

_MAX_GAP_MS = 5 * MINUTE_MS
_MIN_DISCONNECTS = 3


def start_flapping_detection(
    deliveries: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    max_skew_ms: int = LOOKBACK_MS,
) -> StreamingQuery:
    """Append each burst of disconnects once the watermark closes its session window."""
    on_time_df = filter_within_clock_skew(
        extract_offline_reports(deliveries), "at_ms", "received_ms", max_skew_ms
    )
    windows_df = (
        deduplicate_stream(
            with_event_time_watermark(on_time_df, "at_ms", max_skew_ms).select(
                "rpi", "at"
            ),
            ["rpi", "at"],
        )
        .groupBy("rpi", F.session_window("at", f"{_MAX_GAP_MS} milliseconds"))
        .count()
    )
    write_batch = workspace.collection(BURSTS_TABLE).append
    return start_stream(
        _windows_to_bursts(windows_df),
        write_batch,
        workspace,
        BURSTS_TABLE,
        every,
        acts_on_watermark=True,
    )


def read_bursts(workspace: Workspace) -> DataFrame:
    """Read a stopped stream's finalized bursts, plus those still open in its state store."""
    finalized_df = workspace.collection(BURSTS_TABLE).read()
    checkpoint = workspace.checkpoint(BURSTS_TABLE)
    if not checkpoint.find("commits/*"):
        return finalized_df
    state_df = workspace.spark.read.format("statestore").load(checkpoint.path)
    return finalized_df.unionByName(_windows_to_bursts(state_df.select("value.*")))


def _windows_to_bursts(windows_df: DataFrame) -> DataFrame:
    return windows_df.filter(F.col("count") >= _MIN_DISCONNECTS).select(
        "rpi",
        epoch_ms("session_window.start").alias("first_ms"),
        (epoch_ms("session_window.end") - _MAX_GAP_MS).alias("last_ms"),
        F.col("count").alias("disconnects"),
    )


@job
def stream_flapping_bursts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Detect flapping: three or more disconnects of a device, at most five minutes apart."""
    workspace = workspace or Workspace(spark)
    reports_df = extract_offline_reports(
        stream_table(spark, data_dir, "status_messages")
    )
    on_time_df = filter_within_clock_skew(
        reports_df, "at_ms", "received_ms", LOOKBACK_MS
    )
    start_query = partial(start_flapping_detection, workspace=workspace)
    drain_in_order(
        on_time_df,
        start_query,
        workspace,
        BURSTS_TABLE,
        "received_ms",
        "at_ms",
        LOOKBACK_MS,
    )
    return read_bursts(workspace)
