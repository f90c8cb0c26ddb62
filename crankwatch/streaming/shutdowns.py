"""Join each run's end to the offline report that should follow it.

Either side can arrive arbitrarily late, so both are buffered in state tables without a watermark.
A run is written immediately and rematched whenever a disconnect near its end time arrives. Buffered
rows are looked up by device and ``span``, a time bucket the length of the grace period. Each batch
reads only the daily partitions for the buckets it needs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.runs import runs
from crankwatch.facts.statuses import extract_offline_reports
from crankwatch.functions.numbers import floor_div
from crankwatch.operators.asof import asof_join
from crankwatch.periods import DAY_MS, SECOND_MS
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import stream_table
from crankwatch.sources.keyed_table import KeyedTable
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream

# On a clean shutdown, the controller reports offline within this interval after the run ends.
_GRACE_MS = 5 * SECOND_MS


def start_shutdown_matching(
    messages: DataFrame,
    statuses: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the shutdowns table from the telemetry and status streams."""
    events = (
        runs(messages)
        .selectExpr("msgid AS id", "rpi", "end_ms AS at_ms")
        .unionByName(
            extract_offline_reports(statuses).select("rpi", "at_ms"),
            allowMissingColumns=True,
        )
        .withColumn("span", floor_div(F.col("at_ms"), _GRACE_MS))
    )
    return start_stream(
        events, partial(_match, workspace), workspace, "shutdowns", every
    )


def read_shutdowns(workspace: Workspace) -> DataFrame:
    """Return each run with its offline report, flagged as ``clean`` if one has been matched."""
    return (
        _shutdowns_table(workspace)
        .read()
        .drop("span")
        .withColumn("clean", F.isnotnull("offline_ms"))
    )


def _shutdowns_table(workspace: Workspace) -> KeyedTable:
    return workspace.state("shutdowns", ["id"], _day_of_time_bucket())


def _day_of_time_bucket() -> Column:
    return floor_div(F.col("span"), DAY_MS // _GRACE_MS)


def _match(workspace: Workspace, batch: DataFrame, label: str) -> None:
    shutdowns_table = _shutdowns_table(workspace)
    reports_table = workspace.state(
        "disconnects", ["rpi", "offline_ms"], _day_of_time_bucket()
    )
    with staged(workspace.spark, batch.distinct()) as events:
        run_ends = events.filter("id IS NOT NULL").withColumnRenamed("at_ms", "end_ms")
        offline_reports = new_reports = events.filter("id IS NULL").selectExpr(
            "rpi", "at_ms AS offline_ms", "span"
        )
        if shutdowns_table.exists(before=label):
            stored_ends = shutdowns_table.read(
                before=label, only=_expand_time_buckets(new_reports, side=-1)
            )
            run_ends = run_ends.unionByName(
                stored_ends.drop("offline_ms")
            ).dropDuplicates(["id"])
            stored_reports = reports_table.read(
                before=label, only=_expand_time_buckets(run_ends, side=1)
            )
            offline_reports = offline_reports.unionByName(stored_reports).distinct()
        matched = asof_join(
            run_ends,
            offline_reports.drop("span"),
            key="rpi",
            row_time="end_ms",
            event_time="offline_ms",
            direction="forward",
            tolerance=_GRACE_MS,
            row_id="id",
        )
        run_concurrently(
            workspace.spark,
            partial(shutdowns_table.upsert, matched, label),
            partial(reports_table.upsert, new_reports, label),
        )


def _expand_time_buckets(df: DataFrame, side: int) -> DataFrame:
    """Return each row's time bucket plus the previous (``side=-1``) or next (``side=1``) one."""
    return df.selectExpr("rpi", f"explode(array(span, span + {side})) AS span")


@job
def stream_close_offline_match(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join telemetry and status streams to flag runs with an offline report as clean shutdowns."""
    workspace = workspace or Workspace(spark)
    messages = stream_table(spark, data_dir, "messenger")
    statuses = stream_table(spark, data_dir, "status_messages")
    start_shutdown_matching(messages, statuses, workspace)
    return read_shutdowns(workspace)
