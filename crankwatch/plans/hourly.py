"""Incrementally maintained hourly aggregates per device and metric.

The table stores mergeable partial aggregates, so a late message updates its hour without
reprocessing earlier messages. Each load reads only the affected day partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import readings
from crankwatch.functions.times import floor_to
from crankwatch.metrics import RUN_TIMES
from crankwatch.periods import DAY_MS, DEFAULT_PERIOD, HOUR_MS
from crankwatch.registry import job
from crankwatch.sources.inputs import stream_table
from crankwatch.sources.keyed_table import KeyedTable, partition_by_day
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream

_KEY = ("rpi", "metric", "hour_ms")
# Maps each stored aggregate column to its merge function.
_AGGREGATIONS = {
    "readings": F.sum,
    "min_value": F.min,
    "max_value": F.max,
    "total": F.sum,
    "last": F.max,
}


def load_hourly(messages: DataFrame, workspace: Workspace, label: str) -> None:
    """Merge messages into the hourly table. Idempotent per label; loads must not share messages."""
    table = _hourly_table(workspace)
    if not table.exists():
        table.upsert(_aggregate_hourly(messages), label)
        return
    with staged(workspace.spark, _aggregate_hourly(messages)) as incoming:
        existing = table.read(only=incoming.select(*_KEY))
        table.upsert(_merged(incoming.unionByName(existing)), label)


def read_hourly(workspace: Workspace) -> DataFrame:
    """Return the count, min, max, mean and last value per device, metric and hour."""
    derived = {
        "mean_value": F.expr("total / readings"),
        "last_value": F.col("last.value"),
    }
    return _hourly_table(workspace).read().withColumns(derived).drop("total", "last")


def _hourly_table(workspace: Workspace) -> KeyedTable:
    return workspace.state("metric_hourly", _KEY, partition_by_day("hour_ms"))


def _aggregate_hourly(messages: DataFrame) -> DataFrame:
    values = readings(
        messages.filter("rpi IS NOT NULL AND time IS NOT NULL"), without=RUN_TIMES
    )
    initial_aggregates = {
        "hour_ms": floor_to("time", HOUR_MS),
        "readings": F.lit(1),
        **dict.fromkeys(["min_value", "max_value", "total"], F.col("value")),
        "last": F.struct("time", "msgid", "value"),
    }
    return _merged(values.withColumns(initial_aggregates))


def _merged(partial_aggregates: DataFrame) -> DataFrame:
    agg_exprs = [merge_fn(name).alias(name) for name, merge_fn in _AGGREGATIONS.items()]
    return partial_aggregates.groupBy(*_KEY).agg(*agg_exprs)


@job
def metric_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    first_load_until_ms: int = DEFAULT_PERIOD.start_ms + 7 * DAY_MS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Maintain hourly aggregates per device and metric, updating past hours for late messages.

    Files are tracked by name, so each is processed once regardless of when it arrives. Each batch
    is split into two loads: messages ingested before ``first_load_until_ms``, then the rest.
    """
    workspace = workspace or Workspace(spark)
    in_first_load = F.col("stored_ms") < first_load_until_ms

    def load_batch(batch: DataFrame, label: str) -> None:
        load_hourly(batch.filter(in_first_load), workspace, f"{label}-early")
        load_hourly(batch.filter(~in_first_load), workspace, f"{label}-rest")

    start_stream(
        stream_table(spark, data_dir, "messenger"),
        load_batch,
        workspace,
        "metric-hourly",
    )
    return read_hourly(workspace)
