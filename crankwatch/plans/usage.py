"""Genset usage metrics by device, day and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.fleet import with_device_columns
from crankwatch.facts.records import parse_telemetry_deliveries
from crankwatch.facts.runs import runs, filter_valid_runs, starts, with_run_times
from crankwatch.functions.times import hours, utc_day
from crankwatch.operators.intervals import (
    sum_open_intervals,
    split_by_day,
    with_burst_start,
)
from crankwatch.operators.keyed import latest_by_key
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ordered import OrderedGroups, preceding_max, preceding_sum
from crankwatch.periods import DAY_MS, DEFAULT_PERIOD, MINUTE_MS, Period
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

_BATCH_HOURS_TABLE = "run_hours_batch"
_SPEED_HOURS_TABLE = "run_hours_speed"


def rebuild_batch_hours(messages_df: DataFrame, workspace: Workspace) -> None:
    """Rebuild the batch layer's per-device run totals from stored telemetry."""
    workspace.snapshot(_BATCH_HOURS_TABLE).replace(
        _aggregate_device_hours(runs(messages_df), "batch")
    )


def rebuild_speed_hours(
    records_df: DataFrame, messages_df: DataFrame, workspace: Workspace
) -> None:
    """Rebuild the speed layer's per-device run totals from broker messages not yet stored."""
    deliveries_df = with_run_times(parse_telemetry_deliveries(records_df))
    deliveries_df = deliveries_df.select("msgid", "seq", "rpi", "begin_ms", "end_ms")
    recent_df = materialize(
        filter_valid_runs(latest_by_key(deliveries_df, ["msgid"], ["seq"]))
    )
    # Semi-join against the small set of recent ids first; a direct anti-join would shuffle all stored ids.
    stored_ids_df = messages_df.select("msgid").join(recent_df, "msgid", "left_semi")
    pending_df = recent_df.join(stored_ids_df, "msgid", "left_anti")
    workspace.snapshot(_SPEED_HOURS_TABLE).replace(
        _aggregate_device_hours(pending_df, "speed")
    )


def read_serving_hours(workspace: Workspace) -> DataFrame:
    """Join the batch and speed layer totals by device and add their combined hours."""
    batch_df, speed_df = (
        workspace.snapshot(name).read()
        for name in (_BATCH_HOURS_TABLE, _SPEED_HOURS_TABLE)
    )
    joined_df = batch_df.join(speed_df, "rpi", "full").fillna(0)
    total_hours = (F.col("batch_hours") + F.col("speed_hours")).alias("total_hours")
    return joined_df.select(
        "rpi", "batch_runs", "speed_runs", "batch_hours", "speed_hours", total_hours
    )


def _aggregate_device_hours(runs_df: DataFrame, layer: str) -> DataFrame:
    return (
        runs_df.filter("rpi IS NOT NULL")
        .groupBy("rpi")
        .agg(
            F.count("*").alias(f"{layer}_runs"),
            hours(F.sum("length_ms")).alias(f"{layer}_hours"),
        )
    )


@job
def serving_view_run_hours(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return current run hours per device, deduplicated across stored and broker messages."""
    workspace = workspace or Workspace(spark)
    messages_df = read_table(spark, data_dir, "messenger")
    records_df = read_table(spark, data_dir, "broker_records")
    run_concurrently(
        spark,
        lambda: rebuild_batch_hours(messages_df, workspace),
        lambda: rebuild_speed_hours(records_df, messages_df, workspace),
    )
    return read_serving_hours(workspace)


@job
def run_hour_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative genset hours and preceding idle time for each run, for service planning."""
    runs_df = runs(read_table(spark, data_dir, "messenger").filter("rpi IS NOT NULL"))
    runs_df = materialize(
        runs_df.select("msgid", "rpi", "begin_ms", "end_ms", "length_ms")
    )
    history_df = OrderedGroups.sized_on(
        runs_df, ["rpi"], ["begin_ms", "end_ms", "msgid"]
    ).annotate(
        runs_df,
        runs_before=preceding_sum(F.lit(1)),
        ms_before=preceding_sum("length_ms"),
        stopped_ms=preceding_max("end_ms"),
    )
    return history_df.select(
        F.col("msgid").alias("id"),
        "rpi",
        (F.zeroifnull("runs_before") + 1).alias("run_no"),
        hours(F.zeroifnull("ms_before") + F.col("length_ms")).alias("meter_hours"),
        (F.greatest("begin_ms", "stopped_ms") - F.col("stopped_ms")).alias("rest_ms"),
    )


@job
def device_daily_runtime(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return runtime and utilisation per device and day, counting overlapping time once."""
    runs_df = runs(read_table(spark, data_dir, "messenger").filter("rpi IS NOT NULL"))
    boundaries_df = sum_open_intervals(
        split_by_day(runs_df, period), ["rpi", "day"], runs=F.lit(1)
    )
    boundaries_df = boundaries_df.withColumn("at_ms", F.col("at_ms") - period.start_ms)
    # Sum the lengths of the merged intervals by adding each end time and subtracting each start time.
    running_ms = F.expr("sum(IF(runs = 0, at_ms, 0) - IF(runs_before = 0, at_ms, 0))")
    return boundaries_df.groupBy("rpi", "day").agg(
        running_ms.alias("running_ms"),
        (running_ms / DAY_MS).alias("utilisation"),
        F.sum("runs_begun").alias("runs"),
    )


@job
def city_peak_concurrency(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return peak concurrent runs per city and day, with the total rated capacity at that peak."""
    runs_df = runs(read_table(spark, data_dir, "messenger")).select(
        "rpi", "begin_ms", "end_ms"
    )
    enriched_df = with_device_columns(
        runs_df, read_table(spark, data_dir, "gensets"), "city", "size"
    )
    segments_df = split_by_day(enriched_df.filter("city IS NOT NULL"), period)
    boundaries_df = sum_open_intervals(
        segments_df, ["city", "day"], runs=F.lit(1), size=F.zeroifnull("size")
    )
    peak = F.max_by(
        F.struct("runs", "at_ms", "size"), F.struct("runs", -F.col("at_ms"))
    )
    peaks_df = boundaries_df.groupBy("city", "day").agg(peak.alias("peak"))
    return peaks_df.selectExpr(
        "city",
        "day",
        "peak.runs AS peak_runs",
        "peak.at_ms AS peak_ms",
        "peak.size AS peak_size",
    )


@job
def city_start_waves(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = 2 * MINUTE_MS,
    min_devices: int = 3,
) -> DataFrame:
    """Detect likely grid outages from bursts of starts by several gensets in the same city."""
    starts_df = starts(read_table(spark, data_dir, "messenger")).filter("begin_ms > 0")
    enriched_df = with_device_columns(
        starts_df, read_table(spark, data_dir, "gensets"), "city"
    )
    enriched_df = materialize(enriched_df.filter("city IS NOT NULL"))
    return (
        with_burst_start(enriched_df, ["city"], "begin_ms", gap_ms, "first_ms")
        .groupBy("city", "first_ms")
        .agg(
            F.max("begin_ms").alias("last_ms"),
            F.count("*").alias("starts"),
            F.count_distinct("rpi").alias("devices"),
        )
        .filter(F.col("devices") >= min_devices)
    )


@job
def usage_cube(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate runs, devices and hours by city, genset model and day type, with all subtotals.

    Runs are pre-aggregated by device and day type because the cube expands each row eightfold.
    """
    dimensions = ("city", "model", "day_kind")
    holidays_df = read_table(spark, data_dir, "holidays")
    holidays_df = holidays_df.selectExpr(
        "holiday_date AS day", "true AS is_holiday"
    ).distinct()
    runs_df = runs(read_table(spark, data_dir, "messenger", during=period))
    day_kind = F.when(F.col("is_holiday"), "holiday").when(
        F.weekday("day") >= 5, "weekend"
    )
    device_totals_df = (
        left_join_dimension(
            runs_df.select("rpi", utc_day("time").alias("day"), "length_ms"),
            holidays_df,
            "day",
        )
        .groupBy("rpi", day_kind.otherwise("workday").alias("day_kind"))
        .agg(F.count("*").alias("runs"), F.sum("length_ms").alias("length_ms"))
    )
    return (
        with_device_columns(
            device_totals_df, read_table(spark, data_dir, "gensets"), "city", "model"
        )
        .withColumns({name: F.col(name).cast("string") for name in dimensions})
        .fillna("unknown", dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("runs").alias("runs"),
            F.count_distinct("rpi").alias("devices"),
            hours(F.sum("length_ms")).alias("hours"),
        )
        .fillna("all", dimensions)
    )
