"""Session-level analytics. A session is one run of a genset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import with_metrics
from crankwatch.facts.runs import with_run_times
from crankwatch.facts.sessions import (
    MAX_GAP_MS,
    filter_session_messages,
    compute_metric_steps,
    get_session_devices,
)
from crankwatch.functions.times import (
    floor_to,
    hours,
    hours_between,
    time_to_next_boundary,
)
from crankwatch.metrics import HYDROGEN_SULPHIDE, POWER, WATER_TEMPERATURE
from crankwatch.operators.asof import asof_join
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ordered import OrderedGroups, previous
from crankwatch.periods import DEFAULT_CLOCK_MS, LOOKBACK_MS, MINUTE_MS, SECOND_MS
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize


@job
def session_summary(
    spark: SparkSession,
    data_dir: str,
    clock_ms: int = DEFAULT_CLOCK_MS,
    lookback_ms: int = LOOKBACK_MS,
) -> DataFrame:
    """Summarize every session, including those with no opening or closing message.

    An unclosed session is running if its last message is within the lookback window, and abandoned
    otherwise.
    """
    messages = read_table(spark, data_dir, "messenger").filter("sessionid IS NOT NULL")
    end_ms = F.col("end_ms")
    sessions = (
        with_run_times(messages)
        .groupBy("sessionid")
        .agg(
            F.min("rpi").alias("rpi"),
            F.count("*").alias("messages"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.bool_or(end_ms.eqNullSafe(0)).alias("opened"),
            F.min("begin_ms").alias("begin_ms"),
            F.max(F.when(end_ms > 0, end_ms)).alias("end_ms"),
        )
    )
    is_recent = F.col("last_time") > clock_ms - lookback_ms
    state = (
        F.when(end_ms.isNotNull(), "closed")
        .when(is_recent, "running")
        .otherwise("abandoned")
    )
    return (
        sessions.withColumns(
            {"state": state, "until_ms": F.coalesce(end_ms, "last_time")}
        )
        .withColumn("hours", hours_between("begin_ms", "until_ms"))
        .drop("until_ms")
    )


@job
def telemetry_gaps(
    spark: SparkSession, data_dir: str, max_pause_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Find telemetry gaps longer than ``max_pause_ms`` within each session.

    Messages are grouped into time buckets of that width. No gap fits inside a single bucket, so
    only each bucket's first and last timestamps are kept.
    """
    messages = filter_session_messages(read_table(spark, data_dir, "messenger"))
    buckets = materialize(
        messages.groupBy("sessionid", floor_to("time", max_pause_ms).alias("span")).agg(
            F.min("time").alias("to_ms"),
            F.max("time").alias("last_ms"),
            F.min("rpi").alias("rpi"),
        )
    )
    gaps = (
        OrderedGroups.sized_on(buckets, ["sessionid"], ["span"])
        .annotate(buckets, from_ms=previous("last_ms"))
        .selectExpr(
            "sessionid", "from_ms", "to_ms", "try_subtract(to_ms, from_ms) AS gap_ms"
        )
        .filter(F.col("gap_ms") > max_pause_ms)
    )
    return left_join_dimension(gaps, get_session_devices(buckets), "sessionid")


@job
def session_energy(
    spark: SparkSession, data_dir: str, max_pause_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Compute each session's energy (trapezoidal rule), time-weighted mean power and peak power."""
    steps = compute_metric_steps(
        read_table(spark, data_dir, "messenger"), POWER, max_pause_ms
    )
    energy = F.sum((F.col("value") + F.col("next_value")) / 2 * hours(F.col("step_ms")))
    return steps.groupBy("sessionid").agg(
        F.coalesce(F.sum("step_ms"), F.lit(0)).alias("covered_ms"),
        F.coalesce(energy, F.lit(0.0)).alias("energy"),
        (energy / hours(F.sum("step_ms"))).alias("mean_power"),
        F.max("value").alias("peak_power"),
    )


@job
def temperature_resample(
    spark: SparkSession,
    data_dir: str,
    grid_step_ms: int = MINUTE_MS,
    max_pause_ms: int = MAX_GAP_MS,
) -> DataFrame:
    """Resample each session's water temperature to a regular grid, leaving long gaps unfilled."""
    steps = compute_metric_steps(
        read_table(spark, data_dir, "messenger"), WATER_TEMPERATURE, max_pause_ms
    )
    # Each reading generates the grid points from its timestamp (inclusive) to the next (exclusive).
    min_offset = time_to_next_boundary("time", grid_step_ms)
    max_offset = F.coalesce(F.col("step_ms") - 1, F.lit(0))
    offsets = F.when(
        min_offset <= max_offset,
        F.sequence(min_offset, max_offset, F.lit(grid_step_ms)),
    )
    return steps.withColumn("offset_ms", F.explode(offsets)).selectExpr(
        "sessionid",
        "time + offset_ms AS grid_ms",
        "IF(offset_ms = 0, value, value + (next_value - value) * offset_ms / step_ms) AS value",
        "offset_ms > 0 AS interpolated",
    )


@job
def electrical_environment_alignment(
    spark: SparkSession, data_dir: str, tolerance_ms: int = 4 * SECOND_MS
) -> DataFrame:
    """As-of join each electrical message to the nearest environmental message in its session.

    This aligns load with engine condition. Ties are broken by later timestamp, then by smallest
    message ID.
    """
    messages = read_table(spark, data_dir, "messenger")
    condition_metrics = (WATER_TEMPERATURE, HYDROGEN_SULPHIDE)
    electrical = with_metrics(messages.filter("type = 'electrical'"), [POWER])
    environmental = (
        with_metrics(messages.filter("type = 'environmental'"), condition_metrics)
        .groupBy("sessionid", F.col("time").alias("partner_ms"))
        .agg(
            F.min(
                F.struct(F.col("msgid").alias("partner_msgid"), *condition_metrics)
            ).alias("partner")
        )
        .select("sessionid", "partner_ms", "partner.*")
    )
    matched = asof_join(
        electrical.select("msgid", "sessionid", "time", POWER),
        environmental,
        key="sessionid",
        row_time="time",
        event_time="partner_ms",
        direction="nearest",
        tolerance=tolerance_ms,
        row_id="msgid",
        sized_on=messages.select("msgid", "sessionid", "time"),
    )
    offset = (F.col("partner_ms") - F.col("time")).alias("offset_ms")
    return matched.select("msgid", "partner_msgid", offset, POWER, *condition_metrics)
