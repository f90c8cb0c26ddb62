"""Start reliability and load duration reports by genset model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.fleet import UNKNOWN_MODEL, with_device_columns, with_model
from crankwatch.facts.readings import with_metrics
from crankwatch.facts.sessions import (
    MAX_GAP_MS,
    STARTUP_SPEED_THRESHOLD,
    compute_metric_steps,
    get_session_devices,
    startup_seconds,
)
from crankwatch.functions.times import hours
from crankwatch.metrics import POWER, RUN_BEGIN, SPEED
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ordered import OrderedGroups, preceding_sum, following_sum
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize


@job
def start_reliability(
    spark: SparkSession, data_dir: str, deadline_s: float = 30.0
) -> DataFrame:
    """Compute each model's on-time start rate, the key measure for a standby genset.

    An attempt is a session with a speed reading. It failed if it never reached the speed threshold,
    and is untimed if its startup duration is unknown or negative due to clock skew.
    """
    messages = read_table(spark, data_dir, "messenger").filter("sessionid IS NOT NULL")
    attempts = (
        with_metrics(messages, [RUN_BEGIN, SPEED])
        .groupBy("sessionid")
        .agg(
            F.min("rpi").alias("rpi"),
            (F.max(SPEED) >= STARTUP_SPEED_THRESHOLD).alias("started"),
            startup_seconds().alias("seconds"),
        )
        .filter("started IS NOT NULL")
    )
    duration_s = F.when(F.col("seconds") >= 0, F.col("seconds"))
    return (
        with_model(attempts, read_table(spark, data_dir, "gensets"))
        .groupBy("model")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(duration_s <= deadline_s).alias("on_time"),
            F.count_if(duration_s > deadline_s).alias("late"),
            F.count_if(~F.col("started")).alias("failed"),
            F.count_if(F.col("started") & duration_s.isNull()).alias("untimed"),
        )
        .withColumn("on_time_share", F.expr("try_divide(on_time, attempts - untimed)"))
    )


@job
def load_duration_curve(
    spark: SparkSession, data_dir: str, max_pause_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Compute run hours at or above each power level per model and rating, to check genset sizing.

    Power is floored to whole numbers, and an unknown model or rating is -1. Each reading is carried
    forward to the next one in its session, unless the gap exceeds ``max_pause_ms``.
    """
    messages = read_table(spark, data_dir, "messenger")
    power_level = F.col("value") - F.pmod("value", F.lit(1.0))
    per_session = (
        compute_metric_steps(messages, POWER, max_pause_ms)
        .filter("step_ms IS NOT NULL")
        .groupBy("sessionid", power_level.alias("power"))
        .agg(F.sum("step_ms").alias("ms"))
    )
    gensets = read_table(spark, data_dir, "gensets")
    group_cols = ["model", "rating"]
    session_devices = with_device_columns(
        get_session_devices(messages), gensets, "model", "size"
    )
    specs = session_devices.withColumn("rating", F.col("size").cast("int")).fillna(
        UNKNOWN_MODEL, group_cols
    )
    grouped = left_join_dimension(per_session, specs, "sessionid").groupBy(
        *group_cols, "power"
    )
    level_durations = materialize(grouped.agg(F.sum("ms").alias("ms")))
    curve = OrderedGroups.sized_on(level_durations, group_cols, ["power"]).annotate(
        level_durations, below=preceding_sum("ms"), above=following_sum("ms")
    )
    at_or_above_ms = F.col("ms") + F.zeroifnull("above")
    return curve.select(
        *group_cols,
        "power",
        hours(F.col("ms")).alias("hours"),
        hours(at_or_above_ms).alias("hours_at_or_above"),
        (at_or_above_ms / (at_or_above_ms + F.zeroifnull("below"))).alias(
            "share_at_or_above"
        ),
    )
