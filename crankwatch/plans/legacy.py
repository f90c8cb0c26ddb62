"""Jobs for the legacy message formats: wide sensor records and user sign-in events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch import metrics
from crankwatch.facts.readings import readings
from crankwatch.functions.numbers import is_finite
from crankwatch.functions.times import utc_day
from crankwatch.operators.ordered import OrderedGroups, following
from crankwatch.registry import job
from crankwatch.schemas import LEGACY_SENSORS
from crankwatch.sources.inputs import read_table

# Legacy sensor columns that have an equivalent metric in the current schema.
_LEGACY_SENSOR_TO_METRIC = {
    "i_a": metrics.CURRENT_A,
    "i_b": metrics.CURRENT_B,
    "i_c": metrics.CURRENT_C,
    "u_ab": metrics.VOLTAGE,
    "veclovity": metrics.SPEED,
    "t_h2o": metrics.WATER_TEMPERATURE,
    "c_o2": metrics.OXYGEN,
    "c_h2s": metrics.HYDROGEN_SULPHIDE,
}


@job
def legacy_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legacy wide-format records and unpivot them to one row per reading."""
    records = read_table(spark, data_dir, "legacy_readings").distinct()
    id_cols = ["id", "user_id", "generator_id", F.col("created").alias("time")]
    unpivoted = records.unpivot(id_cols, list(LEGACY_SENSORS), "metric", "value")
    return unpivoted.filter("value IS NOT NULL")


@job
def legacy_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily sensor history per device from the legacy wide and current nested formats."""
    legacy = (
        read_table(spark, data_dir, "legacy_readings")
        .distinct()
        .withColumnsRenamed(
            {"generator_id": "rpi", "created": "time", **_LEGACY_SENSOR_TO_METRIC}
        )
        .unpivot(
            ["rpi", "time"], list(_LEGACY_SENSOR_TO_METRIC.values()), "metric", "value"
        )
        .filter(is_finite("value"))
    )
    current = readings(
        read_table(spark, data_dir, "messenger"),
        only=list(_LEGACY_SENSOR_TO_METRIC.values()),
    )
    return (
        legacy.withColumn("is_old", F.lit(True))
        .unionByName(current.selectExpr(*legacy.columns, "false AS is_old"))
        .dropna(subset=["rpi", "time"])
        .groupBy("rpi", utc_day("time").alias("day"), "metric")
        .agg(
            F.count_if("is_old").alias("old_readings"),
            F.count_if(~F.col("is_old")).alias("new_readings"),
            F.avg("value").alias("mean_value"),
        )
    )


@job
def user_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active time per user and day from sign-in and sign-out events.

    An active interval is a sign-in whose next event is a sign-out. Its full duration is attributed
    to the day it started.
    """
    activity = read_table(spark, data_dir, "user_activity")
    raw_events = activity.selectExpr(
        "user_id", "time", "NOT type AS signs_out"
    ).dropna()
    events = OrderedGroups.sized_on(
        raw_events, ["user_id"], ["time", "signs_out"]
    ).annotate(
        raw_events.distinct(),
        next_ms=following("time"),
        next_signs_out=following("signs_out"),
    )
    duration_ms = F.when(F.col("next_signs_out"), F.col("next_ms") - F.col("time"))
    return (
        events.filter("NOT signs_out")
        .groupBy("user_id", utc_day("time").alias("day"))
        .agg(
            F.count("*").alias("sign_ins"),
            F.count_if(duration_ms.isNull()).alias("unfinished"),
            F.sum(F.zeroifnull(duration_ms)).alias("active_ms"),
            F.max(F.zeroifnull(duration_ms)).alias("longest_ms"),
        )
    )
