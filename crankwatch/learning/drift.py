"""Feature drift detection between live telemetry and the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import readings
from crankwatch.functions.numbers import is_finite
from crankwatch.functions.times import utc_day
from crankwatch.metrics import FEATURES
from crankwatch.operators.ordered import OrderedGroups, preceding_sum, following_sum
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize


def compute_ks_distances(daily: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from a baseline per ``day`` and ``feature``.

    The maximum difference between the ECDFs occurs at, or just before, a step in the daily ECDF.
    The baseline is therefore sorted once for all days and looked up only at each day's values.
    """
    daily_counts = materialize(daily.groupBy("day", "feature", "value").count())
    baseline_counts = materialize(baseline.groupBy("feature", "value").count())
    padded_counts = baseline_counts.unionByName(
        daily_counts.select("feature", "value", F.lit(0).alias("count"))
    )
    ecdf_points = materialize(
        padded_counts.groupBy("feature", "value").agg(F.sum("count").alias("count"))
    )
    baseline_ecdf = _with_ecdf(ecdf_points, "feature").selectExpr(
        "feature", "value", "below AS expected_below", "up_to AS expected_up_to"
    )
    ecdf_diff = F.expr(
        "greatest(abs(below - expected_below), abs(up_to - expected_up_to))"
    )
    count = F.sum("count")
    mean = F.expr("sum(count * double(value)) / sum(count)")
    distances = (
        _with_ecdf(daily_counts, "day", "feature")
        .join(baseline_ecdf, ["feature", "value"])
        .groupBy("day", "feature")
        .agg(
            count.alias("day_values"),
            mean.alias("day_mean"),
            F.max(ecdf_diff).alias("distance"),
        )
    )
    baseline_stats = baseline_counts.groupBy("feature").agg(
        count.alias("stored"), mean.alias("baseline_mean")
    )
    return distances.join(baseline_stats, "feature", "left").select(
        "day",
        "feature",
        "day_values",
        F.zeroifnull("stored").alias("baseline_values"),
        "day_mean",
        "baseline_mean",
        "distance",
    )


def _with_ecdf(counts: DataFrame, *keys: str) -> DataFrame:
    """Add each group's empirical CDF per value: ``below`` (exclusive) and ``up_to`` (inclusive)."""
    cumulative_counts = OrderedGroups.sized_on(counts, keys, ["value"]).annotate(
        counts, less=preceding_sum("count"), more=following_sum("count")
    )
    count_below = F.zeroifnull("less")
    count = F.col("count")
    total = count_below + count + F.zeroifnull("more")
    return cumulative_counts.withColumns(
        {
            "below": F.try_divide(count_below, total),
            "up_to": F.try_divide(count_below + count, total),
        }
    )


def _round_to_float32(df: DataFrame) -> DataFrame:
    """Cast ``value`` to float32 to match the training data and drop non-finite results."""
    return df.withColumn("value", F.col("value").cast("float")).filter(
        is_finite("value")
    )


@job
def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's electrical telemetry with the training data.

    ``distance`` is the maximum difference between the two cumulative distributions, from 0 to 1.
    Days are based on ingestion time, which is unaffected by device clock skew.
    """
    live_readings = readings(read_table(spark, data_dir, "messenger"), only=FEATURES)
    daily = live_readings.select(
        utc_day("stored_ms").alias("day"), F.col("metric").alias("feature"), "value"
    )
    baseline = read_table(spark, data_dir, "ml_readings").unpivot(
        [], [*FEATURES], "feature", "value"
    )
    return compute_ks_distances(_round_to_float32(daily), _round_to_float32(baseline))
