"""Sensor monitoring: latest readings, spikes, stuck values, drift and phase imbalance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch import metrics
from crankwatch.facts.fleet import with_device_columns
from crankwatch.facts.readings import with_required_metrics, readings
from crankwatch.facts.sessions import filter_session_messages, metric_series
from crankwatch.functions.evaluation import evaluate_once
from crankwatch.operators.keyed import latest_by_key
from crankwatch.operators.ranking import top_n_per_group
from crankwatch.periods import DAY_MS, DEFAULT_CLOCK_MS, DEFAULT_PERIOD, Period
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table

# Metrics that are normally stable during a run, so a spike indicates an anomaly.
_STEADY_METRICS = (
    *metrics.PHASE_CURRENTS,
    metrics.VOLTAGE,
    metrics.POWER,
    metrics.HYDROGEN_SULPHIDE,
)
# Metrics whose sensors need periodic recalibration.
_CALIBRATED_METRICS = (metrics.VOLTAGE, metrics.OXYGEN, metrics.HYDROGEN_SULPHIDE)


@job
def device_latest_readings(
    spark: SparkSession, data_dir: str, clock_ms: int = DEFAULT_CLOCK_MS
) -> DataFrame:
    """Return the latest reading and its age for each device and metric.

    Readings after ``clock_ms`` are ignored, so a future timestamp from a skewed device clock cannot
    mask newer values.
    """
    messages = read_table(spark, data_dir, "messenger")
    samples = readings(
        messages.filter(F.isnotnull("rpi") & (F.col("time") <= clock_ms))
    )
    samples = samples.select("rpi", "metric", "value", "time", "msgid")
    latest = latest_by_key(samples, ["rpi", "metric"], ["time", "msgid"])
    return latest.withColumn("age_ms", F.try_subtract(F.lit(clock_ms), "time"))


@job
def rolling_spike_detection(
    spark: SparkSession, data_dir: str, baseline_size: int = 10, max_score: float = 4.0
) -> DataFrame:
    """Flag readings that deviate from the sensor's rolling baseline, even if they are in range.

    ``score`` is the z-score, using the baseline's mean and sample standard deviation.
    """
    messages = filter_session_messages(read_table(spark, data_dir, "messenger"))
    samples = readings(messages, only=_STEADY_METRICS)
    samples = samples.select("msgid", "metric", "sessionid", "time", "value")
    elements = [f"get(baseline, {index})" for index in range(baseline_size)]
    squared_diffs = [
        f"({elem} - baseline_mean) * ({elem} - baseline_mean)" for elem in elements
    ]
    stddev = F.expr(f"sqrt(({' + '.join(squared_diffs)}) / {baseline_size - 1})")
    return (
        metric_series(messages)
        .trailing(samples, "value", baseline_size, "baseline")
        .filter(
            f"size(baseline) = {baseline_size} AND array_min(baseline) < array_max(baseline)"
        )
        .withColumn(
            "baseline_mean",
            evaluate_once(F.expr(f"({' + '.join(elements)}) / {baseline_size}")),
        )
        .withColumn(
            "score", F.try_divide(F.col("value") - F.col("baseline_mean"), stddev)
        )
        .filter(F.abs("score") > max_score)
        .drop("baseline")
    )


@job
def stuck_sensor_spells(
    spark: SparkSession, data_dir: str, min_readings: int = 5
) -> DataFrame:
    """Detect stuck sensors by finding consecutive identical readings within a session."""
    messages = filter_session_messages(read_table(spark, data_dir, "messenger"))
    samples = readings(messages, without=metrics.TIMES_AND_FLAGS)
    stuck_intervals = metric_series(messages).stretches(
        samples, "value", "value", min_readings
    )
    return stuck_intervals.selectExpr(
        "first.msgid AS first_msgid",
        "metric",
        "sessionid",
        "first.time AS first_ms",
        "last.time AS last_ms",
        "length AS readings",
        "label AS value",
    )


@job
def sensor_drift_trend(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    min_readings: int = 10,
    min_span_ms: int = DAY_MS,
) -> DataFrame:
    """Estimate voltage and gas sensor drift on each device, to plan recalibration.

    Drift is the slope of a least-squares fit; ``level`` is the fitted value at the last reading.
    """
    messages = read_table(spark, data_dir, "messenger", during=period).filter(
        "rpi IS NOT NULL"
    )
    trends = (
        readings(messages, only=_CALIBRATED_METRICS)
        .withColumn("time", F.col("time") - period.start_ms)
        .groupBy("rpi", "metric")
        .agg(
            F.count("*").alias("readings"),
            F.expr("max(time) - min(time) AS span_ms"),
            F.expr("max(time) - avg(time) AS past_centre_ms"),
            F.avg("value").alias("mean_value"),
            F.expr("IF(min(value) = max(value), 0, regr_slope(value, time)) AS slope"),
        )
    )
    has_enough_data = (F.col("readings") >= min_readings) & (
        F.col("span_ms") >= min_span_ms
    )
    return trends.filter(has_enough_data).selectExpr(
        "rpi",
        "metric",
        "readings",
        f"slope * {DAY_MS} AS slope_per_day",
        "mean_value + slope * past_centre_ms AS level",
    )


@job
def phase_imbalance_leaders(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` gensets per city by mean three-phase current imbalance.

    A message's imbalance is the maximum absolute deviation of a phase current from the mean,
    divided by the mean.
    """
    a, b, c = map(F.col, metrics.PHASE_CURRENTS)
    mean = (a + b + c) / 3
    per_device = (
        with_required_metrics(
            read_table(spark, data_dir, "messenger"), metrics.PHASE_CURRENTS
        )
        .filter(F.least(a, b, c) > 0)
        .withColumn(
            "imbalance",
            F.greatest(*(F.abs(phase - mean) for phase in (a, b, c))) / mean,
        )
        .groupBy("rpi")
        .agg(
            F.count("*").alias("samples"),
            F.avg("imbalance").alias("mean_imbalance"),
            F.max("imbalance").alias("max_imbalance"),
        )
    )
    enriched = with_device_columns(
        per_device, read_table(spark, data_dir, "gensets"), "city"
    )
    order = [F.round("mean_imbalance", 9).desc(), "rpi"]
    ranked = top_n_per_group(
        enriched.filter("city IS NOT NULL"), ["city"], order, count, "place"
    )
    return ranked.select("city", "place", *per_device.columns)
