"""Demand forecasting for genset starts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankwatch.facts.fleet import with_device_columns
from crankwatch.facts.runs import starts
from crankwatch.functions.times import floor_to
from crankwatch.periods import DAY_MS, DEFAULT_PERIOD, HOUR_MS, Period
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize

_HOURS_PER_DAY = DAY_MS // HOUR_MS
_HOUR_OF_DAY = f"int(pmod(hour_ms, {DAY_MS}) div {HOUR_MS})"


def estimate_daily_profiles(
    hourly_starts: DataFrame, days: int, prior_cv: float = 0.3
) -> DataFrame:
    """Estimate a ``profile`` per ``city``: the expected starts for each hour of the day.

    Hourly counts for small cities are noisy, so they are shrunk towards the fleet's daily profile
    scaled to the city's total, while large cities keep their own profile. This is a gamma-Poisson
    model, where ``prior_cv`` is the coefficient of variation of a city's true rates around the
    fleet profile.
    """
    counts = hourly_starts.groupBy("city", F.expr(f"{_HOUR_OF_DAY} AS hour"))
    counts = counts.agg(F.sum("starts").alias("seen"))
    fleet_counts = dict(counts.groupBy("hour").sum("seen").collect())
    smoothed_counts = [fleet_counts.get(hour, 0) + 1 for hour in range(_HOURS_PER_DAY)]
    fleet_profile = F.lit([count / sum(smoothed_counts) for count in smoothed_counts])
    city_hours = (
        counts.groupBy("city")
        .agg(F.sum("seen").alias("city_total"))
        .select("*", F.posexplode(fleet_profile).alias("hour", "share"))
        .join(counts, ["city", "hour"], "left")
    )
    prior_mean = F.expr("city_total * share")
    prior_weight = prior_cv**-2
    posterior_mean = (
        prior_mean * (prior_weight + F.zeroifnull("seen")) / (prior_weight + prior_mean)
    )
    share = posterior_mean / F.sum(posterior_mean).over(Window.partitionBy("city"))
    expected_by_city = city_hours.withColumn(
        "expected", share * F.col("city_total") / days
    ).groupBy("city")
    profile = F.map_from_entries(F.collect_list(F.struct("hour", "expected")))
    return expected_by_city.agg(profile.alias("profile"))


@job
def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = DEFAULT_PERIOD.start_ms + 10 * DAY_MS,
    training_days: int = 10,
    hours_ahead: int = 48,
) -> DataFrame:
    """Forecast hourly starts per city alongside actual counts. ``from_ms`` must be on the hour."""
    training_period = Period(from_ms - training_days * DAY_MS, from_ms)
    forecast_period = Period(from_ms, from_ms + hours_ahead * HOUR_MS)
    run_starts = starts(read_table(spark, data_dir, "messenger"))
    run_starts = run_starts.filter(
        training_period.contains("begin_ms") | forecast_period.contains("begin_ms")
    )
    hourly_starts = materialize(
        with_device_columns(run_starts, read_table(spark, data_dir, "gensets"), "city")
        .filter("city IS NOT NULL")
        .groupBy("city", floor_to("begin_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("starts"))
    )
    forecast_hours = F.expr(
        f"sequence({from_ms}L, {forecast_period.stop_ms - 1}L, {HOUR_MS}L)"
    )
    predicted = F.expr(f"profile[{_HOUR_OF_DAY}] AS predicted")
    return (
        estimate_daily_profiles(
            hourly_starts.filter(training_period.contains("hour_ms")), training_days
        )
        .withColumn("hour_ms", F.explode(forecast_hours))
        .join(hourly_starts, ["city", "hour_ms"], "left")
        .select("city", "hour_ms", F.zeroifnull("starts").alias("actual"), predicted)
    )
