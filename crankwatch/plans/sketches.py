"""Approximate reports built from bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.fleet import with_model
from crankwatch.facts.readings import readings
from crankwatch.functions.times import utc_day
from crankwatch.metrics import RUN_TIMES
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.workspace import Workspace

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_K = 14
# A percentile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_TRACKED_DEVICES = 10_000


def build_daily_summaries(messages: DataFrame) -> DataFrame:
    """Compute the message count and mergeable device and session HLL sketches per ingestion day."""

    def build_sketch(column: str) -> Column:
        # Hash first so that an empty string counts as an ID; the sketch would otherwise ignore it.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_K
        )

    return messages.groupBy(utc_day("stored_ms").alias("day")).agg(
        F.count("*").alias("messages"),
        build_sketch("rpi").alias("devices"),
        build_sketch("sessionid").alias("sessions"),
    )


def merge_daily_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Sum message counts and estimate distinct devices and sessions, grouped by ``keys``.

    ``summaries`` can be any subset of the rows from `build_daily_summaries`.
    """
    return summaries.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions"),
    )


@job
def approx_active_devices(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate daily and trailing seven-day active device counts from stored daily sketches."""
    table = (workspace or Workspace(spark)).table(
        "daily_activity", ["day"], part=F.year("day")
    )
    summaries = table.upsert(
        build_daily_summaries(read_table(spark, data_dir, "messenger"))
    ).read()
    windowed = summaries.withColumn(
        "day", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    trailing_7d = merge_daily_summaries(windowed, "day").selectExpr(
        "day", "devices AS devices_7d"
    )
    return merge_daily_summaries(summaries, "day").join(trailing_7d, "day")


@job
def approx_metric_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each metric per genset model, to help set fault thresholds."""
    messages = read_table(spark, data_dir, "messenger").select("rpi", "data")
    enriched = with_model(messages, read_table(spark, data_dir, "gensets"))
    probabilities = [percent / 100 for percent in percents]
    return (
        readings(enriched, without=RUN_TIMES)
        .groupBy("model", "metric")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", F.posexplode("values").alias("index", "value"))
        .withColumn("percent", F.get(F.lit(list(percents)), "index"))
        .select("model", "metric", "percent", "readings", "value")
    )


@job
def approx_chatty_devices(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter devices by their share of each day's messages, in bounded memory.

    The threshold is set to 90% of ``share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = max(_TRACKED_DEVICES, 50 * top_k)
    return (
        read_table(spark, data_dir, "messenger")
        .filter("rpi IS NOT NULL")
        .groupBy(utc_day("stored_ms").alias("day"))
        .agg(
            F.count("*").alias("day_messages"),
            F.expr(f"approx_top_k(rpi, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .selectExpr("day", "inline(leaders) AS (rpi, messages)", "day_messages")
        .filter(F.col("messages") >= threshold * F.col("day_messages"))
    )
