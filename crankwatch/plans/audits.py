"""Data quality reports on incoming payloads, message ids, metrics and delivery lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import entries
from crankwatch.facts.records import BAD_JSON, NO_KEY, validate_records
from crankwatch.functions.identifiers import (
    extract_device_id,
    extract_message_kind,
    id_time,
)
from crankwatch.functions.numbers import finite_number
from crankwatch.functions.times import utc_day
from crankwatch.operators.json_codec import decode_json, explode_top_level_fields
from crankwatch.operators.ranking import exact_percentiles
from crankwatch.periods import LOOKBACK_MS, MINUTE_MS
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize

_PAYLOAD_CLASSES = ("blank", "malformed", "unkeyed", "keyed")


@job
def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed, unkeyed and redelivered payloads per topic.

    A key is conflicting if it has more than one distinct payload. SHA-256 digests are compared
    to avoid shuffling the full payloads.
    """
    unparsable_kind = F.when(F.col("payload").rlike(r"\S"), "malformed").otherwise(
        "blank"
    )
    outcome = F.col("outcome")
    kind = F.when(outcome == BAD_JSON, unparsable_kind).when(
        outcome == NO_KEY, "unkeyed"
    )
    per_key = (
        validate_records(read_table(spark, data_dir, "broker_records"))
        .withColumns(
            {"kind": kind.otherwise("keyed"), "digest": F.unhex(F.sha2("payload", 256))}
        )
        .groupBy("topic", "kind", "msgid")
        .agg(
            F.count("*").alias("copies"),
            (F.min("digest") != F.max("digest")).alias("differ"),
        )
    )
    return per_key.groupBy("topic").agg(
        F.sum("copies").alias("records"),
        *(
            F.expr(f"sum(IF(kind = '{name}', copies, 0)) AS {name}")
            for name in _PAYLOAD_CLASSES
        ),
        F.count("msgid").alias("distinct_keys"),
        F.expr("sum(IF(kind = 'keyed', copies - 1, 0)) AS repeats"),
        F.expr("count_if(kind = 'keyed' AND differ) AS conflicting_keys"),
    )


@job
def payload_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's top-level fields and JSON types to detect schema drift."""
    objects = decode_json(read_table(spark, data_dir, "broker_records")).filter(
        "is_object"
    )
    return (
        explode_top_level_fields(objects.select("topic", "seq", "payload"))
        .groupBy("topic", "field", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


@job
def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metric with its volume, device count, value range and invalid value count."""
    per_device = (
        entries(read_table(spark, data_dir, "messenger"))
        .filter("metric IS NOT NULL")
        .withColumn("value", finite_number(F.col("v")))
        .groupBy("metric", "rpi")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_first").alias("messages"),
            F.count_if(F.isnull("value")).alias("bad_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("stored_ms").alias("first_stored_ms"),
        )
    )
    return per_device.groupBy("metric").agg(
        F.sum("entries").alias("entries"),
        F.sum("messages").alias("messages"),
        F.count("rpi").alias("devices"),
        F.sum("bad_values").alias("bad_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.min("first_stored_ms").alias("first_stored_ms"),
    )


@job
def message_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse device, time and kind from each message's id and validate them against its fields."""
    verdict = """
        CASE
            WHEN id_time IS NULL THEN 'malformed'
            WHEN device IS DISTINCT FROM rpi THEN 'device_differs'
            WHEN id_time IS DISTINCT FROM time THEN 'time_differs'
            WHEN kind IS DISTINCT FROM type THEN 'kind_differs'
            ELSE 'ok'
        END AS verdict"""
    id_fields = {
        "device": extract_device_id("msgid"),
        "id_time": id_time("msgid"),
        "kind": extract_message_kind("msgid"),
    }
    messages = read_table(spark, data_dir, "messenger")
    return messages.withColumns(id_fields).selectExpr("msgid", *id_fields, verdict)


@job
def delivery_lag_profile(
    spark: SparkSession, data_dir: str, late_ms: int = LOOKBACK_MS
) -> DataFrame:
    """Compute exact daily percentiles of telemetry ingestion lag, for sizing lookback windows."""
    day = utc_day("stored_ms").alias("day")
    lag = F.try_subtract("stored_ms", "time").alias("lag")
    lag_counts = materialize(
        read_table(spark, data_dir, "messenger").groupBy(day, lag).count()
    )
    totals = lag_counts.groupBy("day").agg(
        F.sum("count").alias("messages"),
        F.expr("sum(IF(lag IS NULL, count, 0)) AS untimed"),
        F.expr("sum(IF(lag < 0, count, 0)) AS early"),
        F.expr(f"sum(IF(lag >= {late_ms}, count, 0)) AS late"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return totals.join(
        exact_percentiles(lag_counts, ["day"], "lag", percentiles), "day", "left"
    )


@job
def device_clock_offsets(
    spark: SparkSession, data_dir: str, tolerance_ms: int = MINUTE_MS
) -> DataFrame:
    """Estimate each device's daily clock offset to find clocks that need resetting.

    A message's lead is its event time minus its ingestion time. Individual timestamps can be
    outliers, so ``offset_ms`` is the upper quartile of the leads. Delivery lag also makes a clock
    look slow, so it is "behind" only if both the offset and the maximum lead are below
    ``-tolerance_ms``. If only the offset is, the verdict is "unknown".
    """
    messages = read_table(spark, data_dir, "messenger").dropna(subset=["rpi", "time"])
    day = utc_day("stored_ms").alias("day")
    lead = F.try_subtract("time", "stored_ms").alias("lead")
    lead_counts = materialize(messages.groupBy("rpi", day, lead).count())
    daily_stats = lead_counts.groupBy("rpi", "day").agg(
        F.max("lead").alias("greatest_lead_ms"), F.sum("count").alias("messages")
    )
    verdict = (
        F.when(F.col("offset_ms") > tolerance_ms, "ahead")
        .when(F.col("offset_ms") >= -tolerance_ms, "ok")
        .when(F.col("greatest_lead_ms") < -tolerance_ms, "behind")
        .otherwise("unknown")
    )
    offsets = exact_percentiles(lead_counts, ["rpi", "day"], "lead", {"offset_ms": 75})
    return offsets.join(daily_stats, ["rpi", "day"]).withColumn("verdict", verdict)
