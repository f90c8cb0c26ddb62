"""Streaming jobs for sensor readings: fault alerts, windowed metrics and anomaly scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.fleet import (
    UNKNOWN_MODEL,
    enrich_batch_with_owner,
    with_device_columns,
)
from crankwatch.facts.readings import faults, with_required_metrics, readings
from crankwatch.facts.records import (
    SEQ_HEADER,
    TELEMETRY_TOPIC,
    filter_by_topics,
    parse_telemetry_deliveries,
)
from crankwatch.learning.anomaly import NormalBehaviour
from crankwatch.learning.features import filter_complete_features
from crankwatch.metrics import FEATURES, RUN_TIMES
from crankwatch.operators.json_codec import decode_records, encode_keyed_json
from crankwatch.operators.redelivery import deduplicate_stream
from crankwatch.periods import LOOKBACK_MS
from crankwatch.registry import job
from crankwatch.sources.inputs import (
    read_table,
    read_tables,
    stream_records,
    stream_table,
)
from crankwatch.sources.keyed_table import partition_by_day
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.backlog import drain_in_order
from crankwatch.streaming.event_time import (
    epoch_ms,
    filter_within_clock_skew,
    with_event_time_watermark,
)
from crankwatch.streaming.relays import normalize_telemetry
from crankwatch.streaming.runner import start_stream

FAULT_ALERTS_TOPIC = "faultAlerts"
ANOMALY_SCORES_TOPIC = "anomalyScores"
ANOMALY_MODEL = "normal_behaviour"

_ALERT_SCHEMA = """
    msgid STRING, rpi STRING, time BIGINT, metric STRING, value DOUBLE, side STRING, user_id STRING
"""
_SCORE_SCHEMA = "msgid STRING, score DOUBLE, anomalous BOOLEAN"
_WINDOWS_TABLE = "metric_windows"
_WINDOWS_KEY = ("window_ms", "city", "metric")


def start_fault_alerts(
    records: DataFrame,
    rules: DataFrame,
    gensets: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Publish fault alerts, deduplicated with no time limit. Only faults are kept in state."""
    dedup_keys = ["msgid", "rpi", "time", "metric", "value"]
    faults_df = faults(parse_telemetry_deliveries(records), rules).select(
        *dedup_keys, "side"
    )
    # Add zero to normalize -0.0 to 0.0, because the state store compares keys as bytes.
    unique_faults = deduplicate_stream(
        faults_df.withColumn("value", F.col("value") + 0.0), dedup_keys
    )

    def publish_alerts(batch: DataFrame, label: str) -> None:
        with staged(workspace.spark, batch) as alerts:
            encoded = encode_keyed_json(
                enrich_batch_with_owner(alerts, gensets), "msgid"
            )
            workspace.topic(FAULT_ALERTS_TOPIC).append(encoded, label)

    return start_stream(unique_faults, publish_alerts, workspace, "fault-alerts", every)


def start_metric_windows(
    messages: DataFrame,
    gensets: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    length: str = "30 minutes",
    slide: str = "10 minutes",
    max_skew_ms: int = LOOKBACK_MS,
) -> StreamingQuery:
    """Upsert sliding-window aggregates in update mode, so the table includes open windows."""
    within_skew = filter_within_clock_skew(messages, "time", "stored_ms", max_skew_ms)
    watermarked = with_event_time_watermark(within_skew, "time", max_skew_ms).select(
        "at", "rpi", "data"
    )
    enriched = with_device_columns(watermarked, gensets, "city").fillna(
        UNKNOWN_MODEL, ["city"]
    )
    window_stats = (
        readings(enriched, without=RUN_TIMES)
        .groupBy(F.window("at", length, slide), "city", "metric")
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(epoch_ms("window.start").alias("window_ms"), "*")
        .drop("window")
    )
    table = workspace.table(
        _WINDOWS_TABLE, _WINDOWS_KEY, part=partition_by_day("window_ms")
    )
    return start_stream(
        window_stats, table.upsert, workspace, _WINDOWS_TABLE, every, "update"
    )


def start_anomaly_scoring(
    records: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Score each message that has all electrical features, using the workspace's saved model."""
    model = workspace.model(ANOMALY_MODEL).load(NormalBehaviour)
    messages = normalize_telemetry(filter_by_topics(records, TELEMETRY_TOPIC))
    scored = model.score(with_required_metrics(messages, FEATURES))
    encoded = encode_keyed_json(
        scored, "msgid", ["msgid", "score", "anomalous"], ["seq"]
    )
    topic = workspace.topic(ANOMALY_SCORES_TOPIC)
    return start_stream(encoded, topic.append, workspace, "anomaly-scoring", every)


@job
def stream_fault_alerts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Alert owners to out-of-range readings in the raw telemetry topic, once per fault."""
    workspace = workspace or Workspace(spark)
    records = stream_records(spark, data_dir, TELEMETRY_TOPIC)
    rules, gensets = read_tables(spark, data_dir, "fault_rules", "gensets")
    start_fault_alerts(records, rules, gensets, workspace)
    return decode_records(workspace.topic(FAULT_ALERTS_TOPIC).read(), _ALERT_SCHEMA)


@job
def stream_metric_windows(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute count, mean, min and max per city and metric over 30-minute sliding windows."""
    workspace = workspace or Workspace(spark)
    messages = stream_table(spark, data_dir, "messenger").select(
        "rpi", "time", "data", "stored_ms"
    )
    within_skew = filter_within_clock_skew(messages, "time", "stored_ms", LOOKBACK_MS)
    gensets = read_table(spark, data_dir, "gensets")
    start_query = partial(start_metric_windows, gensets=gensets, workspace=workspace)
    drain_in_order(
        within_skew,
        start_query,
        workspace,
        _WINDOWS_TABLE,
        "stored_ms",
        "time",
        LOOKBACK_MS,
    )
    return workspace.table(_WINDOWS_TABLE, _WINDOWS_KEY).read()


@job
def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train the anomaly model on historical electrical readings, then score incoming messages."""
    workspace = workspace or Workspace(spark)
    training_df = filter_complete_features(read_table(spark, data_dir, "ml_readings"))
    workspace.model(ANOMALY_MODEL).save(NormalBehaviour.fit(training_df, FEATURES))
    records = stream_records(spark, data_dir, TELEMETRY_TOPIC)
    start_anomaly_scoring(records, workspace)
    return decode_records(
        workspace.topic(ANOMALY_SCORES_TOPIC, SEQ_HEADER).read(), _SCORE_SCHEMA
    )
