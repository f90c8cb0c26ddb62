"""Streaming jobs that timestamp, normalize, deduplicate or copy broker records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.records import (
    BAD_JSON,
    DEVICE_TOPICS,
    DOCUMENT_TOPIC,
    ROUTED,
    SEQ_HEADER,
    STATUS_TOPIC,
    TELEMETRY_TOPIC,
    filter_valid_records,
    filter_by_topics,
    get_quarantine_records,
    validate_records,
)
from crankwatch.functions.times import processing_time_ms
from crankwatch.operators.json_codec import (
    decode_json,
    decode_records,
    encode_keyed_json,
)
from crankwatch.periods import DAY_MS, DEFAULT_CLOCK_MS
from crankwatch.registry import job
from crankwatch.schemas import STATUS, TELEMETRY
from crankwatch.sources.fanout import cached
from crankwatch.sources.inputs import read_table, stream_records, stream_table
from crankwatch.sources.scratch import ScratchFolder, shared_folder
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import BatchHandler, start_stream

STAMPED_STATUS_TOPIC = "statusAnalytic"
CLEAN_TELEMETRY_TOPIC = "messengerClean"
UNIQUE_MESSAGES_TOPIC = "uniqueMessages"
DOCUMENTS = "documents"
LOG_ARCHIVE = "log_archive"

_MESSAGE_KEY = ["msgid", "topic"]
_DOCUMENT_SCHEMA = "seq BIGINT, document STRING"
_ARCHIVE_SCHEMA = (
    "topic STRING, partition_no INT, offset_no LONG, received_ms LONG, payload STRING"
)
_STAMPED_SCHEMA = "status STRING, rpi STRING, msgid STRING, type STRING, time BIGINT"


def stamp_status(records: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Decode status records and add the processing time. Malformed payloads yield null fields."""
    processing_time = processing_time_ms(clock_ms).alias("time")
    return decode_json(records, STATUS).select(
        "seq", "status", "rpi", "msgid", "type", processing_time
    )


def normalize_telemetry(records: DataFrame) -> DataFrame:
    """Parse records with the telemetry schema, without dropping any rows."""
    return decode_json(records, TELEMETRY).select("seq", *TELEMETRY.names)


def start_status_stamping(
    records: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    clock_ms: int | None = None,
    source_topic: str = STATUS_TOPIC,
    target_topic: str = STAMPED_STATUS_TOPIC,
) -> StreamingQuery:
    """Publish status records keyed by ``msgid``, timestamped with ``clock_ms`` or the current time."""
    timestamped = stamp_status(filter_by_topics(records, source_topic), clock_ms)
    encoded = encode_keyed_json(timestamped, "msgid", headers=["seq"])
    topic = workspace.topic(target_topic)
    return start_stream(encoded, topic.append, workspace, "status-stamping", every)


def start_telemetry_cleaning(
    records: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Publish each telemetry record's schema fields as compact JSON, keyed by ``msgid``."""
    messages = normalize_telemetry(filter_by_topics(records, TELEMETRY_TOPIC))
    encoded = encode_keyed_json(messages, "msgid", headers=["seq"])
    topic = workspace.topic(CLEAN_TELEMETRY_TOPIC)
    return start_stream(encoded, topic.append, workspace, "telemetry-cleaning", every)


def start_deduplication(
    records: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Deduplicate and publish device messages, and quarantine records without a key.

    Duplicates within a batch are pre-aggregated before the shuffle, so a hot key cannot overload
    one task. The remaining rows are checked against previously seen keys, reading only the state
    partitions that the batch touches. With a ``horizon`` such as ``"1 day"``, a key that recurs
    more than that long after its last published record counts as a new message.
    """
    seen_table = workspace.state("seen_messages", _MESSAGE_KEY)
    is_duplicate = F.isnotnull("passed_ms")
    if horizon:
        expiry = f"timestamp_millis(passed_ms) + INTERVAL {horizon}"
        is_duplicate &= F.expr(f"timestamp_millis(received_ms) <= {expiry}")

    def publish_batch(batch: DataFrame, label: str) -> None:
        first_record = F.min_by(F.struct("seq", "payload", "received_ms"), "seq").alias(
            "first"
        )
        deduplicated = (
            batch.groupBy(*_MESSAGE_KEY)
            .agg(first_record)
            .select(*_MESSAGE_KEY, "first.*")
        )
        with cached(deduplicated) as messages:
            if seen_table.exists(before=label):
                seen_keys = seen_table.read(
                    before=label, only=messages.select(*_MESSAGE_KEY)
                )
                messages = messages.join(seen_keys, _MESSAGE_KEY, "left").filter(
                    ~is_duplicate
                )
            output = messages.selectExpr(
                "msgid AS key", "payload AS value", "topic AS origin", "seq"
            )
            workspace.topic(UNIQUE_MESSAGES_TOPIC).append(output, label)
            seen_table.upsert(
                messages.selectExpr(*_MESSAGE_KEY, "received_ms AS passed_ms"), label
            )

    validated = validate_records(filter_by_topics(records, *DEVICE_TOPICS))
    return _start_with_quarantine(
        validated, publish_batch, workspace, "deduplication", every
    )


def start_document_copy(
    records: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Append JSON objects unchanged to the document collection, and quarantine other payloads."""
    outcome = F.when(F.col("is_object"), ROUTED).otherwise(BAD_JSON)
    validated = decode_json(filter_by_topics(records, DOCUMENT_TOPIC)).withColumn(
        "outcome", outcome
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        documents = batch.selectExpr("seq", "payload AS document")
        workspace.documents(DOCUMENTS, _DOCUMENT_SCHEMA).append(documents, label)

    return _start_with_quarantine(
        validated, write_batch, workspace, "document-copy", every
    )


def start_log_archive(
    broker_log: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Append every record of a `Broker.log` to the archive, unchanged."""
    archive = workspace.documents(LOG_ARCHIVE, _ARCHIVE_SCHEMA)
    return start_stream(broker_log, archive.append, workspace, "log-archive", every)


def _start_with_quarantine(
    validated: DataFrame,
    handler: BatchHandler,
    workspace: Workspace,
    name: str,
    every: str | None,
) -> StreamingQuery:
    def route_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            handler(filter_valid_records(batch), label)
            workspace.quarantine(name).append(get_quarantine_records(batch), label)

    return start_stream(validated, route_batch, workspace, name, every)


@job
def status_stamp_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Decode device status messages, add the processing time and republish them keyed by ID."""
    workspace = workspace or Workspace(spark)
    start_status_stamping(stream_records(spark, data_dir, STATUS_TOPIC), workspace)
    return decode_records(
        workspace.topic(STAMPED_STATUS_TOPIC, SEQ_HEADER).read(), _STAMPED_SCHEMA
    )


@job
def status_stream_restart(
    spark: SparkSession,
    data_dir: str,
    stop_ms: int = DEFAULT_CLOCK_MS + DAY_MS,
    resume_ms: int = DEFAULT_CLOCK_MS + 2 * DAY_MS,
) -> DataFrame:
    """Exercise the status stream's checkpoint recovery after input expiry and return its output.

    The records received before ``stop_ms`` are landed for the first run and deleted after it. The
    rest are landed for the second run, and a third run has no new input.
    """
    workspace = Workspace(spark)
    records = filter_by_topics(
        read_table(spark, data_dir, "broker_records"), STATUS_TOPIC
    )
    landing_dir = ScratchFolder(shared_folder(spark))

    def run_stream(clock_ms: int) -> None:
        source = spark.readStream.schema(records.schema).parquet(
            f"{landing_dir.path}/*/*"
        )
        start_status_stamping(source, workspace, clock_ms=clock_ms)

    first_run_dir = ScratchFolder(landing_dir)
    first_run_dir.store(records.filter(F.col("received_ms") < stop_ms))
    run_stream(stop_ms)
    first_run_dir.discard()
    ScratchFolder(landing_dir).store(records.filter(F.col("received_ms") >= stop_ms))
    run_stream(resume_ms)
    run_stream(resume_ms)

    processing_time = F.from_json("value", "time BIGINT")["time"]
    published = workspace.topic(STAMPED_STATUS_TOPIC).read()
    return published.select(
        "seq",
        F.when(processing_time <= stop_ms, 1).otherwise(2).alias("run_no"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@job
def telemetry_clean_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Conform raw telemetry messages to the telemetry schema and republish them as keyed JSON."""
    workspace = workspace or Workspace(spark)
    start_telemetry_cleaning(
        stream_records(spark, data_dir, TELEMETRY_TOPIC), workspace
    )
    published = workspace.topic(CLEAN_TELEMETRY_TOPIC, SEQ_HEADER).read()
    return published.selectExpr("seq", "key AS msg_key", "value AS msg_value")


@job
def redelivery_dedupe_stream(
    spark: SparkSession,
    data_dir: str,
    horizon: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Republish device messages without the duplicates caused by at-least-once delivery."""
    workspace = workspace or Workspace(spark)
    start_deduplication(
        stream_records(spark, data_dir, *DEVICE_TOPICS), workspace, horizon=horizon
    )
    published = workspace.topic(
        UNIQUE_MESSAGES_TOPIC, f"origin STRING, {SEQ_HEADER}"
    ).read()
    return published.selectExpr(
        "origin AS topic", "key AS msgid", "seq", "value AS payload"
    )


@job
def document_sink_copy(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Copy schemaless JSON documents verbatim from their topic into a collection."""
    workspace = workspace or Workspace(spark)
    start_document_copy(stream_records(spark, data_dir, DOCUMENT_TOPIC), workspace)
    return workspace.documents(DOCUMENTS, _DOCUMENT_SCHEMA).read()


@job
def partitioned_log_archive(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Archive raw broker records exactly once, to preserve them beyond the retention period.

    Records are identified by topic, partition and offset, so redeliveries and malformed payloads
    keep their own rows. Each partition resumes from its checkpointed offset. If no broker is
    configured, the landed records are treated as one partition, with ``seq`` as the offset.
    """
    workspace = workspace or Workspace(spark)
    if workspace.broker:
        broker_log = workspace.broker.log(spark)
    else:
        broker_log = stream_table(spark, data_dir, "broker_records").selectExpr(
            "topic", "0 AS partition_no", "seq AS offset_no", "received_ms", "payload"
        )
    start_log_archive(broker_log, workspace)
    return workspace.documents(LOG_ARCHIVE, _ARCHIVE_SCHEMA).read()
