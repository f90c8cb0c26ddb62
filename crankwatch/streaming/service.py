"""Monitoring service that runs streaming queries alongside the scheduled durations job."""

import itertools
import time
import tomllib
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.records import STATUS_TOPIC, TELEMETRY_TOPIC
from crankwatch.facts.runs import extract_reported_times
from crankwatch.operators.json_codec import decode_records
from crankwatch.operators.keyed import latest_by_key
from crankwatch.periods import (
    BATCH_INTERVAL_MS,
    DAY_MS,
    DEFAULT_CLOCK_MS,
    LOOKBACK_MS,
    SECOND_MS,
)
from crankwatch.plans.durations import (
    DURATIONS_TABLE,
    publish_and_upsert_durations,
    recent,
)
from crankwatch.plans.ingest import FEEDS, TELEMETRY_FEED
from crankwatch.registry import job
from crankwatch.sources.external import Broker, Database
from crankwatch.sources.inputs import LiveInputs, read_table, stream_records
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.backlog import Backlog
from crankwatch.streaming.ingest import start_ingest
from crankwatch.streaming.relays import STAMPED_STATUS_TOPIC, start_status_stamping

_STORE_CLASSES = {"broker": Broker, "database": Database, "document_store": Database}


@dataclass(frozen=True)
class ServiceConfig:
    """Service configuration. Unconfigured stores fall back to the workspace directory."""

    status_topic: str = STATUS_TOPIC
    stamped_status_topic: str = STAMPED_STATUS_TOPIC
    durations_topic: str = DURATIONS_TABLE
    batch_interval_ms: int = BATCH_INTERVAL_MS
    lookback_ms: int = LOOKBACK_MS
    stream_interval: str = "10 seconds"
    ingest: bool = False
    ingest_interval: str = "5 minutes"
    broker: Broker | None = None
    database: Database | None = None
    document_store: Database | None = None

    @classmethod
    def load(cls, path: str | None) -> "ServiceConfig":
        """Load the defaults with overrides from an optional TOML file. Unknown keys raise an error."""
        overrides = (
            tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        )
        for name, store_cls in _STORE_CLASSES.items():
            if name in overrides:
                overrides[name] = store_cls(**overrides[name])
        return cls(**overrides)

    def workspace(self, spark: SparkSession, root: str | None = None) -> Workspace:
        return Workspace(spark, root, self.broker, self.database, self.document_store)


def run_service(
    data_dir: str,
    workspace: Workspace,
    config: ServiceConfig,
    batch_runs: int | None = None,
    clock_ms: int | None = None,
) -> None:
    """Run until a query stops or fails, or until ``batch_runs`` runs finish and all streams drain.

    The first batch run starts immediately. ``clock_ms`` overrides the wall clock at startup. Each
    lookback window is relative to its run's scheduled time, so a slow run delays the next one
    without leaving a gap in the data.
    """
    inputs = LiveInputs(str(data_dir), workspace)
    start_time = time.monotonic()
    first_run_ms = int(time.time() * SECOND_MS) if clock_ms is None else clock_ms
    with ExitStack() as stack:
        queries = []
        for query in _start_streams(
            inputs, config, clock_ms, hurried=batch_runs is not None
        ):
            stack.callback(query.stop)
            queries.append(query)
        for offset_ms in itertools.islice(
            itertools.count(0, config.batch_interval_ms), batch_runs
        ):
            if _await_any_termination(queries, start_time + offset_ms / SECOND_MS):
                return
            _run_batch(inputs, config, first_run_ms + offset_ms)
        for query in queries:
            query.processAllAvailable()


def _start_streams(
    inputs: LiveInputs, config: ServiceConfig, clock_ms: int | None, hurried: bool
) -> Iterator[StreamingQuery]:
    """Start and yield each query. ``hurried`` sets a zero trigger interval for drain-and-exit runs."""
    workspace = inputs.workspace
    trigger_override = "0 seconds" if hurried else None
    yield start_status_stamping(
        stream_records(workspace.spark, inputs, config.status_topic),
        workspace,
        trigger_override or config.stream_interval,
        clock_ms,
        config.status_topic,
        config.stamped_status_topic,
    )
    if config.ingest:
        records = stream_records(
            workspace.spark, inputs, *(feed.topic for feed in FEEDS)
        )
        yield start_ingest(
            records,
            inputs.data_dir,
            workspace,
            trigger_override or config.ingest_interval,
        )


def _await_any_termination(queries: list[StreamingQuery], deadline: float) -> bool:
    """Wait for a query to terminate (True) or for the monotonic ``deadline`` to pass (False).

    Query failures propagate to the caller.
    """
    while True:
        remaining_seconds = deadline - time.monotonic()
        if any(
            query.awaitTermination(min(max(remaining_seconds, 0.001), 1))
            for query in queries
        ):
            return True
        if remaining_seconds <= 0:
            return False


def _run_batch(
    inputs: LiveInputs, config: ServiceConfig, run_ms: int, label: str = ""
) -> None:
    workspace = inputs.workspace
    messages = read_table(
        workspace.spark, inputs, "messenger", recent(run_ms, config.lookback_ms)
    )
    with staged(workspace.spark, extract_reported_times(messages)) as reported_times:
        publish_and_upsert_durations(
            reported_times, workspace, run_ms, label, config.durations_topic
        )


@job
def monitor_service_run(
    spark: SparkSession,
    data_dir: str,
    config: ServiceConfig = ServiceConfig(),
    clock_ms: int = DEFAULT_CLOCK_MS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run one service batch, drain the streams, and count published records by topic and key."""
    workspace = workspace or config.workspace(spark)
    run_service(data_dir, workspace, config, batch_runs=1, clock_ms=clock_ms)
    published = workspace.read_topics(
        config.stamped_status_topic, config.durations_topic
    )
    keys = published.selectExpr("topic", "coalesce(key, '') AS msg_key")
    return keys.groupBy("topic", "msg_key").agg(F.count("*").alias("records"))


@job
def ingest_with_scheduled_durations(
    spark: SparkSession,
    data_dir: str,
    config: ServiceConfig = ServiceConfig(),
    clock_ms: int = DEFAULT_CLOCK_MS + 2 * DAY_MS,
    due_runs: int = 4,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Ingest the telemetry backlog, running the durations job at each scheduled time reached.

    Each run sees exactly the telemetry records received by its scheduled time. Records received
    after ``clock_ms`` are deferred to a later call. A new workspace backfills ``due_runs`` runs;
    an existing one resumes after its last completed run, so the job can be interrupted at any
    point and for any length of time.

    Returns the maximum duration that each run published for each message.
    """
    workspace = workspace or config.workspace(spark)
    inputs = LiveInputs(str(data_dir), workspace)
    interval_ms = config.batch_interval_ms
    next_run = F.expr(f"received_ms + pmod({clock_ms} - received_ms, {interval_ms})")
    records = stream_records(spark, inputs, TELEMETRY_TOPIC)
    backlog = Backlog(records, next_run, workspace, "scheduled-ingest")
    backlog.gather()
    completed_runs = workspace.checkpoint("scheduled-runs")
    last_run_ms = max(
        map(int, completed_runs.find("*")), default=clock_ms - due_runs * interval_ms
    )
    for run_ms in reversed(range(clock_ms, last_run_ms, -interval_ms)):
        for cutoff_ms, batch_ids in backlog.waiting().items():
            if cutoff_ms <= run_ms:
                backlog.release(cutoff_ms, batch_ids)
        start_ingest(
            backlog.stream(), inputs.data_dir, workspace, feeds=[TELEMETRY_FEED]
        )
        _run_batch(inputs, config, run_ms, label=f"ingested-{run_ms}")
        completed_runs.mark(str(run_ms))
    published = workspace.topic(config.durations_topic, headers="run_ms BIGINT").read()
    schema = "id STRING, duration DOUBLE, sessionid STRING, rpi STRING, time BIGINT"
    return latest_by_key(
        decode_records(published, schema), ["run_ms", "id"], ["duration"]
    )


def ingest_with_twice_daily_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ingest_with_scheduled_durations` on a 12-hour schedule with the default lookback overlap."""
    interval_ms = DAY_MS // 2
    lookback_ms = interval_ms + LOOKBACK_MS - BATCH_INTERVAL_MS
    config = ServiceConfig(batch_interval_ms=interval_ms, lookback_ms=lookback_ms)
    return ingest_with_scheduled_durations(spark, data_dir, config)
