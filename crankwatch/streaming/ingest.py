"""Streaming jobs that route device messages and keep the stored tables up to date."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.records import DEVICE_TOPICS, SEQ_HEADER, filter_by_topics
from crankwatch.plans.ingest import FEEDS, Feed, validate_device_records, route_messages
from crankwatch.registry import job
from crankwatch.sources.fanout import cached, run_concurrently
from crankwatch.sources.inputs import stream_records, stream_table
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream


def start_routing(
    records_df: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Route device messages to their topics by message id, and quarantine those without one."""

    def route_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            route_messages(batch_df, workspace, strict, label)

    return start_stream(
        validate_device_records(records_df), route_batch, workspace, "routing", every
    )


def start_ingest(
    records_df: DataFrame,
    data_dir: str,
    workspace: Workspace,
    every: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> StreamingQuery:
    """Load each feed into its table, which is seeded from the existing table in ``data_dir``."""
    feed_tables = [(feed, feed.table(workspace, data_dir)) for feed in feeds]

    def load_batch(batch_df: DataFrame, label: str) -> None:
        # Not cached: each feed reads the batch once, and a cache would hold all raw payloads uncompressed.
        load_tasks = [
            partial(feed.load, batch_df, table, workspace, label)
            for feed, table in feed_tables
        ]
        run_concurrently(batch_df.sparkSession, *load_tasks)

    topics = [feed.topic for feed in feeds]
    query_name = "-".join(["ingest", *topics])
    return start_stream(
        filter_by_topics(records_df, *topics), load_batch, workspace, query_name, every
    )


@job
def broker_route_stream(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Route device messages exactly once across restarts, and return the published records."""
    workspace = workspace or Workspace(spark)
    records_df = stream_table(spark, data_dir, "broker_records")
    start_routing(records_df, workspace, strict=strict)
    published_df = workspace.read_topics(*DEVICE_TOPICS, headers=SEQ_HEADER)
    return published_df.select("topic", "seq", "key", "value")


@job
def topic_ingest_to_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert topic records into the telemetry, user and genset tables, and return their rows.

    The last write per key wins. ``source_seq`` identifies that write, or is null for untouched rows.
    """
    workspace = workspace or Workspace(spark)
    records_df = stream_records(spark, data_dir, *(feed.topic for feed in FEEDS))
    start_ingest(records_df, data_dir, workspace)
    # A database table may lack ``source_seq``, so conform each table to the output schema.
    output_schema = StructType.fromDDL(
        "table_name STRING, msgid STRING, time BIGINT, source_seq BIGINT"
    )
    table_dfs = {
        feed.table_name: feed.table(workspace, data_dir).read() for feed in FEEDS
    }
    tagged_dfs = [
        df.withColumn("table_name", F.lit(name)) for name, df in table_dfs.items()
    ]
    return reduce(DataFrame.unionByName, (df.to(output_schema) for df in tagged_dfs))
