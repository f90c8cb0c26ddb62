"""Start streaming queries that can restart without data loss or duplicates.

Each stream has its own checkpoint in the workspace and labels its writes with the query ID and
batch ID. This makes writes idempotent: when Spark replays a batch after a crash, completed writes
are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crankwatch.session import session_settings
from crankwatch.sources.fanout import cached
from crankwatch.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, str], object]

_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# Keep state in RocksDB and merge session windows before the shuffle, unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    workspace: Workspace,
    name: str,
    every: str | None = None,
    output_mode: str = "append",
    acts_on_watermark: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, label)`` for each micro-batch.

    If ``every`` sets a trigger interval (such as ``"10 seconds"``), the query runs until stopped.
    Otherwise the call blocks until all available input is processed. If there has never been any
    input, the handler receives one empty batch so that the stream's outputs are readable.

    Set ``acts_on_watermark`` to run a no-data micro-batch whenever the watermark advances. Without
    it, state eviction is deferred to the next batch with data.
    """
    spark = stream.sparkSession
    checkpoint = workspace.checkpoint(name)
    replayable_ids = {path.partition("/")[2] for path in checkpoint.find("offsets/*")}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but its new query ID keeps labels unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"{name}-{query_id}-{batch_id}"
        if str(batch_id) not in replayable_ids:
            handler(batch, label)
            return
        # Materialize the replayed batch so its state is committed even if every write is skipped.
        with cached(batch):
            batch.count()
            handler(batch, label)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    query_conf[_EMPTY_BATCHES_SETTING] = str(acts_on_watermark).lower()
    # A query copies the session config on start, so the original values can then be restored.
    with session_settings(spark, query_conf):
        query = writer.option("checkpointLocation", checkpoint.path).start()
    if not every:
        query.awaitTermination()
        if not replayable_ids and not checkpoint.find("offsets/*"):
            handler(spark.read.schema(stream.schema).parquet(), f"{name}-empty")
    return query
