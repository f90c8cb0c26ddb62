"""Replay a stream's backlog in arrival order, in bounded time ranges.

Spark reads files in write order, which may differ from the arrival order of their rows. A watermark
would then drop rows, while a single batch for the whole backlog would not commit progress or evict
state along the way. New rows are therefore staged in partitions by arrival time range, which are
released to the stream one at a time. A restart resumes from the range where it stopped.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.functions.times import time_to_next_boundary
from crankwatch.periods import DAY_MS
from crankwatch.session import parallelism, session_default, session_settings
from crankwatch.sources.fanout import cached
from crankwatch.sources.files import unsorted_writes
from crankwatch.sources.inputs import BATCH_BYTES_PER_TASK, UNLIMITED_MAX_FILE_AGE
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream

RANGE_MS_SETTING = "spark.crankwatch.backlogRangeMs"
BATCH_BYTES_SETTING = "spark.crankwatch.backlogBatchBytes"

_UNTIL = "until_ms"
# Without a limit, a range of narrow rows would fit in one row group, which can't be split across tasks.
_ROWS_PER_FILE = 250_000


class Backlog:
    """Source rows staged for a stream, partitioned by ``until``, the end of their time range."""

    def __init__(
        self, source: DataFrame, until: Column, workspace: Workspace, name: str
    ) -> None:
        self.source = source
        self.until = until.cast("long")
        self.workspace = workspace
        self.name = name
        self.filed = workspace.collection(f"{name}-backlog").commits
        self.released = self.filed.folder / "released"

    def gather(self, is_late: Column | None = None) -> None:
        """Stage new source rows, sending late rows to this backlog's quarantine table instead."""

        def stage_batch(batch_df: DataFrame, label: str) -> None:
            rebalanced_df = batch_df.withColumn(_UNTIL, self.until).hint(
                "rebalance", _UNTIL
            )
            spark = batch_df.sparkSession
            with (
                unsorted_writes(spark),
                session_default(
                    spark, "spark.sql.files.maxRecordsPerFile", str(_ROWS_PER_FILE)
                ),
            ):
                self.filed.write(rebalanced_df, label, split_by=[_UNTIL])

        def quarantine_and_stage(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df):
                if late_count := batch_df.filter(is_late).count():
                    logging.getLogger(__name__).warning(
                        "%s: %d late rows", self.name, late_count
                    )
                self.workspace.quarantine(self.name).append(
                    batch_df.filter(is_late), label
                )
                stage_batch(batch_df.filter(~is_late), label)

        batch_handler = stage_batch if is_late is None else quarantine_and_stage
        start_stream(self.source, batch_handler, self.workspace, f"{self.name}-backlog")

    def released_until(self) -> int | None:
        names = self.released.find("*")
        return max((int(name.partition("_")[0]) for name in names), default=None)

    def waiting(self) -> dict[int, list[int]]:
        """Map each pending range, in time order, to the numbers of the commits that wrote to it."""
        completed_commits = {commit.number for commit in self.filed.history()}
        ranges = {}
        for path in self.filed.folder.find(f"*/{_UNTIL}=*"):
            commit_no, until_ms = (
                int(name.partition("=")[2]) for name in path.split("/")
            )
            if commit_no in completed_commits:
                ranges.setdefault(until_ms, []).append(commit_no)
        return dict(sorted(ranges.items()))

    def release(self, until_ms: int, commit_numbers: list[int]) -> int:
        """Make a pending range visible to `stream` and return its size in bytes."""
        total_bytes = 0
        for commit_no in commit_numbers:
            folder = self.filed.folder_of(commit_no) / f"{_UNTIL}={until_ms}"
            total_bytes += folder.size()
            folder.move_to(self.released / f"{until_ms}_{commit_no}")
        return total_bytes

    def stream(self) -> DataFrame:
        """Stream the released rows. Each micro-batch reads everything released since the last one."""
        reader = self.workspace.spark.readStream.schema(self.source.schema)
        return reader.option("maxFileAge", UNLIMITED_MAX_FILE_AGE).parquet(
            f"{self.released.path}/*"
        )

    def latest(self, column: str) -> int | None:
        """Return the maximum value of a column in the latest released range, if any."""
        if (until_ms := self.released_until()) is None:
            return None
        latest_range_df = self.workspace.spark.read.parquet(
            f"{self.released.path}/{until_ms}_*"
        )
        return latest_range_df.agg(F.max(column)).first()[0]


def drain_in_order(
    source: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    workspace: Workspace,
    name: str,
    arrival: str,
    event: str,
    max_skew_ms: int = 0,
) -> None:
    """Run a watermarked stream over the new rows of ``source``, ordered by ``arrival`` time.

    A row's ``event`` time must be within ``max_skew_ms`` of its arrival time. Late rows that may
    already be behind the watermark are quarantined under ``name`` rather than silently dropped.
    """
    spark = workspace.spark
    range_ms = int(spark.conf.get(RANGE_MS_SETTING, str(DAY_MS)))
    default_batch_bytes = parallelism(spark) * BATCH_BYTES_PER_TASK
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_batch_bytes)))
    backlog = Backlog(
        source,
        F.col(arrival) + time_to_next_boundary(arrival, range_ms),
        workspace,
        name,
    )
    latest_arrival_ms = backlog.latest(arrival)
    backlog.gather(
        None
        if latest_arrival_ms is None
        else F.col(event) < latest_arrival_ms - max_skew_ms
    )
    unread_bytes = 0
    # A session window sorts a task's entire input, so raise the open cost to get one file per task.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    ):
        for until_ms, commit_numbers in backlog.waiting().items():
            if unread_bytes >= batch_bytes:
                start_query(backlog.stream())
                unread_bytes = 0
            unread_bytes += backlog.release(until_ms, commit_numbers)
        start_query(backlog.stream())
