"""Storage for the tables, topics, checkpoints and models that jobs use."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.sources.commits import CommitLog
from crankwatch.sources.external import (
    Broker,
    BrokerTopic,
    Database,
    DatabaseCollection,
    DatabaseTable,
)
from crankwatch.sources.files import Folder
from crankwatch.sources.keyed_table import KeyedTable
from crankwatch.sources.models import ModelStore
from crankwatch.sources.scratch import shared_folder
from crankwatch.sources.tables import AppendOnlyTable, DailyTable, SnapshotTable

# These keyed tables are queried by time range, so they are subpartitioned by the day of ``time``.
_TIME_SERIES_TABLES = ("messenger", "analyticoperation", "detectfalse")


class Workspace:
    """A shared output folder. A job rerun with the same workspace resumes from its saved state.

    ``root`` defaults to a new folder under the session's ``spark.checkpoint.dir``. If ``broker``,
    ``database`` or ``document_store`` is given, it replaces the folder as the backend for topics,
    keyed tables or documents respectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        broker: Broker | None = None,
        database: Database | None = None,
        document_store: Database | None = None,
    ) -> None:
        self.spark = spark
        self.root = (
            Folder(spark, root)
            if root
            else shared_folder(spark) / f"workspace-{uuid.uuid4().hex}"
        )
        self.broker = broker
        self.database = database
        self.document_store = document_store
        self._opened: dict[str, CommitLog] = {}

    def table(
        self,
        name: str,
        key: Sequence[str] = ("id",),
        seed: DataFrame | None = None,
        version: str | None = None,
        part: Column | None = None,
    ) -> KeyedTable | DatabaseTable:
        if self.database:
            return DatabaseTable(self.spark, self.database, name)
        commits = self._commits(f"tables/{name}")
        return KeyedTable(
            commits, key, seed, version, part, by_day=name in _TIME_SERIES_TABLES
        )

    def state(
        self, name: str, key: Sequence[str], part: Column | None = None
    ) -> KeyedTable:
        """Return a state table, which a job reads before every write. It is always file-backed."""
        return KeyedTable(self._commits(f"state/{name}"), key, part=part)

    def daily_table(self, name: str) -> DailyTable:
        return DailyTable(self._commits(f"daily/{name}"))

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self._commits(f"snapshots/{name}"))

    def topic(self, name: str, headers: str = "") -> AppendOnlyTable | BrokerTopic:
        """Return a topic of ``key``/``value`` records. Any other columns are sent as headers.

        Brokers do not preserve header types, so ``headers`` gives the schema of those to read back.
        """
        if self.broker:
            return BrokerTopic(self.spark, self.broker, name, headers)
        return AppendOnlyTable(self._commits(f"topics/{name}"))

    def read_topics(self, *names: str, headers: str = "") -> DataFrame:
        """Union the records of several topics, adding a ``topic`` column with the topic name."""
        topic_dfs = [
            self.topic(name, headers).read().withColumn("topic", F.lit(name))
            for name in names
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), topic_dfs
        )

    def documents(self, name: str, schema: str) -> AppendOnlyTable | DatabaseCollection:
        """Return a collection for downstream systems, backed by the document store if configured."""
        if self.document_store:
            checkpoint = self.checkpoint(f"documents-{name}")
            return DatabaseCollection(self.document_store, name, schema, checkpoint)
        return self.collection(name, schema)

    def collection(self, name: str, schema: str | None = None) -> AppendOnlyTable:
        """Return an append-only table. With ``schema``, it can be read before the first write."""
        return AppendOnlyTable(self._commits(f"collections/{name}", schema))

    def quarantine(self, name: str) -> AppendOnlyTable:
        """Return the quarantine table for a job's rejected records."""
        return AppendOnlyTable(self._commits(f"quarantine/{name}"))

    def checkpoint(self, name: str) -> Folder:
        return self.root / f"checkpoints/{name}"

    def model(self, name: str) -> ModelStore:
        return ModelStore(self._commits(f"models/{name}"))

    def _commits(self, path: str, schema: str | None = None) -> CommitLog:
        return self._opened.setdefault(path, CommitLog(self.root / path, schema))
