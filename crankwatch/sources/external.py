"""Broker and database access through Spark connectors, which must be on the classpath."""

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from crankwatch.periods import Period
from crankwatch.session import parallelism
from crankwatch.sources.files import Folder

_KAFKA = "kafka"
_RECORD_COLUMNS = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
    timestamp TIMESTAMP, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""
_MAX_PARTITIONS = 10_000
_BATCH_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster, or any format with Kafka's schema. ``options`` are passed to the connector."""

    servers: str = ""
    options: dict[str, str] = field(default_factory=dict)
    format: str = _KAFKA

    def settings(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def load(
        self,
        reader: DataFrameReader | DataStreamReader,
        topics: tuple[str, ...],
        **extra_options: str,
    ) -> DataFrame:
        """Load raw records from the given topics, or from all topics if none are given."""
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        if self.format != _KAFKA:
            reader = reader.schema(_RECORD_COLUMNS)
        records_df = reader.format(self.format).load(
            **self.settings(**subscription, **extra_options)
        )
        return records_df.filter(F.col("topic").isin(*topics)) if topics else records_df

    def log(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream records, identified by topic, partition and offset, in bounded micro-batches.

        Expired offsets do not fail the query.
        """
        max_offsets = str(parallelism(spark) * _BATCH_RECORDS_PER_TASK)
        defaults = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": max_offsets}
        return self.load(
            spark.readStream, topics, failOnDataLoss="false", **defaults
        ).select(
            "topic",
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.unix_millis("timestamp").alias("received_ms"),
            F.col("value").cast("string").alias("payload"),
        )

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Return the `log` stream projected to the ``broker_records`` schema.

        ``seq`` is unique within a topic and increases with the offset within a partition. This
        preserves per-key write order, because all records for a key go to the same partition.
        """
        seq = F.col("offset_no") * _MAX_PARTITIONS + F.col("partition_no")
        return self.log(spark, *topics).select(
            seq.alias("seq"), "topic", "payload", "received_ms"
        )


@dataclass(frozen=True)
class BrokerTopic:
    """A broker topic with at-least-once delivery, so a retried append may produce duplicates."""

    spark: SparkSession
    broker: Broker
    name: str
    headers: str = ""

    def append(self, records_df: DataFrame, label: str = "") -> None:
        headers = [
            F.struct(F.lit(name), F.col(name).cast("string"))
            for name in records_df.columns
            if name not in ("key", "value")
        ]
        output_df = records_df.select(
            *(F.col(name).cast("binary") for name in ("key", "value")),
            F.lit(self.name).alias("topic"),
            F.array(*headers)
            .cast("array<struct<key:string,value:binary>>")
            .alias("headers"),
        )
        output_df.write.mode("append").format(self.broker.format).save(
            **self.broker.settings()
        )

    def read(self) -> DataFrame:
        """Read each record's ``key`` and ``value``, with its ``headers`` as typed columns."""
        records_df = self.broker.load(
            self.spark.read, (self.name,), includeHeaders="true"
        )
        header_map = F.map_from_entries("headers").cast("map<string,string>")
        header_fields = StructType.fromDDL(self.headers) if self.headers else []
        headers = [
            header_map[f.name].try_cast(f.dataType).alias(f.name) for f in header_fields
        ]
        return records_df.select(
            *(F.col(name).cast("string") for name in ("key", "value")), *headers
        )


@dataclass(frozen=True)
class Database:
    """A database accessed as a Spark data source. ``{table}`` in ``options`` expands to the table name."""

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def load(self, reader: DataFrameReader, table: str) -> DataFrame:
        return reader.format(self.format).load(**self._settings(table))

    def append(self, df: DataFrame, table: str) -> None:
        df.write.format(self.format).mode("append").save(**self._settings(table))

    def _settings(self, table: str) -> dict[str, str]:
        return {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }


@dataclass(frozen=True)
class DatabaseTable:
    """An existing table in a database that upserts by primary key, such as Cassandra.

    It can be used in place of a `KeyedTable`. The primary key makes retried writes idempotent.
    """

    spark: SparkSession
    database: Database
    name: str

    def exists(self) -> bool:
        return True

    def read(self, during: Period | None = None) -> DataFrame:
        df = self.database.load(self.spark.read, self.name)
        return df.filter(during.contains("time")) if during else df

    def written_after(self, commit_no: int) -> tuple[int, DataFrame]:
        """Return the next commit number and all rows, since the database has no change tracking."""
        return commit_no + 1, self.read()

    def upsert(
        self, df: DataFrame, label: str = "", keys: DataFrame | None = None
    ) -> "DatabaseTable":
        """Upsert rows, writing only the columns that exist in the target table."""
        common_columns = [name for name in self.read().columns if name in df.columns]
        self.database.append(df.select(*common_columns), self.name)
        return self

    def replace(self, df: DataFrame, scope_df: DataFrame) -> "DatabaseTable":
        """Upsert rows. The connector cannot delete, so in-scope rows missing from ``df`` remain."""
        return self.upsert(df)

    def replace_days(
        self, df: DataFrame, period: Period | None = None
    ) -> "DatabaseTable":
        """Upsert the period's rows. The connector cannot delete, so rows missing from ``df`` remain."""
        return self.upsert(
            df.filter(period.contains("time") if period else F.isnotnull("time"))
        )


@dataclass(frozen=True)
class DatabaseCollection:
    """An append-only collection of distinct rows in an unkeyed store, such as MongoDB.

    ``progress`` holds marker files for each labelled append. Retrying an interrupted append writes
    only the missing rows, so every row is stored exactly once.
    """

    database: Database
    name: str
    schema: str
    progress: Folder

    def append(self, df: DataFrame, label: str = "") -> None:
        markers = self.progress.find(f"{label}.*") if label else []
        if f"{label}.done" in markers:
            return
        if markers:
            df = df.subtract(self.read())
        elif label:
            self.progress.mark(f"{label}.begun")
        self.database.append(df, self.name)
        if label:
            self.progress.mark(f"{label}.done")

    def read(self) -> DataFrame:
        spark = self.progress.spark
        try:
            return self.database.load(spark.read.schema(self.schema), self.name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)
