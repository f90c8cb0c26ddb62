"""Ingest raw broker records into keyed topics and tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crankwatch import schemas
from crankwatch.facts.records import (
    BAD_JSON,
    DEVICE_TOPICS,
    GENSET_TOPIC,
    ROUTED,
    TELEMETRY_TOPIC,
    USER_TOPIC,
    filter_valid_records,
    filter_by_topics,
    get_quarantine_records,
    validate_records,
)
from crankwatch.facts.runs import extract_reported_times
from crankwatch.functions.entries import normalize_entries
from crankwatch.operators.keyed import (
    MAY_MATCH,
    latest_by_key,
    split_by_key_match,
    with_key_match,
)
from crankwatch.plans.durations import publish_and_upsert_durations, to_table_rows
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import read_table
from crankwatch.sources.keyed_table import KeyedTable, is_large_input
from crankwatch.sources.scratch import materialize, staged
from crankwatch.sources.workspace import Workspace


class BadPayloadError(ValueError):
    """Raised by strict routing when a payload is not a JSON object."""


@dataclass(frozen=True)
class Feed:
    """A topic that is upserted into a table, keeping the highest ``seq`` per ``msgid``."""

    topic: str
    table_name: str
    schema: StructType

    def table(self, workspace: Workspace, data_dir: str) -> KeyedTable:
        """Return the target table, seeded from the input table with a null ``source_seq``."""
        input_df = read_table(workspace.spark, str(data_dir), self.table_name)
        seed = input_df.withColumn("source_seq", F.lit(None).cast("long"))
        return workspace.table(self.table_name, ["msgid"], seed, version="source_seq")

    def check(self, records: DataFrame) -> DataFrame:
        """Decode and validate the topic's records. Only rejected records keep their payload."""
        validated = validate_records(filter_by_topics(records, self.topic), self.schema)
        return validated.withColumn(
            "payload", F.when(F.col("outcome") != ROUTED, F.col("payload"))
        )

    def winners(self, validated: DataFrame) -> DataFrame:
        """Return the latest valid record per key as a table row, with its ``deliveries`` count.

        Deduplicating full messages requires a sort, so large batches only sort rows with duplicate
        keys. ``validated`` should be staged, because that path reads it more than once.
        """
        column_mapping = {"received_ms": "stored_ms", "seq": "source_seq"}
        rows = filter_valid_records(validated).withColumnsRenamed(column_mapping)
        rows = rows.select(*schemas.INPUT_TABLES[self.table_name].names, "source_seq")

        def deduplicate(df: DataFrame) -> DataFrame:
            return latest_by_key(df, ["msgid"], ["source_seq"], deliveries=F.count("*"))

        if not is_large_input(rows):
            return deduplicate(rows)
        duplicate_keys = (
            rows.groupBy("msgid").count().filter("count > 1").select("msgid")
        )
        duplicates, unique = split_by_key_match(rows, duplicate_keys)
        return deduplicate(duplicates).unionByName(
            unique.withColumn("deliveries", F.lit(1))
        )

    def load(
        self,
        records: DataFrame,
        table: KeyedTable,
        workspace: Workspace,
        label: str = "",
    ) -> None:
        """Upsert the valid records and quarantine the rest, parsing each payload once."""
        # Stage instead of caching: cached nested entries stay uncompressed and take up task memory.
        with staged(workspace.spark, self.check(records)) as validated:
            latest = self.winners(validated).drop("deliveries")
            run_concurrently(
                records.sparkSession,
                partial(
                    table.upsert,
                    latest,
                    label,
                    keys=filter_valid_records(validated).select("msgid"),
                ),
                partial(
                    workspace.quarantine(self.table_name).append,
                    get_quarantine_records(validated),
                    label,
                ),
            )


TELEMETRY_FEED = Feed(TELEMETRY_TOPIC, "messenger", schemas.TELEMETRY)
USER_FEED = Feed(USER_TOPIC, "user_profiles", schemas.USER)
GENSET_FEED = Feed(GENSET_TOPIC, "gensets", schemas.GENSET)
FEEDS = (TELEMETRY_FEED, USER_FEED, GENSET_FEED)


def with_source_flag(df: DataFrame) -> DataFrame:
    """Add ``from_topic`` to a feed's table; null if the database does not store ``source_seq``."""
    has_source_seq = "source_seq" in df.columns
    from_topic = (
        F.isnotnull("source_seq") if has_source_seq else F.lit(None).cast("boolean")
    )
    return df.withColumn("from_topic", from_topic)


def validate_device_records(records: DataFrame) -> DataFrame:
    """Validate records from the device topics, adding each record's key and outcome."""
    return validate_records(filter_by_topics(records, *DEVICE_TOPICS))


def route_messages(
    validated: DataFrame, workspace: Workspace, strict: bool = False, label: str = ""
) -> None:
    """Publish valid device records to their topics and quarantine the rest.

    ``validated`` is the materialized output of `validate_device_records`. With ``strict``,
    malformed JSON fails the job before anything is published.
    """
    if strict and (
        bad_row := validated.filter(F.col("outcome") == BAD_JSON).select("seq").first()
    ):
        raise BadPayloadError(
            f"the payload of record {bad_row.seq} is not a JSON object"
        )

    def publish(topic: str) -> None:
        routed = filter_valid_records(filter_by_topics(validated, topic))
        records = routed.selectExpr("msgid AS key", "payload AS value", "seq")
        workspace.topic(topic).append(records, label)

    run_concurrently(
        workspace.spark,
        *(partial(publish, topic) for topic in DEVICE_TOPICS),
        partial(
            workspace.quarantine("routing").append,
            get_quarantine_records(validated),
            label,
        ),
    )


def classify_upsert_actions(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each deduplicated message as inserted, updated or unchanged."""
    content = F.struct(
        "sessionid", "rpi", "time", "type", normalize_entries(F.col("data"))
    )
    # Pre-filter the existing table by key so the outer join does not shuffle all of it.
    candidates = with_key_match(existing, updates.select("msgid")).filter(MAY_MATCH)
    before = candidates.select("msgid", content.alias("before"))
    action = F.when(F.isnull("before"), "inserted").when(
        F.col("before") == content, "unchanged"
    )
    return updates.join(before, "msgid", "left").select(
        "msgid",
        action.otherwise("updated").alias("action"),
        "deliveries",
        F.col("source_seq").alias("last_seq"),
        "rpi",
        "time",
        F.array_size("data").alias("entries"),
    )


@job
def broker_route_messages(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Route device messages to their topics, keyed by message ID; quarantine those without one."""
    validated = materialize(
        validate_device_records(read_table(spark, data_dir, "broker_records"))
    )
    route_messages(validated, workspace or Workspace(spark), strict)
    return validated.selectExpr(
        "seq", "topic", "outcome", "msgid AS msg_key", "payload AS msg_value"
    )


@job
def messenger_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert raw telemetry into its table and return the action taken for each key."""
    table = TELEMETRY_FEED.table(workspace or Workspace(spark), data_dir)
    records = read_table(spark, data_dir, "broker_records")
    with staged(spark, TELEMETRY_FEED.check(records)) as validated:
        latest = materialize(TELEMETRY_FEED.winners(validated))
    actions = materialize(classify_upsert_actions(latest, table.read()))
    table.upsert(latest.drop("deliveries"))
    return actions


@job
def user_profile_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert user records into the user table and return all current profiles."""
    workspace = workspace or Workspace(spark)
    table = USER_FEED.table(workspace, data_dir)
    USER_FEED.load(read_table(spark, data_dir, "broker_records"), table, workspace)
    return table.read().drop("source_seq")


@job
def wire_to_run_durations(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the end-to-end batch pipeline: load raw telemetry, then write all run durations.

    ``from_topic`` flags messages that came from the broker rather than the input table.
    """
    workspace = workspace or Workspace(spark)
    table = TELEMETRY_FEED.table(workspace, data_dir)
    TELEMETRY_FEED.load(read_table(spark, data_dir, "broker_records"), table, workspace)
    reported_times = materialize(extract_reported_times(with_source_flag(table.read())))
    publish_and_upsert_durations(reported_times, workspace)
    durations = to_table_rows(reported_times, "from_topic")
    return durations.select("id", "duration", "sessionid", "rpi", "time", "from_topic")
