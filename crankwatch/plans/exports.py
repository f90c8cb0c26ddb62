"""Table exports for downstream systems."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import entries
from crankwatch.functions.numbers import finite_number
from crankwatch.operators.json_codec import (
    collections_to_json,
    decode_records,
    encode_keyed_json,
)
from crankwatch.periods import DEFAULT_PERIOD, Period
from crankwatch.plans.faults import FAULT_LINEAGE_COLUMNS, FAULT_TABLE, load_new_faults
from crankwatch.plans.rollups import (
    CITY_ROLLUP,
    FLEET_ROLLUP,
    USER_ROLLUP,
    build_city_rollup,
    build_user_rollup,
    build_fleet_rollup,
    read_user_totals,
)
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

ANALYTIC_TABLES = (FLEET_ROLLUP, CITY_ROLLUP, USER_ROLLUP, FAULT_TABLE)

# Midnight UTC on 2020-04-27, 2020-04-30 and 2020-05-04.
_DEFAULT_POLL_TIMES_MS = (1_587_945_600_000, 1_588_204_800_000, 1_588_550_400_000)


def filter_time_range(df: DataFrame, after_ms: int | None, until_ms: int) -> DataFrame:
    """Filter to ``after_ms < time <= until_ms``. The bounds are pushed down to the Parquet scan."""
    df = df.filter(F.col("time") <= until_ms)
    return df if after_ms is None else df.filter(F.col("time") > after_ms)


class IncrementalExport:
    """Publishes a table's new rows to the topic of the same name, tracked by a cursor on ``time``.

    Each poll checkpoints its upper bound before writing and advances the cursor only afterwards.
    An interrupted poll is retried with the same bound before the next one starts, so no row is
    lost or duplicated. Late rows with ``time`` at or before the cursor are never exported.
    """

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.topic = workspace.topic(name)
        self.progress = workspace.checkpoint(f"export-{name}")

    def cursor(self) -> int | None:
        return self._latest("done")

    def ahead(self) -> Period | None:
        """Return the period after the cursor, if any, for pruning earlier day partitions."""
        cursor = self.cursor()
        return None if cursor is None else Period.after(cursor)

    def poll(self, df: DataFrame, until_ms: int) -> None:
        if (last_bound_ms := self._latest("begun")) != self.cursor():
            self._publish(df, last_bound_ms)
        if last_bound_ms is None or until_ms > last_bound_ms:
            self.progress.mark(f"begun={until_ms}")
            self._publish(df, until_ms)

    def _publish(self, df: DataFrame, until_ms: int) -> None:
        new_rows = collections_to_json(filter_time_range(df, self.cursor(), until_ms))
        batch = new_rows.withColumn("poll_ms", F.lit(until_ms).cast("long"))
        self.topic.append(
            encode_keyed_json(batch, "id", headers=["poll_ms"]), f"poll-{until_ms}"
        )
        self.progress.mark(f"done={until_ms}")

    def _latest(self, stage: str) -> int | None:
        markers = self.progress.find(f"{stage}=*")
        return max((int(marker.partition("=")[2]) for marker in markers), default=None)


def export_analytic_tables(workspace: Workspace, until_ms: int) -> None:
    """Incrementally export each existing analytic table, using a separate cursor per table."""
    for name in ANALYTIC_TABLES:
        table = workspace.table(name)
        if table.exists():
            export = IncrementalExport(workspace, name)
            export.poll(
                table.read(during=export.ahead()).drop(*FAULT_LINEAGE_COLUMNS), until_ms
            )


@job
def analytics_incremental_export(
    spark: SparkSession,
    data_dir: str,
    polls_ms: tuple[int, ...] = _DEFAULT_POLL_TIMES_MS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Incrementally export the fault table to its topic and return the topic's records.

    Each poll includes only faults from messages ingested by the poll time.
    """
    workspace = workspace or Workspace(spark)
    load_new_faults(data_dir, workspace)
    export = IncrementalExport(workspace, FAULT_TABLE)
    pending = workspace.table(FAULT_TABLE).read(during=export.ahead())
    for poll_ms in polls_ms:
        export.poll(
            pending.filter(F.col("stored_ms") <= poll_ms).drop(*FAULT_LINEAGE_COLUMNS),
            poll_ms,
        )
    published = workspace.topic(FAULT_TABLE, headers="poll_ms BIGINT").read()
    exported = decode_records(published, "id STRING, false_detail STRING, time BIGINT")
    return exported.select("id", "poll_ms", "false_detail", "time")


@job
def period_close_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Close a period: load and export all four analytic tables, and return their topics' records.

    The three rollups share one computation of the user totals. The fault load processes all newly
    ingested messages, including late ones and those without an event time. The export runs after
    all writes finish, so its cursors never advance past a partially written period.
    """
    workspace = workspace or Workspace(spark)
    profiles = read_table(spark, data_dir, "user_profiles")
    totals = materialize(read_user_totals(spark, data_dir, period))
    rollups = {
        USER_ROLLUP: build_user_rollup(totals, period),
        CITY_ROLLUP: build_city_rollup(totals, profiles, period),
        FLEET_ROLLUP: build_fleet_rollup(totals, period),
    }
    writes = [partial(workspace.table(name).upsert, df) for name, df in rollups.items()]
    load_new_faults(data_dir, workspace)
    run_concurrently(spark, *writes)
    export_analytic_tables(workspace, period.stop_ms)
    exported = decode_records(
        workspace.read_topics(*ANALYTIC_TABLES), "id STRING, time BIGINT"
    )
    return exported.select("topic", "id", "time")


@job
def messenger_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return telemetry with nested columns serialized as JSON, for consumers of flat records."""
    return collections_to_json(read_table(spark, data_dir, "messenger"))


@job
def message_uuid_assignment(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Assign and store a random UUID for each message, preserving existing assignments."""
    table = (workspace or Workspace(spark)).table("message_uuids", ["msgid"])
    messages = read_table(spark, data_dir, "messenger").select("msgid", "rpi", "time")
    if table.exists():
        messages = messages.join(table.read(), "msgid", "left_anti")
    return table.upsert(messages.withColumn("uuid", F.expr("uuid()"))).read()


@job
def readings_long_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Flatten the telemetry into a table with one row per data entry, partitioned by day.

    ``v`` is the entry's raw text. ``value`` is that text parsed as a finite number, or null.
    """
    df = entries(read_table(spark, data_dir, "messenger"))
    df = df.select("msgid", "pos", "sessionid", "rpi", "time", "type", "metric", "v")
    table = (workspace or Workspace(spark)).daily_table("readings")
    return (
        table.replace(df.withColumn("value", finite_number(F.col("v"))))
        .read()
        .drop("day")
    )
