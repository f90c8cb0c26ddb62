"""Streaming jobs for run durations and daily run totals per owner."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crankwatch.facts.fleet import enrich_batch_with_owner
from crankwatch.facts.records import TELEMETRY_TOPIC, parse_telemetry_deliveries
from crankwatch.facts.runs import IS_VALID_RUN, extract_reported_times, with_run_times
from crankwatch.functions.numbers import widen_to_decimal
from crankwatch.functions.times import utc_day
from crankwatch.operators.keyed import latest_by_key
from crankwatch.plans.durations import DURATIONS_TABLE, upsert_durations
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table, stream_records, stream_table
from crankwatch.sources.keyed_table import KeyedTable
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream

_USER_DAY_KEY = ("user_id", "day")


def start_run_durations(
    messages: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each run's duration when its closing message arrives. The stream is stateless."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        upsert_durations(batch, workspace, label=label)

    return start_stream(
        extract_reported_times(messages),
        upsert_batch,
        workspace,
        "run-durations",
        every,
    )


def start_user_run_totals(
    records: DataFrame,
    gensets: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily run totals per owner, using the highest-``seq`` version of each message.

    Full details are stored only for runs. Any message could supersede and retract a run, so a
    narrow table tracks the highest ``seq`` per ID. A batch reads only the partitions for its IDs.
    """
    length_ms = F.expr(f"IF({IS_VALID_RUN}, end_ms - begin_ms, NULL)").alias(
        "length_ms"
    )
    messages = with_run_times(parse_telemetry_deliveries(records))
    versions = messages.select("msgid", "seq", "rpi", "time", length_ms)
    handler = partial(_update_totals, workspace, gensets)
    return start_stream(versions, handler, workspace, "user-run-totals", every)


def read_user_run_totals(workspace: Workspace) -> DataFrame:
    """Return daily totals per owner, excluding days whose runs have all been retracted."""
    totals = _totals_table(workspace).read().filter("runs > 0")
    return totals.withColumn("active_ms", F.col("active_ms").try_cast("long"))


def _totals_table(workspace: Workspace) -> KeyedTable:
    return workspace.state("user_run_totals", _USER_DAY_KEY, F.unix_date("day"))


def _credits_table(workspace: Workspace) -> KeyedTable:
    return workspace.state("run_credits", ["msgid"])


def _find_changed_runs(
    workspace: Workspace, latest: DataFrame, label: str
) -> DataFrame:
    """Upsert each message's highest ``seq`` and return versions that add, update or retract a run."""
    seq_table = workspace.state("message_seqs", ["msgid"])
    message_ids = latest.select("msgid")
    is_run = F.isnotnull("length_ms")
    if not seq_table.exists(before=label):
        seq_table.upsert(latest.select("msgid", "seq"), label)
        return latest.filter(is_run)
    known_seqs = seq_table.read(before=label, only=message_ids).withColumnRenamed(
        "seq", "known_seq"
    )
    updates = latest.join(known_seqs, "msgid", "left").filter(
        "known_seq IS NULL OR known_seq < seq"
    )
    seq_table.upsert(updates.select("msgid", "seq"), label)
    previous_runs = (
        _credits_table(workspace)
        .read(before=label, only=message_ids)
        .selectExpr("msgid", "true AS was_run")
    )
    return updates.join(previous_runs, "msgid", "left").filter(
        is_run | F.col("was_run")
    )


def _update_totals(
    workspace: Workspace, gensets: DataFrame, batch: DataFrame, label: str
) -> None:
    """Add each changed run to its owner's daily total and retract its previous contribution.

    Only affected totals are written. They are derived from the persisted credits (per-run
    contributions), so the tables stay consistent even if a genset's owner changes before a replay.
    """
    totals_table = _totals_table(workspace)
    credits_table = _credits_table(workspace)
    with (
        staged(workspace.spark, latest_by_key(batch, ["msgid"], ["seq"])) as latest,
        staged(
            workspace.spark, _find_changed_runs(workspace, latest, label)
        ) as changed_runs,
    ):
        message_ids = changed_runs.select("msgid")
        credit_updates = enrich_batch_with_owner(changed_runs, gensets).select(
            "msgid",
            "user_id",
            utc_day("time").alias("day"),
            widen_to_decimal("length_ms").alias("ms"),
        )
        new_credits = credits_table.upsert(credit_updates, label).read(only=message_ids)
        amounts = new_credits.selectExpr(*_USER_DAY_KEY, "1 AS runs", "ms AS active_ms")
        if totals_table.exists(before=label):
            old_credits = credits_table.read(before=label, only=message_ids)
            amounts = amounts.union(old_credits.selectExpr(*_USER_DAY_KEY, "-1", "-ms"))
            amounts = amounts.union(
                totals_table.read(before=label, only=amounts.select(*_USER_DAY_KEY))
            )
        updated_totals = (
            amounts.dropna()
            .groupBy(*_USER_DAY_KEY)
            .agg(
                F.sum("runs").alias("runs"),
                F.sum("active_ms").cast("decimal(38,0)").alias("active_ms"),
            )
        )
        totals_table.upsert(updated_totals, label)


@job
def stream_run_durations(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store run durations as closing messages arrive, so none are missed due to a lookback window."""
    workspace = workspace or Workspace(spark)
    start_run_durations(stream_table(spark, data_dir, "messenger"), workspace)
    return (
        workspace.table(DURATIONS_TABLE)
        .read()
        .select("id", "duration", "sessionid", "rpi", "time")
    )


@job
def stream_user_run_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain daily run totals per owner, updating them when a closing message is corrected."""
    workspace = workspace or Workspace(spark)
    records = stream_records(spark, data_dir, TELEMETRY_TOPIC)
    gensets = read_table(spark, data_dir, "gensets")
    start_user_run_totals(records, gensets, workspace)
    return read_user_run_totals(workspace)
