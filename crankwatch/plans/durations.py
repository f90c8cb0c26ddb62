"""Run durations, in hours, of completed sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.runs import (
    compute_message_durations,
    compute_pair_durations,
    extract_reported_times,
    runs,
    explode_time_pairs,
)
from crankwatch.functions.times import hours, utc_day, time_to_next_boundary
from crankwatch.metrics import RUN_BEGIN, RUN_END
from crankwatch.operators.json_codec import encode_keyed_json
from crankwatch.operators.ranking import top_n
from crankwatch.periods import BATCH_INTERVAL_MS, DEFAULT_CLOCK_MS, LOOKBACK_MS, Period
from crankwatch.registry import job
from crankwatch.sources.fanout import run_concurrently
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

# Name and columns shared by the table and the topic.
DURATIONS_TABLE = "analyticoperation"
_COLUMNS = ("duration", "msgid AS id", "sessionid", "rpi", "time")


def recent(as_of_ms: int, lookback_ms: int) -> Period:
    """Return the lookback period, with no upper bound because device clocks may run ahead."""
    return Period.after(as_of_ms - lookback_ms)


def to_topic_rows(reported_times: DataFrame) -> DataFrame:
    """Convert `extract_reported_times` output to topic rows, one per completed begin/end pair."""
    return compute_pair_durations(reported_times).selectExpr(*_COLUMNS)


def to_table_rows(reported_times: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert `extract_reported_times` output to table rows with each message's max duration."""
    return compute_message_durations(reported_times).selectExpr(
        *_COLUMNS, *extra_columns
    )


def upsert_durations(
    reported_times: DataFrame,
    workspace: Workspace,
    run_ms: int | None = None,
    label: str = "",
) -> None:
    """Upsert the output of `to_table_rows`, recording the scheduled run time if given."""
    workspace.table(DURATIONS_TABLE).upsert(
        _to_table_rows_with_last_run(reported_times, run_ms), label
    )


def _to_table_rows_with_last_run(
    reported_times: DataFrame, run_ms: int | None = None
) -> DataFrame:
    return to_table_rows(reported_times).withColumn(
        "last_run_ms", F.lit(run_ms).cast("long")
    )


def publish_and_upsert_durations(
    reported_times: DataFrame,
    workspace: Workspace,
    run_ms: int | None = None,
    label: str = "",
    topic: str = DURATIONS_TABLE,
) -> None:
    """Publish and upsert durations, tagging each with the job run's timestamp.

    ``reported_times`` should be materialized so that both writes use the same messages.
    """
    topic_rows = to_topic_rows(reported_times).withColumn(
        "run_ms", F.lit(run_ms).cast("long")
    )
    records = encode_keyed_json(topic_rows, "id", headers=["run_ms"])
    run_concurrently(
        workspace.spark,
        lambda: workspace.topic(topic).append(records, label),
        lambda: upsert_durations(reported_times, workspace, run_ms, label),
    )


@job
def run_durations_batch(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = DEFAULT_CLOCK_MS,
    lookback_ms: int = LOOKBACK_MS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the duration in hours of each recently closed session to a topic and a table.

    Returns the published rows, one per begin/end pair.
    """
    messages = read_table(
        spark, data_dir, "messenger", during=recent(as_of_ms, lookback_ms)
    )
    reported_times = materialize(extract_reported_times(messages))
    publish_and_upsert_durations(
        reported_times, workspace or Workspace(spark), as_of_ms
    )
    return to_topic_rows(reported_times)


@job
def run_durations_periodic(
    spark: SparkSession,
    data_dir: str,
    clock_ms: int = DEFAULT_CLOCK_MS,
    interval_ms: int = BATCH_INTERVAL_MS,
    lookback_ms: int = LOOKBACK_MS,
    due_runs: int = 6,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Execute the scheduled runs due by ``clock_ms`` and return the durations table.

    Each run processes only messages ingested by its scheduled time. Runs already committed to the
    workspace are skipped, so the job is safe to restart. All due runs share a single scan.
    """
    workspace = workspace or Workspace(spark)
    schedule = range(clock_ms - (due_runs - 1) * interval_ms, clock_ms + 1, interval_ms)
    messages = read_table(
        spark, data_dir, "messenger", during=recent(schedule[0], lookback_ms)
    )
    candidates = materialize(extract_reported_times(messages))
    for run_ms in schedule:
        ingested = candidates.filter(F.col("stored_ms") <= run_ms)
        batch = ingested.filter(recent(run_ms, lookback_ms).contains("time"))
        publish_and_upsert_durations(batch, workspace, run_ms, label=f"run-{run_ms}")
    durations = workspace.table(DURATIONS_TABLE).read()
    return durations.select("id", "duration", "sessionid", "rpi", "time", "last_run_ms")


@job
def run_durations_backfill(
    spark: SparkSession,
    data_dir: str,
    days: Period | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Backfill durations for the given days, or all history, and return daily totals.

    This corrects the table written by the scheduled and streaming jobs. Null and negative
    durations are counted separately and excluded from the total hours.
    """
    durations = _to_table_rows_with_last_run(
        extract_reported_times(read_table(spark, data_dir, "messenger", during=days))
    )
    table = (
        (workspace or Workspace(spark))
        .table(DURATIONS_TABLE)
        .replace_days(durations, days)
    )
    timestamped = table.read().filter("time IS NOT NULL")
    return timestamped.groupBy(utc_day("time").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.isnull("duration")).alias("unknown_runs"),
        F.count_if(F.col("duration") < 0).alias("negative_runs"),
        F.sum(F.greatest("duration", F.lit(0.0))).alias("hours"),
    )


@job
def operation_pairs_preview(
    spark: SparkSession, data_dir: str, count: int = 10_000
) -> DataFrame:
    """Return the latest begin/end pairs, including open sessions, to spot-check device reports."""
    pairs = explode_time_pairs(
        extract_reported_times(read_table(spark, data_dir, "messenger"))
    ).selectExpr(
        "msgid AS id",
        "sessionid",
        "rpi",
        f"begin_ms AS {RUN_BEGIN}",
        f"end_ms AS {RUN_END}",
        "time",
    )
    sort_order = [
        F.desc_nulls_last("time"),
        *map(F.asc_nulls_last, ("id", RUN_BEGIN, RUN_END)),
    ]
    return top_n(pairs, sort_order, count, "row_no").select("row_no", *pairs.columns)


@job
def closes_missed_by_schedule(
    spark: SparkSession,
    data_dir: str,
    interval_ms: int = BATCH_INTERVAL_MS,
    lookback_ms: int = LOOKBACK_MS,
) -> DataFrame:
    """Find completed runs that the scheduled job misses, and the lookback needed to include them.

    Only the first scheduled time after ingestion is checked, since a message outside that lookback
    window is also outside all later ones.
    """
    first_run = F.col("stored_ms") + time_to_next_boundary("stored_ms", interval_ms)
    return (
        runs(read_table(spark, data_dir, "messenger"))
        .withColumn("first_run_ms", first_run)
        .filter(
            F.isnull("time") | (F.col("time") <= F.col("first_run_ms") - lookback_ms)
        )
        .select(
            F.col("msgid").alias("id"),
            "sessionid",
            "rpi",
            "time",
            hours(F.col("length_ms")).alias("duration"),
            "first_run_ms",
            F.try_subtract(F.col("first_run_ms") + 1, "time").alias(
                "lookback_needed_ms"
            ),
        )
    )
