"""Fault detection and analysis. A fault is a reading outside its metric's configured range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankwatch.facts.fleet import UNKNOWN_MODEL, with_device_columns
from crankwatch.facts.readings import check_reading_thresholds, faults
from crankwatch.facts.sessions import filter_session_messages, metric_series
from crankwatch.facts.statuses import extract_offline_reports
from crankwatch.functions.times import utc_day
from crankwatch.operators.ordered import (
    OrderedGroups,
    preceding_sum,
    following,
    previous,
)
from crankwatch.periods import DEFAULT_PERIOD, MINUTE_MS, Period
from crankwatch.registry import job
from crankwatch.sources.external import DatabaseTable
from crankwatch.sources.inputs import (
    maintained_table,
    read_table,
    read_tables,
    stream_table,
)
from crankwatch.sources.keyed_table import KeyedTable, partition_by_id
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace
from crankwatch.streaming.runner import start_stream

FAULT_TABLE = "detectfalse"
# Each fault's source message and ingestion time. These columns are stored but not published.
FAULT_LINEAGE_COLUMNS = ("msgid", "stored_ms")


def fault_table(workspace: Workspace) -> KeyedTable | DatabaseTable:
    """Return the fault table, which uses the same partitioning as its source messages."""
    return workspace.table(FAULT_TABLE, part=partition_by_id("msgid"))


def build_fault_rows(
    messages: DataFrame, rules: DataFrame, gensets: DataFrame
) -> DataFrame:
    """Build fault table rows, including the `FAULT_LINEAGE_COLUMNS`."""
    return with_device_columns(faults(messages, rules), gensets, "user_id").selectExpr(
        "concat(msgid, '-', metric) AS id",
        "user_id",
        "rpi AS generator_id",
        "concat(metric, ':', side) AS false_detail",
        "time",
        *FAULT_LINEAGE_COLUMNS,
    )


def load_new_faults(data_dir: str, workspace: Workspace) -> None:
    """Load faults from messages ingested since the last load, regardless of event time.

    Only new files are processed or, if the workspace maintains the telemetry table, only the
    partitions written since the last load. When a message is corrected in that table, faults that
    no longer apply are deleted.
    """
    spark = workspace.spark
    table = fault_table(workspace)
    rules, gensets = read_tables(spark, data_dir, "fault_rules", "gensets")

    def load_batch(messages: DataFrame, label: str = "") -> None:
        table.upsert(build_fault_rows(messages, rules, gensets), label)

    if telemetry := maintained_table(data_dir, "messenger"):
        checkpoint = workspace.checkpoint("faults-of-table")
        loaded_version = max(map(int, checkpoint.find("*")), default=0)
        latest_version, messages = telemetry.written_after(loaded_version)
        if latest_version > loaded_version:
            table.replace(
                build_fault_rows(messages, rules, gensets), messages.select("msgid")
            )
            checkpoint.mark(str(latest_version))
    else:
        start_stream(
            stream_table(spark, data_dir, "messenger"),
            load_batch,
            workspace,
            "faults-of-files",
        )


def aggregate_trailing_faults(
    window_ends: DataFrame, faults_df: DataFrame, window_ms: int
) -> DataFrame:
    """Aggregate a device's faults over the trailing window ending at each distinct ``(rpi, at_ms)``.

    A range join would cause a row explosion on high-volume devices. Instead, faults increment and
    decrement running counts as they enter and leave the window, and the counts are read at each
    window end.
    """
    query_points = window_ends.selectExpr(
        "rpi", "at_ms", "0 AS faults", "0 AS metrics", "true AS is_moment"
    )
    deltas = materialize(
        _compute_window_deltas(faults_df, window_ms)
        .unionByName(query_points, allowMissingColumns=True)
        .groupBy("rpi", "at_ms")
        .agg(
            F.sum("faults").alias("faults"),
            F.sum("metrics").alias("metrics"),
            F.min("metric").alias("metric"),
            F.bool_or("is_moment").alias("is_moment"),
        )
    )
    fault = F.when(F.isnotnull("metric"), F.struct("at_ms", "metric"))
    running_counts = OrderedGroups.sized_on(deltas, ["rpi"], ["at_ms"]).annotate(
        deltas,
        faults_before=preceding_sum("faults"),
        metrics_before=preceding_sum("metrics"),
        fault_before=previous(fault),
    )
    totals = running_counts.filter("is_moment").withColumns(
        {
            name: F.zeroifnull(f"{name}_before") + F.col(name)
            for name in ("faults", "metrics")
        }
    )
    last_fault = F.when(F.col("faults") > 0, F.coalesce(fault, "fault_before"))
    return totals.select(
        "rpi",
        "at_ms",
        "faults",
        "metrics",
        last_fault["at_ms"].alias("last_fault_ms"),
        last_fault["metric"].alias("last_metric"),
    )


def _compute_window_deltas(faults_df: DataFrame, window_ms: int) -> DataFrame:
    """Compute timestamped deltas to a trailing window's fault and distinct metric counts.

    The distinct metric count is incremented by a metric's first fault after a gap longer than the
    window, and decremented when its last fault before such a gap leaves the window.
    """
    counts = (
        faults_df.dropna(subset=["rpi", "time"])
        .groupBy("rpi", "metric", "time")
        .count()
    )
    counts = materialize(counts)
    series = OrderedGroups.sized_on(counts, ["rpi", "metric"], ["time"])
    annotated = series.annotate(
        counts, last_ms=previous("time"), next_ms=following("time")
    )
    deltas = annotated.withColumn(
        "leaves_ms", F.try_add("time", F.lit(window_ms + 1))
    ).selectExpr(
        "rpi",
        f"""stack(2,
            time, count, IF(try_subtract(time, last_ms) <= {window_ms}, 0, 1), metric,
            leaves_ms, -count, IF(next_ms < leaves_ms, 0, -1), NULL
        ) AS (at_ms, faults, metrics, metric)""",
    )
    return deltas.filter("at_ms IS NOT NULL")


@job
def fault_detection_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load every out-of-range reading into the fault table, with its device and owner.

    A rerun deletes faults that no longer apply after a message correction or rule change.
    """
    messages, rules, gensets = read_tables(
        spark, data_dir, "messenger", "fault_rules", "gensets"
    )
    table = fault_table(workspace or Workspace(spark))
    table.replace(build_fault_rows(messages, rules, gensets), messages.select("msgid"))
    return table.read().drop(*FAULT_LINEAGE_COLUMNS)


@job
def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a session's consecutive breaches of one threshold into episodes to deduplicate alarms.

    ``ended_ms`` is the time of the reading that ended the episode, or null if it is ongoing.
    """
    messages = filter_session_messages(read_table(spark, data_dir, "messenger"))
    checked = check_reading_thresholds(
        messages, read_table(spark, data_dir, "fault_rules")
    )
    episodes = metric_series(messages).stretches(checked, "side", "value")
    return episodes.selectExpr(
        "first.msgid AS first_msgid",
        "metric",
        "sessionid",
        "label AS side",
        "first.time AS first_ms",
        "last.time AS last_ms",
        "length AS readings",
        "IF(label = 'low', lowest, highest) AS worst",
        "next AS ended_ms",
    )


@job
def fault_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's fault rate by genset model and installation year."""
    messages = read_table(spark, data_dir, "messenger")
    per_device = (
        check_reading_thresholds(messages, read_table(spark, data_dir, "fault_rules"))
        .groupBy("rpi", "metric")
        .agg(F.count("*").alias("checked"), F.count("side").alias("broken"))
    )
    return (
        with_device_columns(
            per_device, read_table(spark, data_dir, "gensets"), "model", "installed_ms"
        )
        .withColumn("install_year", F.year(utc_day("installed_ms")))
        .fillna(UNKNOWN_MODEL, ["model", "install_year"])
        .groupBy("model", "install_year", "metric")
        .agg(
            F.sum("checked").alias("readings"),
            F.sum("broken").alias("faults"),
            (1000 * F.sum("broken") / F.sum("checked")).alias("faults_per_1000"),
            F.count("rpi").alias("devices"),
            F.count(F.when(F.col("broken") > 0, F.col("rpi"))).alias("faulty_devices"),
        )
    )


@job
def faults_before_disconnect(
    spark: SparkSession, data_dir: str, window_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Summarize the faults that a device reported in the ``window_ms`` before each disconnect."""
    messages = read_table(spark, data_dir, "messenger")
    faults_df = faults(messages, read_table(spark, data_dir, "fault_rules"))
    disconnects = extract_offline_reports(
        read_table(spark, data_dir, "status_messages")
    )
    return aggregate_trailing_faults(
        disconnects, faults_df, window_ms
    ).withColumnRenamed("at_ms", "offline_ms")


@job
def time_to_first_fault(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the minutes until a session's first fault.

    A session without a fault is censored at its last message. The final unpartitioned windows
    process at most one row per minute of the period, regardless of the number of sessions.
    """
    messages = filter_session_messages(
        read_table(spark, data_dir, "messenger", during=period)
    )
    faults_df = faults(messages, read_table(spark, data_dir, "fault_rules"))
    events = messages.select("sessionid", "time").unionByName(
        faults_df.selectExpr("sessionid", "time AS fault_ms"), allowMissingColumns=True
    )
    sessions = events.groupBy("sessionid").agg(
        F.expr(
            f"(coalesce(min(fault_ms), max(time)) - min(time)) div {MINUTE_MS} AS minute"
        ),
        F.expr("min(fault_ms) IS NOT NULL AS has_fault"),
    )
    per_minute = sessions.groupBy("minute").agg(
        F.count_if("has_fault").alias("failed"),
        F.count_if(~F.col("has_fault")).alias("censored"),
    )
    at_risk = F.sum(F.col("failed") + F.col("censored")).over(
        Window.orderBy(F.desc("minute"))
    )
    survival = F.product(1 - F.col("failed") / F.col("at_risk")).over(
        Window.orderBy("minute")
    )
    return per_minute.withColumn("at_risk", at_risk).select(
        "minute", "at_risk", "failed", "censored", survival.alias("survival")
    )
