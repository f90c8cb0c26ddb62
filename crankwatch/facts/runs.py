"""Genset runs, reported by the controller as a begin and an end timestamp in one message.

A run's opening message has an end of 0. Both timestamps are paired within the message, so the
telemetry is scanned once and no self-join is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.facts.readings import with_required_metrics, with_metrics
from crankwatch.functions.entries import entry_ids
from crankwatch.functions.evaluation import evaluate_once
from crankwatch.functions.numbers import integer, widen_to_decimal
from crankwatch.functions.times import hours_between
from crankwatch.metrics import RUN_BEGIN, RUN_END, RUN_TIMES

IS_VALID_RUN = "begin_ms > 0 AND begin_ms <= end_ms"


def with_run_times(messages: DataFrame) -> DataFrame:
    """Replace ``data`` with its first ``begin_ms`` and ``end_ms`` values; non-integers are null."""
    parsed = with_metrics(messages, RUN_TIMES, integer).drop("data")
    return parsed.withColumnsRenamed({RUN_BEGIN: "begin_ms", RUN_END: "end_ms"})


def filter_valid_runs(run_times: DataFrame) -> DataFrame:
    """Keep rows where ``0 < begin_ms <= end_ms`` and add ``length_ms``.

    The length is a decimal so that sums stay exact even with extreme values from a faulty clock.
    """
    return run_times.filter(IS_VALID_RUN).withColumn(
        "length_ms", widen_to_decimal("end_ms") - widen_to_decimal("begin_ms")
    )


def runs(messages: DataFrame) -> DataFrame:
    """Return messages that report a completed run with valid begin and end timestamps."""
    return filter_valid_runs(with_run_times(messages))


def starts(messages: DataFrame) -> DataFrame:
    """Return distinct ``(rpi, begin_ms)``, deduplicating a run's opening and closing messages."""
    start_messages = with_required_metrics(
        messages.filter("rpi IS NOT NULL"), [RUN_BEGIN], integer
    )
    return start_messages.select("rpi", F.col(RUN_BEGIN).alias("begin_ms")).distinct()


def extract_reported_times(messages: DataFrame) -> DataFrame:
    """Extract ``begins`` and ``ends`` arrays from messages with both a begin and an end entry.

    Non-integer values become null.
    """

    def parse_timestamps(metric: str) -> Column:
        metric_entries = F.filter("data", lambda entry: entry["id"] == metric)
        return F.transform(metric_entries, lambda entry: integer(entry["v"]))

    times_struct = F.struct(
        parse_timestamps(RUN_BEGIN).alias("begins"),
        parse_timestamps(RUN_END).alias("ends"),
        F.array_position(entry_ids("data"), RUN_END).alias("_first_end"),
    )
    # Higher-order functions would disable codegen for the scan, so filter on an end entry first.
    return (
        messages.select("*", F.posexplode("data").alias("_place", "_entry"))
        .filter(F.col("_entry")["id"] == RUN_END)
        .withColumn("_times", evaluate_once(times_struct))
        .select("*", "_times.*")
        .filter("size(begins) > 0 AND _place + 1 = _first_end")
        .drop("data", "_place", "_entry", "_times", "_first_end")
    )


def explode_time_pairs(reported_times: DataFrame) -> DataFrame:
    """Explode the `extract_reported_times` output into all begin/end combinations per message."""
    return (
        reported_times.withColumn("begin_ms", F.explode("begins"))
        .withColumn("end_ms", F.explode("ends"))
        .drop("begins", "ends")
    )


def compute_pair_durations(reported_times: DataFrame) -> DataFrame:
    """Compute ``duration`` in hours for each completed begin/end pair; it may be negative."""
    completed = explode_time_pairs(reported_times).filter("end_ms != 0")
    return completed.withColumn("duration", hours_between("begin_ms", "end_ms"))


def compute_message_durations(reported_times: DataFrame) -> DataFrame:
    """Compute each message's maximum pair duration: its latest end minus its earliest begin."""
    time_bounds = {
        "begin_ms": F.array_min("begins"),
        "end_ms": F.array_max(F.array_remove("ends", 0)),
    }
    completed = (
        reported_times.withColumns(time_bounds)
        .filter("end_ms IS NOT NULL")
        .drop("begins", "ends")
    )
    return completed.withColumn("duration", hours_between("begin_ms", "end_ms"))
