"""Extraction of numeric readings from telemetry messages.

A message's reading for a metric is the first entry whose id matches exactly, provided its value is
a finite number. Extraction is row-wise, so it needs no shuffle and also works on streams.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.functions.entries import entry_ids, first_metric_value
from crankwatch.functions.evaluation import evaluate_once
from crankwatch.functions.numbers import parse_double, finite_number, is_finite
from crankwatch.operators.lookup import left_join_dimension


def entries(messages: DataFrame) -> DataFrame:
    """Explode ``data`` into rows of ``pos``, ``metric`` and raw ``v``, keeping the other columns.

    ``is_first`` flags the first occurrence of each metric within a message.
    """
    envelope_columns = [name for name in messages.columns if name != "data"]
    return (
        messages.withColumn("_ids", entry_ids("data"))
        .select(*envelope_columns, "_ids", F.posexplode("data").alias("pos", "_entry"))
        .selectExpr("*", "_entry['id'] AS metric", "_entry['v'] AS v")
        .withColumn("is_first", F.expr("array_position(_ids, metric) = pos + 1"))
        .drop("_ids", "_entry")
    )


def readings(
    messages: DataFrame, only: Sequence[str] | None = None, without: Sequence[str] = ()
) -> DataFrame:
    """Return one row per reading, with ``metric``, ``value`` and the message's other columns."""
    selected_entries = entries(messages)
    if only is not None:
        selected_entries = selected_entries.filter(F.col("metric").isin(*only))
    if without:
        selected_entries = selected_entries.filter(~F.col("metric").isin(*without))
    return (
        selected_entries.filter("is_first")
        .withColumn("value", evaluate_once(parse_double(F.col("v"))))
        .filter(is_finite("value"))
        .drop("pos", "v", "is_first")
    )


def with_metrics(
    messages: DataFrame,
    metrics: Sequence[str],
    parse: Callable[[Column], Column] = finite_number,
) -> DataFrame:
    """Add one column per metric with the parsed value of its first entry, or null."""
    raw_values = [
        first_metric_value("data", "_ids", metric).alias(metric) for metric in metrics
    ]
    parsed_values = [parse(F.col("_texts")[metric]).alias(metric) for metric in metrics]
    return (
        messages.withColumn("_ids", entry_ids("data"))
        .select(*messages.columns, evaluate_once(F.struct(*raw_values)).alias("_texts"))
        .select(
            *messages.columns, evaluate_once(F.struct(*parsed_values)).alias("_numbers")
        )
        .select(*messages.columns, "_numbers.*")
    )


def with_required_metrics(
    messages: DataFrame,
    metrics: Sequence[str],
    parse: Callable[[Column], Column] = finite_number,
) -> DataFrame:
    """Apply `with_metrics` and drop messages where any of the metrics is null."""
    return with_metrics(messages, metrics, parse).dropna(subset=metrics)


def check_reading_thresholds(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return readings whose metric has a rule, with ``side`` set to the violated bound or null."""
    side = F.expr(
        "CASE WHEN value < _rule.lo THEN 'low' WHEN value > _rule.hi THEN 'high' END"
    )
    thresholds = rules.select("metric", F.struct("lo", "hi").alias("_rule"))
    matched_readings = left_join_dimension(
        readings(messages), thresholds, "metric"
    ).filter("_rule IS NOT NULL")
    return matched_readings.withColumn("side", side).drop("_rule")


def faults(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return readings outside their metric's allowed range. Null bounds are ignored."""
    return check_reading_thresholds(messages, rules).filter("side IS NOT NULL")
