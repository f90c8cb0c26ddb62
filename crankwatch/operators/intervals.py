"""Sweep-line interval operations and timestamp sessionization, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.functions.times import floor_to, utc_day
from crankwatch.operators.ordered import (
    OrderedGroups,
    preceding_max,
    preceding_sum,
    previous,
)
from crankwatch.periods import DAY_MS, Period
from crankwatch.sources.scratch import materialize


def split_by_day(intervals: DataFrame, period: Period) -> DataFrame:
    """Clamp ``[begin_ms, end_ms)`` to the period, split at each UTC midnight and add ``day``."""
    clamped = intervals.withColumns(
        {name: period.clamp(name) for name in ("begin_ms", "end_ms")}
    )
    day_starts = F.sequence(
        floor_to("begin_ms", DAY_MS), F.col("end_ms") - 1, F.lit(DAY_MS)
    )
    return (
        clamped.filter("begin_ms < end_ms")
        .withColumn("_midnight", F.explode(day_starts))
        .withColumns(
            {
                "day": utc_day("_midnight"),
                "begin_ms": F.greatest("begin_ms", "_midnight"),
                "end_ms": F.least("end_ms", F.col("_midnight") + DAY_MS),
            }
        )
        .drop("_midnight")
    )


def sum_open_intervals(
    intervals: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Sum the weights of active intervals at each interval start or end time, ``at_ms``.

    For each weight, ``<name>`` is the total from that timestamp on, ``<name>_before`` is the total
    just before it, and ``<name>_begun`` is the weight of the intervals that start at it.
    """
    endpoints = intervals.withColumns(weights).select(
        *keys, *weights, F.expr("stack(2, begin_ms, 1, end_ms, -1) AS (at_ms, _sign)")
    )
    delta_aggs = [F.expr(f"sum({name} * _sign) AS {name}") for name in weights]
    start_aggs = [
        F.expr(f"sum(IF(_sign > 0, {name}, 0)) AS {name}_begun") for name in weights
    ]
    deltas = materialize(
        endpoints.groupBy(*keys, "at_ms").agg(*delta_aggs, *start_aggs)
    )
    return (
        OrderedGroups.sized_on(deltas, keys, ["at_ms"])
        .annotate(deltas, **{f"{name}_before": preceding_sum(name) for name in weights})
        .fillna(0, [f"{name}_before" for name in weights])
        .withColumns({name: F.col(f"{name}_before") + F.col(name) for name in weights})
    )


def with_burst_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, output_col: str
) -> DataFrame:
    """Add the start time of each row's burst. A gap longer than ``gap_ms`` starts a new burst.

    Rows in the same time bucket of width ``gap_ms`` always share a burst, so only one aggregate
    row per bucket is sorted. ``df`` is read twice.
    """
    df = df.withColumn("_span", floor_to(time_col, gap_ms))
    buckets = materialize(
        df.groupBy(*keys, "_span").agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
        )
    )
    groups = OrderedGroups.sized_on(buckets, keys, ["_span"])
    new_start = F.expr(f"IF(_first - {gap_ms} <= _last_before, NULL, _first)")
    flagged = groups.annotate(buckets, _last_before=previous("_last")).withColumn(
        "_opens", new_start
    )
    starts = groups.annotate(flagged, _opened=preceding_max("_opens"))
    starts = starts.select(
        *keys, "_span", F.coalesce("_opens", "_opened").alias(output_col)
    )
    return df.join(starts, [*keys, "_span"]).drop("_span")
