"""Exact iterative sigma clipping for groups of any size, in few passes.

Each pass aggregates a group's remaining values into a bounded number of bins, and clips on those
as long as both bounds fall between bins. A bound that falls inside a bin requires another pass,
with finer bins over the narrower range. Sensor data usually needs a single pass.
"""

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.operators.lookup import left_join_dimension
from crankwatch.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins sized for an extreme outlier are too coarse to compute the variance of the remaining values.
_MAX_NARROWING = 1_000
_STATE_SCHEMA = """
    key STRING, total BIGINT, kept BIGINT, steps INT, lo DOUBLE, hi DOUBLE,
    least DOUBLE, greatest DOUBLE, done BOOLEAN
"""


def sigma_clip(
    df: DataFrame,
    sigmas: float = 3.0,
    max_steps: int = 20,
    min_size: int = 1,
    bins: int = 2**19,
) -> DataFrame:
    """Iteratively drop values more than ``sigmas`` standard deviations from their group's mean.

    For each string ``key``, return the ``total`` and ``kept`` counts of ``value``, the number of
    iterations (``steps``) and the final bounds ``lo`` and ``hi``. Groups with fewer than
    ``min_size`` values are excluded.
    """

    def clip_group(binned: pd.DataFrame) -> pd.DataFrame:
        return _clip_bins(binned, sigmas, max_steps)

    value_counts = materialize(df.groupBy("key", "value").agg(F.count("*").alias("n")))
    pending = (
        value_counts.groupBy("key")
        .agg(
            F.sum("n").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .where(F.col("total") >= min_size)
        .selectExpr("*", "0 AS steps", "least AS lo", "greatest AS hi")
    )
    finished = []
    while True:
        bins_by_key = _aggregate_bins(value_counts, pending, bins).groupBy("key")
        state = materialize(bins_by_key.applyInPandas(clip_group, _STATE_SCHEMA))
        finished.append(state.where("done"))
        pending = state.where("NOT done")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, finished).drop(
                "least", "greatest", "done"
            )


def _aggregate_bins(
    value_counts: DataFrame, pending: DataFrame, bins: int
) -> DataFrame:
    """Compute bin statistics, with sums relative to each bin's centre for numerical stability."""
    width = f"(greatest / {bins} - least / {bins})"
    centre = f"rint(try_divide(value, {width})) * {width}"
    return (
        left_join_dimension(value_counts, pending, "key")
        .where("value BETWEEN least AND greatest")
        .withColumn("centre", F.expr(f"coalesce({centre}, least)"))
        .groupBy("key", "total", "steps", "lo", "hi", "centre")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(n * (value - centre)) AS offsets"),
            F.expr("sum(n * pow(value - centre, 2)) AS squares"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def _clip_bins(bins: pd.DataFrame, sigmas: float, max_steps: int) -> pd.DataFrame:
    key, total, steps, lo, hi = bins.iloc[0][["key", "total", "steps", "lo", "hi"]]
    initial_span, done = _span(bins), True
    while done and steps < max_steps:
        steps += 1
        lo, hi = _bounds(bins, sigmas)
        has_outliers = (bins.least < lo) | (bins.greatest > hi)
        all_outliers = (bins.greatest < lo) | (bins.least > hi)
        if not has_outliers.any():
            break
        bins = bins[~all_outliers]
        too_coarse = _span(bins) < initial_span / _MAX_NARROWING
        done = has_outliers.equals(all_outliers) and not too_coarse
    min_value = max(lo, bins.least.min())
    max_value = min(hi, bins.greatest.max())
    return pd.DataFrame(
        [(key, total, bins.n.sum(), steps, lo, hi, min_value, max_value, done)]
    )


def _span(bins: pd.DataFrame) -> float:
    return bins.greatest.max() - bins.least.min()


def _bounds(bins: pd.DataFrame, sigmas: float) -> tuple[float, float]:
    if _span(bins) == 0:
        return bins.least.min(), bins.greatest.max()
    is_constant = bins.least == bins.greatest
    means = np.where(is_constant, bins.least, bins.centre + bins.offsets / bins.n)
    variances = np.where(
        is_constant, 0, bins.squares / bins.n - (bins.offsets / bins.n) ** 2
    )
    mean = np.average(means, weights=bins.n)
    stddev = np.sqrt(
        np.average(variances.clip(min=0) + (means - mean) ** 2, weights=bins.n)
    )
    return mean - sigmas * stddev, mean + sigmas * stddev
