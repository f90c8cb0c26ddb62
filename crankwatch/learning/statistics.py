"""Single-pass means and covariances, and linear transforms as plain SQL expressions.

Only a feature-by-feature matrix is collected to the driver. Scoring needs no MLlib vectors or
Python workers, so it stays within whole-stage codegen and works on streaming DataFrames.
"""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.functions.numbers import is_finite


def number(value: float) -> str:
    """Format a value as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> str:
    """Return SQL for the dot product of columns and weights."""
    terms = [
        f"{name} * {number(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return f"({' + '.join(terms)})"


def sum_of_squares(terms: Sequence[str]) -> str:
    """Return SQL for the squared L2 norm of a vector of expressions."""
    return f"({' + '.join(f'pow({term}, 2)' for term in terms)})"


@dataclass(frozen=True)
class Scaling:
    """Means and sample standard deviations. A constant column has deviation 0 and scales to 0."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(
                    f"({name} - {number(mean)}) / {number(stddev)}" if stddev else "0D"
                )
                for name, mean, stddev in zip(self.columns, self.means, self.deviations)
            }
        )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute each column's mean and sample standard deviation, ignoring nulls."""
    means_sql = ", ".join(f"coalesce(avg({name}), 0D)" for name in columns)
    stddevs_sql = ", ".join(map(_stddev_sql, columns))
    summary = df.selectExpr(f"array({means_sql})", f"array({stddevs_sql})").first()
    return Scaling(list(columns), *summary)


def compute_pairwise_statistics(
    df: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row per column pair, aggregated over the ``n`` rows where both are finite.

    Includes ``covariance``, ``correlation``, and the first column's ``mean`` and ``deviation``.
    """
    stack_args = [f"'{a}', '{b}', {a}, {b}" for a, b in pairs]
    both_finite = is_finite("a") & is_finite("b")
    correlation = (
        f"try_divide(covar_samp(a, b), {_stddev_sql('a')} * {_stddev_sql('b')})"
    )
    # An all-null row ensures every pair appears, even for empty input, without affecting results.
    null_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        df.unionByName(null_row, allowMissingColumns=True)
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature_a, feature_b, a, b)"
        )
        .withColumns({name: F.when(both_finite, F.col(name)) for name in ("a", "b")})
        .groupBy("feature_a", "feature_b")
        .agg(
            F.count("a").alias("n"),
            F.covar_samp("a", "b").alias("covariance"),
            F.expr(correlation).alias("correlation"),
            F.avg("a").alias("mean"),
            F.expr(_stddev_sql("a")).alias("deviation"),
        )
    )


def fit_correlation(
    df: DataFrame, columns: Sequence[str]
) -> tuple[Scaling, np.ndarray]:
    """Return the scaling and correlation matrix of the columns. Expects no missing values."""
    statistics = compute_pairwise_statistics(
        df, itertools.combinations_with_replacement(columns, 2)
    )
    stats_by_pair = {
        frozenset(row[:2]): row for row in statistics.fillna(0.0).collect()
    }
    diagonal = [stats_by_pair[frozenset([name])] for name in columns]
    scaling = Scaling(
        list(columns), [s.mean for s in diagonal], [s.deviation for s in diagonal]
    )
    matrix = [
        [stats_by_pair[frozenset([a, b])].correlation for b in columns] for a in columns
    ]
    return scaling, np.array(matrix)


def _stddev_sql(name: str) -> str:
    """Return SQL for the sample standard deviation, forced to exactly 0 for a constant column.

    Merging partial aggregates could otherwise leave a small floating-point error.
    """
    return f"IF(min({name}) < max({name}), stddev({name}), 0D)"
