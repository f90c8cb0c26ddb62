"""Multivariate anomaly detection for unusual combinations of individually normal values."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.learning.statistics import (
    Scaling,
    fit_correlation,
    sum_of_squares,
    weighted_sum,
)

# 99.9th percentile of the squared distance (chi-squared) for six normally distributed features.
ANOMALY_THRESHOLD = 22.46

# Correlation matrix eigenvalues below this are treated as zero to allow for rounding error.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NormalBehaviour:
    """Mean and covariance, stored as a feature scaling and a whitening matrix for scaled values.

    ``whitening`` is empty if the covariance is undefined or singular.
    """

    scaling: Scaling
    whitening: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "NormalBehaviour":
        scaling, correlation = fit_correlation(df, columns)
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        if eigenvalues.min() < _SINGULARITY_TOLERANCE:
            return cls(scaling, [])
        return cls(scaling, (eigenvectors / np.sqrt(eigenvalues)).T.tolist())

    def score(self, df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
        """Replace the features with ``score`` (squared Mahalanobis distance) and ``anomalous``."""
        columns = self.scaling.columns
        whitened = [weighted_sum(columns, weights) for weights in self.whitening]
        score = F.expr(sum_of_squares(whitened) if whitened else "double(NULL)")
        scored = self.scaling.apply(df).withColumn("score", score).drop(*columns)
        return scored.withColumn("anomalous", F.col("score") > threshold)
