"""Principal component analysis (PCA) of the electrical features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from crankwatch.learning.features import filter_complete_features
from crankwatch.learning.statistics import (
    Scaling,
    fit_correlation,
    sum_of_squares,
    weighted_sum,
)
from crankwatch.metrics import FEATURES
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.workspace import Workspace


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit principal axes of the scaled features, in descending order of explained variance."""

    scaling: Scaling
    axes: list[list[float]]
    variance_shares: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "PrincipalAxes":
        scaling, correlation = fit_correlation(df, columns)
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        # Make each axis's largest-magnitude loading positive so refitting does not mirror plots.
        axes = [
            axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[::-1]
        ]
        variance_ratios = eigenvalues[::-1].clip(min=0) / (correlation.trace() or 1)
        return cls(scaling, [axis.tolist() for axis in axes], variance_ratios.tolist())

    def project(self, df: DataFrame) -> DataFrame:
        """Replace the features with ``pc1``, ``pc2`` and ``residual`` (reconstruction error)."""
        pc1, pc2, *other_components = (
            weighted_sum(self.scaling.columns, axis) for axis in self.axes
        )
        projected = self.scaling.apply(df).selectExpr(
            "*",
            f"{pc1} AS pc1",
            f"{pc2} AS pc2",
            f"sqrt({sum_of_squares(other_components)}) AS residual",
        )
        return projected.drop(*self.scaling.columns)


@job
def electrical_principal_components(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Project the electrical features to 2D for plotting, with each row's reconstruction error."""
    df = filter_complete_features(read_table(spark, data_dir, "ml_readings"))
    model = PrincipalAxes.fit(df, FEATURES)
    (workspace or Workspace(spark)).model("principal_axes").save(model)
    return model.project(df)
