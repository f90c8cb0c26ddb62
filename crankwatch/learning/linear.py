"""Linear models fitted with MLlib, stored as coefficients and applied as SQL expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.learning.statistics import Scaling, fit_scaling, number, weighted_sum

# Large enough to never clip a real reading, but small enough to keep predictions finite.
_NO_CLIPPING = 1e100
# Lower bound on the residual spread, which would be zero if a small sample is fitted exactly.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class LinearModel:
    """A linear model over z-scores clipped to +/- ``clip``. Null z-scores are imputed as 0."""

    scaling: Scaling
    clip: float
    weights: list[float]
    intercept: float

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model output as ``output_col`` and drop the input columns."""
        input_cols = self.scaling.columns
        output = F.expr(
            f"{weighted_sum(input_cols, self.weights)} + {number(self.intercept)}"
        )
        return (
            _scale_and_clip(df, self.scaling, self.clip)
            .withColumn(output_col, output)
            .drop(*input_cols)
        )


@dataclass(frozen=True)
class LifetimeModel:
    """A Weibull lifetime model whose log scale is linear in the inputs."""

    log_scale: LinearModel
    shape: float


def fit_least_squares(
    df: DataFrame, input_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept.

    If all inputs are constant, the model predicts the mean label, or 0 if there are no labels.
    """
    scaling = fit_scaling(df, input_cols)
    if not any(scaling.deviations):
        mean = df.agg(F.avg(label_col)).first()[0]
        return LinearModel(scaling, _NO_CLIPPING, [0.0] * len(input_cols), mean or 0.0)
    vectors = _assemble_vectors(df, scaling, _NO_CLIPPING)
    model = LinearRegression(labelCol=label_col, solver="normal").fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(scaling, _NO_CLIPPING, weights, model.intercept)


def fit_logistic_regression(
    df: DataFrame, input_cols: Sequence[str], label_col: str, clip: float = 3.0
) -> LinearModel:
    """Fit an L2-regularised logistic regression on a boolean label.

    If either class is missing, return an intercept-only model with the smoothed log odds.
    """
    scaling = fit_scaling(df, input_cols)
    n_positive, n_negative = df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not (n_positive and n_negative):
        odds = (n_positive + 1) / (n_negative + 1)
        return LinearModel(scaling, clip, [0.0] * len(input_cols), math.log(odds))
    vectors = _assemble_vectors(df, scaling, clip).withColumn(
        label_col, F.col(label_col).cast("double")
    )
    # Equivalent to a standard normal prior on each weight; the penalty decreases with sample size.
    estimator = LogisticRegression(
        labelCol=label_col, regParam=1 / (n_positive + n_negative), tol=1e-4
    )
    model = estimator.fit(vectors)
    return LinearModel(
        scaling, clip, model.coefficients.toArray().tolist(), model.intercept
    )


def fit_weibull_regression(
    df: DataFrame,
    input_cols: Sequence[str],
    duration_col: str,
    event_col: str,
    clip: float = 3.0,
) -> LifetimeModel | None:
    """Fit a Weibull regression on positive, possibly right-censored durations.

    Return None if there are no uncensored rows. Large outliers bias the fit upwards, so the
    intercept and shape are recalibrated to the median and 10th percentile of the uncensored rows.
    """
    if df.filter(event_col).isEmpty():
        return None
    scaling = fit_scaling(df, input_cols)
    vectors = _assemble_vectors(df, scaling, clip).withColumn(
        event_col, F.col(event_col).cast("double")
    )
    model = AFTSurvivalRegression(
        labelCol=duration_col, censorCol=event_col, tol=1e-5
    ).fit(vectors)
    effects = LinearModel(scaling, clip, model.coefficients.toArray().tolist(), 0.0)
    residuals = effects.apply(df.filter(event_col), "effect").selectExpr(
        f"ln({duration_col}) - effect AS rest"
    )
    p10, median = residuals.approxQuantile("rest", [0.1, 0.5], 1e-3)
    shape = math.log(math.log(0.5) / math.log(0.9)) / max(median - p10, _MIN_SPREAD)
    return LifetimeModel(
        replace(effects, intercept=median - math.log(math.log(2)) / shape), shape
    )


def _scale_and_clip(df: DataFrame, scaling: Scaling, clip: float) -> DataFrame:
    clip_template = (
        f"greatest(least(coalesce({{}}, 0D), {number(clip)}), {number(-clip)})"
    )
    return scaling.apply(df).withColumns(
        {name: F.expr(clip_template.format(name)) for name in scaling.columns}
    )


def _assemble_vectors(df: DataFrame, scaling: Scaling, clip: float) -> DataFrame:
    assembler = VectorAssembler(inputCols=scaling.columns, outputCol="features")
    return assembler.transform(_scale_and_clip(df, scaling, clip))
