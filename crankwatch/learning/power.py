"""Estimate power from the other electrical readings."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.facts.readings import with_metrics
from crankwatch.learning.features import filter_complete_features
from crankwatch.learning.linear import LinearModel, fit_least_squares
from crankwatch.metrics import FEATURES, POWER
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import staged
from crankwatch.sources.workspace import Workspace

_INPUTS = tuple(name for name in FEATURES if name != POWER)


@job
def power_estimate_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train a model to predict power from currents, voltage and speed, and score the telemetry.

    Messages being scored are excluded from the training set to avoid data leakage.
    """
    messages = read_table(spark, data_dir, "messenger")
    history = filter_complete_features(read_table(spark, data_dir, "ml_readings"))
    training_df = history.join(
        messages.selectExpr("msgid AS id"), "id", "left_anti"
    ).drop("id")
    model_store = (workspace or Workspace(spark)).model("power")
    with staged(spark, training_df) as staged_df:
        model_store.save(fit_least_squares(staged_df, _INPUTS, POWER))
    scoring_df = with_metrics(messages, FEATURES).dropna(subset=_INPUTS)
    predictions = model_store.load(LinearModel).apply(scoring_df, "predicted")
    return predictions.selectExpr("msgid", f"{POWER} AS actual", "predicted")
