"""Engine fault classification from session telemetry."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch import metrics
from crankwatch.facts.readings import with_metrics
from crankwatch.facts.sessions import STARTUP_SPEED_THRESHOLD, startup_seconds
from crankwatch.learning.linear import LinearModel, fit_logistic_regression
from crankwatch.operators.keyed import latest_by_key
from crankwatch.operators.ordered import OrderedGroups, preceding_sum
from crankwatch.periods import DAY_MS, DEFAULT_PERIOD
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

RISK_MODEL = "session_risk"
RISK_QUALITY = "session_risk_quality"

# Startup is densely sampled for about this long; larger values are uninformative or clock errors.
_MAX_STARTUP_S = 45


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for risk scores. ROC AUC requires both classes to be present."""

    sessions: int
    faulty: int
    area_under_roc: float | None
    brier_score: float | None


def get_latest_verdicts(inspections: DataFrame) -> DataFrame:
    """Return the latest inspection with a non-null verdict for each session."""
    labelled = inspections.dropna(subset=["sessionid", "faulty"])
    return latest_by_key(labelled, ["sessionid"], ["inspected_ms", "inspection_id"])


def extract_risk_features(messages: DataFrame) -> DataFrame:
    """Compute session features: startup, length, temperature, oil, gas and phase imbalance."""
    input_metrics = (
        metrics.RUN_BEGIN,
        metrics.SPEED,
        metrics.WATER_TEMPERATURE,
        metrics.OIL_PRESSURE_FLAG,
        metrics.HYDROGEN_SULPHIDE,
        *metrics.PHASE_CURRENTS,
    )
    phase_spread = F.greatest(*metrics.PHASE_CURRENTS) - F.least(
        *metrics.PHASE_CURRENTS
    )
    startup_s = startup_seconds()
    return (
        with_metrics(messages.filter("sessionid IS NOT NULL"), input_metrics)
        .groupBy("sessionid")
        .agg(
            F.when(startup_s >= 0, F.least(startup_s, F.lit(_MAX_STARTUP_S))).alias(
                "start_up"
            ),
            F.log1p(F.count_if(F.col(metrics.SPEED) < STARTUP_SPEED_THRESHOLD)).alias(
                "slow_readings"
            ),
            F.log1p(F.count("*")).alias("length"),
            F.max(metrics.WATER_TEMPERATURE).alias("top_temperature"),
            F.avg(metrics.WATER_TEMPERATURE).alias("mean_temperature"),
            F.avg(metrics.OIL_PRESSURE_FLAG).alias("oil_pressure"),
            F.avg(metrics.HYDROGEN_SULPHIDE).alias("gas"),
            F.avg(phase_spread).alias("phase_spread"),
        )
    )


def evaluate_risk_scores(predictions: DataFrame) -> ClassificationMetrics:
    """Evaluate ``risk`` against ``label``. ROC AUC is exact, with tied scores given half credit."""
    score_stats = materialize(
        predictions.groupBy("risk").agg(
            F.count_if("label").alias("faulty"),
            F.count_if(~F.col("label")).alias("sound"),
            F.expr("sum(pow(risk - int(label), 2)) AS squared_error"),
        )
    )
    ranked = OrderedGroups.sized_on(score_stats, [], ["risk"]).annotate(
        score_stats, below=preceding_sum("sound")
    )
    negatives_outranked = F.zeroifnull("below") + F.col("sound") / 2
    summary = ranked.withColumn("outranked", negatives_outranked).selectExpr(
        "coalesce(sum(faulty + sound), 0)",
        "coalesce(sum(faulty), 0)",
        "try_divide(try_divide(sum(faulty * outranked), sum(faulty)), sum(sound))",
        "sum(squared_error) / sum(faulty + sound)",
    )
    return ClassificationMetrics(*summary.first())


@job
def faulty_session_classifier(
    spark: SparkSession,
    data_dir: str,
    test_from_ms: int = DEFAULT_PERIOD.start_ms + 10 * DAY_MS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train an engine fault classifier on inspection labels and score the risk of every session.

    Labels from ``test_from_ms`` onwards form the test set, whose metrics are saved with the model.
    """
    workspace = workspace or Workspace(spark)
    split = F.when(F.col("inspected_ms") < test_from_ms, "train").otherwise("test")
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "run_inspections"))
    labels = verdicts.select(
        "sessionid", F.col("faulty").alias("label"), split.alias("split")
    )
    features = extract_risk_features(read_table(spark, data_dir, "messenger"))
    sessions = materialize(
        features.join(labels, "sessionid", "left").fillna({"split": "unlabelled"})
    )
    fitted_model = fit_logistic_regression(
        sessions.filter("split = 'train'"), features.columns[1:], "label"
    )
    model = workspace.model(RISK_MODEL).save(fitted_model).load(LinearModel)
    predictions = model.apply(sessions, "log_odds").selectExpr(
        "sessionid", "label", "split", "1 / (1 + exp(-log_odds)) AS risk"
    )
    test_metrics = evaluate_risk_scores(predictions.filter("split = 'test'"))
    workspace.model(RISK_QUALITY).save(test_metrics)
    logging.getLogger(__name__).info("on the held-out sessions: %s", test_metrics)
    return predictions
