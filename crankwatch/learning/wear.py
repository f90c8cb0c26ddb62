"""Estimate each genset's remaining useful life, in operating hours until its next overhaul.

Hours between overhauls follow a Weibull distribution. Its scale is fitted on maintenance records
as a function of a genset's model, rating, age, usage, faults, inspections, and the number and
duration of its previous lifetimes. Ongoing lifetimes are treated as right-censored.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.engine_lives import compute_engine_lifetimes, build_meter_log
from crankwatch.facts.fleet import UNKNOWN_MODEL, devices
from crankwatch.facts.readings import check_reading_thresholds
from crankwatch.facts.runs import runs
from crankwatch.facts.sessions import get_session_devices
from crankwatch.functions.numbers import widen_to_decimal
from crankwatch.functions.times import hours
from crankwatch.learning.diagnosis import get_latest_verdicts
from crankwatch.learning.linear import fit_weibull_regression
from crankwatch.operators.intervals import sum_open_intervals
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.periods import DAY_MS, DEFAULT_CLOCK_MS
from crankwatch.registry import job
from crankwatch.sources.inputs import read_tables
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

LIFE_MODEL = "engine_life"
LIFE_QUALITY = "engine_life_quality"

# Prior weights (pseudo-counts) for shrinking per-genset statistics towards the fleet average.
_PRIOR_READINGS = 500
_PRIOR_INSPECTIONS = 5
_PRIOR_LIVES = 1
_MAX_TIMESTAMP_MS = 2**63 - 1


@dataclass(frozen=True)
class LifetimeMetrics:
    """Evaluation metrics on held-out overhauls, with the best constant predictor as a baseline.

    Errors are mean absolute errors in hours. The coverage fractions should be about 0.5 and 0.9.
    """

    gensets: int
    error: float | None
    error_of_constant: float | None
    share_outliving_estimate: float | None
    share_outliving_safe_hours: float | None


def build_service_records(
    messages: DataFrame,
    gensets: DataFrame,
    rules: DataFrame,
    inspections: DataFrame,
    as_of_ms: int,
) -> DataFrame:
    """Return each genset's age with its usage, fault and inspection totals across all messages.

    Overlapping runs, such as resent duplicates, are counted once.
    """
    boundaries = sum_open_intervals(runs(messages), ["rpi"], running=F.lit(1))
    boundary_sign = (F.col("running") == 0).cast("int") - (
        F.col("running_before") == 0
    ).cast("int")
    usage = boundaries.groupBy("rpi").agg(
        hours(F.sum(boundary_sign * widen_to_decimal("at_ms"))).alias("observed_hours")
    )
    fault_counts = (
        check_reading_thresholds(messages, rules)
        .groupBy("rpi")
        .agg(F.count("*").alias("readings"), F.count("side").alias("faults"))
    )
    inspection_counts = (
        get_latest_verdicts(inspections)
        .join(get_session_devices(messages), "sessionid")
        .groupBy("rpi")
        .agg(
            F.count("*").alias("inspections"),
            F.count_if("faulty").alias("faulty_inspections"),
        )
    )
    age_days = ((as_of_ms - F.col("installed_ms").cast("double")) / DAY_MS).alias(
        "age_days"
    )
    records = (
        devices(gensets)
        .select("rpi", "model", "size", age_days)
        .fillna(UNKNOWN_MODEL, ["model"])
    )
    for stats_df in (usage, fault_counts, inspection_counts):
        records = records.join(stats_df, "rpi", "left").fillna(0, stats_df.columns[1:])
    return records


def estimate_remaining_life(
    records: DataFrame, lifetimes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Fit and save the lifetime model, and add remaining-life estimates to the service records.

    Expects the materialized outputs of `build_service_records` and `compute_engine_lifetimes`.
    ``remaining_hours`` is the median and ``safe_hours`` is the 10th percentile. Both are null if
    no overhauls are recorded at all. A genset with an unknown meter reading is treated as new.
    """
    features_df, feature_cols = _build_lifetime_features(records, lifetimes)
    model = fit_weibull_regression(
        features_df.filter("hours > 0"), feature_cols, "hours", "ended"
    )
    elapsed_hours = F.zeroifnull("hours_since_overhaul")
    ongoing_df = features_df.filter("NOT ended").withColumnRenamed(
        "hours", "hours_since_overhaul"
    )
    if model:
        workspace.model(LIFE_MODEL).save(model)
        ongoing_df = model.log_scale.apply(ongoing_df, "log_scale")

    def predict_remaining_hours(survival_prob: float) -> Column:
        if not model:
            return F.lit(None).cast("double")
        scale = F.exp("log_scale")
        cumulative_hazard = (elapsed_hours / scale) ** model.shape
        return (
            scale * (cumulative_hazard - math.log(survival_prob)) ** (1 / model.shape)
            - elapsed_hours
        )

    return ongoing_df.select(
        *records.columns,
        "hours_since_overhaul",
        predict_remaining_hours(0.5).alias("remaining_hours"),
        predict_remaining_hours(0.9).alias("safe_hours"),
        F.try_divide(predict_remaining_hours(0.5), "pace").alias("remaining_days"),
    )


def evaluate_estimates(
    estimates: DataFrame, full_meter_log: DataFrame, as_of_ms: int
) -> LifetimeMetrics:
    """Backtest estimates made at ``as_of_ms`` against the actual hours to the next overhaul."""
    is_holdout = F.col("at_ms") >= as_of_ms
    start_meter = F.zeroifnull(F.max_by("meter", F.when(~is_holdout, F.col("at_ms"))))
    lifetime = F.min_by("meter", F.when(is_holdout, F.col("at_ms"))) - start_meter
    actuals = (
        full_meter_log.filter("is_overhaul").groupBy("rpi").agg(lifetime.alias("life"))
    )
    eval_df = estimates.join(actuals, "rpi").selectExpr(
        "*", "life - hours_since_overhaul AS actual"
    )
    eval_df = materialize(eval_df.filter("actual >= 0"))
    baseline_hours = eval_df.agg(F.percentile_approx("actual", 0.5)).first()[0] or 0.0
    summary = eval_df.selectExpr(
        "count(*)",
        "avg(abs(actual - remaining_hours))",
        f"avg(abs(actual - {baseline_hours}D))",
        "avg(int(actual > remaining_hours))",
        "avg(int(actual > safe_hours))",
    )
    return LifetimeMetrics(*summary.first())


def _build_lifetime_features(
    records: DataFrame, lifetimes: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the lifetimes with feature columns added, and the names of those columns.

    Per-genset statistics are shrunk towards the fleet average, more strongly for small samples.
    """
    fault_rate, faulty_inspection_rate = records.agg(
        F.expr("coalesce((sum(faults) + 1) / (sum(readings) + 1), 1)"),
        F.expr("coalesce((sum(faulty_inspections) + 1) / (sum(inspections) + 1), 1)"),
    ).first()

    def log_rate_ratio(
        count_col: str, total_col: str, fleet_rate: float, prior: int
    ) -> Column:
        return F.log(
            (F.col(count_col) / fleet_rate + prior) / (F.col(total_col) + prior)
        )

    df = records.join(lifetimes, "rpi", "left").fillna({"ended": False})
    log_lifetime = F.when(F.col("ended"), F.log("hours"))
    df = left_join_dimension(
        df, df.groupBy("model").agg(F.avg(log_lifetime).alias("usual")), "model"
    )
    features = {
        "by_model": F.col("usual"),
        "by_own_lives": F.expr(
            f"(earlier_logs - earlier * usual) / (earlier + {_PRIOR_LIVES})"
        ),
        "by_rating": F.log("size"),
        "by_age": F.log("age_days"),
        "by_overhauls": F.log1p("earlier"),
        "by_use": F.log1p("observed_hours"),
        "by_faults": log_rate_ratio("faults", "readings", fault_rate, _PRIOR_READINGS),
        "by_verdicts": log_rate_ratio(
            "faulty_inspections",
            "inspections",
            faulty_inspection_rate,
            _PRIOR_INSPECTIONS,
        ),
    }
    return materialize(df.withColumns(features)), list(features)


@job
def remaining_life_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = DEFAULT_CLOCK_MS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Estimate each genset's hours until overhaul from its age, usage, faults and inspections.

    Overhauls at or after ``as_of_ms`` are held out; the holdout metrics are saved with the model.
    """
    workspace = workspace or Workspace(spark)
    telemetry_tables = read_tables(
        spark, data_dir, "messenger", "gensets", "fault_rules", "run_inspections"
    )
    maintenance_tables = read_tables(
        spark, data_dir, "overhauls", "meter_readings", "gensets"
    )
    records = materialize(build_service_records(*telemetry_tables, as_of_ms))
    lifetimes = materialize(
        compute_engine_lifetimes(
            build_meter_log(*maintenance_tables, as_of_ms), as_of_ms
        )
    )
    estimates = estimate_remaining_life(records, lifetimes, workspace)
    metrics = evaluate_estimates(
        estimates, build_meter_log(*maintenance_tables, _MAX_TIMESTAMP_MS), as_of_ms
    )
    workspace.model(LIFE_QUALITY).save(metrics)
    logging.getLogger(__name__).info("on the held-out overhauls: %s", metrics)
    return estimates
