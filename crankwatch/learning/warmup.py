"""Fit ``base + rise * (1 - exp(-t / tau_s))`` to each session's water temperature.

For a fixed time constant, base and rise have a closed-form least-squares solution from three sums,
so only the time constant is searched. Every step is an aggregation, so no session has to fit in a
single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.facts.readings import with_required_metrics
from crankwatch.facts.sessions import filter_session_messages
from crankwatch.metrics import WATER_TEMPERATURE
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table
from crankwatch.sources.scratch import materialize

_GRID_STEPS = 16


def fit_warmup(
    points: DataFrame,
    min_timestamps: int = 12,
    tau_range_s: tuple[float, float] = (60.0, 7200.0),
) -> DataFrame:
    """Fit a warm-up curve for each session with at least ``min_timestamps`` distinct timestamps.

    ``points`` should be materialized, with columns ``(sessionid, time, value)``. The log time
    constant is found by a coarse grid search, followed by a finer search around the peak.
    """
    min_tau_s, max_tau_s = map(F.lit, tau_range_s)
    sessions = (
        points.groupBy("sessionid")
        .agg(
            F.min("time").alias("first_ms"),
            F.avg("value").alias("mean"),
            F.count_distinct("time").alias("times"),
        )
        .filter(F.col("times") >= min_timestamps)
        .withColumns({"low": F.log(min_tau_s), "high": F.log(max_tau_s)})
    )
    refined_bounds = _search_grid(points, sessions).withColumns(
        {
            "low": F.expr("greatest(peak - step / 2, low)"),
            "high": F.expr("least(peak + step / 2, high)"),
        }
    )
    tau_s = F.greatest(F.least(F.exp("peak"), max_tau_s), min_tau_s)
    return _refit(
        points, _search_grid(points, refined_bounds).withColumn("tau_s", tau_s)
    )


def _search_grid(points: DataFrame, sessions: DataFrame) -> DataFrame:
    """Grid-search time constants from ``exp(low)`` to ``exp(high)`` to maximise explained variance.

    Add the best candidate's ``base`` and ``rise``, and ``peak``, the log time constant estimated
    by parabolic interpolation around that candidate.
    """
    curves = {
        f"x{index}": _warmup_curve(f"exp(low + {index} * step)")
        for index in range(_GRID_STEPS + 1)
    }
    sums_sql = ", ".join(
        f"struct(sum({x}) x, sum({x} * {x}) xx, sum({x} * y) xy)" for x in curves
    )

    def estimate_rise(sums: Column) -> Column:
        return F.zeroifnull(
            F.try_divide(sums["xy"], sums["xx"] - sums["x"] ** 2 / F.col("n"))
        )

    best_sums = F.get("grid", "best")
    curvature = "(2 * gains[middle] - gains[middle - 1] - gains[middle + 1])"
    peak_offset = f"IF({curvature} > 0, (gains[middle + 1] - gains[middle - 1]) / 2 / {curvature}, best - middle)"
    return (
        _with_elapsed_seconds(
            points, sessions.withColumn("step", F.expr(f"(high - low) / {_GRID_STEPS}"))
        )
        .withColumns({"y": F.expr("value - mean"), **curves})
        .groupBy("sessionid", "first_ms", "mean", "low", "high", "step")
        .agg(F.count("*").alias("n"), F.expr(f"array({sums_sql}) AS grid"))
        .withColumn(
            "gains", F.transform("grid", lambda sums: estimate_rise(sums) * sums["xy"])
        )
        .withColumn("best", F.expr("int(array_position(gains, array_max(gains))) - 1"))
        .withColumn("middle", F.expr(f"greatest(least(best, {_GRID_STEPS - 1}), 1)"))
        .withColumns(
            {
                "peak": F.expr(
                    f"low + step * (middle + greatest(least({peak_offset}, 1), -1))"
                ),
                "rise": estimate_rise(best_sums),
                "base": F.col("mean")
                - estimate_rise(best_sums) * best_sums["x"] / F.col("n"),
            }
        )
    )


def _refit(points: DataFrame, sessions: DataFrame) -> DataFrame:
    """Refit ``base`` and ``rise`` for the final ``tau_s``.

    Regressing the residuals instead of the raw values keeps ``rmse`` accurate for near-exact fits.
    """
    return (
        _with_elapsed_seconds(points, sessions)
        .withColumn("x", _warmup_curve("tau_s"))
        .withColumn("error", F.expr("value - base - rise * x"))
        .groupBy("sessionid", "base", "rise", "tau_s")
        .agg(
            F.count("*").alias("points"),
            F.expr("coalesce(regr_intercept(error, x), avg(error)) AS more_base"),
            F.expr("coalesce(regr_slope(error, x), 0) AS more_rise"),
            F.var_pop("error").alias("variance"),
            F.covar_pop("error", "x").alias("covariance"),
        )
        .selectExpr(
            "sessionid",
            "points",
            "base + more_base AS base",
            "rise + more_rise AS rise",
            "tau_s",
            "sqrt(greatest(variance - more_rise * covariance, 0)) AS rmse",
        )
    )


def _with_elapsed_seconds(points: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join points to the given sessions and add ``t``, seconds since the session's first point."""
    joined = left_join_dimension(points, sessions, "sessionid").filter(
        "first_ms IS NOT NULL"
    )
    return joined.withColumn("t", F.expr("(double(time) - first_ms) / 1000"))


def _warmup_curve(tau_s: str) -> Column:
    return F.expr(f"-expm1(-t / {tau_s})")


@job
def warmup_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each session's warm-up curve, whose time constant and plateau reveal cooling problems."""
    messages = filter_session_messages(read_table(spark, data_dir, "messenger"))
    points = with_required_metrics(messages, [WATER_TEMPERATURE])
    points = points.selectExpr("sessionid", "time", f"{WATER_TEMPERATURE} AS value")
    return fit_warmup(materialize(points))
