"""Engine lifetimes: operating hours from installation or an overhaul to the next overhaul."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.facts.fleet import devices
from crankwatch.functions.numbers import is_finite
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ordered import OrderedGroups, preceding_sum, previous
from crankwatch.periods import DAY_MS
from crankwatch.sources.scratch import materialize

# A misplaced decimal point is a 10x error; real changes in usage rate are assumed much smaller.
_MAX_USAGE_RATE_RATIO = 3


def build_meter_log(
    overhauls: DataFrame, meter_readings: DataFrame, gensets: DataFrame, as_of_ms: int
) -> DataFrame:
    """Return the hour ``meter`` value at each overhaul and reading before ``as_of_ms``.

    ``pace`` is the genset's usage rate: its median meter hours per day since installation. Missing
    or outlier meter values are imputed from that rate. Repeated entries are deduplicated.
    """
    overhaul_entries = overhauls.selectExpr(
        "rpi", "overhauled_ms", "meter_hours", "true"
    )
    reading_entries = meter_readings.selectExpr(
        "rpi", "read_ms", "meter_hours", "false"
    )
    raw_entries = overhaul_entries.union(reading_entries).toDF(
        "rpi", "at_ms", "meter", "is_overhaul"
    )
    meter = F.col("meter")
    age_days = (F.col("at_ms").cast("double") - F.col("installed_ms")) / DAY_MS
    install_times = devices(gensets).select("rpi", "installed_ms")
    entries = left_join_dimension(
        raw_entries.filter(F.col("at_ms") < as_of_ms), install_times, "rpi"
    ).withColumn("meter", F.when(is_finite(meter) & (meter > 0), meter))
    usage_rate = F.when(age_days > 0, meter / age_days)
    median_rates = entries.groupBy("rpi").agg(
        F.percentile_approx(usage_rate, 0.5).alias("pace")
    )
    is_plausible = (usage_rate / F.col("pace")).between(
        1 / _MAX_USAGE_RATE_RATIO, _MAX_USAGE_RATE_RATIO
    )
    needs_imputation = meter.isNull() | ~is_plausible
    imputed_meter = F.when(needs_imputation, F.col("pace") * age_days).otherwise(meter)
    return (
        left_join_dimension(entries.filter("rpi IS NOT NULL"), median_rates, "rpi")
        .groupBy("rpi", "at_ms", "is_overhaul", "pace")
        .agg(F.max(imputed_meter).alias("meter"))
        .filter("meter > 0")
    )


def compute_engine_lifetimes(meter_log: DataFrame, as_of_ms: int) -> DataFrame:
    """Return one row per lifetime in the `build_meter_log` output, with ``hours`` and ``ended``.

    Each logged genset has one ongoing (right-censored) lifetime, extrapolated from its last entry
    at its usage rate. ``earlier`` counts the genset's prior lifetimes, and ``earlier_logs`` sums
    the logarithms of their hours.
    """
    meter_log = materialize(meter_log)
    overhauls = meter_log.filter("is_overhaul")
    ordered_groups = OrderedGroups.sized_on(overhauls, ["rpi"], ["at_ms"])
    completed = ordered_groups.annotate(overhauls, begun=previous("meter")).selectExpr(
        "rpi", "pace", "meter - zeroifnull(begun) AS hours", "true AS ended", "at_ms"
    )
    extrapolated_hours = (
        f"zeroifnull(pace) * ({as_of_ms} - double(max(at_ms))) / {DAY_MS}"
    )
    start_meter = "zeroifnull(max_by(meter, IF(is_overhaul, at_ms, NULL)))"
    ongoing = meter_log.groupBy("rpi", "pace").agg(
        F.expr(
            f"greatest(max_by(meter, at_ms) + {extrapolated_hours} - {start_meter}, 0) AS hours"
        ),
        F.lit(False).alias("ended"),
        F.lit(as_of_ms).alias("at_ms"),
    )
    lifetimes = completed.filter("hours > 0").unionByName(ongoing)
    history_columns = {
        "earlier": preceding_sum(F.lit(1)),
        "earlier_logs": preceding_sum(F.log("hours")),
    }
    return (
        ordered_groups.annotate(lifetimes, **history_columns)
        .fillna(0, list(history_columns))
        .drop("at_ms")
    )
