"""Derive candidate fault rule thresholds from telemetry."""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.facts.readings import readings
from crankwatch.metrics import TIMES_AND_FLAGS
from crankwatch.operators.clipping import sigma_clip
from crankwatch.registry import job
from crankwatch.sources.inputs import read_table


@job
def normal_limits_by_clipping(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, min_readings: int = 30
) -> DataFrame:
    """Propose fault rules from each metric's normal range, using iterative sigma clipping."""
    readings_df = readings(
        read_table(spark, data_dir, "messenger"), without=TIMES_AND_FLAGS
    )
    limits = sigma_clip(
        readings_df.selectExpr("metric AS key", "value"), sigmas, min_size=min_readings
    )
    return limits.toDF("metric", "readings", "kept", "rounds", "lo", "hi")
